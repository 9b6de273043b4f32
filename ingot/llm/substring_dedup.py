"""Substring deduplication: remove exact and near-duplicate passages found in earlier documents.

1. Seeding. Every word k-mer of a document is a seed, with k small enough that any passage contains
   an unedited one. Each seed is matched only to its first occurrence in the corpus, so the number
   of matches grows linearly, not quadratically, with the number of documents sharing a passage.
2. Chaining. Matches between a document and each source are chained in order, with gap penalties.
   An isolated short match is dropped if sketches of the two texts rule out a passage around it.
3. Alignment. The source blocks that the chains overlap are joined to the document, which is
   aligned along the chains to remove duplicates. Short matches surrounded by too many edits are
   skipped.

A duplicate could be missed if all its seeds first occur in earlier documents that contain only
fragments of it. To handle this, windows of twice the seed length are also matched wherever repeated
seeds from different sources are adjacent, as is every passage-length window in a long run that no
match covers. This guarantees that no passage-length window remains in two documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    octet_length,
    sort_array,
    struct,
)

from ingot.llm import arrays, batches
from ingot.llm.chaining import (
    FAR,
    NEAR,
    Passage,
    Segment,
    WordReader,
    align_chain,
    build_collinear_chains,
    get_extension_limit,
)
from ingot.llm.frames import deduplicate_by_key, texts
from ingot.llm.occurrences import expand_runs, find_repeated_runs
from ingot.llm.screening import may_lie_in_passage, drop_spurious_matches
from ingot.llm.words import Hashes, word_hashes, word_spans
from ingot.session import checkpoint_and_release

PASSAGE_TYPE = (
    "struct<source_id bigint, start int, end int, source_start int, source_end int, "
    "identity double>"
)
RESULT_SCHEMA = f"doc_id bigint, text string, n_words int, removed_words int, passages array<{PASSAGE_TYPE}>"

# Sources are shuffled in blocks of this many words, to avoid copying all of a long source to
# every document that matches it.
_BLOCK_WORDS = 64
# Longer seeds would barely reduce the number of spurious matches.
_MAX_SEED_WORDS = 8
# Seed partitioning: bytes of text per bucket, and the minimum number of buckets.
_BUCKET_BYTES, _LEAST_BUCKETS = 4 << 20, 64
_MATCH_COLUMNS = ("doc_id", "source_id", "start", "source_start")
# A row with source_id = doc_id is a run of repeated seeds that no match covers.
_SEGMENT_SCHEMA = (
    "doc_id bigint, source_id bigint, start int, source_start int, length int, chain int, "
    "reach int, is_lone boolean"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, identity: float = 0.8
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words and an edit ratio of at most ``1 - identity``,
    ignoring case. It always shares a seed with its source, but a near-duplicate is missed if all
    the shared text appears as fragments in even earlier documents. Returns one row per document
    with ``doc_id``, the remaining ``text``, the original ``n_words``, ``removed_words`` and
    ``passages``, whose positions are zero-based word offsets. The first document containing a
    passage keeps it, and duplicates within a single document are not removed.

    Null, short and blank texts are returned unchanged, and long texts are searched in full. Rows
    with a null ``doc_id`` are dropped, and rows sharing a ``doc_id`` are deduplicated by keeping
    the text that sorts first. Empty input produces an empty result.
    """
    if min_words < 1 or not 0 < identity <= 1:
        raise ValueError("A passage must have a word, and identity lie in (0, 1]")
    steps = _BatchSteps(min_words, identity, _seed_length(min_words, identity))
    corpus = deduplicate_by_key(texts(docs), "doc_id", "text")
    total_bytes = corpus.select(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // _BUCKET_BYTES, _LEAST_BUCKETS)
    runs = checkpoint_and_release(_find_text_runs(corpus, steps.seeds, num_buckets))
    runs_by_doc = runs.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    batch_by_doc = partial(batches.whole_groups, keys=["doc_id"])
    wide_runs = find_repeated_runs(
        runs_by_doc, steps.wide_seeds, batch_by_doc, num_buckets, last=True
    )
    runs = runs.unionByName(
        wide_runs.withColumn("seeds", col("seeds") + steps.seed_words)
    )
    chained = batches.map_groups(
        runs, ["doc_id"], steps.chain, _SEGMENT_SCHEMA, ["start"]
    )
    chained = checkpoint_and_release(
        drop_spurious_matches(chained, corpus, min_words, identity)
    )

    # The three corpus joins are in the same query plan, so they reuse one shuffle of the corpus.
    segments = chained.where("source_id != doc_id")
    unmatched_runs = _collect_per_document(
        chained.where("source_id = doc_id"), "runs", "start", "length"
    )
    windows = _find_text_runs(
        corpus.join(unmatched_runs, "doc_id"), steps.long_seeds, num_buckets
    )
    exact_matches = windows.where("source_id != doc_id")
    enriched = corpus
    for match_data in (
        _collect_per_document(
            segments, "segments", "chain", "source_id", *Segment._fields
        ),
        _collect_per_document(
            _source_blocks(corpus, segments), "blocks", "source_id", "block", "words"
        ),
        _collect_per_document(
            exact_matches, "windows", "start", "source_id", "source_start", "seeds"
        ),
    ):
        enriched = enriched.join(match_data, "doc_id", "left")
    return batches.map_texts(enriched, steps.cut, RESULT_SCHEMA)


def _seed_length(min_words: int, identity: float) -> int:
    """Return a seed length that ensures an unedited seed per passage, even with evenly spaced edits."""
    unchanged_words = identity * min_words
    max_runs = (1 - identity) * min_words + 1
    return min(math.ceil(unchanged_words / max_runs * (1 - 1e-9)), _MAX_SEED_WORDS)


def _find_text_runs(
    docs: DataFrame, seed_fn: batches.BatchTransform, num_buckets: int
) -> DataFrame:
    return find_repeated_runs(
        docs.sortWithinPartitions("doc_id"), seed_fn, batches.text_slices, num_buckets
    )


def _collect_per_document(df: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect ``fields`` into a sorted array per document, bounded in size by the document length."""
    return df.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*fields))).alias(name)
    )


def _source_blocks(corpus: DataFrame, segments: DataFrame) -> DataFrame:
    """Return, per ``doc_id``, the ``words`` of each source ``block`` its chains can extend into."""
    first = "greatest(source_start - reach, 0)"
    last = "(source_start + length + reach - 1)"
    block_expr = f"explode(sequence({first} DIV {_BLOCK_WORDS}, {last} DIV {_BLOCK_WORDS})) AS block"
    required_blocks = segments.selectExpr("doc_id", "source_id", block_expr).distinct()
    blocks_by_source = (
        required_blocks.groupBy("source_id")
        .agg(collect_set("block"))
        .toDF("doc_id", "blocks")
    )
    schema = "source_id bigint, block bigint, words binary"
    blocks = batches.map_texts(
        corpus.join(blocks_by_source, "doc_id"), _split_into_blocks, schema
    )
    return required_blocks.join(blocks, ["source_id", "block"])


def _split_into_blocks(batch: pa.RecordBatch) -> list:
    words = word_hashes(batch["text"])
    blocks, bounds = batches.to_ragged_array(batch["blocks"])
    docs = arrays.owners(bounds)
    values, bounds = _slice_words(words, docs, blocks * _BLOCK_WORDS, _BLOCK_WORDS)
    return [
        batch["doc_id"].take(docs),
        blocks,
        batches.to_binary_column(_truncate_hashes(values), bounds),
    ]


def _slice_words(
    words: Hashes, docs: np.ndarray, starts: np.ndarray, max_words: np.ndarray
) -> Hashes:
    """Return up to ``max_words`` word hashes for each (document, start) pair."""
    flat_starts = words.bounds[docs] + starts
    lengths = np.clip(words.bounds[docs + 1] - flat_starts, 0, max_words)
    return Hashes(
        words.values[arrays.concat_ranges(flat_starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 32 bits, which is enough to compare two aligned words."""
    return hashes.astype(np.uint32)


@dataclass(frozen=True)
class _BatchSteps:
    """The batch transforms that executors run at each step of the pipeline."""

    least_words: int
    identity: float
    seed_words: int

    def seeds(self, batch: pa.RecordBatch) -> list:
        kmers = word_hashes(batch["text"]).shingles(self.seed_words)
        (ids,), counts = batches.to_numpy_columns(batch, "doc_id"), np.diff(
            kmers.bounds
        )
        return [kmers.values, np.repeat(ids, counts), arrays.concat_ranges(0, counts)]

    def wide_seeds(self, batch: pa.RecordBatch) -> list:
        """Return double-length windows whose seeds are all repeated but span multiple runs."""
        run_ids, (docs, sources, starts, source_starts) = self._matches(batch)
        # A seed's first occurrence identifies its words, so the texts need not be read.
        seed_ids = arrays.splitmix64(sources.view(np.uint64)) + source_starts.view(
            np.uint64
        )
        repeated_seeds = Hashes(arrays.splitmix64(seed_ids), self._runs(starts, docs))
        windows = repeated_seeds.shingles(self.seed_words + 1)
        first = arrays.concat_ranges(
            repeated_seeds.bounds[:-1], np.diff(windows.bounds)
        )
        spans_runs = run_ids[first] != run_ids[first + self.seed_words]
        first = first[spans_runs]
        return [windows.values[spans_runs], docs[first], starts[first]]

    def long_seeds(self, batch: pa.RecordBatch) -> list:
        runs = batches.records(batch["runs"])
        docs, starts, lengths = np.array(
            [(i, *run) for i, doc_runs in enumerate(runs) for run in doc_runs]
        ).T
        run_words = _slice_words(word_hashes(batch["text"]), docs, starts, lengths)
        windows = run_words.shingles(self.least_words)
        run, offsets = windows.locate(np.arange(len(windows.values)))
        return [
            windows.values,
            batch["doc_id"].to_numpy()[docs[run]],
            starts[run] + offsets,
        ]

    def chain(self, batch: pa.RecordBatch) -> list:
        """Chain runs into ``_SEGMENT_SCHEMA`` columns. The batch must contain whole documents."""
        _, columns = self._matches(batch)
        docs, sources, starts, source_starts = columns
        order = np.lexsort((starts, source_starts - starts, sources, docs))
        keys = docs[order], sources[order], (source_starts - starts)[order]
        bounds = self._runs(starts[order], *keys)
        first = order[bounds[:-1]]
        last = order[bounds[1:] - 1]
        lengths = starts[last] - starts[first] + self.seed_words
        is_cross_doc = sources[first] != docs[first]

        segments = np.stack([*(column[first] for column in columns), lengths])[
            :, is_cross_doc
        ]
        chains = self._chains(segments[:, np.lexsort(segments[::-1])])
        # A window can overlap either end of a long match, so only the interior counts as covered.
        counts = np.diff(bounds)
        offsets = arrays.concat_ranges(0, counts)
        edge_distances = np.minimum(offsets, np.repeat(counts, counts) - 1 - offsets)
        is_covered = np.repeat(is_cross_doc, counts) & (
            edge_distances >= self.least_words - self.seed_words
        )
        uncovered = order[~is_covered]
        uncovered = uncovered[np.lexsort((starts[uncovered], docs[uncovered]))]
        unmatched_runs = self._unexplained(docs[uncovered], starts[uncovered])
        return [
            np.concatenate(parts) for parts in zip(chains, unmatched_runs, strict=True)
        ]

    def cut(self, batch: pa.RecordBatch) -> list:
        """Remove duplicate passages and return ``RESULT_SCHEMA`` columns.

        The batch contains documents with their chains, source blocks and repeated windows.
        """
        words = word_hashes(batch["text"])
        doc_texts = batch["text"].to_pylist()
        removed_counts, passage_lists = [], []
        words = words._replace(values=_truncate_hashes(words.values))
        sources = _SourceBlocks(batch["blocks"])
        segments = self._screened(batch["segments"], words, sources)
        match_data = segments, batches.records(batch["windows"])
        for doc, doc_matches in enumerate(zip(*match_data, strict=True)):
            removal_mask = bytearray(len(words.of(doc)))
            passages = list(
                self._passages(words.of(doc), sources, removal_mask, *doc_matches)
            )
            if passages:
                doc_texts[doc] = _remove_words(
                    doc_texts[doc], np.frombuffer(removal_mask, bool)
                )
            removed_counts.append(removal_mask.count(1))
            passage_lists.append(
                [(source_id, *p[:4], p.identity) for p, source_id in sorted(passages)]
            )
        return [
            batch["doc_id"],
            doc_texts,
            np.diff(words.bounds),
            removed_counts,
            passage_lists,
        ]

    def _matches(self, runs: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        """Expand runs into k-mers, returning the run index and ``_MATCH_COLUMNS`` of each."""
        *columns, counts = batches.to_numpy_columns(runs, *_MATCH_COLUMNS, "seeds")
        return arrays.owners(arrays.lengths_to_offsets(counts)), expand_runs(
            columns, counts
        )

    def _runs(self, starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        """Return the offsets of runs with equal keys and no gaps between seed positions."""
        gap_counts = np.cumsum(np.diff(starts, prepend=0) > 1)
        return arrays.find_run_offsets(gap_counts, *keys)

    def _chains(self, segments: np.ndarray) -> list[np.ndarray]:
        """Chain segments per (document, source) and rank each document's chains, longest first."""
        docs, sources, _, _, lengths = segments
        bounds = arrays.find_run_offsets(docs, sources)
        multi_segment = np.flatnonzero(np.diff(bounds) > 1)
        # Each (document, source) group uses its first row indices as chain IDs, best chain first.
        chain_ids = np.arange(len(docs))
        for first, last in zip(
            bounds[multi_segment].tolist(),
            bounds[multi_segment + 1].tolist(),
            strict=True,
        ):
            group_segments = list(map(Segment, *segments[2:, first:last].tolist()))
            chains = enumerate(
                build_collinear_chains(group_segments, self.seed_words - 1), first
            )
            chain_id_by_segment = {
                segment: chain_id for chain_id, chain in chains for segment in chain
            }
            chain_ids[first:last] = [
                chain_id_by_segment[segment] for segment in group_segments
            ]
        chain_lengths = np.bincount(chain_ids, lengths, len(docs))
        ranks = np.argsort(np.lexsort((-chain_lengths, docs))) - np.searchsorted(
            docs, docs
        )
        extension_limits = np.where(chain_lengths >= NEAR, FAR, NEAR)
        return [
            *segments,
            ranks[chain_ids],
            extension_limits[chain_ids],
            np.bincount(chain_ids)[chain_ids] == 1,
        ]

    def _unexplained(self, docs: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Return contiguous runs of the given seeds that are long enough to contain a passage."""
        bounds = self._runs(starts, docs)
        run_starts = starts[bounds[:-1]]
        lengths = starts[bounds[1:] - 1] + self.seed_words - run_starts
        runs = np.stack([docs[bounds[:-1]], run_starts, lengths])
        docs, run_starts, lengths = runs[:, lengths >= self.least_words]
        zeros = np.zeros(len(docs), bool)
        return [docs, docs, run_starts, run_starts, lengths, zeros, zeros, zeros]

    def _screened(
        self, segment_lists: pa.Array, words: Hashes, sources: _SourceBlocks
    ) -> list[list]:
        """Return, per document, the segments of chains that may contain a passage.

        Each row holds the chain number, the source's ID and first key, the ``Segment`` fields, and
        a flag that is set if screening rejected the segment.
        """
        docs, fields = batches.flatten_struct_lists(segment_lists)
        chains, source_ids, starts, source_starts, lengths = (
            field.to_numpy() for field in fields
        )
        bounds = arrays.find_run_offsets(docs, chains)
        counts = np.diff(bounds)
        chain_lengths = np.diff(arrays.lengths_to_offsets(lengths)[bounds])
        extension_limits = np.repeat(np.where(chain_lengths >= NEAR, FAR, NEAR), counts)
        keys = sources.first_keys(docs, source_ids)
        flat_starts = words.bounds[docs] + starts
        context_lengths = starts, words.bounds[docs + 1] - flat_starts - lengths
        matches = np.stack(
            [
                flat_starts,
                sources.places(keys + source_starts),
                lengths,
                *context_lengths,
            ]
        )
        rejected = np.zeros(len(docs), bool)
        for limit in (NEAR, FAR):
            is_short = (extension_limits == limit) & (lengths < self.least_words)
            word_arrays = (words.values, sources.words)
            thresholds = (self.least_words, self.identity)
            rejected[is_short] = ~may_lie_in_passage(
                *word_arrays, matches[:, is_short], limit, *thresholds
            )
        keep_mask = ~rejected | np.repeat(counts > 1, counts)
        table = np.stack(
            [chains, source_ids, keys, starts, source_starts, lengths, rejected], 1
        )
        rows = table[keep_mask].tolist()
        offsets = np.searchsorted(docs[keep_mask], np.arange(len(segment_lists) + 1))
        return [rows[first:last] for first, last in pairwise(offsets.tolist())]

    def _passages(
        self,
        words: np.ndarray,
        sources: _SourceBlocks,
        gone: bytearray,
        segments: list,
        windows: list,
    ) -> Iterator[tuple[Passage, int]]:
        """Yield (passage, source ID) for each passage that adds words to the removal mask ``gone``."""

        def read_doc_words(start: int, end: int) -> list[int]:
            return words[max(start, 0) : end].tolist()

        def mark_removed(passage: Passage) -> bool:
            has_new_words = gone.find(0, passage.start, passage.end) >= 0
            gone[passage.start : passage.end] = b"\1" * (passage.end - passage.start)
            return has_new_words

        for (_, source_id, key), group in groupby(segments, lambda row: row[:3]):
            rows = list(group)
            chain = [Segment(*row[3:6]) for row in rows]
            extension_limit, end = (
                get_extension_limit(chain),
                chain[-1].start + chain[-1].length,
            )
            if (
                gone.find(
                    0, max(chain[0].start - extension_limit, 0), end + extension_limit
                )
                >= 0
            ):
                rejected = {
                    segment for segment, row in zip(chain, rows, strict=True) if row[6]
                }
                thresholds = self.identity, self.least_words
                for passage in align_chain(
                    chain, read_doc_words, sources.reader(key), *thresholds, rejected
                ):
                    if mark_removed(passage):
                        yield passage, source_id
        for start, source_id, source_start, count in windows:
            length = self.least_words + count - 1
            passage = Passage(
                start, start + length, source_start, source_start + length, 0
            )
            if mark_removed(passage):
                yield passage, source_id


class _SourceBlocks:
    """A batch's source blocks in one flat array, keyed by (document, source, word offset)."""

    def __init__(self, block_lists: pa.Array) -> None:
        docs, (ids, blocks, words) = batches.flatten_struct_lists(block_lists)
        data, bounds = batches.get_byte_buffers(words)
        self.words = data.view(np.uint32)
        self._bounds = bounds // 4
        self._ids = np.unique(ids)
        self._keys = (
            self.first_keys(docs, ids.to_numpy()) + blocks.to_numpy() * _BLOCK_WORDS
        )

    def first_keys(self, docs: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the key of each source's first word. Subsequent words have consecutive keys."""
        return (docs * len(self._ids) + np.searchsorted(self._ids, ids)) << 31

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index in ``words`` for each key."""
        blocks = np.searchsorted(self._keys, keys, "right") - 1
        return self._bounds[blocks] + keys - self._keys[blocks]

    def reader(self, first_key: int) -> WordReader:
        """Return a word reader for one source, limited to the range its chains can extend into."""
        keys, bounds = self._keys.data, self._bounds.data

        def read(start: int, end: int) -> list[int]:
            start = first_key + max(start, 0)
            end = first_key + end
            block = bisect_right(keys, start) - 1
            offset = bounds[block] + start - keys[block]
            limit = bounds[bisect_left(keys, end, block)]
            return self.words[offset : min(offset + end - start, limit)].tolist()

        return read


def _remove_words(text: str, gone: np.ndarray) -> str:
    """Remove the words flagged in the mask ``gone``, along with their trailing whitespace."""
    starts = np.concatenate(([0], word_spans(text)[0][1:], [len(text)]))
    runs = pairwise(arrays.find_run_offsets(gone))
    retained_parts = (
        text[starts[first] : starts[last]] for first, last in runs if not gone[first]
    )
    return "".join(retained_parts).rstrip(" \t\n\v\f\r" if gone[-1] else "")
