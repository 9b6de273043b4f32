"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is always low between a short item and a long document.
Following LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size. For each
partition, documents are split into overlapping windows twice the maximum item size. This converts
the containment threshold to a Jaccard threshold, which determines the partition's hash count.
An item that shares a MinHash with any window is verified against all shingles of the document.
The index is shipped to the executors, so documents are scanned once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, octet_length, pmod, xxhash64

from ingot.llm import arrays
from ingot.llm.batches import map_texts
from ingot.llm.frames import broadcast_ids_if_small, texts
from ingot.llm.words import Hashes, word_hashes
from ingot.operators.keyed import union_by_name

# Items are indexed in chunks of about this much text, which caps each index at roughly 200 MB.
# Larger benchmarks require one additional document scan per chunk.
INDEX_BYTES = 8 << 20
LEAK_SCHEMA = "doc_id bigint, item_id bigint, shared_shingles int, item_shingles int, containment double"

# Maximum shingles per item in the first partition. The limit doubles with each later partition.
_MIN_PARTITION_SIZE = 16


class _SizePartition(NamedTuple):
    items: np.ndarray
    hashes: int
    minima: arrays.HashIndex


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    recall: float = 0.999,
    index_bytes: int = INDEX_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return a ``LEAK_SCHEMA`` row per document-item pair with containment >= ``threshold``.

    Containment is the exact fraction of an item's shingles found in the document, ignoring case
    and punctuation. ``items`` must have an integer ``item_id`` and a ``text`` column. A passage
    right at the threshold is detected with probability ``recall``. Recall is close to 1 for
    complete items, and lower when the matching shingles are scattered across a document.

    Items and documents whose text is null or shorter than a shingle never match. Long texts are
    not truncated. Rows are processed independently, even if their ids are duplicated or null.
    The result is empty if either input is empty.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    benchmark = items.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    # Even a short item takes as much index space as 256 bytes of text.
    total_bytes = benchmark.agg(
        F.sum(greatest(octet_length("text"), lit(256)))
    ).first()[0]
    num_chunks = math.ceil((total_bytes or 1) / index_bytes)
    chunk_results = []
    for chunk_id in range(num_chunks):
        chunk = benchmark.where(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        )
        index = _ItemIndex(chunk.toArrow(), threshold, shingle_words, recall, seed)
        chunk_results.append(
            map_texts(texts(docs), partial(_ItemIndex.search, index), LEAK_SCHEMA)
        )
    return union_by_name(chunk_results)


def remove_contaminated_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` appears in ``leaks``, using a null-safe anti join."""
    contaminated_ids = broadcast_ids_if_small(leaks.select("doc_id").distinct())
    return docs.alias("doc").join(
        contaminated_ids.alias("leak"), expr("doc.doc_id <=> leak.doc_id"), "anti"
    )


class _ItemIndex:
    """Index of benchmark items, storing their shingle sets and size-partitioned MinHashes."""

    def __init__(
        self, items: pa.Table, threshold: float, width: int, recall: float, seed: int
    ) -> None:
        self.ids = items["item_id"].combine_chunks()
        self.threshold = threshold
        self.width = width
        values, offsets = self._shingles(items["text"].combine_chunks())
        item_indices = arrays.owners(offsets)
        order = np.lexsort((values, item_indices))
        unique_indices = order[
            arrays.find_run_offsets(values[order], item_indices)[:-1]
        ]
        self.sizes = np.bincount(item_indices[unique_indices], minlength=len(items))
        self.sets = Hashes(
            values[unique_indices], arrays.lengths_to_offsets(self.sizes)
        )

        levels = np.ceil(
            np.log2(np.maximum(self.sizes / _MIN_PARTITION_SIZE, 1))
        ).astype(int)
        levels[self.sizes == 0] = -1
        items_by_level = {
            int(n): np.flatnonzero(levels == n) for n in np.unique(levels[levels >= 0])
        }
        hash_counts = {
            n: self._hashes_needed(n, indices, recall)
            for n, indices in items_by_level.items()
        }
        self.multipliers = arrays.multipliers(
            max(hash_counts.values(), default=0), seed
        )
        self.partitions = {
            n: self._partition(indices, hash_counts[n])
            for n, indices in items_by_level.items()
        }

    def search(self, batch: pa.RecordBatch) -> list:
        """Search a batch of documents and return the matches as ``LEAK_SCHEMA`` columns."""
        shingles = self._shingles(batch["text"])
        if not self.partitions or not len(shingles.values):
            return []
        pairs = np.unique(np.concatenate(list(self._candidates(shingles))))
        doc_indices, item_indices = np.divmod(pairs, len(self.sizes))
        overlaps, sizes = np.zeros(len(pairs), np.int64), self.sizes[item_indices]
        for start, end in pairwise(arrays.find_run_offsets(doc_indices)):
            item_shingles, offsets = self._sets_of(item_indices[start:end])
            is_in_doc = np.isin(item_shingles, shingles.of(doc_indices[start]))
            overlaps[start:end] = np.add.reduceat(is_in_doc, offsets[:-1])
        is_leak = overlaps / sizes >= self.threshold
        doc_indices, item_indices, overlaps, sizes = (
            column[is_leak] for column in (doc_indices, item_indices, overlaps, sizes)
        )
        return [
            batch["doc_id"].take(doc_indices),
            self.ids.take(item_indices),
            overlaps,
            sizes,
            overlaps / sizes,
        ]

    def _shingles(self, contents: pa.Array) -> Hashes:
        return word_hashes(contents, punctuation=False).shingles(self.width)

    def _sets_of(self, item_indices: np.ndarray) -> Hashes:
        positions = arrays.concat_ranges(
            self.sets.bounds[item_indices], self.sizes[item_indices]
        )
        return Hashes(
            self.sets.values[positions],
            arrays.lengths_to_offsets(self.sizes[item_indices]),
        )

    def _hashes_needed(
        self, level: int, item_indices: np.ndarray, recall: float
    ) -> int:
        """Return the number of single-hash bands needed to find the smallest item in a full window."""
        min_item_size = self.sizes[item_indices].min()
        window_size = 2 * _MIN_PARTITION_SIZE << level
        min_overlap = math.ceil(self.threshold * min_item_size)
        return math.ceil(
            math.log(
                1 - recall,
                1 - min_overlap / (window_size + min_item_size - min_overlap),
            )
        )

    def _partition(self, item_indices: np.ndarray, num_hashes: int) -> _SizePartition:
        values, offsets = self._sets_of(item_indices)
        minhashes = [
            np.minimum.reduceat(values * m, offsets[:-1])
            for m in self.multipliers[:num_hashes]
        ]
        return _SizePartition(
            item_indices, num_hashes, arrays.HashIndex(np.concatenate(minhashes))
        )

    def _candidates(self, shingles: Hashes) -> Iterator[np.ndarray]:
        """Yield each partition's MinHash matches, encoded as ``doc_index * num_items + item_index``.

        Each window spans two adjacent blocks, and every second window becomes a block of the
        next partition, so the shingles are hashed only once.
        """
        block_counts = -(-np.diff(shingles.bounds) // _MIN_PARTITION_SIZE)
        doc_indices = arrays.owners(arrays.lengths_to_offsets(block_counts))
        block_indices = arrays.concat_ranges(0, block_counts)
        block_starts = (
            shingles.bounds[doc_indices] + block_indices * _MIN_PARTITION_SIZE
        )
        positions = np.add.outer(np.arange(_MIN_PARTITION_SIZE), block_starts)
        block_shingles = shingles.values[
            np.minimum(positions, shingles.bounds[doc_indices + 1] - 1)
        ]
        block_minhashes = np.stack(
            [(block_shingles * m).min(axis=0) for m in self.multipliers], axis=1
        )
        for level in range(max(self.partitions) + 1):
            next_blocks = np.arange(len(doc_indices)) + np.append(
                doc_indices[1:] == doc_indices[:-1], False
            )
            window_minhashes = np.minimum(block_minhashes, block_minhashes[next_blocks])
            if partition := self.partitions.get(level):
                probes, matches = partition.minima.matches(
                    window_minhashes[:, : partition.hashes].ravel()
                )
                item_indices = partition.items[matches % len(partition.items)]
                yield doc_indices[probes // partition.hashes] * len(
                    self.sizes
                ) + item_indices
            is_even = block_indices % 2 == 0
            block_minhashes = window_minhashes[is_even]
            doc_indices = doc_indices[is_even]
            block_indices = block_indices[is_even] // 2
