"""Mix data sources by target weight into shards of fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples its slot
count per source from a multinomial. A source's n-th slot overall maps to a block through a
pseudorandom permutation that changes each epoch, so blocks are sampled without replacement within
an epoch. Slots are then joined to blocks by index. Only per-source counts are collected to the
driver, and no text is shuffled until it is requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    struct,
    zeroifnull,
)

from ingot.functions.text import quoted
from ingot.llm import arrays
from ingot.llm.batches import records
from ingot.llm.frames import (
    deduplicate_by_key,
    with_shuffled_offsets,
    create_broadcast_df,
)
from ingot.llm.words import WORD_PATTERN, word_counts, word_spans
from ingot.session import checkpoint, apply_default_settings

# A mapping from source to weight, or a function that returns weights for the sorted sources.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Weights are specified per source, so the source list must fit in driver memory.
MAX_SOURCES = 100_000
# Caps the number of counts sampled up front on the driver: one per task and source.
_MAX_PLAN_CELLS = 1 << 22
_SLOT_SCHEMA = "shard int, slot int, number int, epoch int, block bigint, wanted int"


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    ``documents`` has each document's ``doc_id``, ``source`` and ``size`` in tokens, plus its
    source's ``source_size`` and ``target``. Each ``spans`` row assigns ``length`` tokens of
    ``doc_id``, from ``start``, to an ``offset`` in a ``slot`` of a ``shard``, for one ``epoch``.
    """

    rows: DataFrame
    tokens: str | None
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of tokens sampled, including repeats."""
        usage_df = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(usage_df, "doc_id", "left").fillna(0, ["taken"])

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``shard``, ``slot``, ``source`` and a ``tokens`` array."""
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
        tokens = (col(quoted(self.tokens)) if self.tokens else words).alias("tokens")
        span_list = collect_list(struct("shard", "slot", "offset", "start", "length"))
        doc_spans_df = self.spans.groupBy("doc_id").agg(span_list.alias("spans"))
        joined_df = self.rows.select("doc_id", "source", tokens).join(
            doc_spans_df, "doc_id"
        )
        segment = struct(
            "offset", expr("slice(tokens, start + 1, length)").alias("tokens")
        )
        return (
            joined_df.select("source", "tokens", inline("spans"))
            .groupBy("shard", "slot", "source")
            .agg(flatten(sort_array(collect_list(segment))["tokens"]).alias("tokens"))
        )

    def texts(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with only the sampled words.

        Fully sampled documents keep their original text. For partially sampled ones, the spans are
        joined with newlines. Only supported when the tokens are words.
        """
        if self.tokens:
            raise ValueError("Only a mix of words can be given as texts")
        sorted_spans = sort_array(collect_list(struct("epoch", "start", "length")))
        doc_spans_df = self.spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
        wrapped_df = self.rows.select(
            "doc_id", struct(*map(quoted, self.rows.columns)).alias("row")
        )
        epoch_texts = arrow_udf(_extract_epoch_texts, "array<string>")(
            make_valid_utf8("row.text"), "spans"
        )
        exploded_df = wrapped_df.join(doc_spans_df, "doc_id").select(
            "row", explode(epoch_texts).alias("taken")
        )
        updated_row = col("row").withField("text", col("taken"))
        return exploded_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    tokens: str | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the total token count, allocated by ``source`` weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    others. Every source meets its target to the nearest token, so only its last block in an epoch
    may be partial. Tokens are the words of ``text``, or the elements of the array column named by
    ``tokens``. The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a separate source and sorts last; sources without a weight are not sampled.
    Null or blank texts have size 0 and are never sampled, and long texts span multiple blocks.
    Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping
    the minimum text. Empty input produces an empty mix.
    """
    spark = apply_default_settings(docs_df.sparkSession)
    deduplicated_df = deduplicate_by_key(docs_df, "doc_id", tokens or "text")
    size = (
        array_size(quoted(tokens))
        if tokens
        else arrow_udf(_count_words, "long")("text")
    )
    doc_sizes_df = checkpoint(
        deduplicated_df.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            zeroifnull(size).cast("long").alias("size"),
        )
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    sources = (
        totals_df.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources")
    names = [s["source"] for s in sources]
    sizes = [s["size"] for s in sources]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(sizes, source_weights, budget * sum(sizes), max_epochs)

    source_rows = list(zip(names, range(len(names)), sizes, targets, strict=True))
    sources_df = create_broadcast_df(
        doc_sizes_df,
        source_rows,
        "name string, number int, source_size bigint, target double",
    )
    doc_metadata_df = doc_sizes_df.join(sources_df, expr("source <=> name"))
    row_count = sum(source["rows"] for source in sources)
    segments_df = _pack_into_blocks(
        doc_metadata_df.select("doc_id", "number", "size"),
        block_tokens,
        row_count,
        seed,
    )
    plan = _ShardPlan(sizes, targets, block_tokens, shard_blocks, seed)
    tasks_df = spark.range(
        len(plan.quotas), numPartitions=spark.sparkContext.defaultParallelism
    )
    slots_df = tasks_df.mapInArrow(partial(_ShardPlan.slots, plan), _SLOT_SCHEMA)
    # Prevent a broadcast join: the slots are derived from a tiny range but grow with the data.
    spans_df = (
        segments_df.join(slots_df.hint("merge"), ["number", "block"])
        .withColumn("length", least("length", col("wanted") - col("offset")))
        .where("length > 0")
        .select("shard", "slot", "offset", "epoch", "doc_id", "start", "length")
    )
    return Mix(
        deduplicated_df, tokens, doc_metadata_df.drop("name", "number"), spans_df
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    if len(weights) != len(sizes) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Every source needs a finite weight of 0 or more")
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    weighted_sources = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(weighted_sources, key=lambda i: sizes[i] / weights[i]):
        share = total * weights[i] / max(remaining_weight, weights[i])
        targets[i] = float(min(share, max_epochs * sizes[i]))
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def draw_counts(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample multinomial counts proportional to ``quotas``, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while shortfall := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` defined by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = (np.frexp(counts)[1].astype(np.uint64) + 1) // 2
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(6):
            key = arrays.splitmix64(key + 1)
            left, right = right, left ^ (arrays.splitmix64(right + key) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.view(np.int64)


class _ShardPlan:
    """Per-source block quotas for each run of consecutive shards. Tasks sample per-shard counts."""

    def __init__(
        self,
        sizes: Sequence[int],
        targets: Sequence[float],
        block_tokens: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.block_tokens = block_tokens
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.sizes = np.array(sizes, np.int64)
        self.targets = np.rint(targets).astype(np.int64)
        self.blocks = -(-self.sizes // block_tokens)
        epochs, extra_tokens = np.divmod(self.targets, np.maximum(self.sizes, 1))
        remaining = epochs * self.blocks - (-extra_tokens // block_tokens)
        num_shards = math.ceil(remaining.sum() / shard_blocks)
        self.run_shards = max(
            math.ceil(num_shards * max(len(sizes), 256) / _MAX_PLAN_CELLS), 1
        )
        self.quotas = np.zeros(
            (math.ceil(num_shards / self.run_shards), len(sizes)), np.int64
        )
        rng = np.random.default_rng(seed)
        for quota in self.quotas:
            quota += draw_counts(
                rng, remaining, min(self.run_shards * shard_blocks, remaining.sum())
            )
            remaining -= quota
        self.earlier = np.cumsum(self.quotas, axis=0) - self.quotas

    def slots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one ``_SLOT_SCHEMA`` batch per shard for the given run ids."""
        for run in (run for batch in batches for run in batch["id"].to_pylist()):
            rng = np.random.default_rng([self.seed, 1, run])
            remaining = self.quotas[run]
            drawn = self.earlier[run]
            shard = run * self.run_shards
            while remaining.any():
                counts = draw_counts(
                    rng, remaining, min(self.shard_blocks, remaining.sum())
                )
                order = rng.permutation(counts.sum())
                sources = arrays.owners(arrays.lengths_to_offsets(counts))[order]
                yield self._fill(
                    shard, sources, arrays.concat_ranges(drawn, counts)[order]
                )
                remaining = remaining - counts
                drawn = drawn + counts
                shard = shard + 1

    def _fill(
        self, shard: int, sources: np.ndarray, draws: np.ndarray
    ) -> pa.RecordBatch:
        epochs, steps = np.divmod(draws, self.blocks[sources])
        remaining_tokens = (
            self.targets[sources]
            - epochs * self.sizes[sources]
            - steps * self.block_tokens
        )
        # Keep each source's partial block last so the token offset of every step is known.
        full_blocks = self.sizes[sources] // self.block_tokens
        keys = arrays.splitmix64((sources << 32 | epochs).view(np.uint64)) + self.seed
        blocks = steps.copy()
        is_full = steps < full_blocks
        blocks[is_full] = permute(steps[is_full], full_blocks[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full(len(draws), shard, np.int32),
                "slot": np.arange(len(draws), dtype=np.int32),
                "number": sources.astype(np.int32),
                "epoch": epochs.astype(np.int32),
                "block": blocks,
                "wanted": np.minimum(remaining_tokens, self.block_tokens).astype(
                    np.int32
                ),
            }
        )


def _pack_into_blocks(
    doc_sizes_df: DataFrame, block_tokens: int, row_count: int, seed: int
) -> DataFrame:
    """Pack each source's documents into blocks, with one row per document segment in a block."""
    offsets_df = with_shuffled_offsets(
        doc_sizes_df.where("size > 0"), "number", "doc_id", "size", row_count, seed
    )
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    block_range_sql = (
        f"sequence(offset DIV {block_tokens}, (offset + size - 1) DIV {block_tokens})"
    )
    block_start = col("block") * block_tokens
    segment_start = greatest(doc_start, block_start)
    return offsets_df.withColumn("block", explode(expr(block_range_sql))).select(
        "number",
        "block",
        "doc_id",
        (segment_start - doc_start).cast("int").alias("start"),
        (least(doc_end, block_start + block_tokens) - segment_start)
        .cast("int")
        .alias("length"),
        (segment_start - block_start).cast("int").alias("offset"),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(word_counts(texts))


def _extract_epoch_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extract each document's text per epoch from its sorted ``(epoch, start, length)`` spans."""
    epoch_texts = []
    for text, size, doc_spans in zip(
        texts.to_pylist(), word_counts(texts), records(spans), strict=True
    ):
        ranges_by_epoch: dict[int, list[list[int]]] = {}
        for epoch, start, length in doc_spans:
            word_ranges = ranges_by_epoch.setdefault(epoch, [])
            if word_ranges and word_ranges[-1][1] == start:
                word_ranges[-1][1] += length
            else:
                word_ranges.append([start, start + length])
        epoch_texts.append(
            [
                text if r == [[0, size]] else _extract_spans(text, r)
                for r in ranges_by_epoch.values()
            ]
        )
    return pa.array(epoch_texts, pa.list_(pa.string()))


def _extract_spans(text: str, word_ranges: list[list[int]]) -> str:
    starts, ends = word_spans(text)
    return "\n".join(text[starts[start] : ends[end - 1]] for start, end in word_ranges)
