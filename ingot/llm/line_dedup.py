"""Line-level deduplication: remove blocks of lines that appear in an earlier document.

A *run* is one long line, or just enough consecutive short lines to reach the minimum block size, so
every block is covered by runs. Documents that share a rare run form a candidate pair. Each pair is
aligned with patience diff, and the common blocks are removed from the later document. Frequent runs
would generate too many pairs, so they are treated directly as duplicates of their first occurrence.
The cost is therefore linear in the number of lines, and texts are shuffled once, for line removal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    split,
    transform,
)

from ingot.llm import arrays
from ingot.llm.batches import rows_to_columns, map_batches, to_ragged_array
from ingot.llm.frames import deduplicate_by_key, texts
from ingot.operators.keyed import lookup_join
from ingot.session import checkpoint

BLOCK_SCHEMA = (
    "doc_id bigint, source_id bigint, first_line int, source_line int, lines int"
)

_WHITESPACE = " \t\r\f\v"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# A run begins at ``start``. If it is a duplicate, ``first_line`` and ``lines`` say what to remove.
_RUN_SCHEMA = (
    "run bigint, doc_id bigint, start int, first_line int, lines int, is_first boolean"
)


def remove_repeated_lines(
    docs_df: DataFrame, rare: int = 16, block_chars: int = 50
) -> DataFrame:
    """Remove blocks of lines that align with a document that has a smaller ``doc_id``.

    Returns each document's ``doc_id``, remaining ``text``, original ``n_lines`` and zero-based
    ``removed_lines``. Lines are trimmed before comparison. A duplicate block is removed if it has
    at least ``block_chars`` characters or is the whole document, regardless of document frequency.
    Blocks in more than ``rare`` documents are removed even where moved or repeated, which a diff
    would not align. The first document containing a line always keeps it, including any repeats.

    Null texts stay null and have no lines, blank texts are unchanged, and long texts are not
    truncated. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
    keeping the minimum text. Empty input produces no rows.
    """
    corpus_df = deduplicate_by_key(texts(docs_df), "doc_id", "text")
    line_numbers = explode(expr("sequence(first_line, first_line + lines - 1)"))
    removed_df = (
        find_duplicate_blocks(corpus_df, rare, block_chars)
        .select("doc_id", line_numbers.alias("line"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )
    remaining_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    lines_df = corpus_df.join(removed_df, "doc_id", "left").withColumn(
        "lines", split("text", "\n")
    )
    return lines_df.selectExpr(
        "doc_id",
        rf"nvl2(removed, array_join({remaining_lines_sql}, '\n'), text) AS text",
        "zeroifnull(array_size(lines)) AS n_lines",
        "nvl(removed, array()) AS removed_lines",
    )


def find_duplicate_blocks(
    corpus_df: DataFrame, rare: int, block_chars: int
) -> DataFrame:
    """Find blocks shared with an earlier (source) document, as ``BLOCK_SCHEMA`` rows.

    Document ids must be unique.
    """
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    hashed_df = checkpoint(
        corpus_df.select("doc_id", trimmed.alias("lines")).selectExpr(
            "doc_id",
            "transform(lines, line -> xxhash64(line)) AS hashes",
            "transform(lines, line -> length(line)) AS chars",
        )
    )
    shared_runs_df = _find_shared_runs(hashed_df, block_chars)
    rare_runs_df = shared_runs_df.where(col("is_first") & (col("n") <= rare))
    pairs_df = (
        rare_runs_df.where("lines > 0")
        .select("run", "doc_id")
        .join(rare_runs_df.selectExpr("run", "doc_id AS source_id"), "run")
        .where("source_id < doc_id")
        .drop("run")
        .distinct()
        .join(
            hashed_df.selectExpr("doc_id AS source_id", "hashes AS source"), "source_id"
        )
        .join(hashed_df, "doc_id")
    )
    source_line_sql = "source_start + first_line - start AS source_line"
    frequent_blocks_df = (
        shared_runs_df.where(col("n") > rare)
        .where("source_id < doc_id AND lines > 0")
        .selectExpr("doc_id", "source_id", "first_line", source_line_sql, "lines")
    )
    return map_batches(
        pairs_df, partial(_align_pairs, block_chars), BLOCK_SCHEMA
    ).unionByName(frequent_blocks_df)


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the index pairs of aligned items in the two sequences, in ascending order.

    The common prefix and suffix are matched first. Then the longest common subsequence of items
    that are unique in both sequences is matched, and the gaps are aligned in the same way.
    """
    matched = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        a, a_end, b, b_end = pending_ranges.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        left_unique, right_unique = _unique_item_positions(
            left, a, a_end
        ), _unique_item_positions(right, b, b_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        )
        if anchors:
            matched += anchors
            for (i, j), (next_i, next_j) in pairwise(
                [(a - 1, b - 1), *anchors, (a_end, b_end)]
            ):
                if i + 1 < next_i and j + 1 < next_j:
                    pending_ranges.append((i + 1, next_i, j + 1, next_j))
    return sorted(matched)


def _find_shared_runs(hashed_df: DataFrame, block_chars: int) -> DataFrame:
    """Find runs that occur in ``n`` > 1 documents, with the earliest document as their source."""
    total_chars = expr("aggregate(chars, 0L, (a, b) -> a + b)")
    short_docs_df = hashed_df.where(total_chars.between(1, block_chars - 1))
    widths = [
        width for (width,) in short_docs_df.select(F.size("chars")).distinct().collect()
    ]
    runs_df = map_batches(
        hashed_df, partial(_runs, max(block_chars, 1), widths), _RUN_SCHEMA
    )
    run_stats_df = (
        runs_df.where("is_first")
        .groupBy("run")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("source_id"),
            min_by("start", "doc_id").alias("source_start"),
        )
    )
    return checkpoint(
        lookup_join(runs_df, run_stats_df.where("n > 1"), ["run"], "inner")
    )


def _runs(block_chars: int, widths: Sequence[int], batch: pa.RecordBatch) -> list:
    """Return ``_RUN_SCHEMA`` columns for the shortest blocks that start or end at each line.

    A document shorter than ``block_chars`` is a duplicate if another contains all of it. ``widths``
    lists the line counts of such documents; windows of those sizes under the limit are also runs.
    """
    (hashes, offsets), (chars, _) = to_ragged_array(batch["hashes"]), to_ragged_array(
        batch["chars"]
    )
    docs = arrays.owners(offsets)
    pos = np.arange(len(chars))
    char_offsets = arrays.lengths_to_offsets(chars)
    doc_start = offsets[docs]
    doc_end = offsets[docs + 1]
    forward_end = np.searchsorted(char_offsets, char_offsets[:-1] + block_chars)
    backward_start = (
        np.searchsorted(char_offsets, char_offsets[1:] - block_chars, "right") - 1
    )
    # A run anchored at a blank line removes only that line, since a shorter run covers the rest.
    drop_end = np.where(chars > 0, forward_end, pos + 1)
    drop_start = np.where(chars > 0, backward_start, pos)
    run_bounds = [
        np.stack([pos, forward_end, pos, drop_end])[:, forward_end <= doc_end],
        np.stack([backward_start, pos + 1, drop_start, pos + 1])[
            :, (backward_start >= doc_start) & (forward_end[backward_start] != pos + 1)
        ],
    ]
    for width in widths:
        first = pos[pos + width <= doc_end]
        size = char_offsets[first + width] - char_offsets[first]
        first = first[(size > 0) & (size < block_chars)]
        is_whole_doc = doc_end[first] - doc_start[first] == width
        run_bounds.append(
            np.stack([first, first + width, first, first + width * is_whole_doc])
        )
    starts, ends, drop_starts, drop_ends = np.concatenate(run_bounds, axis=1)
    keys = _hash_ranges(hashes, starts, ends)
    docs = docs[starts]
    doc_start = doc_start[starts]
    order = np.lexsort((starts, keys))
    is_first = np.zeros(len(keys), bool)
    is_first[order[arrays.find_run_offsets(keys[order], docs[order])[:-1]]] = True
    return [
        keys,
        batch["doc_id"].take(docs),
        starts - doc_start,
        drop_starts - doc_start,
        drop_ends - drop_starts,
        is_first,
    ]


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of ``hashes[start:end]`` for each (start, end) pair."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
    prefix_sums = np.insert(np.cumsum(hashes.view(np.uint64) * powers), 0, 0)
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


def _align_pairs(block_chars: int, batch: pa.RecordBatch) -> list[tuple]:
    def iter_lists(column: str) -> Iterator[list[int]]:
        values, offsets = to_ragged_array(batch[column])
        return (values[start:end].tolist() for start, end in pairwise(offsets.tolist()))

    ids = batch["doc_id"].to_pylist(), batch["source_id"].to_pylist()
    blocks = []
    for doc_id, source_id, hashes, chars, source_hashes in zip(
        *ids, *map(iter_lists, ("hashes", "chars", "source"))
    ):
        indexed_matches = enumerate(patience_diff(hashes, source_hashes))
        for _, run in groupby(
            indexed_matches, lambda m: (m[1][0] - m[0], m[1][1] - m[0])
        ):
            (_, (start, source_start)), *rest = run
            num_lines = 1 + len(rest)
            if (
                num_lines == len(hashes)
                or sum(chars[start : start + num_lines]) >= block_chars
            ):
                blocks.append((doc_id, source_id, start, source_start, num_lines))
    return rows_to_columns(blocks)


def _unique_item_positions(
    items: Sequence[int], start: int, end: int
) -> dict[int, int]:
    positions: dict[int, int] = {}
    for pos in range(start, end):
        positions[items[pos]] = -1 if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence whose second elements also increase, using patience sorting."""
    tails, piles = [], [None]
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        tails[pile : pile + 1], piles[pile + 1 : pile + 2] = [pair[1]], [
            (pair, piles[pile])
        ]
    subsequence, node = [], piles[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
