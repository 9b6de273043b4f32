"""Split a database relation into range partitions with roughly equal row counts.

The database counts the rows below each candidate bound of a column, and intervals with too many
rows are subdivided and probed again. This requires only standard SQL and works for numeric,
date/time and string columns, regardless of skew.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Callable, Sequence
from datetime import date
from itertools import pairwise
from os.path import commonprefix

from ingot.plans.statements import sql_literal
from ingot.plans.watermark import WatermarkValue

# Evaluates aggregate expressions over the relation in a single query.
QueryExecutor = Callable[[Sequence[str]], Sequence]

_NUM_CANDIDATE_BOUNDS = 64
_MAX_STATEMENTS = 8
_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase


def build_partition_predicates(
    execute_query: QueryExecutor,
    columns: Sequence[str],
    num_partitions: int,
    dialect: str,
) -> list[str]:
    """Return up to ``num_partitions`` predicates such that every row matches exactly one.

    Uses the first of ``columns`` whose largest partition is at most twice the target size, falling
    back to the least skewed one. Returns an empty list if no column can be split.
    """
    if not columns or num_partitions < 2:
        return []
    total_rows, *min_max = execute_query(
        ["COUNT(*)", *(f"{f}({name})" for name in columns for f in ("MIN", "MAX"))]
    )
    best_predicates, best_max_size = [], total_rows
    for column, min_value, max_value in zip(
        columns, min_max[::2], min_max[1::2], strict=True
    ):
        if min_value == max_value or "\\" in f"{min_value}{max_value}":
            continue
        values_by_rank = _probe_value_ranks(
            execute_query,
            column,
            min_value,
            max_value,
            int(total_rows),
            num_partitions,
            dialect,
        )
        target_ranks = (
            int(total_rows) * i / num_partitions for i in range(1, num_partitions)
        )
        split_ranks = sorted(
            {
                min(values_by_rank, key=lambda rank: abs(rank - target))
                for target in target_ranks
            }
            - {0}
        )
        max_size = max(
            end - start for start, end in pairwise([0, *split_ranks, total_rows])
        )
        if max_size < best_max_size:
            best_predicates = _predicates_from_bounds(
                column,
                [sql_literal(values_by_rank[rank], dialect) for rank in split_ranks],
            )
            best_max_size = max_size
        if best_predicates and best_max_size * num_partitions <= 2 * total_rows:
            break
    return best_predicates


def _probe_value_ranks(
    execute_query: QueryExecutor,
    column: str,
    min_value: WatermarkValue,
    max_value: WatermarkValue,
    total_rows: int,
    num_partitions: int,
    dialect: str,
) -> dict[int, WatermarkValue]:
    """Return candidate bounds keyed by rank: the number of rows that are null or below the bound.

    Sorting by rank orders strings according to the database's collation.
    """
    values_by_rank, candidates = {0: min_value}, [
        min_value,
        *_interpolate_values(min_value, max_value, _NUM_CANDIDATE_BOUNDS),
        max_value,
    ]
    ranks: dict[WatermarkValue, int] = {}
    for _ in range(_MAX_STATEMENTS):
        predicates = (
            f"{column} >= {sql_literal(value, dialect)}" for value in candidates
        )
        counts = execute_query(
            [
                f"COUNT(*) - COUNT(CASE WHEN {predicate} THEN 1 END)"
                for predicate in predicates
            ]
        )
        ranks |= zip(candidates, map(int, counts), strict=True)
        intervals = pairwise(sorted(ranks))
        dense_intervals = [
            (a, b)
            for a, b in intervals
            if (ranks[b] - ranks[a]) * 4 * num_partitions > total_rows
        ]
        probes_per_interval = _NUM_CANDIDATE_BOUNDS // max(len(dense_intervals), 1) + 1
        candidates = sorted(
            {
                value
                for bounds in dense_intervals
                for value in _interpolate_values(*bounds, probes_per_interval)
            }
            - set(ranks)
        )
        if not candidates:
            break
    return values_by_rank | {rank: value for value, rank in ranks.items()}


def _interpolate_values(
    low: WatermarkValue, high: WatermarkValue, count: int
) -> list[WatermarkValue]:
    """Return up to ``count`` evenly spaced values between ``low`` and ``high``."""
    steps = range(1, count + 1)
    if isinstance(low, str):
        prefix = commonprefix([low, high])
        start, end = (
            bisect_right(_ALPHABET, text[len(prefix) :][:1]) for text in (low, high)
        )
        # If the differing characters are adjacent, only longer strings lie between the bounds.
        extended = [
            text[: len(prefix) + 1] + char for text in (low, high) for char in _ALPHABET
        ]
        candidates = (
            [prefix + char for char in _ALPHABET[start:end]]
            if end - start > 1
            else extended
        )
        return candidates[:: len(candidates) // (count + 1) + 1]
    if isinstance(low, date):
        return sorted({low + (high - low) * step / (count + 1) for step in steps})
    return sorted(
        {int(low) + (int(high) - int(low)) * step // (count + 1) for step in steps}
    )


def _predicates_from_bounds(column: str, bounds: list[str]) -> list[str]:
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
