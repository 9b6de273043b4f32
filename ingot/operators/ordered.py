"""Running aggregates and row numbers over groups that may be too large for one task.

A window sorts each group in a single task. These operators split a group into consecutive blocks,
scan each block independently, and then merge in the aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from ingot.operators.keyed import lookup_join
from ingot.session import checkpoint

# Groups with up to this many rows are sorted in a single task.
LARGE_GROUP_THRESHOLD = 65_536


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function, and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of ``value``, which must not be null."""
    return RunningAggregate(
        value, F.sum, lambda prefix, current: zeroifnull(prefix) + col(current)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Define a running count of all rows, or of those matching a non-nullable ``condition``."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def has_large_group(df: DataFrame, keys: Sequence[str], large_group: int) -> bool:
    """Return whether any group has more than ``large_group`` rows. Only counts are shuffled."""
    return not df.groupBy(*keys).count().where(col("count") > large_group).isEmpty()


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
    block: Column | None = None,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add a column per aggregate, computed over the group up to and including the current row.

    ``order`` must have no ties within a group. ``block`` assigns each row a block id and must be
    non-decreasing in that order, e.g. a timestamp truncated to the hour. If it is omitted, group
    sizes are checked first, and the data is range partitioned if any exceeds ``large_group`` rows.
    """
    if block is not None:
        blocks_df = df.withColumn("_block", block)
    elif has_large_group(df, keys, large_group):
        blocks_df = _range_partition(df, [*keys, *order]).drop("_place")
    else:
        return _scan(df, keys, order, aggs)

    prefix_cols = {name: f"_before_{name}" for name in aggs}
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(
            *(
                agg.aggregate(agg.value).alias(prefix_cols[name])
                for name, agg in aggs.items()
            )
        )
        .withColumns(
            {
                c: aggs[name].aggregate(c).over(prefix_window)
                for name, c in prefix_cols.items()
            }
        )
        .dropna(how="all", subset=list(prefix_cols.values()))
    )
    scanned_df = _scan(blocks_df, [*keys, "_block"], order, aggs)
    return (
        lookup_join(scanned_df, prefixes_df, [*keys, "_block"])
        .withColumns(
            {name: agg.merge(prefix_cols[name], name) for name, agg in aggs.items()}
        )
        .drop("_block", *prefix_cols.values())
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ``order``. Only one count per partition is collected."""
    blocks_df = _range_partition(df, order)
    block_sizes = dict(blocks_df.groupBy("_block").count().collect())
    counts = (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0)))
    offsets = lit(list(accumulate(counts, initial=1))).cast("array<bigint>")
    row_number = offsets[col("_block")] + col("_place")
    return blocks_df.withColumn(output_col, row_number).drop("_block", "_place")


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add their partition id (``_block``) and 0-based index in it (``_place``).

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same
    partitioning.
    """
    # The lower 33 bits of a generated id hold the row's index within its partition.
    row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return checkpoint(
        df.orderBy(*order).withColumns(
            {"_block": spark_partition_id(), "_place": row_index}
        )
    )
