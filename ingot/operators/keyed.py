"""Deduplication by key and many-to-one lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, max_by, struct


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *totals: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls lowest), plus the ``totals`` aggregates.

    Unlike a ranking window, this partially aggregates before the shuffle, so a hot key shuffles
    only one row per task.
    """
    payload = struct(*(name for name in rows.columns if name not in keys))
    latest_df = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order)).alias("_row"), *totals
    )
    return latest_df.select(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from the
    join's own shuffles, which is not the case if ``lookup_df`` was just grouped by the join keys.
    Null-safe equality partitions by different expressions, so the join always gets shuffles that
    can be split. A lookup table that turns out to be small is broadcast instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``repeated`` column that flags rows with a duplicate non-null key."""
    key_flags_df = (
        rows.dropna(subset=key).groupBy(key).agg(expr("count(*) > 1 AS repeated"))
    )
    flagged_df = lookup_join(rows, key_flags_df.where("repeated"), [key])
    return flagged_df.withColumn("repeated", expr("repeated IS TRUE"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting filter pushdown evaluate it a second time."""
    return rows.select("*", explode(array(value)).alias(name))
