"""Detect duplicate keys, duplicate rows and orphan foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, struct

from ingot.functions.text import first_matching_label, quoted
from ingot.operators.repeats import split_duplicate_candidates


def is_key_complete(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_cols))


def count_by_key(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row count (``_rows``) and extra aggregates per key, ignoring keys with nulls."""
    grouped = df.where(is_key_complete(key_cols)).groupBy(*map(quoted, key_cols))
    return grouped.agg(expr("count(*) AS _rows"), *extra_aggs)


def find_orphan_keys(
    child_df: DataFrame,
    key_cols: Sequence[str],
    parent_df: DataFrame,
    parent_key_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``count_by_key`` for keys missing from the parent, aggregating before the join."""
    parent_keys_df = (
        parent_df.select(*map(quoted, parent_key_cols)).toDF(*key_cols).distinct()
    )
    counts_df = count_by_key(child_df, key_cols, *extra_aggs)
    # Spark would push an anti-join below the aggregation, which could shuffle every child row.
    joined_df = counts_df.join(
        parent_keys_df.withColumn("_known", lit(True)), list(key_cols), "left"
    )
    return joined_df.where("_known IS NULL").drop("_known")


def find_duplicate_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    row_id_col: str,
    value_col: str,
    loaded_at_col: str,
) -> DataFrame:
    """Return duplicate keys, each classified in the ``kind`` column.

    A key is ``redelivered`` if its rows share one row ID, ``conflicting`` if their values
    differ, and ``same_value`` otherwise.
    """
    kind_conditions = {
        "redelivered": "distinct_row_ids = 1",
        "conflicting": "distinct_values > 1",
    }
    return (
        split_duplicate_candidates(df.where(is_key_complete(key_cols)), key_cols)
        .maybe_repeated.groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            count_distinct(row_id_col).alias("distinct_row_ids"),
            count_distinct(struct(value_col)).alias("distinct_values"),
            F.min(loaded_at_col).alias(f"first_{loaded_at_col}"),
            F.max(loaded_at_col).alias(f"last_{loaded_at_col}"),
        )
        .where("row_count > 1")
        .withColumn("kind", first_matching_label(kind_conditions, "same_value"))
    )


def run_table_checks(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Run the standard checks on a bulk-loaded table and return one row of exact results.

    Key counts use only the key columns. Full rows are compared only when they share a
    fingerprint.
    """
    key_counts_df = (
        df.groupBy(*map(quoted, key_cols))
        .agg(expr("count(*) AS _rows"))
        .withColumn("_whole", is_key_complete(key_cols))
        .selectExpr("_rows", "_whole", "0 AS _surplus")
    )
    duplicate_counts_df = (
        split_duplicate_candidates(df, df.columns)
        .maybe_repeated.groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) - 1 AS _surplus"))
        .selectExpr("0 AS _rows", "true AS _whole", "_surplus")
    )
    return key_counts_df.union(duplicate_counts_df).selectExpr(
        "nvl(sum(_rows), 0) AS total_rows",
        f"{len(df.columns)} AS column_count",
        "nvl(sum(if(_whole, 0, _rows)), 0) AS null_key_rows",
        "count_if(_whole AND _rows > 1) AS repeated_keys",
        "nvl(sum(_surplus), 0) AS surplus_rows",
        "total_rows > 0 AND null_key_rows + repeated_keys + surplus_rows = 0 AS passed",
    )
