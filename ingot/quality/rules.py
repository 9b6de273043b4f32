"""Evaluate declared data quality checks on a table.

All row-level checks run in a single pass. Set-level checks shuffle only the columns they need and
pre-aggregate within each task, so heavily skewed values add no extra cost. When a table is
clustered by key, duplicate keys are counted using ``blocks``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ingot.errors import DefinitionError
from ingot.functions.text import (
    cell,
    concat_matching_labels,
    matches,
    quoted,
    string_array_literal,
)
from ingot.functions.times import parse_formatted_timestamp
from ingot.operators.keyed import union_by_name
from ingot.quality.blocks import KeyBlocks, are_blocks_dense, build_key_blocks
from ingot.quality.checks import ROW_KINDS, SET_KINDS, Check
from ingot.quality.keys import count_by_key, find_orphan_keys
from ingot.session import checkpoint
from ingot.store.files import Files, escape_glob


def violates_check(check: Check, now: datetime | Column) -> Column:
    """Return whether a row fails a row-level check. Nulls fail only the missing-value checks."""
    if check.kind == "condition":
        return ~expr(check.condition)
    columns = [col(quoted(name)) for name in check.columns]
    return reduce(
        or_, (_is_invalid_value(check, column, lit(now)) for column in columns)
    )


def count_set_failures(
    df: DataFrame,
    check: Check,
    parents: Mapping[str, DataFrame],
    blocks: KeyBlocks | None = None,
) -> DataFrame:
    """Return one row with the ``check_name`` and ``failed_rows`` of a set-level check.

    Every row with a duplicate key counts as a failure. For full-row duplicates, all but one count.
    Passing ``blocks`` for a uniqueness check affects only performance, not the result.
    """
    if check.kind == "foreign_key":
        parent_columns = check.parent_columns or check.columns
        counts_df = find_orphan_keys(
            df, check.columns, parents[check.parent], parent_columns
        )
    elif check.kind == "unique" and blocks:
        counts_df = blocks.repeats(df)
    elif check.kind == "unique":
        counts_df = count_by_key(df, check.columns).where("_rows > 1")
    else:
        counts_df = df.groupBy(*map(quoted, df.columns)).agg(
            expr("count(*) - 1 AS _rows")
        )
    failures_df = counts_df.agg(expr("coalesce(sum(_rows), 0) AS failed_rows"))
    return failures_df.withColumn("check_name", lit(check.name))


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check],
    now: datetime,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check: ``check_name``, ``failed_rows``, ``total_rows`` and ``passed``.

    The row-level pass runs eagerly because it also determines which keys are dense enough to
    count in blocks.
    """
    _require_kinds(checks, ("row_count", *ROW_KINDS, *SET_KINDS))
    count_exprs = {
        c.name: failed_rows(c, now) for c in checks if c.kind not in SET_KINDS
    }
    names = string_array_literal(count_exprs)
    counts = array(*count_exprs.values()).cast("array<bigint>")
    blocks = _candidate_key_blocks(df, checks)
    hashed_df = df.withColumns(
        {f"_hashes {name}": b.hashes() for name, b in blocks.items()}
    )
    dense_names = (
        when(are_blocks_dense(col(quoted(f"_hashes {name}"))), name) for name in blocks
    )
    row_results_df = checkpoint(
        hashed_df.agg(
            count("*").alias("total_rows"),
            arrays_zip(names.alias("check_name"), counts.alias("failed_rows")).alias(
                "results"
            ),
            array(*dense_names).alias("filled"),
        )
    )
    dense_blocks = {
        name: blocks[name] for name in row_results_df.first().filled if name
    }
    set_result_dfs = [
        count_set_failures(
            df, check, parents or {}, dense_blocks.get(check.name)
        ).selectExpr("array(struct(check_name, failed_rows)) AS results")
        for check in checks
        if check.kind in SET_KINDS
    ]
    return (
        union_by_name([row_results_df, *set_result_dfs])
        .selectExpr(
            "max(total_rows) AS total_rows", "flatten(collect_list(results)) AS results"
        )
        .selectExpr("inline(results)", "total_rows")
        .withColumn("passed", expr("failed_rows = 0"))
    )


def failed_rows(check: Check, now: datetime | Column) -> Column:
    """Return an aggregate that counts rows failing a row-level check, or flags an empty table."""
    if check.kind == "row_count":
        return expr("bigint(count(1) = 0)")
    return count_if(violates_check(check, now))


def quarantine(
    df: DataFrame, checks: Sequence[Check], now: datetime, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined rows to separate partitions in one pass and return both.

    Quarantined rows keep all their columns and gain ``failed_checks``, a sorted, comma-separated
    list of check names.
    """
    _require_kinds(checks, ROW_KINDS)
    sorted_checks = sorted(checks, key=lambda check: check.name)
    failed = concat_matching_labels(
        {check.name: violates_check(check, now) for check in sorted_checks}
    )
    checked_df = df.withColumn("failed_checks", failed)
    verdict = expr("if(failed_checks = '', 'clean', 'quarantined')")
    checked_df.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
        folder
    )

    spark = df.sparkSession
    partitions = Files(spark, folder).find(folder, "verdict=*")

    def read_partition(partition: str) -> DataFrame:
        paths = (
            [escape_glob(f"{folder}/{partition}")] if partition in partitions else []
        )
        return spark.read.schema(checked_df.schema).parquet(*paths)

    return read_partition("verdict=clean").drop("failed_checks"), read_partition(
        "verdict=quarantined"
    )


def _candidate_key_blocks(
    df: DataFrame, checks: Sequence[Check]
) -> dict[str, KeyBlocks]:
    """Build key blocks for each uniqueness check. Format checks identify timestamp strings."""
    formats = {
        name: c.time_format for c in checks if c.time_format for name in c.columns
    }
    candidates = {
        c.name: build_key_blocks(df, c.columns, formats)
        for c in checks
        if c.kind == "unique"
    }
    return {name: blocks for name, blocks in candidates.items() if blocks}


def _is_invalid_value(check: Check, value: Column, now: Column) -> Column:
    match check.kind:
        case "not_null":
            return isnull(value)
        case "populated":
            return isnull(cell(value.cast("string")))
        case "accepted_values":
            return ~value.isin(*check.values)
        case "positive":
            return value <= 0
        case "not_future":
            return value > now
    malformed = ~matches(value, check.pattern or "(?s).*")
    if check.time_format:
        unparseable = isnull(parse_formatted_timestamp(value, check.time_format))
        malformed |= isnotnull(value) & unparseable
    return malformed


def _require_kinds(checks: Sequence[Check], kinds: Sequence[str]) -> None:
    for check in checks:
        if check.kind not in kinds or not check.decidable:
            raise DefinitionError(
                f"The check {check.name} cannot be decided from these rows"
            )
