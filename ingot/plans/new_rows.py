"""Watermark filtering and deduplication against previously loaded rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lit, shiftright
from pyspark.sql.types import LongType

from ingot.functions.text import quoted
from ingot.functions.values import infer_declared_type
from ingot.operators.keyed import lookup_join
from ingot.operators.repeats import split_duplicate_candidates
from ingot.plans.definition import Definition
from ingot.plans.schema import LandedColumn, RunSchema
from ingot.plans.statements import binds_watermark
from ingot.plans.watermark import WatermarkValue, Watermark
from ingot.store.bronze import BronzeObject, Manifest

_ID_BLOCKS = 1 << 16


def filter_after_watermark(
    df: DataFrame,
    definition: Definition,
    schema: RunSchema,
    lower_bound: WatermarkValue,
) -> DataFrame:
    """Filter rows by the watermark's lower bound, unless the source query already does so."""
    if binds_watermark(definition.query):
        return df
    watermark = definition.watermark
    column = schema.require(watermark.column)
    if column.time_formats:
        return df.where(
            watermark.is_new(column.value(), column.spark_type, lower_bound)
        )
    field = column.source
    return df.where(
        watermark.is_new(col(quoted(field.name)), field.dataType, lower_bound)
    )


def identity_range_metrics(key_columns: Sequence[LandedColumn]) -> list[Column]:
    """Build min/max ID metrics for the manifest, which later runs use for data skipping."""
    if not key_columns or not _is_unmasked_bigint(key_columns[0]):
        return []
    id_col = quoted(key_columns[0].name)
    name_metric = first(lit(key_columns[0].name)).alias("identity_column")
    return [
        name_metric,
        F.min(id_col).alias("identity_lowest"),
        F.max(id_col).alias("identity_highest"),
    ]


def deduplicate_against_bronze(
    df: DataFrame,
    key_columns: Sequence[LandedColumn],
    bronze: BronzeObject,
    watermark: Watermark | None,
    lower_bound: WatermarkValue | None,
    token_key: str | None,
) -> DataFrame:
    """Drop duplicate rows and rows whose key already exists in bronze.

    Only the key columns are read from bronze, and only where a match is possible. With a lookback
    window, the scan is filtered by the lower bound and the watermark column must be the last key.
    Otherwise, it is pruned where possible to runs whose ID range overlaps the incoming IDs.
    """
    has_lookback = bool(watermark and watermark.reads_again)
    comparable_cols = [
        field.name for field in df.schema if infer_declared_type(field.dataType)
    ]
    if has_lookback and not df.inputFiles():
        # Splitting out duplicate candidates first would run the same database query three times.
        deduped_df = df.dropDuplicates(comparable_cols)
    else:
        unique_df, candidates_df = split_duplicate_candidates(
            df, [c.name for c in key_columns]
        )
        deduped_df = unique_df.unionByName(
            candidates_df.dropDuplicates(comparable_cols)
        )
    runs = [run for run in bronze.runs() if _may_overlap(run, watermark, lower_bound)]
    if runs and not has_lookback and _is_unmasked_bigint(key_columns[0]):
        runs = _prune_runs_by_id_range(runs, df, key_columns[0].name)
    if not runs:
        return deduped_df
    bronze_df = bronze.read_runs(runs)
    last_key = key_columns[-1]
    if has_lookback:
        bronze_df = bronze_df.where(
            watermark.is_new(
                col(quoted(last_key.name)), last_key.spark_type, lower_bound
            )
        )

    join_keys = {f"_identity_{i}": column for i, column in enumerate(key_columns)}
    existing_keys_df = bronze_df.select(*(quoted(c.name) for c in key_columns)).toDF(
        *join_keys
    )
    keyed_df = deduped_df.withColumns(
        {key: c.masked(token_key) for key, c in join_keys.items()}
    )
    return lookup_join(keyed_df, existing_keys_df, list(join_keys), "left_anti").drop(
        *join_keys
    )


def _may_overlap(
    run: Manifest, watermark: Watermark | None, lower_bound: WatermarkValue | None
) -> bool:
    max_watermark = run.get("greatest_watermark")
    ends_before_bound = (
        watermark and max_watermark and watermark.value(max_watermark) < lower_bound
    )
    return run["rows_written"] > 0 and not ends_before_bound


def _is_unmasked_bigint(column: LandedColumn) -> bool:
    return column.spark_type == LongType() and column.mask_policy == "none"


def _prune_runs_by_id_range(
    runs: list[Manifest], df: DataFrame, column_name: str
) -> list[Manifest]:
    """Return the runs that may contain an incoming ID, using a bounded number of ID buckets."""
    ranges = {
        i: (run["identity_lowest"], run["identity_highest"])
        for i, run in enumerate(runs)
        if run.get("identity_column") == column_name
        and run["identity_lowest"] is not None
    }
    if not ranges:
        return runs
    min_id = min(low for low, _ in ranges.values())
    max_id = max(high for _, high in ranges.values())
    shift = ((max_id - min_id) // _ID_BLOCKS).bit_length()
    id_col = col(quoted(column_name))
    candidates_df = df.where(id_col.between(min_id, max_id) | isnull(id_col))
    buckets = [
        b
        for (b,) in candidates_df.select(shiftright(id_col, shift)).distinct().collect()
    ]
    if None in buckets:
        return runs
    sorted_buckets = sorted(buckets)

    def overlaps_input(low: int, high: int) -> bool:
        return bisect_left(sorted_buckets, low >> shift) < bisect_right(
            sorted_buckets, high >> shift
        )

    return [
        run
        for i, run in enumerate(runs)
        if i not in ranges or overlaps_input(*ranges[i])
    ]
