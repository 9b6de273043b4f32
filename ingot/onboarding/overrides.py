"""Parse the onboarding workbook's column overrides. Cells are trimmed; blanks count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, nvl

from ingot.functions.names import slugify
from ingot.functions.text import (
    cell,
    count,
    flag,
    concat_matching_labels,
    contains_pattern,
    fill_null,
)
from ingot.functions.values import DECLARED_TYPES
from ingot.operators.ordered import with_running_aggregates, running_count


def column_overrides(sheet_columns: DataFrame) -> DataFrame:
    """Apply defaults, drop rows without an ``object_id`` and derive ``column_name``."""
    identifier_columns = ("object_id", "source_column_name", "target_column_name")
    return (
        sheet_columns.select(
            "row_id",
            *(cell(name).alias(name) for name in identifier_columns),
            fill_null(count("ordinal_position"), 0).alias("ordinal"),
            fill_null(cell("data_type"), "string").alias("data_type"),
            fill_null(cell("mask_policy"), "none").alias("mask_policy"),
            flag("is_nullable", True).alias("is_nullable"),
            flag("is_primary_key", False).alias("is_primary_key"),
            flag("is_watermark", False).alias("is_watermark"),
            "description",
        )
        .dropna(subset="object_id")
        .withColumn(
            "column_name", nvl("target_column_name", slugify("source_column_name"))
        )
    )


def with_positions(overrides: DataFrame) -> DataFrame:
    """Add ``column_position`` within the object and ``key_position`` within its primary key."""
    running_counts = {
        "column_position": running_count(),
        "keys": running_count(col("is_primary_key")),
    }
    return (
        with_running_aggregates(
            overrides, ["object_id"], ["ordinal", "row_id"], running_counts
        )
        .withColumn("column_position", expr("int(column_position)"))
        .withColumn("key_position", expr("if(is_primary_key, int(keys), NULL)"))
        .drop("keys")
    )


def validate_columns(overrides: DataFrame) -> DataFrame:
    """Count each object's columns and flag missing names, duplicates and unsupported types."""
    return (
        overrides.groupBy("object_id", "column_name")
        .agg(
            expr("count(*) AS uses"),
            expr(f"any(data_type NOT IN {DECLARED_TYPES}) AS mistyped"),
        )
        .groupBy("object_id")
        .agg(
            expr("sum(uses) AS column_count"),
            expr("any(column_name = '') AS unnamed_column"),
            expr("any(column_name != '' AND uses > 1) AS duplicate_column"),
            expr("any(mistyped) AS unsupported_type"),
        )
    )


def with_sensitivity(overrides: DataFrame) -> DataFrame:
    """Flag columns that are ``masked`` or contain PII or BCSI (protected power grid information)."""
    is_masked = expr("lower(mask_policy) != 'none'")
    return overrides.withColumns(
        {
            "masked": is_masked,
            "contains_pii": is_masked | contains_pattern("description", "pii"),
            "contains_bcsi": contains_pattern("description", "bcsi"),
        }
    )


def find_columns_to_declare(overrides: DataFrame) -> DataFrame:
    """Return columns that schema discovery would get wrong, with the ``reasons`` to declare them."""
    reasons = {
        "primary_key": "is_primary_key",
        "watermark": "is_watermark",
        "masking": "masked",
        "pii": "contains_pii",
        "bcsi": "contains_bcsi",
        "rename": "lower(target_column_name) NOT IN "
        "(lower(source_column_name), translate(lower(source_column_name), ' -', '__'))",
        "type_or_semantic_note": contains_pattern(
            "description", "cast|format=|candidate"
        ),
    }
    return (
        with_sensitivity(overrides)
        .withColumn("reasons", concat_matching_labels(reasons))
        .where("reasons != ''")
        .select(
            "row_id",
            "object_id",
            "reasons",
            "mask_policy",
            "contains_pii",
            "contains_bcsi",
        )
    )
