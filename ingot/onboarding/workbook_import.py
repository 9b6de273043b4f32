"""Import the onboarding workbook: write a definition per valid object and report on all objects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ingot.functions.text import matching_labels
from ingot.onboarding import output
from ingot.onboarding.workbook import RULES, Workbook
from ingot.plans.definition import SECURITY_FLAGS
from ingot.session import checkpoint

# Rules that reject definitions that could not run, applied in addition to the workbook's rules.
_EXTRA_RULES = {
    "missing_field": "source_system IS NULL OR object_name IS NULL",
    "incomplete_extraction": """
        source_type = 'file' AND path IS NULL
        OR source_type = 'api' AND (base_url IS NULL OR endpoint IS NULL)""",
    "no_watermark_column": """
        source_type = 'database' AND load_strategy = 'incremental' AND watermark_column IS NULL""",
}
# Serialize a check as just its name, unless it has a severity or config.
_CHECKS_EXPR = """transform(checks, check -> if(
    nvl(check.severity, check.check_config) IS NULL, check.name::variant, parse_json(to_json(check))
))"""
_DEFINITION_EXPR = f"""struct(
    object_id, source_system, source_type, object_name, true AS enabled, load_strategy,
    struct(
        if(source_type = 'file', file_type, NULL) AS file_type,
        if(source_type = 'database', db_type, NULL) AS db_type,
        if(source_type = 'database', schema_name, NULL) AS schema_name,
        connection_name, database_name, table_name, query, fetch_size,
        path, base_url, endpoint, response_record_path,
        if(watermark_column IS NULL, NULL, struct(
            watermark_column AS column, watermark_operator AS operator, initial_value,
            watermark_type AS value_type, late_arriving_overlap
        )) AS watermark
    ) AS extraction,
    struct(
        schema_mode AS mode, true AS allow_schema_evolution, true AS include_unmodeled_columns
    ) AS schema_policy,
    struct(
        storage_name, zone, 'parquet' AS format, write_mode, 'snappy' AS compression,
        split(partition_by, ',') AS partition_by
    ) AS target,
    struct({_CHECKS_EXPR} AS dq_checks, NULL::array<string> AS primary_key) AS audit,
    struct(
        classification, {", ".join(SECURITY_FLAGS)}, access_group,
        retention_days AS raw_payload_retention_days
    ) AS security)"""
_COLUMN_EXPR = """struct(
    struct(ordinal, row_id) AS order, column_name AS name,
    struct(data_type AS type, is_nullable AS nullable, mask_policy, source_column_name) AS settings,
    is_primary_key AS is_key)"""


def import_workbook(
    workbook: Workbook, overrides_df: DataFrame, output_dir: str | None, now: datetime
) -> DataFrame:
    """Import the workbook and return each object's settings, ``problems`` and ``status``.

    Nothing is written if ``output_dir`` is None.
    """
    validated_df = workbook.objects(overrides_df).withColumn(
        "problems", matching_labels(RULES | _EXTRA_RULES)
    )
    drafts_df = checkpoint(validated_df.withColumn("document", expr(_DEFINITION_EXPR)))
    columns_df = overrides_df.selectExpr("object_id", f"{_COLUMN_EXPR} AS column")
    return output.conclude(
        output.with_listed_columns(drafts_df, columns_df, ["object_id"]),
        output_dir,
        now,
    )
