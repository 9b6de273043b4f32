"""Plan the SQL statement, API request and target folder for each definition's next run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat_ws,
    exists,
    expr,
    format_string,
    isnull,
    lit,
    lower,
    nvl,
    regexp_replace,
    sort_array,
)

from ingot.catalog.documents import with_storage
from ingot.catalog.validation import WATERMARK_COLUMN
from ingot.functions.source_types import DIALECT_NAMES
from ingot.functions.text import cell, first_matching_label, matches
from ingot.operators.keyed import lookup_join
from ingot.plans.definition import SQL_IDENTIFIER
from ingot.plans.statements import WATERMARK_MARKER
from ingot.plans.storage import ADLS_TYPES, S3_TYPES
from ingot.plans.watermark import initial_value
from ingot.sources.api.requests import plan_requests, query_string
from ingot.store.bronze import OBJECT_LAYOUT, RUN_LAYOUT


def build_extraction_statements(
    definitions: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the next run's ``statement`` and ``last_watermark`` for each enabled database object.

    ``watermarks`` holds the stored ``watermark_value`` per ``object_id``. Both output columns are
    null for objects with a validation ``problem``.
    """
    is_sqlite = f"extraction.db_type IN {DIALECT_NAMES['sqlite']}"
    query_parts = definitions.where("enabled AND source_type = 'database'").select(
        "file_path",
        "object_id",
        regexp_replace(cell("extraction.query"), r"(?U)(?<!\s)\s*+;\z", "").alias(
            "query"
        ),
        expr(f"if({is_sqlite}, NULL, extraction.schema_name) AS owner"),
        col("extraction.table_name"),
        expr("load_strategy <=> 'incremental' AS incremental"),
        expr(f"if(incremental, {WATERMARK_COLUMN}, NULL) AS watermark_column"),
        nvl(
            "extraction.watermark.initial_value",
            initial_value(
                nvl("extraction.watermark.value_type", "extraction.watermark_type")
            ),
        ).alias("initial_value"),
    )
    identifiers = array("owner", "table_name", "watermark_column")
    has_unsafe_identifier = exists(
        identifiers, lambda name: ~matches(name, SQL_IDENTIFIER)
    )
    problems = {
        "no_watermark_column": "incremental AND watermark_column IS NULL",
        "no_table": "query IS NULL AND table_name IS NULL",
        "unsafe_identifier": isnull("query") & has_unsafe_identifier,
    }
    default_query = (
        "'SELECT * FROM ' || concat_ws('.', owner, table_name) "
        f"|| nvl(' WHERE ' || watermark_column || ' > {WATERMARK_MARKER}', '')"
    )
    return (
        lookup_join(
            query_parts,
            watermarks.select("object_id", "watermark_value"),
            ["object_id"],
        )
        .withColumn("problem", first_matching_label(problems))
        .selectExpr(
            "file_path",
            "object_id",
            f"if(problem IS NULL, nvl(query, {default_query}), NULL) AS statement",
            "if(problem IS NULL AND incremental, nvl(watermark_value, initial_value), NULL) "
            "AS last_watermark",
            "problem",
        )
    )


def build_first_requests(definitions: DataFrame, now: datetime) -> DataFrame:
    """Build the first request for each enabled API definition that needs no parameter set."""
    api_definitions = definitions.where(
        "enabled AND source_type = 'api' AND extraction.base_url IS NOT NULL "
        "AND extraction.endpoint IS NOT NULL AND array_contains("
        "extraction.runtime_parameters.default_strategy, 'parameter_set_value') IS NOT TRUE"
    )
    sorted_query = query_string(sort_array("parameters")).alias("query_string")
    return plan_requests(api_definitions, now).select(
        "file_path", "url", sorted_query, "missing_required"
    )


def build_target_paths(
    definitions: DataFrame, storages: DataFrame, ingest_date: date, run_id: str
) -> DataFrame:
    """Build each enabled object's ``run_folder`` and ``target_uri`` for the given run."""
    path_cols = ("target.zone", "source_type", "source_system", "object_name")
    run_folder = concat_ws(
        "/",
        format_string(OBJECT_LAYOUT, *path_cols),
        lit(RUN_LAYOUT.format(ingest_date, run_id)),
    )
    eligible_definitions = definitions.where(
        " AND ".join(["enabled", *(f"{name} IS NOT NULL" for name in path_cols)])
    )
    key_expr = "concat_ws('/', nullif(btrim(storage.base_prefix, '/'), ''), run_folder)"
    uri_expr = f"""
        CASE
            WHEN storage.type = 'local'
                THEN trim(TRAILING '/' FROM storage.base_path) || '/' || run_folder
            WHEN storage.type IN {S3_TYPES} THEN 's3://' || storage.bucket || '/' || {key_expr}
            WHEN storage.type IN {ADLS_TYPES} THEN 'abfss://' || storage.filesystem || '@'
                || storage.account_name || '.dfs.core.windows.net/' || {key_expr}
        END"""
    return with_storage(
        eligible_definitions.withColumn("run_folder", run_folder), storages
    ).selectExpr("file_path", "run_folder", f"{uri_expr} AS target_uri")


def _sanitize_job_name_part(col_name: str) -> Column:
    sanitized = lower(btrim(regexp_replace(col_name, "[^A-Za-z0-9_]+", "_"), lit("_")))
    return regexp_replace(sanitized, r"\A(?=[0-9])", "object_")
