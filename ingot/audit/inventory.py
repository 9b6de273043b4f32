"""Read-only reports on the bronze store's file listing.

The listing has one row per file, with ``file_path``, ``size_bytes``, ``modified_at``, ``row_count``
(for data files) and ``manifest`` (the text of manifest files). A folder is committed if its
manifest contains a JSON object.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    regexp_extract_all,
    when,
)

from ingot.functions.documents import (
    is_object,
    parse_document,
    extract_text,
    extract_value,
)
from ingot.functions.names import parent_folder
from ingot.functions.text import first_matching_label, null_unless_matches, fill_null
from ingot.functions.times import to_utc_date
from ingot.functions.values import parse
from ingot.operators.keyed import with_column_computed_once, latest, lookup_join
from ingot.plans.definition import DEFAULT_RETENTION_DAYS
from ingot.store.bronze import MANIFEST

_IS_MANIFEST = f"substring_index(file_path, '/', -1) = '{MANIFEST}'"
_IS_DATA = "endswith(file_path, '.parquet')"


def parse_manifests(listing: DataFrame, **field_types: str) -> DataFrame:
    """Return each committed ``run_folder`` with the requested manifest fields as typed columns."""
    string_paths = [[name] for name, dtype in field_types.items() if dtype == "string"]
    field_cols = (
        parse(extract_text("document", [name], dtype), dtype).alias(name)
        for name, dtype in field_types.items()
    )
    return (
        with_column_computed_once(
            listing.where(_IS_MANIFEST),
            "document",
            parse_document("manifest", string_paths),
        )
        .where(is_object("document"))
        .select(
            parent_folder("file_path").alias("run_folder"),
            "file_path",
            "modified_at",
            *field_cols,
        )
    )


def build_run_inventory(listing: DataFrame) -> DataFrame:
    """Return one row per run folder with its data file statistics and completion ``state``."""
    run_folder = parent_folder("file_path").alias("run_folder")
    manifest = expr(f"if({_IS_MANIFEST}, manifest, NULL)")
    parsed = listing.withColumn("document", parse_document(manifest))
    target_files = nvl(
        extract_value("document", ["target_files"], "array<string>"), array()
    )
    # Explode each file into a row for its own path (position 0) and one for each path it lists.
    path_stats = (
        parsed.select(
            run_folder,
            expr(f"if({_IS_DATA}, size_bytes, NULL) AS bytes"),
            when(expr(_IS_MANIFEST), is_object("document")).alias("readable"),
            concat(array("file_path"), target_files).alias("paths"),
        )
        .selectExpr("* EXCEPT (paths)", "posexplode_outer(paths) AS (at, path)")
        .groupBy("run_folder", "path")
        .agg(
            expr("max(if(at = 0, bytes, NULL)) AS bytes"),
            expr("min(at) > 0 AS missing"),
            expr("max(readable) AS readable"),
        )
    )
    states = {
        "no_manifest": "readable IS NULL",
        "bad_manifest": "NOT readable",
        "incomplete": "missing_files > 0",
    }
    date_string = concat_ws(
        "-",
        *(
            _extract_partition_value(f"ingest_{part}")
            for part in ("year", "month", "day")
        ),
    )
    return (
        path_stats.groupBy("run_folder")
        .agg(
            expr("count(bytes) AS data_files"),
            expr("nvl(sum(bytes), 0) AS data_bytes"),
            expr("count_if(missing) AS missing_files"),
            expr("max(readable) AS readable"),
        )
        .select(
            "run_folder",
            _extract_partition_value("source_type").alias("source_type"),
            _extract_partition_value("source_system").alias("source_system"),
            _extract_partition_value("object").alias("object_name"),
            _extract_partition_value("run_id").alias("run_id"),
            null_unless_matches(date_string, r"(?!0000)\d{4}-\d\d?-\d\d?")
            .try_cast("date")
            .alias("ingest_date"),
            "data_files",
            "data_bytes",
            "missing_files",
            first_matching_label(states, "complete").alias("state"),
        )
    )


def reconcile_row_counts(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each run's ledger, manifest and data file row counts and assign a ``verdict``."""
    success_events = events.where("event_type = 'SUCCESS'").selectExpr(
        "run_id",
        "event_at",
        "event_id",
        "rows_extracted AS ledger_extracted",
        "rows_written AS ledger_written",
    )
    data_row_counts = (
        listing.where(_IS_DATA)
        .groupBy(parent_folder("file_path").alias("run_folder"))
        .agg(
            expr("sum(row_count) AS rows"), expr("any(row_count IS NULL) AS uncounted")
        )
    )
    folders = (
        parse_manifests(listing, rows_written="bigint")
        .join(data_row_counts, "run_folder", "left")
        .withColumn("run_id", _extract_partition_value("run_id"))
        .selectExpr(
            "run_id",
            "run_folder",
            "rows_written AS manifest_rows",
            "if(uncounted, NULL, nvl(rows, 0)) AS landed_rows",
        )
    )
    count_cols = ["ledger_extracted", "ledger_written", "manifest_rows", "landed_rows"]
    verdicts = {
        "not_committed": "run_folder IS NULL",
        "not_in_ledger": "event_id IS NULL",
        "unverified": " OR ".join(f"{name} IS NULL" for name in count_cols),
        "mismatch": least(*count_cols) != greatest(*count_cols),
    }
    return (
        latest(success_events, ["run_id"], ["event_at", "event_id"])
        .join(
            latest(folders.dropna(subset="run_id"), ["run_id"], ["run_folder"]),
            "run_id",
            "full",
        )
        .select(
            "run_id",
            *count_cols,
            first_matching_label(verdicts, "match").alias("verdict"),
        )
    )


def check_extraction_coverage(
    listing: DataFrame, objects: DataFrame, source_columns: DataFrame
) -> DataFrame:
    """Check that each object was ingested and its latest run matches the source's column count."""
    manifests = parse_manifests(
        listing, object_id="string", runtime_schema_columns="bigint"
    )
    ingestion_stats = manifests.groupBy("object_id").agg(
        expr("count(*) AS committed_runs"),
        expr("max(modified_at) AS last_landed_at"),
        expr(
            "max_by(runtime_schema_columns, struct(modified_at, file_path)) AS landed_columns"
        ),
    )
    source_column_counts = (
        source_columns.groupBy("object_id", "captured_at")
        .count()
        .groupBy("object_id")
        .agg(max_by("count", "captured_at").alias("source_column_count"))
    )
    verdicts = {
        "never_extracted": "committed_runs = 0",
        "unverified": "landed_columns IS NULL OR source_column_count IS NULL",
        "column_mismatch": "landed_columns != source_column_count",
    }
    return (
        objects.select("object_id")
        .dropna()
        .distinct()
        .join(ingestion_stats, "object_id", "left")
        .join(source_column_counts, "object_id", "left")
        .fillna(0, ["committed_runs"])
        .withColumn("verdict", first_matching_label(verdicts, "ok"))
    )


def build_security_attestation(listing: DataFrame) -> DataFrame:
    """Report encryption and masking status per manifest. Missing values never count as verified."""
    boolean_fields = (
        "encryption_required",
        "contains_bcsi",
        "masking_required",
        "masking_policy_applied",
    )
    string_fields = ("object_id", "classification", "storage_encryption_mode")
    encryption_statuses = {
        "not_required": "(encryption_required OR contains_bcsi) IS NOT TRUE",
        "unverified": "storage_encryption_mode IS NULL",
        "failed": "storage_encryption_mode = 'none'",
    }
    masking_statuses = {
        "not_required": "masking_required IS NOT TRUE",
        "verified": "masking_policy_applied",
    }
    field_types = dict.fromkeys(string_fields, "string") | dict.fromkeys(
        boolean_fields, "boolean"
    )
    return parse_manifests(listing, **field_types).select(
        "run_folder",
        "object_id",
        "classification",
        first_matching_label(encryption_statuses, "verified").alias(
            "encryption_status"
        ),
        expr("storage_encryption_mode <=> 'sse_kms' AS kms_verified"),
        first_matching_label(masking_statuses, "failed").alias("masking_status"),
        expr("'unverified' AS access_group_status"),
    )


def find_expired_folders(
    listing: DataFrame, definitions: DataFrame, today: date
) -> DataFrame:
    """Return committed folders older than the longest retention period defined for their object."""
    retention_periods = definitions.groupBy("object_id").agg(
        F.max("security.raw_payload_retention_days").alias("retention_days")
    )
    manifests = parse_manifests(listing, object_id="string", created_at_utc="timestamp")
    folder_sizes = listing.groupBy(parent_folder("file_path").alias("run_folder")).agg(
        expr("count(*) AS file_count"), expr("sum(size_bytes) AS total_bytes")
    )
    created_date = to_utc_date("created_at_utc")
    return (
        lookup_join(
            manifests.dropna(subset="object_id"), retention_periods, ["object_id"]
        )
        .withColumn(
            "retention_days", fill_null("retention_days", DEFAULT_RETENTION_DAYS)
        )
        .where(datediff(lit(today), created_date) > col("retention_days"))
        .withColumn(
            "expired_on", date_add(created_date, col("retention_days").try_cast("int"))
        )
        .select("run_folder", "object_id", "retention_days", "expired_on")
        .join(folder_sizes, "run_folder")
    )


def _extract_partition_value(key: str) -> Column:
    """Return the value of the first ``key=value`` segment in ``run_folder``, or null if absent."""
    return get(regexp_extract_all("run_folder", lit(f"(?<![^/]){key}=([^/]*)")), 0)
