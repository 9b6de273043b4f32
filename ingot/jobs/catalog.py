"""Jobs that list and validate source definitions, plan their runs and map source schemas."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ingot.audit.runs import get_object_states, aggregate_runs
from ingot.catalog import (
    documents,
    listing,
    planning,
    security,
    source_schemas,
    validation,
)
from ingot.catalog.registry import Catalog
from ingot.catalog.schedules import (
    SCHEDULE_SCHEMA,
    build_full_schedules,
    build_schedules,
)
from ingot.jobs import site
from ingot.jobs.site import AS_OF, read_catalog_definitions, tables
from ingot.onboarding.overrides import column_overrides
from ingot.onboarding.workbook import Workbook


def scan_definition_files(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """List the main settings of every definition file, with defaults applied.

    Files that are not YAML mappings are marked as not ``readable`` without failing the scan. If
    ``tree`` is set, files are read from that directory instead of the input tables.
    """
    files_df = (
        documents.read_definition_files(spark, tree)
        if tree
        else _files(spark, data_dir)
    )
    return listing.build_overview(documents.parse_source_files(files_df))


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert the workbook's objects into the stored catalog, keyed by object ID.

    A new catalog is seeded from the definition files. Returns every entry with its ``change_type``:
    inserted, updated or kept. Reimporting the same workbook leaves all entries unchanged.
    """
    catalog = Catalog(spark, f"{site.resolve_output_dir(spark, output_dir)}/catalog")
    if not catalog.exists():
        catalog.register_files(read_catalog_definitions(spark, data_dir))
    workbook = Workbook(tables(spark, data_dir)["sheet_rows"])
    return catalog.upsert(workbook.catalog_entries(), now, "workbook_import")


def catalog_select_objects(
    spark: SparkSession,
    data_dir: str,
    source_types: Collection[str] = ("database", "api"),
    load_strategies: Collection[str] = ("full", "incremental"),
    source_systems: Collection[str] = (),
    object_ids: Collection[str] = (),
    include_bulk: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """List the enabled definitions that match the filters, newest first.

    Use this to select objects for a schedule or backfill. An empty filter matches everything,
    and ``list_position`` is the row number across the whole result.
    """
    return listing.select_objects(
        _files(spark, data_dir),
        source_types=source_types,
        load_strategies=load_strategies,
        source_systems=source_systems,
        object_ids=object_ids,
        include_bulk=include_bulk,
        limit=limit,
    )


def catalog_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize definitions by source system.

    The counts of incremental loads, inferred schemas, masked columns and declared checks show each
    system's onboarding progress.
    """
    return listing.summarize_by_system(read_catalog_definitions(spark, data_dir))


def validate_source_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source definitions for errors that would block a run and for duplicate object IDs.

    Returns one row per file and violated rule, including for disabled definitions.
    """
    return validation.definition_errors(
        documents.parse_source_files(_files(spark, data_dir))
    )


def validate_api_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API definitions with missing settings, unknown placeholders or invalid parameter sets.

    Returns one error or warning row per file, rule and ``detail`` (for example, the name of the
    missing field).
    """
    landed_files_df = tables(spark, data_dir)["landed_files"]
    return validation.api_findings(
        read_catalog_definitions(spark, data_dir, "api"), landed_files_df
    )


def validate_storage_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each storage definition for the settings its type and authentication method require.

    Returns its ``status``, any missing fields and whether encryption is enabled.
    """
    return validation.storage_status(documents.storages(_files(spark, data_dir)))


def security_policy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether security policy allows each definition to run against its storage.

    Protected grid information requires encrypted storage, and mandatory masking requires a masked
    column. The ``verdict`` matches what the loader would decide at runtime.
    """
    return security.evaluate_security_policies(
        *_read_definitions_and_storages(spark, data_dir)
    )


def secret_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets each definition requires and flag those not stored in the vault.

    Secrets are never resolved, and values other than vault references are never exposed.
    """
    return security.list_required_secrets(
        *_read_definitions_and_storages(spark, data_dir)
    )


def schedule_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each object's job name, load type and schedule for an orchestrator.

    ``problem`` flags scheduling errors, such as a one-time load with a recurring schedule or a
    duplicate job name.
    """
    return build_schedules(
        read_catalog_definitions(spark, data_dir, schema=SCHEDULE_SCHEMA)
    )


def schedule_settings(
    spark: SparkSession,
    data_dir: str,
    load_types: Collection[str] = ("ongoing",),
    include_disabled: bool = False,
) -> DataFrame:
    """Return each object's full orchestrator schedule settings, optionally filtered by load type.

    These include the start date, catch-up, retry delay, pool, priority and tags. Malformed settings
    are null, and ``problem`` reports the first error that prevents a job from being scheduled.
    """
    definitions_df = read_catalog_definitions(spark, data_dir, schema=SCHEDULE_SCHEMA)
    return build_full_schedules(definitions_df, load_types, include_disabled)


def extraction_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SQL statement and watermark for each database object's next run.

    The watermark comes from the latest valid commit, falling back to the initial value. Objects
    with a ``problem``, such as an unsafe identifier, get no statement.
    """
    watermarks_df = get_object_states(
        aggregate_runs(tables(spark, data_dir)["run_log"])
    )
    return planning.build_extraction_statements(
        read_catalog_definitions(spark, data_dir), watermarks_df
    )


def bronze_target_paths(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, run_id: str = "run-0001"
) -> DataFrame:
    """Preview the output path for a run of each enabled object.

    Returns the run directory and, if the object's storage definition is valid, its full URI.
    Nothing is written.
    """
    return planning.build_target_paths(
        *_read_definitions_and_storages(spark, data_dir), now.date(), run_id
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each source table's column names into unique bronze column names.

    Names are converted to snake_case, and collisions with earlier columns get the first unused
    numeric suffix: ``A``, ``a`` and ``A 2`` become ``a``, ``a_2`` and ``a_2_2``.
    """
    normalized_df = source_schemas.with_normalized_names(
        tables(spark, data_dir)["source_columns"]
    )
    return normalized_df.select("row_id", "column_name", "base_name", "normalized_name")


def map_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the type of every source column to one of the eight declared types.

    SQL Server, PostgreSQL and SQLite have dialect-specific rules; other dialects map to null.
    """
    mapped_df = source_schemas.with_mapped_types(
        tables(spark, data_dir)["source_columns"]
    )
    return mapped_df.select("row_id", "dialect", "mapped_type")


def runtime_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the runtime schema for each object.

    The workbook's column overrides are applied to the latest source schema snapshot.
    ``blocks_run`` flags required columns that are missing from the source.
    """
    inputs = tables(spark, data_dir)
    overrides_df = column_overrides(inputs["sheet_columns"])
    return source_schemas.resolve_runtime_schemas(
        inputs["source_columns"], overrides_df
    )


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or changed between schema snapshots of each source table.

    ``blocks_run`` flags columns added to an object that does not allow schema evolution.
    """
    source_columns_df = tables(spark, data_dir)["source_columns"]
    return source_schemas.detect_schema_drift(
        source_columns_df, read_catalog_definitions(spark, data_dir)
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir).spread("definition_files")


def _read_definitions_and_storages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files_df = _files(spark, data_dir)
    return documents.definitions(files_df), documents.storages(files_df)
