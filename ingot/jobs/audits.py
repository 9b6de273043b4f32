"""Audit reports on run history and the bronze store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ingot.audit import inventory, runs
from ingot.audit.cleanup import build_cleanup_plan
from ingot.jobs import site
from ingot.jobs.site import AS_OF, read_catalog_definitions, resolve_output_dir, tables
from ingot.session import checkpoint
from ingot.store.files import write_table
from ingot.store.listing import list_store


def run_state_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate run events into the ``runs`` table: one row per run, with its status and counts.

    The latest event determines the status, so a failure overrides an earlier success.
    """
    run_states_df = runs.get_run_states(tables(spark, data_dir)["run_log"])
    return write_table(run_states_df, f"{resolve_output_dir(spark, output_dir)}/runs")


def watermark_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each object's current watermark to the ``watermarks`` table.

    A commit is valid only if it has a value and its run's latest status is success. All others are
    counted in ``ignored_commits``.
    """
    watermarks_df = runs.watermarks(tables(spark, data_dir)["run_log"])
    return write_table(
        watermarks_df, f"{resolve_output_dir(spark, output_dir)}/watermarks"
    )


def run_history_latest(
    spark: SparkSession, data_dir: str, per_object: int = 5
) -> DataFrame:
    """Return each object's most recent runs, with their status and duration.

    ``recency`` is 1 for the most recently started run.
    """
    return runs.get_recent_runs(tables(spark, data_dir)["run_log"], per_object)


def run_overlap_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run of the same object was active.

    Overlapping runs race on the same watermark and may have ingested duplicates. A run is
    considered active until it ends or reaches the ledger's timeout.
    """
    return runs.find_overlapping_runs(tables(spark, data_dir)["run_log"])


def run_restart_candidates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the objects whose latest run failed or is stuck.

    Returns the reason, the number of runs since the last success, and the watermark from which a
    restart resumes.
    """
    return runs.find_restart_candidates(tables(spark, data_dir)["run_log"], now)


def run_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs, outcomes and ingested row counts per source system and day.

    Each run is assigned to the UTC date of its first event.
    """
    return runs.build_daily_report(tables(spark, data_dir)["run_log"])


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run duration percentiles per source system to help set timeouts.

    The successful run count and maximum duration are exact. The median and 95th percentile are
    approximate, with a rank error of at most 0.01% of the runs.
    """
    return runs.compute_duration_quantiles(tables(spark, data_dir)["run_log"])


def redact_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from failed runs' messages and truncate them to the storage limit.

    The standard rules match unquoted assignments such as ``password=...``, and passwords in
    PostgreSQL and SQL Server URLs.
    """
    return runs.get_redacted_failures(tables(spark, data_dir)["run_log"])


def redact_error_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials from failed runs' messages using the ledger's strict rules.

    These extend the standard rules to quoted secrets and passwords in URLs of any scheme.
    """
    redacted_df = runs.get_redacted_failures(
        tables(spark, data_dir)["run_log"], strict=True
    )
    return redacted_df.select("event_id", "redacted_message")


def bronze_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify run directories to distinguish committed runs from failed or corrupt ones.

    A directory's ``state`` is no_manifest, bad_manifest, incomplete (a listed file is missing) or
    complete.
    """
    return inventory.build_run_inventory(tables(spark, data_dir)["bronze_files"])


def dq_reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's row counts across the ledger, manifest and data files.

    The ``verdict`` is not_committed, not_in_ledger, unverified, mismatch or match.
    """
    inputs = tables(spark, data_dir)
    return inventory.reconcile_row_counts(inputs["bronze_files"], inputs["run_log"])


def reconcile_erp_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load the ERP tables, then list the output files and verify that every row was written.

    Use this to sign off a historical load. Returns each object's row counts from the ledger, the
    manifest and the footers of the files actually in storage, along with a ``verdict``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    loader = site.create_loader(spark, data_dir, output_root)
    loader.run_many(site.list_erp_definition_files(), now=now)
    events_df = loader.ledger.events()
    files_df = checkpoint(list_store(spark, f"{output_root}/lake"))
    run_objects_df = events_df.where("event_type = 'RUNNING'").select(
        "run_id", "object_id"
    )
    return run_objects_df.join(
        inventory.reconcile_row_counts(files_df, events_df), "run_id"
    ).drop("run_id")


def dq_all_tables_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every enabled database table was ingested and matches its source's column count.

    The ``verdict`` is never_extracted, unverified, column_mismatch or ok.
    """
    inputs = tables(spark, data_dir)
    expected_df = read_catalog_definitions(spark, data_dir, "database").where("enabled")
    return inventory.check_extraction_coverage(
        inputs["bronze_files"], expected_df, inputs["source_columns"]
    )


def dq_security_attestation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's manifest for compliance with its encryption and masking requirements.

    Anything the manifest does not record is reported as unverified, never as compliant.
    """
    return inventory.build_security_attestation(tables(spark, data_dir)["bronze_files"])


def retention_expired_folders(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List the run directories that are past their object's retention period.

    Returns each directory's expiry date and size. Nothing is deleted.
    """
    files_df = tables(spark, data_dir)["bronze_files"]
    return inventory.find_expired_folders(
        files_df, read_catalog_definitions(spark, data_dir), now.date()
    )


def bronze_cleanup_plan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """List files that are not visible to readers and flag those that are safe to delete.

    These include superseded, uncommitted and orphaned output, staging data and reports. If
    ``store_root`` is set, files are listed from that path instead of the ``bronze_files`` table.
    """
    inputs = tables(spark, data_dir)
    store_files_df = (
        checkpoint(list_store(spark, store_root, side_outputs=True))
        if store_root
        else None
    )
    files_df = inputs["bronze_files"] if store_files_df is None else store_files_df
    return build_cleanup_plan(
        files_df, read_catalog_definitions(spark, data_dir), inputs["run_log"], now
    )
