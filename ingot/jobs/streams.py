"""Structured Streaming jobs that read an input table as a file stream.

Each job processes the available data and stops. When rerun with the same ``output_dir``, it
resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ingot.functions.times import seconds_between, to_utc_date
from ingot.jobs.site import (
    load_bundled_definition,
    create_loader,
    resolve_output_dir,
    tables,
)
from ingot.quality.rules import violates_check
from ingot.streaming import landing, upserts


def stream_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming customer file exactly once, and return the bronze rows.

    Files are deduplicated by path, so the same content under a new path is ingested again. Files
    without a customer id column are reported and do not stop the stream.
    """
    output_path = resolve_output_dir(spark, output_dir)
    definition = load_bundled_definition("customer_file_arrivals")
    loader = create_loader(spark, data_dir, output_path)
    files_df = tables(spark, data_dir).stream("landed_files")
    landing.land_files(files_df, loader, definition, f"{output_path}/checkpoint")
    lineage_exprs = [
        "source_file_path AS file_path",
        "int(source_record_no) AS record_no",
    ]
    bronze_df = loader.bronze(definition).read()
    return bronze_df.selectExpr(
        *lineage_exprs, "customer_id", "customer_name", "updated_timestamp"
    )


def stream_meter_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after: timedelta = timedelta(minutes=1440),
) -> DataFrame:
    """Ingest each incoming meter reading exactly once, and return the bronze rows.

    Duplicates are dropped no matter how late they arrive. Late rows are otherwise kept; those that
    became visible more than ``late_after`` after their load time are flagged ``arrived_late``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    loader = create_loader(spark, data_dir, output_path)
    definition = load_bundled_definition("meter_reading_arrivals")
    is_late = seconds_between("load_ts", "visible_ts") > late_after.total_seconds()
    readings_df = (
        tables(spark, data_dir)
        .stream("meter_profile")
        .withColumn("arrived_late", is_late)
    )
    landing.land_rows(
        readings_df,
        loader,
        definition,
        definition.primary_key,
        f"{output_path}/checkpoint",
    )
    return (
        loader.bronze(definition)
        .read()
        .select(
            "row_id",
            "p_mtrid",
            "p_mtrchn",
            "p_dtm",
            "p_value",
            "load_ts",
            "arrived_late",
        )
    )


def stream_api_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest metered load per hour and zone into the ``current`` table, and return it.

    An older response that arrives late never overwrites a newer one. Invalid response bodies and
    records without a key are quarantined in ``set_aside``.
    """
    responses_df = (
        tables(spark, data_dir).stream("api_responses").where("feed = 'load_metered'")
    )
    output_path = resolve_output_dir(spark, output_dir)
    return (
        upserts.upsert_records(
            responses_df, load_bundled_definition("load_metered"), output_path
        )
        .read()
        .select(
            "datetime_beginning_utc",
            "zone",
            "load_area",
            "mw",
            "is_verified",
            "fetched_at",
        )
    )


def stream_run_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each object's run counts, latest status and watermark.

    Events are applied by event time, regardless of arrival order, so a late failure event rolls
    back the watermark that its run had committed.
    """
    events_df = tables(spark, data_dir).stream("run_log")
    return upserts.track_runs(events_df, resolve_output_dir(spark, output_dir)).read()


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return daily counts of incoming meter readings that fail quality checks.

    The ``counts`` table is updated after each micro-batch. ``failing_rows`` counts each row once,
    even if it fails several checks.
    """
    checks = {
        check.name: check
        for check in load_bundled_definition("meter_readings_checked").checks
    }
    check_by_metric = {
        "null_key_rows": "composite_pk_not_null",
        "null_load_ts_rows": "load_ts_not_null",
        "future_rows": "no_future_load_ts",
        "bad_changetype_rows": "changetype_valid_values",
    }
    arrival_ts = col("visible_ts")
    failure_conditions = {
        metric: violates_check(checks[check], now=arrival_ts)
        for metric, check in check_by_metric.items()
    }
    readings_df = tables(spark, data_dir).stream("meter_profile")
    with_date_df = readings_df.withColumn("arrival_date", to_utc_date(arrival_ts))
    output_path = resolve_output_dir(spark, output_dir)
    return upserts.track_failures(
        with_date_df, "arrival_date", failure_conditions, output_path
    ).read()
