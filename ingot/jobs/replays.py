"""Jobs that replay a source's history over several runs, to test a load strategy before adoption.

Each run reads the source as of its run time, and is a real run with its own directory,
manifest, ledger events and watermark. Use a separate ``output_dir`` for each replay.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count_if, expr, isnull, trunc

from ingot.audit.runs import get_run_states
from ingot.functions.times import to_utc_date
from ingot.jobs import site
from ingot.jobs.site import (
    AS_OF,
    load_bundled_definition,
    create_loader,
    run_next,
    tables,
)
from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import RunResult, Source
from ingot.sources.database import SparkTables
from ingot.sources.files import DropZone


def _month_start(month: int, hour: int = 0) -> datetime:
    return datetime(AS_OF.year, month, 1, hour, tzinfo=UTC)


MARCH, APRIL, MAY, JUNE = map(_month_start, range(3, 7))
POLL_TIMES = tuple(map(_month_start, range(2, 9)))
SNAPSHOT_TIMES = (
    _month_start(3, hour=6),
    _month_start(3, hour=18),
    _month_start(6, hour=6),
)


def ingest_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (MARCH, MAY, JUNE),
    interrupted: Collection[datetime] = (MAY,),
) -> DataFrame:
    """Simulate recovery from an incremental run that fails between writing its data and manifest.

    The next run resumes from persisted state only, and ingests the uncommitted rows exactly once.
    Returns each run's status, its watermark before and after, and its final committed row counts.
    """
    output_path = site.resolve_output_dir(spark, output_dir)
    definition = _build_polling_definition()
    readings_df = tables(spark, data_dir)["meter_profile"]
    watermark_history = []
    for now in run_times:
        loader = create_loader(spark, data_dir, output_path)
        watermark_before = _get_watermark(loader, definition)
        run_fn = _simulate_interrupted_run if now in interrupted else run_next
        run_id = run_fn(
            loader, definition, now, _get_source_as_of(readings_df, now)
        ).run_id
        watermark_history.append(
            (run_id, watermark_before, _get_watermark(loader, definition))
        )

    schema = "run_id string, watermark_before timestamp, watermark_after timestamp"
    by_run = (
        loader.bronze(definition).read().groupBy(col("_ingest_run_id").alias("run_id"))
    )
    committed_counts_df = by_run.agg(
        expr("count(*) AS committed_rows"),
        expr("count(DISTINCT row_id) AS distinct_row_ids"),
    )
    return (
        get_run_states(loader.ledger.events())
        .select("run_id", "status")
        .join(site.create_result_df(spark, watermark_history, schema), "run_id")
        .join(committed_counts_df, "run_id", "left")
        .fillna(0)
    )


def ingest_incremental_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = POLL_TIMES,
) -> DataFrame:
    """Poll the meter readings monthly, and count the rows that polling misses.

    A row is missed if its load timestamp is null, or if it became visible after the watermark had
    advanced past it. ``rows_missed`` shows whether an object needs a late-arrival overlap.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = _build_polling_definition()
    readings_df = tables(spark, data_dir)["meter_profile"]
    visible_counts = readings_df.agg(
        *(count_if(col("visible_ts") <= now) for now in run_times)
    ).first()
    poll_results = []
    total_loaded = 0
    watermark_before = _get_watermark(loader, definition)
    for now, visible_count in zip(run_times, visible_counts, strict=True):
        result = run_next(loader, definition, now, _get_source_as_of(readings_df, now))
        total_loaded = total_loaded + result.rows_written
        watermark_after = _get_watermark(loader, definition)
        poll_results.append(
            (
                now,
                watermark_before,
                watermark_after,
                result.rows_written,
                visible_count - total_loaded,
            )
        )
        watermark_before = watermark_after
    return site.create_result_df(
        spark,
        poll_results,
        "run_at timestamp, watermark_before timestamp, watermark_after timestamp, "
        "rows_loaded bigint, rows_missed bigint",
    )


def ingest_late_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = APRIL,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load the meter readings twice, the second time with a one-day lookback from the watermark.

    No row is ingested twice. Returns every ingested row with its ``run_id``; ``recovered`` flags
    the late-arriving rows that would have been missed without the overlap.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("meter_readings_overlap")
    initial_source = _get_source_as_of(
        tables(spark, data_dir)["meter_profile"], first_run_at
    )
    run_next(loader, definition, first_run_at, initial_source)
    is_behind_watermark = col("load_ts") <= _get_watermark(loader, definition)
    second_run = run_next(loader, definition, now)
    return (
        loader.bronze(definition)
        .read()
        .selectExpr("row_id", "p_mtrid", "load_ts", "_ingest_run_id AS run_id")
        .withColumn(
            "recovered", (col("run_id") == second_run.run_id) & is_behind_watermark
        )
    )


def ingest_snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Take full snapshots of the customer master, and return the latest snapshot for each day.

    A rerun supersedes earlier runs from the same UTC day by listing them in its manifest. Readers
    switch atomically, and a failed rerun leaves the previous snapshot in place.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("customer_snapshots")
    versions_df = tables(spark, data_dir)["customer_master"]
    for now in run_times:
        snapshot_df = versions_df.where(isnull("load_tstz") | (col("load_tstz") <= now))
        run_next(loader, definition, now, SparkTables({"customer_master": snapshot_df}))
    date_expr = "date(left(_ingest_timestamp_utc, 10)) AS snapshot_date"
    bronze_df = loader.bronze(definition).read()
    return bronze_df.selectExpr(
        date_expr, "row_id", "_ingest_run_id AS run_id", "customerid", "load_tstz"
    )


def bronze_read_evolved(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 6, 30),
    interrupted: Collection[datetime] = (APRIL,),
) -> DataFrame:
    """Backfill the customer files in one run per month, then read a range of runs as one table.

    Each run stores only the columns in its files; missing columns are read as null.
    The ``interrupted`` runs write data but no manifest, so readers do not see their rows.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("customer_file_arrivals")
    files_df = DropZone(tables(spark, data_dir)["landed_files"]).select(
        definition.extraction
    )
    months_df = files_df.select(
        trunc(to_utc_date("modified_at"), "month").alias("month")
    ).distinct()
    for bounds in sorted(months_df.select("month", add_months("month", 1)).collect()):
        start, end = (datetime.combine(day, time(tzinfo=UTC)) for day in bounds)
        month_files_df = files_df.where(
            (col("modified_at") >= start) & (col("modified_at") < end)
        )
        run_fn = _simulate_interrupted_run if start in interrupted else run_next
        run_fn(loader, definition, start, DropZone(month_files_df))
    month_expr = "substring(_ingest_timestamp_utc, 6, 2) AS ingest_month"
    value_columns = ["customer_id", "annual_kwh", "meter_count", "is_active"]
    bronze_df = loader.bronze(definition).read(first_day, last_day)
    return bronze_df.selectExpr(month_expr, "source_file_path", *value_columns)


def _simulate_interrupted_run(
    loader: Loader, definition: Definition, now: datetime, source: Source
) -> RunResult:
    """Execute a run that writes its data, then fails before writing its manifest."""
    run = loader.start(definition, run_id=site.next_run_id(loader, definition), now=now)
    run.write(source.extract(run))
    return run.fail(InterruptedError("Stopped before the manifest by a replay"))


def _build_polling_definition() -> Definition:
    """Return the incremental meter readings definition without checks, so empty polls succeed."""
    return replace(load_bundled_definition("meter_readings"), checks=())


def _get_source_as_of(readings_df: DataFrame, now: datetime) -> SparkTables:
    return SparkTables({"meter_profile": readings_df.where(col("visible_ts") <= now)})


def _get_watermark(loader: Loader, definition: Definition) -> datetime:
    return definition.watermark.value(loader.ledger.watermark(definition.object_id))
