"""Reports on the run events returned by ``Ledger.events``.

Events are ordered by ``event_at``, then ``event_id``, and may be late or duplicated. Reports first
aggregate them to one row per run using min and max, which are unaffected by arrival order or
duplicates and let Spark partially aggregate before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, least, lit, row_number, when

from ingot.functions.redaction import MAX_MESSAGE_LENGTH, redact
from ingot.functions.text import first_matching_label
from ingot.functions.times import seconds_between, to_utc_date
from ingot.operators.keyed import lookup_join
from ingot.operators.ordered import with_running_aggregates, running_min, running_sum
from ingot.session import checkpoint
from ingot.store.ledger import RUN_TIMEOUT

RUN_KEY = ["object_id", "run_id"]
_HAS_STATUS = "event_type IN ('RUNNING', 'SUCCESS', 'FAILED')"
# Per-run output column -> (aggregate function, event filter, value expression).
_RUN_AGGREGATIONS = {
    "started_at": ("min", "event_type = 'RUNNING'", "event_at"),
    "first_end": ("min", "event_type IN ('SUCCESS', 'FAILED')", "event_at"),
    "first": ("min", _HAS_STATUS, "struct(event_at, event_id, source_system)"),
    "last": (
        "max",
        _HAS_STATUS,
        "struct(event_at, event_id, event_type AS status, source_system, rows_written)",
    ),
    "success": (
        "max",
        "event_type = 'SUCCESS'",
        "struct(event_at, event_id, rows_extracted, rows_written, target_path)",
    ),
    "commit": (
        "max",
        "event_type = 'WATERMARK' AND watermark_value != ''",
        "struct(event_at, event_id, watermark_value, run_id)",
    ),
}
# A watermark is valid only if the latest status of the run that committed it is SUCCESS.
_VALID_COMMIT = "max(if(last.status = 'SUCCESS', commit, NULL))"


def extract_run_facts(events: DataFrame) -> DataFrame:
    """Project each event onto the run-level columns that ``fold`` aggregates."""
    fact_exprs = (
        f"if({condition}, {value}, NULL) AS {name}"
        for name, (_, condition, value) in _RUN_AGGREGATIONS.items()
    )
    return events.selectExpr(*RUN_KEY, *fact_exprs)


def fold(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per run. The result can be re-aggregated with new facts."""
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _, _) in _RUN_AGGREGATIONS.items()
    )
    return facts.groupBy(*RUN_KEY).agg(*agg_exprs)


def aggregate_runs(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per run, excluding runs with no status event."""
    return fold(extract_run_facts(events)).where("last IS NOT NULL")


def get_run_states(events: DataFrame) -> DataFrame:
    """Return each run's status, start and end times, and row counts from its latest success."""
    return aggregate_runs(events).selectExpr(
        *RUN_KEY,
        "last.status",
        "started_at",
        "if(last.status = 'RUNNING', NULL, last.event_at) AS ended_at",
        "success.rows_extracted",
        "success.rows_written",
        "success.target_path",
    )


def get_object_states(runs: DataFrame) -> DataFrame:
    """Return each object's run counts, latest event and watermark from aggregated runs."""
    return (
        runs.where("last IS NOT NULL")
        .groupBy("object_id")
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(last.status = 'FAILED') AS failed_runs"),
            expr("max_by(run_id, last) AS last_run_id"),
            expr("max(last).status AS last_status"),
            expr("max(last).event_at AS last_event_at"),
            expr(f"{_VALID_COMMIT}.watermark_value AS watermark_value"),
        )
    )


def watermarks(events: DataFrame) -> DataFrame:
    """Return each object's latest valid watermark, with counts of valid and ignored commits."""
    commit_counts = (
        events.where("event_type = 'WATERMARK'")
        .selectExpr(*RUN_KEY, "event_id", "nvl(watermark_value, '') != '' AS has_value")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(expr("count(*) AS commits"), expr("count_if(has_value) AS with_value"))
    )
    valid_count = "if(last.status = 'SUCCESS', with_value, 0)"
    return (
        commit_counts.join(fold(extract_run_facts(events)), RUN_KEY)
        .groupBy("object_id")
        .agg(
            expr(f"{_VALID_COMMIT} AS commit"),
            expr(f"sum({valid_count}) AS valid_commits"),
            expr(f"sum(commits - {valid_count}) AS ignored_commits"),
        )
        .where("commit IS NOT NULL")
        .selectExpr(
            "object_id",
            "commit.watermark_value",
            "commit.run_id",
            "commit.event_at AS committed_at",
            "valid_commits",
            "ignored_commits",
        )
    )


def get_recent_runs(events: DataFrame, runs_per_object: int) -> DataFrame:
    """Return each object's most recently started runs.

    Each task forwards only its local top N runs per object.
    """
    recency_window = Window.partitionBy("object_id").orderBy(
        desc("started_at"), desc("run_id")
    )
    return (
        aggregate_runs(events)
        .where("started_at IS NOT NULL")
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") <= runs_per_object)
        .withColumn("duration_seconds", _duration_seconds())
        .selectExpr(
            "object_id",
            "recency",
            "run_id",
            "started_at",
            "last.status",
            "duration_seconds",
            "if(last.status = 'SUCCESS', last.rows_written, NULL) AS rows_written",
        )
    )


def find_overlapping_runs(
    events: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Find runs that started while earlier runs of the same object were still active.

    ``blocking_run_id`` is the earliest of those runs. A reverse sweep line over each object's
    timeline avoids a self-join: a run joins the active set at its end and leaves at its start,
    at which point the remaining active runs are the ones it overlaps.
    """
    end_time = least("first_end", col("started_at") + lit(timeout)).alias("ends")
    intervals = (
        fold(extract_run_facts(events))
        .where("started_at IS NOT NULL")
        .select(*RUN_KEY, "started_at", end_time)
    )
    boundaries = checkpoint(intervals).selectExpr(
        *RUN_KEY,
        "started_at",
        "started_at < ends AS lasts",
        "posexplode(array(started_at, ends)) AS (is_end, at)",
    )
    running_aggs = {
        "active_runs": running_sum(expr("if(lasts, 2 * is_end - 1, 0)")),
        "earliest": running_min(
            expr("if(is_end = 1, struct(started_at, run_id), NULL)")
        ),
    }
    sweep_order = [desc("at"), "is_end", desc("run_id")]
    return (
        with_running_aggregates(
            boundaries.where("lasts OR is_end = 0"),
            ["object_id"],
            sweep_order,
            running_aggs,
        )
        .where("is_end = 0 AND active_runs > 0")
        .selectExpr(
            *RUN_KEY, "started_at", "active_runs", "earliest.run_id AS blocking_run_id"
        )
    )


def find_restart_candidates(
    events: DataFrame, now: datetime, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Return objects whose latest run failed or timed out, with the watermark to resume from."""
    runs = aggregate_runs(events).withColumn(
        "run", expr("struct(first.event_at, run_id, last.status)")
    )
    is_past_timeout = col("latest.event_at") < now - timeout
    reasons = {
        "failed": "latest.status = 'FAILED'",
        "timed_out": expr("latest.status = 'RUNNING'") & is_past_timeout,
    }
    candidates = (
        runs.groupBy("object_id")
        .agg(
            expr("max(run) AS latest"),
            expr("max(if(run.status = 'SUCCESS', run, NULL)) AS succeeded"),
            expr(f"{_VALID_COMMIT}.watermark_value AS resume_watermark"),
        )
        .withColumn("reason", first_matching_label(reasons))
        .dropna(subset="reason")
    )
    return (
        lookup_join(runs.select("object_id", "run"), candidates, ["object_id"], "inner")
        .where("succeeded IS NULL OR run > succeeded")
        .groupBy(*candidates.columns)
        .count()
        .selectExpr(
            "object_id",
            "latest.run_id",
            "reason",
            "count AS runs_since_success",
            "succeeded.run_id AS last_success_run_id",
            "resume_watermark",
        )
    )


def build_daily_report(events: DataFrame) -> DataFrame:
    """Summarize run outcomes and rows by source system and UTC date of each run's first event."""
    rows_written = "if(last.status = 'SUCCESS', nvl(last.rows_written, 0), 0)"
    return (
        aggregate_runs(events)
        .groupBy(
            col("first.source_system"), to_utc_date("first.event_at").alias("run_date")
        )
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(last.status = 'SUCCESS') AS succeeded"),
            expr("count_if(last.status = 'FAILED') AS failed"),
            expr("count_if(last.status = 'RUNNING') AS running"),
            expr("count(DISTINCT object_id) AS objects"),
            expr(f"sum({rows_written}) AS rows_written"),
        )
    )


def compute_duration_quantiles(events: DataFrame) -> DataFrame:
    """Return the max and approximate p50 and p95 duration of successful runs per source system."""
    return (
        aggregate_runs(events)
        .where("started_at IS NOT NULL AND last.status = 'SUCCESS'")
        .select("last.source_system", _duration_seconds().alias("seconds"))
        .groupBy("source_system")
        .agg(
            expr("count(*) AS runs"),
            expr("max(seconds) AS max_seconds"),
            expr("percentile_approx(seconds, array(0.5, 0.95), 10000) AS quantiles"),
        )
        .selectExpr("*", "quantiles[0] AS p50_seconds", "quantiles[1] AS p95_seconds")
        .drop("quantiles")
    )


def get_redacted_failures(events: DataFrame, strict: bool = False) -> DataFrame:
    """Return each failure's error message, with secrets redacted before it is truncated."""
    return (
        events.where("event_type = 'FAILED'")
        .withColumn("redacted", redact("error_message", strict))
        .selectExpr(
            "event_id",
            f"left(redacted, {MAX_MESSAGE_LENGTH}) AS redacted_message",
            "NOT redacted <=> error_message AS was_redacted",
            f"nvl(length(redacted), 0) > {MAX_MESSAGE_LENGTH} AS was_cut",
        )
        .distinct()
    )


def _duration_seconds() -> Column:
    """Return an aggregated run's duration in seconds, or null if it is still running."""
    has_ended = expr("last.status != 'RUNNING'")
    return when(has_ended, seconds_between("started_at", "last.event_at"))
