"""Audit logged API calls against the retry policy and the rate limit."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, row_number

from ingot.sources.api.fetch import NON_RETRYABLE_STATUSES, backoff_seconds


def retry_outcomes(attempts: DataFrame, retry_count: int) -> DataFrame:
    """Classify each page request's retry outcome as success, refused, exhausted or unfinished.

    Spark applies the per-page attempt limit in each task before the shuffle, so a page with
    unbounded retries does not cause skew.
    """
    page_keys = ["request_id", "request_url"]
    max_attempts = retry_count + 1
    attempt_window = Window.partitionBy(*page_keys).orderBy("fetched_at", "response_id")
    outcome_sql = f"""
        CASE
            WHEN status_code BETWEEN 200 AND 399 THEN 'success'
            WHEN status_code IN {NON_RETRYABLE_STATUSES} THEN 'refused'
            WHEN attempt = {max_attempts} THEN 'exhausted'
        END"""
    attempt_sql = "struct(attempt, outcome, status_code)"
    final_attempts = (
        attempts.withColumn("attempt", row_number().over(attempt_window))
        .where(f"attempt <= {max_attempts}")
        .withColumn("outcome", expr(outcome_sql))
        .groupBy(*page_keys)
        .agg(
            expr(
                f"coalesce(min(if(outcome IS NULL, NULL, {attempt_sql})), max({attempt_sql})) AS last"
            )
        )
    )
    cumulative_backoff = lit(
        list(accumulate(map(backoff_seconds, range(1, max_attempts)), initial=0))
    )
    return final_attempts.join(attempts.groupBy(*page_keys).count(), page_keys).select(
        *page_keys,
        expr("coalesce(last.outcome, 'unfinished') AS outcome"),
        expr("last.attempt AS attempts_used"),
        expr("last.status_code AS final_status"),
        expr("int(count - last.attempt) AS surplus_attempts"),
        element_at(cumulative_backoff, col("last.attempt")).alias("backoff_seconds"),
    )


def rate_limit_audit(calls: DataFrame, limit_per_minute: int) -> DataFrame:
    """Report total, throttled and early calls and the peak per-minute rate by feed and UTC day.

    A call is early if it follows the same request's previous call by less than the minimum
    interval implied by the rate limit. To avoid a sort, calls are grouped into time buckets one
    interval wide. Every call after the first in a bucket is early, and the first is compared
    with the last call in the previous bucket.
    """
    interval_micros = 60_000_000 // limit_per_minute
    call_times = calls.selectExpr(
        "feed", "request_id", "status_code", "unix_micros(fetched_at) AS at"
    )
    bucket_sql = f"(at - pmod(at, {interval_micros})) DIV {interval_micros}"
    on_time_calls = (
        call_times.selectExpr("*", "explode(array(true, false)) AS own")
        .groupBy("feed", "request_id", expr(f"{bucket_sql} + if(own, 0, 1)"))
        .agg(
            expr("min(if(own, at, NULL)) AS at"),
            expr("max(if(own, NULL, at)) AS previous"),
        )
        .where(
            f"at IS NOT NULL AND (previous IS NULL OR at - previous >= {interval_micros})"
        )
        .selectExpr("feed", "at", "0 AS calls", "0 AS throttled", "1 AS on_time")
    )
    all_calls = call_times.selectExpr(
        "feed", "at", "1 AS calls", "int(status_code <=> 429)", "0"
    )
    return (
        on_time_calls.union(all_calls)
        .groupBy("feed", expr("(at - pmod(at, 60000000)) DIV 60000000 AS minute"))
        .agg(*(F.sum(name).alias(name) for name in ("calls", "throttled", "on_time")))
        .groupBy(
            "feed", expr("date_from_unix_date(int(floor(minute / 1440))) AS fetch_date")
        )
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(throttled) AS throttled_calls"),
            expr("sum(calls - on_time) AS too_early_calls"),
            expr("max(calls) AS peak_per_minute"),
        )
        .withColumn("over_limit", col("peak_per_minute") > limit_per_minute)
    )
