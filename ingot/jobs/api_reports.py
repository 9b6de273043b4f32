"""Reports on ingested API responses, covering request outcomes and payload contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_json

from ingot.functions.documents import extract_text
from ingot.jobs.site import load_bundled_definition, tables
from ingot.operators.keyed import with_column_computed_once, latest, union_by_name
from ingot.sources.api import fields, paging, traffic
from ingot.sources.api.records import explode_page_records, extract_typed_columns
from ingot.sources.api.rows import record_path
from ingot.sources.api.series import SeriesLayout

# Maps each load feed's column names to their names in the unified table.
LOAD_FEEDS = {
    "load_metered": {
        "datetime_beginning_utc": "start_utc",
        "zone": "zone",
        "mw": "load_mw",
        "is_verified": "is_verified",
    },
    "load_forecast": {
        "start_utc": "start_utc",
        "local_resource_zone": "zone",
        "load_forecast": "load_mw",
        "region": "region",
    },
    "load_realtime": {
        "start_utc": "start_utc",
        "local_resource_zone": "zone",
        "load_mw": "load_mw",
    },
}


def api_pagination_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each paginated extraction stopped, and whether it is complete.

    An extraction that ended on an empty or partial page is complete. One that hit a missing page,
    an invalid page or the page limit has probably lost records and should be rerun.
    """
    responses_df = tables(spark, data_dir)["api_responses"]
    summary_dfs = []
    for feed in ("load_metered", "load_forecast"):
        definition = load_bundled_definition(feed)
        pagination = paging.Pagination.declared_in(definition.extraction)
        summary_df = pagination.walks(
            responses_df.where(col("feed") == feed), record_path(definition)
        )
        summary_dfs.append(summary_df.withColumn("feed", lit(feed)))
    stop_cols = ["stop_page", "stop_reason"]
    count_cols = ["pages_taken", "records_taken", "pages_ignored"]
    return union_by_name(summary_dfs).select(
        "feed", "request_id", *stop_cols, *count_cols, "complete"
    )


def api_retry_outcomes(
    spark: SparkSession, data_dir: str, retry_count: int = 3
) -> DataFrame:
    """Simulate a retry policy against the logged attempts for every page.

    Returns each page request's outcome under the policy, attempts used, excess attempts and
    backoff time in seconds. Vary ``retry_count`` to tune the policy.
    """
    return traffic.retry_outcomes(tables(spark, data_dir)["api_responses"], retry_count)


def api_rate_limit_audit(
    spark: SparkSession, data_dir: str, limit_per_minute: int = 60
) -> DataFrame:
    """Audit each feed's logged calls against its rate limit, by day.

    Returns the total calls, the calls that were throttled or sent too early, and the peak minute.
    """
    return traffic.rate_limit_audit(
        tables(spark, data_dir)["api_responses"], limit_per_minute
    )


def api_flatten_records(
    spark: SparkSession, data_dir: str, feed: str = "load_forecast"
) -> DataFrame:
    """Flatten a feed's records into one row per scalar field, regardless of their structure.

    This long format needs no fixed schema, which suits feeds with schema drift.
    """
    pages_df = _read_successful_responses(spark, data_dir, feed).select(
        "response_id", "body"
    )
    return fields.flatten(pages_df, record_path(load_bundled_definition(feed)))


def api_discover_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover each load feed's fields, their types and when they were seen.

    Use this to draft the schema of a new feed or detect schema drift in an existing one.
    """
    field_type_dfs = (
        fields.field_kinds(
            _read_successful_responses(spark, data_dir, feed).select(
                "feed", "fetched_at", "body"
            ),
            record_path(load_bundled_definition(feed)),
        )
        for feed in LOAD_FEEDS
    )
    return fields.summarize_fields(union_by_name(field_type_dfs), "feed")


def api_capture_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each forecast record's unmapped top-level fields as JSON.

    Unlike flattening, this preserves arrays and empty objects, so no source data is lost.
    """
    definition = load_bundled_definition("load_forecast")
    pages_df = _read_successful_responses(spark, data_dir, "load_forecast")
    records_df = explode_page_records(
        pages_df, record_path(definition), definition.columns, definition.columns
    )
    return (
        with_column_computed_once(records_df, "unmapped", col("_unmapped"))
        .where("size(unmapped) > 0")
        .select(
            "response_id",
            col("_record_no").alias("record_no"),
            extract_text("_record", "localResourceZone").alias("local_resource_zone"),
            expr("array_join(sort_array(map_keys(unmapped)), ',') AS unmapped_keys"),
            to_json("unmapped").alias("unmapped_payload"),
        )
    )


def api_weather_daily_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich hourly weather rows with the daily radiation sum and the response's current value.

    Days are deduplicated within each response, and hourly rows with no matching day are kept.
    """
    definition = load_bundled_definition("weather_archive")
    responses_df = _read_successful_responses(spark, data_dir, "weather")
    pages_df = paging.get_visited_pages(
        responses_df, paging.paginate_single_page(responses_df)
    ).select("request_id", "body")
    hourly_df = SeriesLayout().rows(pages_df, "request_id", definition.columns)
    return hourly_df.selectExpr(
        "request_id", "_record_no - 1 AS hour_index", *definition.column_names
    )


def api_union_load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three load feeds and keep the latest record per feed, hour and zone.

    Columns missing from a feed are null. ``deliveries`` counts the records received for each key.
    """
    order_cols = ["fetched_at", "response_id", "_record_no"]
    feed_dfs = []
    for feed, column_mapping in LOAD_FEEDS.items():
        definition = load_bundled_definition(feed)
        columns = [
            column for column in definition.columns if column.name in column_mapping
        ]
        records_df = explode_page_records(
            _read_successful_responses(spark, data_dir, feed),
            record_path(definition),
            columns,
        )
        rename_exprs = (
            f"{source} AS {target}" for source, target in column_mapping.items()
        )
        feed_dfs.append(
            extract_typed_columns(records_df, columns).selectExpr(
                "feed", *rename_exprs, *order_cols
            )
        )
    key_cols = ["feed", "start_utc", "zone"]
    valid_df = union_by_name(feed_dfs).dropna(subset=key_cols)
    return latest(valid_df, key_cols, order_cols, expr("count(*) AS deliveries")).drop(
        *order_cols
    )


def _read_successful_responses(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    responses_df = tables(spark, data_dir)["api_responses"]
    return responses_df.where(paging.SUCCESS_CONDITION).where(col("feed") == feed)
