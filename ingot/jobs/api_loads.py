"""Jobs that plan API requests and ingest the responses into bronze.

If a page has multiple responses, the first is used. Each run's ``paging`` report records why
pagination stopped for every request, and which requests ended early on a missing response.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_replace,
    when,
)

from ingot.catalog.planning import build_first_requests
from ingot.errors import QualityError, SourceError
from ingot.functions.documents import split_json_path
from ingot.functions.values import parse
from ingot.jobs import site
from ingot.jobs.site import AS_OF, load_bundled_definition, load_once, create_loader
from ingot.plans.run import Resources
from ingot.plans.schema import LandedColumn
from ingot.sources.api.fetch import Transport
from ingot.sources.api.fleet import ApiFleet
from ingot.sources.api.requests import (
    parse_parameter_files,
    plan_requests,
    query_string,
    request_settings,
)
from ingot.sources.api.source import HttpApi, ResponseLog
from ingot.sources.api.undeclared import UndeclaredField
from ingot.sources.files import DropZone
from ingot.store.bronze import METADATA_COLUMNS

_REQUEST_ID_EXPR = "_request_id AS request_id"
_PAGE_NO_EXPR = "int(_page_no) AS page_no"
_RECORD_NO_EXPR = "int(_record_no) AS record_no"
_HOUR_INDEX_EXPR = "int(_record_no) - 1 AS hour_index"
_PARAMETER_SET_EXPR = "_parameter_set_name AS parameter_set"


def ingest_api_offset_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest metered grid load using offset/limit pagination.

    Pagination stops after the first partial or empty page. Returns the ingested records, including
    the undeclared ``revision_no`` field, which only some records have.
    """
    lineage_exprs = [_REQUEST_ID_EXPR, _PAGE_NO_EXPR, _RECORD_NO_EXPR]
    extra_field = _build_field("revision_no", "bigint", "revisionNo")
    return _load(
        spark, data_dir, output_dir, now, "load_metered", lineage_exprs, extra_field
    )


def ingest_api_numbered_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest nested load forecast records using page-number pagination.

    Pagination stops at the first empty page. Undeclared fields are flattened so that new API
    fields are not lost: ``modelRun.bandMW.low`` becomes ``model_run_band_mw_low``.
    """
    extra_field = _build_field("model_run_band_mw_low", "float", "modelRun.bandMW.low")
    lineage_exprs = [_REQUEST_ID_EXPR, _PAGE_NO_EXPR, _RECORD_NO_EXPR]
    return _load(
        spark, data_dir, output_dir, now, "load_forecast", lineage_exprs, extra_field
    )


def ingest_api_next_link(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest real-time demand using next-link pagination.

    Pagination stops at a broken or already visited link, and unreachable pages are excluded.
    ``hop`` is the page's position in the link chain.
    """
    lineage_exprs = [_REQUEST_ID_EXPR, "int(_page_no) AS hop", _RECORD_NO_EXPR]
    return _load(spark, data_dir, output_dir, now, "load_realtime", lineage_exprs)


def ingest_api_weather_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest each station's weather, exploding parallel arrays into one row per hour.

    The time array determines the row count: shorter arrays are padded with nulls and longer ones
    are truncated. Undeclared arrays, such as ``surface_pressure``, are also ingested.
    """
    extra_field = _build_field(
        "surface_pressure", "float", "hourly.surface_pressure[*]"
    )
    lineage_exprs = [_REQUEST_ID_EXPR, _HOUR_INDEX_EXPR, _PARAMETER_SET_EXPR]
    return _load(
        spark, data_dir, output_dir, now, "weather_forecast", lineage_exprs, extra_field
    )


def fetch_station_weather(
    spark: SparkSession,
    api: HttpApi,
    resources: Resources | None = None,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Fetch and ingest hourly weather for every station in the parameter files of ``api``.

    Requests authenticate with an API key, share one rate limit across a capped number of tasks,
    and are retried with backoff. A failed station is reported without blocking the others.
    """
    definition = load_bundled_definition("weather_forecast")
    bronze_df = load_once(
        create_loader(spark, None, output_dir, resources), definition, now, api
    )
    return bronze_df.selectExpr(
        "_parameter_set_path AS station_file",
        _HOUR_INDEX_EXPR,
        *definition.column_names,
    )


def fetch_catalog_pages(
    catalog_apis: ApiFleet,
    resources: Resources | None = None,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Call every enabled API in the catalog for each parameter row and ingest the raw pages.

    Each definition has its own authentication, rate limit, concurrency cap and retry policy.
    Returns one row per page with its ``attempts`` and ``records``, or a ``problem`` if it failed.
    """
    loader = create_loader(catalog_apis.files.sparkSession, None, output_dir, resources)
    bronze_df = load_once(
        loader, load_bundled_definition("catalog_api_pages"), now, catalog_apis
    )
    return bronze_df.drop("body", *METADATA_COLUMNS)


def poll_meter_readings(
    meter_points_df: DataFrame,
    transports: Iterable[Transport],
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Poll the API for every meter's readings since the stored watermark, once per transport.

    A run with a missing page or no rows is marked as failed in the ledger, ingests nothing and
    does not advance the watermark, so the next run retries from the same point. Returns all
    ingested readings with their run's ``run_id`` and ``updated_since``.
    """
    spark = meter_points_df.sparkSession
    definition = load_bundled_definition("meter_reading_api")
    loader = create_loader(spark, None, output_dir)
    for transport in transports:
        api = HttpApi(
            transport=transport, parameter_tables={"meter_points": meter_points_df}
        )
        with suppress(SourceError, QualityError):
            site.run_next(loader, definition, now, api)
    runs = list((bronze := loader.bronze(definition)).runs())
    lower_bounds = [
        (run["run_id"], datetime.fromisoformat(run["lower_bound"])) for run in runs
    ]
    bronze_df = bronze.read_runs(runs).withColumnRenamed("_ingest_run_id", "run_id")
    lower_bounds_df = site.create_result_df(
        spark, lower_bounds, "run_id string, updated_since timestamp"
    )
    return bronze_df.join(lower_bounds_df, "run_id").select(
        *definition.column_names, *lower_bounds_df.columns
    )


def api_station_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Plan the forecast and archive requests for every weather station.

    Stations with a missing or invalid coordinate get a null URL, and ``problem`` names the column.
    """
    extraction_by_kind = {
        kind: load_bundled_definition(f"weather_{kind}").extraction
        for kind in ("forecast", "archive")
    }
    (parameter_set,) = extraction_by_kind["forecast"]["parameter_sets"]
    station_files_df = DropZone(site.tables(spark, data_dir)["landed_files"]).texts(
        parameter_set
    )
    settings = array(*map(request_settings, extraction_by_kind.values()))
    settings_by_kind = explode(map_from_arrays(lit(list(extraction_by_kind)), settings))
    stations_df = parse_parameter_files(station_files_df, parameter_set["columns"])
    requests_df = plan_requests(
        stations_df.select("*", settings_by_kind.alias("request_kind", "extraction")),
        now,
    )
    url = concat_ws("?", "url", query_string("parameters"))
    return requests_df.select(
        col("source_file_path").alias("file_path"),
        "record_no",
        "request_kind",
        regexp_replace("source_file_name", r"\.csv\z", "").alias("set_name"),
        *(
            parse(f"context.{name}", "float").alias(name)
            for name in ("latitude", "longitude")
        ),
        when(isnull("problem"), url).alias("request_url"),
        "problem",
    )


def api_request_plan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Preview the first request for each API definition in the catalog.

    Dates, counters and templates are resolved without sending any requests. ``missing_required``
    flags required parameters that would be empty.
    """
    return build_first_requests(
        site.read_catalog_definitions(spark, data_dir, "api"), now
    )


def _build_field(name: str, declared_type: str, json_path: str) -> UndeclaredField:
    return UndeclaredField(
        name,
        declared_type,
        keys=split_json_path(json_path),
        in_list=json_path.endswith("[*]"),
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    now: datetime,
    feed: str,
    lineage_exprs: list[str],
    *extra_fields: UndeclaredField,
) -> DataFrame:
    """Ingest a feed and return its rows, including ``extra_fields`` even if no page has them."""
    definition = load_bundled_definition(feed)
    response_log = ResponseLog(site.tables(spark, data_dir)["api_responses"])
    loader = create_loader(spark, data_dir, output_dir)
    result = site.run_next(loader, definition, now, response_log)
    bronze_df = loader.landed(definition, result)
    names_by_path = {
        tuple(path): name
        for name, path in result.manifest.get("field_paths", {}).items()
    }
    fields_by_name = {field.name: field for field in bronze_df.schema}
    extra_cols = (
        LandedColumn(
            field.name,
            field.type,
            fields_by_name.get(names_by_path.get(tuple(field.place))),
        ).typed()
        for field in extra_fields
    )
    return bronze_df.select(
        *map(expr, lineage_exprs), *definition.column_names, *extra_cols
    )
