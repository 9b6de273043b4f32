"""Reference implementations of the jobs that process landed API responses."""

import re
from itertools import count

from tests.brute_force.values import (
    INVALID,
    JsonNumber,
    base_name,
    get_nested,
    document,
    extract_fields,
    first_true_label,
    group_by,
    scalar,
    typed,
)

RECORD_KEYS = {
    "load_metered": "items",
    "load_forecast": "data",
    "load_realtime": "data",
}
MAPPED_KEYS = ("timeInterval", "region", "localResourceZone", "loadForecast", "init")
HOURLY_FIELDS = """temperature_2m relative_humidity_2m dew_point_2m precipitation rain snowfall cloud_cover
    cloud_cover_low cloud_cover_mid cloud_cover_high wind_speed_10m apparent_temperature
    shortwave_radiation surface_pressure""".split()


def attempts(tables, feed):
    feed_rows = (row for row in tables["api_responses"] if row.feed == feed)
    return sorted(feed_rows, key=lambda row: row.response_id)


def requests(tables, feed):
    return group_by(attempts(tables, feed), lambda row: row.request_id).items()


def first_response_per_page(rows, key):
    responses_by_page = group_by((row for row in rows if row.status_code == 200), key)
    return {
        page: group[0] for page, group in responses_by_page.items() if page is not None
    }


def records(response):
    payload = get_nested(document(response.body), RECORD_KEYS[response.feed])
    items = payload if isinstance(payload, list) else [payload]
    return list(enumerate((item for item in items if isinstance(item, dict)), 1))


def all_records(tables, feed):
    for response in attempts(tables, feed):
        for record_no, record in (
            records(response) if response.status_code == 200 else ()
        ):
            yield response, record_no, record


def walks(tables, feed):
    """Yield each request's ID, pages read, stop page, stop reason and successful page count."""
    for request_id, rows in requests(tables, feed):
        responses = first_response_per_page(rows, lambda row: row.page_no)
        pages_read = []
        for page_no in count(1):
            if page_no not in responses:
                reason = "missing_page"
                break
            pages_read.append(page := responses[page_no])
            stop_conditions = {
                "invalid_json": document(page.body) is INVALID,
                "empty_page": not records(page),
                "short_page": feed == "load_metered"
                and len(records(page)) < (page.page_size or 0),
                "max_pages": page_no == 1000,
            }
            if reason := first_true_label(stop_conditions):
                break
        yield request_id, pages_read, page_no, reason, len(responses)


def api_pagination_stop(tables):
    for feed in ("load_metered", "load_forecast"):
        for request_id, pages, page_no, reason, n_fetched in walks(tables, feed):
            counts = (
                len(pages),
                sum(len(records(page)) for page in pages),
                n_fetched - len(pages),
            )
            yield feed, request_id, page_no, reason, *counts, reason in (
                "empty_page",
                "short_page",
            )


def paged_records(tables, feed, schema):
    for request_id, pages, *_ in walks(tables, feed):
        for page in pages:
            for record_no, record in records(page):
                yield request_id, page.page_no, record_no, *extract_fields(
                    record, schema
                )


def ingest_api_offset_pages(tables):
    schema = dict.fromkeys(
        ("datetime_beginning_utc", "datetime_beginning_ept"), "timestamp"
    )
    schema |= dict.fromkeys(("mkt_region", "zone", "load_area"), "string")
    schema |= {"mw": "float", "is_verified": "boolean", "revisionNo": "bigint"}
    return paged_records(tables, "load_metered", schema)


def ingest_api_numbered_pages(tables):
    schema = dict.fromkeys(("timeInterval.start", "timeInterval.end"), "timestamp")
    schema |= dict.fromkeys(("timeInterval.resolution", "timeInterval.value"), "string")
    schema |= {
        "region": "string",
        "localResourceZone": "string",
        "loadForecast": "float",
    }
    schema |= {"init": "date", "modelRun.bandMW.low": "float"}
    return paged_records(tables, "load_forecast", schema)


def ingest_api_next_link(tables):
    schema = {
        "timeInterval.start": "timestamp",
        "localResourceZone": "string",
        "load": "float",
    }
    for request_id, rows in requests(tables, "load_realtime"):
        unvisited = first_response_per_page(rows, lambda row: row.request_url)
        url = rows[0].request_url
        for hop in range(1, 1001):
            if type(url) is not str or url not in unvisited:
                break
            page = unvisited.pop(url)
            for record_no, record in records(page):
                yield request_id, hop, record_no, *extract_fields(record, schema)
            url = get_nested(document(page.body), "next")


def listed(payload, path):
    values = get_nested(payload, path)
    return values if isinstance(values, list) else []


def float_at_index(payload, path, idx):
    return next(
        (scalar(value, "float") for value in listed(payload, path)[idx : idx + 1]), None
    )


def hours(tables):
    for response in first_response_per_page(
        attempts(tables, "weather"), lambda row: row.request_id
    ).values():
        payload = document(response.body)
        for idx, time in enumerate(map(scalar, listed(payload, "hourly.time"))):
            yield response, payload, idx, typed(
                time, "timestamp"
            ), time and time.partition("T")[0]


def ingest_api_weather_series(tables):
    station_schema = dict.fromkeys(("latitude", "longitude", "elevation"), "float")
    station_schema["timezone"] = "string"
    for response, payload, idx, start, day in hours(tables):
        lineage = response.request_id, idx, response.parameter_set
        series = (
            float_at_index(payload, f"hourly.{name}", idx) for name in HOURLY_FIELDS
        )
        yield *lineage, typed(day, "date"), start, *extract_fields(
            payload, station_schema
        ), *series


def api_weather_daily_join(tables):
    for response, payload, idx, start, day in hours(tables):
        days = list(map(scalar, listed(payload, "daily.time")))
        radiation = None
        if day is not None and day in days:
            radiation = float_at_index(
                payload, "daily.shortwave_radiation_sum", days.index(day)
            )
        temperature = float_at_index(payload, "hourly.temperature_2m", idx)
        current_temperature = scalar(
            get_nested(payload, "current.apparent_temperature"), "float"
        )
        yield response.request_id, idx, start, temperature, radiation, current_temperature


def iter_leaf_fields(record, parent_keys=()):
    for key, value in record.items():
        if isinstance(value, dict):
            yield from iter_leaf_fields(value, (*parent_keys, key))
        else:
            yield (*parent_keys, key), value


def kind_of(value):
    return {JsonNumber: "number", str: "string", bool: "boolean", list: "list"}.get(
        type(value), "null"
    )


def api_flatten_records(tables):
    for response, record_no, record in all_records(tables, "load_forecast"):
        flattened = {}
        for keys, value in iter_leaf_fields(record):
            flat_name = re.sub(
                "([a-z0-9])([A-Z])", r"\1_\2", "_".join(keys).replace(".", "_")
            )
            if kind_of(value) != "list":
                flattened.setdefault(base_name(flat_name), value)
        for name, value in flattened.items():
            values = (
                (None, float(value))
                if kind_of(value) == "number"
                else (scalar(value), None)
            )
            yield response.response_id, record_no, name, kind_of(value), *values


def api_discover_fields(tables):
    for feed in RECORD_KEYS:
        leaf_fields = [
            (".".join(keys), value, response.fetched_at)
            for response, _, record in all_records(tables, feed)
            for keys, value in iter_leaf_fields(record)
        ]
        for path, group in group_by(leaf_fields, lambda leaf: leaf[0]).items():
            _, values, times = zip(*group, strict=True)
            non_null_values = [value for value in values if value is not None]
            data_types = set(map(kind_of, non_null_values)) or {"string"}
            data_type = data_types.pop() if len(data_types) == 1 else "mixed"
            if data_type == "number":
                data_type = (
                    "float"
                    if re.search("[.eE]", "".join(non_null_values))
                    else "bigint"
                )
            yield feed, path, len(values), values.count(None), data_type, min(
                times
            ), max(times)


def api_capture_unmapped(tables):
    """Yield unmapped fields as a parsed object, as JSON spacing and key order are unspecified."""
    for response, record_no, record in all_records(tables, "load_forecast"):
        if unmapped := {
            key: value for key, value in record.items() if key not in MAPPED_KEYS
        }:
            zone = scalar(record.get("localResourceZone"))
            yield response.response_id, record_no, zone, ",".join(
                sorted(unmapped)
            ), unmapped


def get_latest_records(tables, feed, start, zone):
    """Yield each (hour, zone) key with its latest record, source response and record count."""
    records_by_key = group_by(
        all_records(tables, feed),
        lambda item: extract_fields(item[2], {start: "timestamp", zone: "string"}),
    )
    for key, group in records_by_key.items():
        if None not in key:
            group.sort(
                key=lambda item: (item[0].fetched_at, item[0].response_id, item[1])
            )
            response, _, record = group[-1]
            yield key, record, response, len(group)


def api_union_load_feeds(tables):
    metered = get_latest_records(
        tables, "load_metered", "datetime_beginning_utc", "zone"
    )
    for key, record, _, record_count in metered:
        values = extract_fields(record, {"mw": "float", "is_verified": "boolean"})
        yield "load_metered", *key, *values, None, record_count
    for feed, load_field in (
        ("load_forecast", "loadForecast"),
        ("load_realtime", "load"),
    ):
        latest_records = get_latest_records(
            tables, feed, "timeInterval.start", "localResourceZone"
        )
        for key, record, _, record_count in latest_records:
            region = scalar(record.get("region")) if feed == "load_forecast" else None
            yield feed, *key, scalar(
                record.get(load_field), "float"
            ), None, region, record_count


def stream_api_responses(tables):
    schema = {"load_area": "string", "mw": "float", "is_verified": "boolean"}
    metered = get_latest_records(
        tables, "load_metered", "datetime_beginning_utc", "zone"
    )
    for key, record, response, _ in metered:
        yield *key, *extract_fields(record, schema), response.fetched_at
