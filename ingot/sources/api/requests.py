"""Planning requests as rows: templates, runtime parameters and parameter sets."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    create_map,
    date_add,
    date_format,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    map_entries,
    map_from_arrays,
    nullifzero,
    nvl,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from ingot.functions.names import normal_name
from ingot.functions.text import (
    cell,
    first_matching_label,
    flag,
    quoted,
    string_array_literal,
)
from ingot.functions.times import to_utc_ntz
from ingot.functions.values import parse
from ingot.plans.settings import parse_bool
from ingot.sources.delimited import Dialect, read_columns

# The settings of an extraction from which its requests are built.
REQUEST_SETTINGS = {
    "base_url": "string",
    "endpoint": "string",
    "pagination": "struct<start:bigint>",
    "use_parameter_timezones": "boolean",
    "query_parameters": "map<string,struct<value_template:string,type:string,required:boolean>>",
    "runtime_parameters": (
        "array<struct<name:string,default_strategy:string,default_value:string,"
        "offset_days:int,format:string,timezone:string>>"
    ),
}
_MISSING_REQUIRED = "exists(parameters, one -> one.required IS TRUE AND one.value = '')"
_RUNTIME_PREFIX = "runtime."


def request_settings(extraction: Mapping[str, Any]) -> Column:
    """One definition's ``REQUEST_SETTINGS`` as a constant."""
    settings = {name: extraction.get(name) for name in REQUEST_SETTINGS}
    schema = ", ".join(f"{name} {kind}" for name, kind in REQUEST_SETTINGS.items())
    return from_json(lit(json.dumps(settings, default=str)), schema)


def plan_requests(
    rows: DataFrame, now: datetime, counter: str | None = None
) -> DataFrame:
    """Add the ``url``, the query ``parameters`` and ``missing_required`` of each row's request.

    A row has the ``extraction`` settings, and may have a ``context`` that maps runtime names to
    the values of a parameter set. The page counter takes its first value, or the text ``counter``.
    """
    context = (
        col("context") if "context" in rows.columns else expr("map('', string(NULL))")
    )
    first_page = expr("string(coalesce(nullif(extraction.pagination.start, 0), 1))")

    def runtime_value(parameter: Column) -> Column:
        strategy = parameter["default_strategy"]
        name = parameter["name"]
        value = (
            when(
                strategy.isin("current_date", "days_ahead", "yesterday"),
                _day(parameter, now),
            )
            .when(strategy == "pagination_counter", counter or first_page)
            .when(strategy == "parameter_set_value", context[name])
        )
        return struct(
            concat(lit("{"), name, lit("}")).alias("placeholder"),
            coalesce(value, parameter["default_value"], lit("")).alias("text"),
        )

    def query_parameter(entry: Column) -> Column:
        settings = entry["value"]
        text = _render_template(nvl(settings["value_template"], lit("")))
        is_boolean = lower(settings["type"]) == "boolean"
        value = when(is_boolean, flag(text, False).cast("string")).otherwise(text)
        return struct(
            entry["key"].alias("name"),
            value.alias("value"),
            settings["required"].alias("required"),
        )

    base = rtrim("extraction.base_url", lit("/"))
    endpoint = ltrim(_render_template("extraction.endpoint"), lit("/"))
    declared = transform(map_entries("extraction.query_parameters"), query_parameter)
    return (
        rows.withColumn(
            "_values", transform("extraction.runtime_parameters", runtime_value)
        )
        .withColumns(
            {
                "url": concat(base, lit("/"), endpoint),
                "parameters": nvl(declared, array()),
            }
        )
        .withColumn("missing_required", expr(_MISSING_REQUIRED))
        .drop("_values")
    )


def query_string(parameters: Column | str) -> Column:
    """Planned parameters as ``name=value`` joined by ``&``, unescaped, for reports."""
    pairs = transform(parameters, lambda one: concat_ws("=", one["name"], one["value"]))
    return array_join(pairs, "&")


def extract_placeholders(template: Column) -> Column:
    """The names in braces that a template holds."""
    return regexp_extract_all(template, lit(r"\{([^{}]+)\}"))


def parse_parameter_files(
    file_texts: DataFrame, mappings: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """One row per record of parameter-set files, with its ``context`` and its ``problem``.

    Each mapping gives a ``column_name``, the runtime name that it ``maps_to``, and optionally a
    ``type`` and whether it is ``required``. A value that does not fit its type counts as missing;
    ``problem`` names the first required column that is.
    """
    used = [m for m in mappings if str(m.get("maps_to")).startswith(_RUNTIME_PREFIX)]
    names = list(dict.fromkeys(normal_name(mapping["column_name"]) for mapping in used))
    values, missing = {}, {}
    for mapping in used:
        text = cell(quoted(normal_name(mapping["column_name"])))
        value = when(isnotnull(parse(text, mapping.get("type") or "string")), text)
        values[mapping["maps_to"].removeprefix(_RUNTIME_PREFIX)] = value
        if parse_bool(mapping.get("required", False)):
            missing[mapping["column_name"]] = isnull(value)
    context = create_map(
        *(part for name, v in values.items() for part in (lit(name), v))
    )
    return read_columns(file_texts, Dialect(), names).select(
        "source_file_path",
        "source_file_name",
        col("_record_no").alias("record_no"),
        context.cast("map<string,string>").alias("context"),
        first_matching_label(missing).cast("string").alias("problem"),
    )


def parse_parameter_table(
    table: DataFrame, mappings: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Like ``parameter_rows``, for each different row of a table's mapped columns.

    Values are sent exactly as they are. A row that is blank in a ``required`` column asks for
    nothing.
    """
    values = {}
    for mapping in (
        m for m in mappings if str(m.get("maps_to")).startswith(_RUNTIME_PREFIX)
    ):
        value = col(quoted(mapping["column_name"])).cast("string")
        values[mapping["maps_to"].removeprefix(_RUNTIME_PREFIX)] = value
        if parse_bool(mapping.get("required", False)):
            table = table.where(isnotnull(cell(value)))
    different = table.select(array(*values.values()).alias("values")).distinct()
    context = map_from_arrays(string_array_literal(values), "values").alias("context")
    return different.select(context, expr("string(NULL) AS problem"))


def _day(parameter: Column, now: datetime) -> Column:
    """The run's date, moved by the parameter's offset and written in its format."""
    own_zone = when(col("extraction.use_parameter_timezones"), parameter["timezone"])
    zone = nvl(own_zone, lit("UTC"))
    today = convert_timezone(lit("UTC"), zone, to_utc_ntz(lit(now))).cast("date")
    default_offset = when(parameter["default_strategy"] == "yesterday", -1).otherwise(0)
    day = date_add(today, nvl(nullifzero(parameter["offset_days"]), default_offset))
    text = nvl(parameter["format"], lit("yyyy-MM-dd"))
    for pattern, spellings in {"yyyy": "yyyy|YYYY", "MM": "MM", "dd": "dd|DD"}.items():
        text = regexp_replace(text, spellings, date_format(day, pattern))
    return text


def _render_template(template: Column | str) -> Column:
    """The template with each known placeholder replaced by its text from ``_values``."""

    def fill(piece: Column) -> Column:
        found = F.filter("_values", lambda value: value["placeholder"] == piece)
        return nvl(try_element_at(found, lit(-1))["text"], piece)

    return array_join(transform(split(template, r"(?=\{)|(?<=\})"), fill), "")
