"""Parse API pages that encode a time series as parallel arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    min_by,
    nvl,
    posexplode,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
)

from ingot.functions.documents import (
    Path,
    parse_document,
    split_json_path,
    extract_text,
    extract_value,
)
from ingot.functions.text import quoted, string_array_literal
from ingot.functions.values import parse
from ingot.operators.keyed import lookup_join
from ingot.plans.definition import DeclaredColumn
from ingot.plans.schema import parse_columns
from ingot.sources.api.records import parse_json_for_columns


@dataclass(frozen=True)
class SeriesLayout:
    """JSON paths to a page's arrays. ``metadata_paths`` lists undeclared scalars to ingest."""

    time_path: str = "$.hourly.time[*]"
    array_parent_path: str = "$.hourly"
    daily_parent_path: str = "$.daily"
    metadata_paths: tuple[str, ...] = ()

    def rows(
        self, pages: DataFrame, page_id_column: str, columns: Sequence[DeclaredColumn]
    ) -> DataFrame:
        """Explode each ``body`` into one row per timestamp, with ``_record_no`` and typed columns.

        A column's JSON path determines how it is extracted. Scalars are repeated on every row.
        Arrays are aligned by position and padded with nulls. Daily arrays are joined on the
        row's date, and the daily time array maps to that date itself.
        """
        daily_parent = split_json_path(self.daily_parent_path)
        scalar_columns = [column for column in columns if not column.is_json_list]
        array_columns = [column for column in columns if column.is_json_list]
        daily_columns = [
            column
            for column in array_columns
            if split_json_path(column.json_path)[:-1] == daily_parent
        ]
        date_columns = [
            column
            for column in daily_columns
            if split_json_path(column.json_path)[-1] == "time"
        ]

        parsed_df = pages.withColumn(
            "_page", parse_json_for_columns(columns, "body")
        ).drop("body")
        scalars_df = parsed_df.withColumns(
            {c.name: extract_text("_page", c.json_path, c.type) for c in scalar_columns}
        )
        positional_columns = [
            column for column in array_columns if column not in daily_columns
        ]
        df = _explode_series(
            parse_columns(scalars_df, scalar_columns),
            self.time_path,
            positional_columns,
        )
        day = substring_index("_time", "T", 1)
        df = parse_columns(
            df.withColumns({"_day": day} | {c.name: day for c in date_columns}),
            date_columns,
        )
        if daily_value_columns := [
            column for column in daily_columns if column not in date_columns
        ]:
            daily_df = _explode_series(
                parsed_df.select(page_id_column, "_page"),
                (*daily_parent, "time"),
                daily_value_columns,
            )
            grouped_by_day = daily_df.dropna(subset="_time").groupBy(
                page_id_column, col("_time").alias("_day")
            )
            first_values = (
                min_by(c.name, "_record_no").alias(c.name) for c in daily_value_columns
            )
            df = lookup_join(
                df, grouped_by_day.agg(*first_values), [page_id_column, "_day"]
            )
        return df.drop("_time", "_day")

    def field_kinds(self, pages: DataFrame) -> DataFrame:
        """Infer ``keys`` and ``kind`` for each page's arrays (``in_list``) and metadata fields."""
        parent_keys = string_array_literal(split_json_path(self.array_parent_path))

        def describe_field(keys: Column, value: Column, in_list: bool) -> Column:
            schema = schema_of_variant(value).alias("shape")
            return struct(keys.alias("keys"), lit(in_list).alias("in_list"), schema)

        array_fields = transform(
            map_entries(
                extract_value("_page", self.array_parent_path, "map<string,variant>")
            ),
            lambda entry: describe_field(
                array_append(parent_keys, entry["key"]), entry["value"], True
            ),
        )
        metadata_fields = [
            describe_field(
                string_array_literal(split_json_path(path)),
                extract_value("_page", path),
                False,
            )
            for path in self.metadata_paths
        ]
        kind_sql = """
            CASE regexp_extract(coalesce(shape, 'VOID'), '^(?:ARRAY<)?([A-Z]+)')
                WHEN 'VOID' THEN 'null'
                WHEN 'BIGINT' THEN 'bigint'
                WHEN 'DECIMAL' THEN 'float'
                WHEN 'DOUBLE' THEN 'float'
                WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'string'
            END"""
        return (
            pages.withColumn("_page", parse_document("body"))
            .select(inline(concat(array_fields, array(*metadata_fields))))
            .where("NOT in_list OR startswith(shape, 'ARRAY')")
            .selectExpr("keys", "in_list", f"{kind_sql} AS kind")
        )


def _explode_series(
    pages: DataFrame, time_path: Path, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Explode each ``_page`` into one row per ``_time``, aligning array values by position."""
    numeric_columns = [
        column for column in columns if column.type in ("float", "decimal")
    ]
    text_columns = [column for column in columns if column not in numeric_columns]
    arrays = {"_time": _extract_string_array(time_path, "timestamp")}
    arrays |= {
        column.name: _extract_string_array(column.json_path, column.type)
        for column in text_columns
    }
    arrays |= {
        column.name: expr(f"_numbers[{i}]") for i, column in enumerate(numeric_columns)
    }
    numeric_variants = array(
        *(extract_value("_page", column.json_path) for column in numeric_columns)
    )
    ordered_names = map(quoted, ["_time", *(column.name for column in columns)])
    time_steps = F.slice(arrays_zip(*ordered_names), 1, size("_time"))
    passthrough_columns = [quoted(name) for name in pages.columns if name != "_page"]
    df = (
        pages.withColumn(
            "_numbers", transform(numeric_variants.cast("array<variant>"), _numbers)
        )
        .withColumns(arrays)
        .select(
            *passthrough_columns, posexplode(time_steps).alias("_position", "_step")
        )
        .selectExpr(*passthrough_columns, "_position + 1 AS _record_no", "_step.*")
    )
    return parse_columns(df, text_columns)


def _numbers(values: Column) -> Column:
    """Parse an array as doubles, with a bulk fast path for the usual numbers-and-nulls case."""
    bulk_parsed = from_json(
        to_json(values), "array<double>", {"allowNonNumericNumbers": "false"}
    )
    strings = extract_value(values, (), "array<string>")
    return coalesce(
        bulk_parsed, transform(strings, lambda text: parse(text, "float")), array()
    )


def _extract_string_array(path: Path, declared_type: str) -> Column:
    if declared_type == "string":
        values = transform(
            extract_value("_page", path, "array<variant>"),
            lambda v: extract_text(v, ()),
        )
    else:
        values = extract_value("_page", path, "array<string>")
    return nvl(values, array())
