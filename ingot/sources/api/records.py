"""Extract typed rows from API pages that contain a list of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    expr,
    map_filter,
    posexplode,
    to_json,
)

from ingot.functions.documents import (
    Path,
    parse_document,
    parse_records,
    split_json_path,
    extract_records,
    extract_text,
    extract_value,
)
from ingot.functions.text import quoted, string_array_literal
from ingot.plans.definition import DeclaredColumn
from ingot.plans.schema import parse_columns


def parse_json_for_columns(
    columns: Sequence[DeclaredColumn], json_col: Column | str
) -> Column:
    """Parse a JSON string into a document from which the declared columns can be extracted."""
    return parse_document(json_col, _string_column_paths(columns))


def explode_page_records(
    pages_df: DataFrame,
    record_path: Path,
    columns: Sequence[DeclaredColumn],
    mapped_cols: Sequence[DeclaredColumn] | None = None,
) -> DataFrame:
    """Replace each page's ``body`` with one row per ``_record`` and its 1-based ``_record_no``.

    If ``mapped_cols`` is given, the ``_unmapped`` map holds the top-level fields that none of those
    columns reference. These fields are parsed separately so that their numbers stay unquoted.
    """
    documents = {"_record": parse_json_for_columns(columns, "body")}
    if mapped_cols is not None:
        documents["_unmapped"] = parse_document("body")
    record_array = arrays_zip(
        *(extract_records(name, record_path).alias(name) for name in documents)
    )
    page_cols = [quoted(name) for name in pages_df.columns if name != "body"]
    records_df = (
        pages_df.withColumns(documents)
        .select(*page_cols, posexplode(record_array).alias("_at", "_found"))
        .selectExpr(*page_cols, "_at + 1 AS _record_no", "_found.*")
    )
    return (
        records_df
        if mapped_cols is None
        else records_df.withColumn("_unmapped", _unmapped_fields(mapped_cols))
    )


def extract_typed_columns(
    records_df: DataFrame, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Replace ``_record`` with the value at each column's JSON path, cast to its declared type."""
    text_cols = [
        _text("_record", column.json_path, column).alias(column.name)
        for column in columns
    ]
    return parse_columns(records_df.select("*", *text_cols).drop("_record"), columns)


def extract_typed_page_records(
    pages_df: DataFrame, record_path: Path, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Extract typed records from pages, parsing only the keys that the columns reference.

    Equivalent to ``explode_page_records`` followed by ``extract_typed_columns``.
    """
    paths = [split_json_path(column.json_path) for column in columns]
    if not all(path and path[0] for path in paths):
        return extract_typed_columns(
            explode_page_records(pages_df, record_path, columns), columns
        )
    # Numbers and timestamps can be parsed from a string. Other columns need the JSON structure.
    variant_keys = {
        path[0]
        for column, path in zip(columns, paths, strict=True)
        if path[1:] or column.keeps_json or column.type == "string"
    }
    field_types = {
        key: "variant" if key in variant_keys else "string" for key, *_ in paths
    }
    values = {key: col(f"_record._{index}") for index, key in enumerate(field_types)}
    text_cols = [
        (
            _text(values[key], subpath, column) if key in variant_keys else values[key]
        ).alias(column.name)
        for column, (key, *subpath) in zip(columns, paths, strict=True)
    ]
    record_array = parse_records(
        "body", record_path, field_types, _string_column_paths(columns)
    )
    page_cols = [quoted(name) for name in pages_df.columns if name != "body"]
    records_df = pages_df.select(
        *page_cols, posexplode(record_array).alias("_at", "_record")
    )
    return parse_columns(
        records_df.select(*page_cols, expr("_at + 1 AS _record_no"), *text_cols),
        columns,
    )


def _string_column_paths(columns: Sequence[DeclaredColumn]) -> list[Path]:
    return [column.json_path for column in columns if column.type == "string"]


def _text(document: Column | str, path: Path, column: DeclaredColumn) -> Column:
    if column.keeps_json:
        return to_json(extract_value(document, path))
    return extract_text(document, path, column.type)


def _unmapped_fields(columns: Sequence[DeclaredColumn]) -> Column:
    mapped_keys = string_array_literal(
        key for column in columns for key in split_json_path(column.json_path)[:1]
    )
    fields = extract_value("_unmapped", (), "map<string,variant>")
    return map_filter(fields, lambda key, _: ~array_contains(mapped_keys, key))
