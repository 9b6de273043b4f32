"""Convert API response pages into rows of declared columns and undeclared fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, to_json

from ingot.functions.documents import split_json_path
from ingot.functions.text import quoted
from ingot.plans.definition import DeclaredColumn, Definition
from ingot.plans.settings import build_dataclass, require
from ingot.sources.api.records import (
    explode_page_records,
    extract_typed_page_records,
    extract_typed_columns,
)
from ingot.sources.api.series import SeriesLayout

SERIES_SHAPE = "timeseries_arrays"
# Response columns added to every row for lineage, mapped to their output names.
_LINEAGE_COLUMNS = {
    "request_id": "_request_id",
    "response_id": "_response_id",
    "page_no": "_page_no",
    "fetched_at": "_fetched_at",
    "parameter_set": "_parameter_set_name",
    "parameter_set_path": "_parameter_set_path",
}


def get_series_layout(definition: Definition) -> SeriesLayout | None:
    """Return the layout of the API's parallel arrays, or None for a record-based API."""
    is_series = definition.extraction.get("response_shape") == SERIES_SHAPE
    return (
        build_dataclass(SeriesLayout, definition.extraction, "extraction")
        if is_series
        else None
    )


def record_path(definition: Definition) -> str:
    """Return the JSON path to a page's records or parallel arrays."""
    if layout := get_series_layout(definition):
        return layout.array_parent_path
    require(
        definition.extraction, ["response_record_path"], "An API that sends records"
    )
    return definition.extraction["response_record_path"]


def extract_page_rows(
    pages: DataFrame,
    definition: Definition,
    undeclared_fields: Sequence[DeclaredColumn],
) -> DataFrame:
    """Extract rows with lineage columns, declared columns and ``undeclared_fields`` from pages.

    A field with the same path and type as a declared column is copied from that column instead
    of being parsed again.
    """
    lineage_exprs = (
        f"{name} AS {alias}"
        for name, alias in _LINEAGE_COLUMNS.items()
        if name in pages.columns
    )
    declared_by_key = {
        _extraction_key(column): col(quoted(column.name))
        for column in definition.columns
    }
    copied_columns = {
        f.name: declared_by_key[_extraction_key(f)]
        for f in undeclared_fields
        if _extraction_key(f) in declared_by_key
    }
    columns = [
        *definition.columns,
        *(f for f in undeclared_fields if f.name not in copied_columns),
    ]
    df = _extract_typed_rows(
        pages.selectExpr(*lineage_exprs, "body"), definition, columns
    ).withColumns(copied_columns)
    # Block predicate pushdown of the watermark filter, which would parse its column twice.
    return df.selectExpr("inline(array(struct(*)))") if definition.watermark else df


def _extraction_key(column: DeclaredColumn) -> tuple:
    return split_json_path(column.json_path), column.is_json_list, column.type


def _extract_typed_rows(
    pages: DataFrame, definition: Definition, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    if layout := get_series_layout(definition):
        return layout.rows(pages, "_response_id", columns)
    if not definition.schema_policy.capture_unmapped_payload:
        return extract_typed_page_records(pages, record_path(definition), columns)
    records = explode_page_records(
        pages, record_path(definition), columns, definition.columns
    )
    payload = nullif(to_json("_unmapped"), lit("{}"))
    records = records.withColumn("_unmapped_payload", payload).drop("_unmapped")
    return extract_typed_columns(records, columns)
