"""Combine the sheets of Excel files into the importers' input tables.

``files`` has one row per file, as described in ``ingot.sources.contents``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ingot.errors import SourceError
from ingot.functions.names import slugify
from ingot.functions.text import first_matching_label
from ingot.onboarding import workbook
from ingot.operators.ordered import with_global_row_number
from ingot.session import checkpoint
from ingot.sources.spreadsheets import sheet_rows

# Alternative headers accepted for each column.
HEADER_ALIASES = {
    "load_strategy": ("strategy_type", "default_load_strategy"),
    "storage_name": ("target_storage_name", "default_target_storage"),
    "zone": ("target_zone", "default_target_zone"),
    "classification": ("default_classification",),
    "access_group": ("default_access_group",),
    "query": ("query_override",),
    "schema_mode": ("mode",),
    "watermark_column": ("incremental_column",),
    "watermark_type": ("watermark_value_type",),
    "initial_value": ("initial_watermark_value",),
    "retention_days": ("raw_payload_retention_days",),
    "is_nullable": ("nullable",),
    "is_primary_key": ("primary_key",),
    "is_watermark": ("watermark",),
    "section_name": ("section",),
}
_OBJECT_CELLS = (
    *("object_id", "source_system", "enabled", "dq_check", "depends_on"),
    *workbook.DQ_CHECK_CELLS,
    *workbook.SETTINGS,
)
_COLUMN_SHEETS = ("columns", "column_overrides")
_COLUMN_CELLS = """
    object_id ordinal_position source_column_name target_column_name data_type is_nullable
    is_primary_key is_watermark mask_policy description""".split()
_TEMPLATE_CELLS = ("section_name", "field_name", "filled_value", "field_path", "notes")


def read_sheets(files: DataFrame) -> DataFrame:
    """Read the non-empty rows of all sheets, tagged with their ``workbook``.

    Raises ``SourceError`` if a file is not a valid workbook.
    """
    rows = checkpoint(
        sheet_rows(files).withColumnRenamed("source_file_name", "workbook")
    )
    if error_row := rows.where("problem IS NOT NULL").first():
        raise SourceError(f"{error_row.source_file_path}: {error_row.problem}")
    return rows


def extract_workbook_tables(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the object rows and column overrides of onboarding workbooks, numbered in file order."""
    rows = with_global_row_number(
        sheets, ["source_file_path", "sheet_no", "row_no"], "row_id"
    )
    rows = rows.withColumn("sheet", slugify("sheet"))
    canonical_name = first_matching_label(
        {name: col("sheet") == name.lower() for name in workbook.SHEETS}
    )
    object_rows = rows.withColumn("sheet", canonical_name).dropna(subset="sheet")
    column_rows = rows.where(col("sheet").isin(*_COLUMN_SHEETS))
    return (
        object_rows.selectExpr("row_id", "sheet", *_cells(_OBJECT_CELLS)),
        column_rows.selectExpr("row_id", *_cells(_COLUMN_CELLS)),
    )


def template_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of sheets that use the requirement template layout."""
    template_sheets = sheets.where("map_contains_key(cells, 'filled_value')")
    rows = with_global_row_number(
        template_sheets, ["source_file_path", "sheet_no", "row_no"], "row_id"
    )
    return rows.selectExpr("row_id", "workbook", *_cells(_TEMPLATE_CELLS))


def _cells(names: Iterable[str]) -> list[str]:
    lookups = {
        n: ", ".join(f"cells['{h}']" for h in (n, *HEADER_ALIASES.get(n, ())))
        for n in names
    }
    return [f"coalesce({candidates}) AS {name}" for name, candidates in lookups.items()]
