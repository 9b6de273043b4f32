"""Parse fixed-width and JSON Lines files, with one record per ``_line``. Blank lines are skipped."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, when

from ingot.errors import DefinitionError
from ingot.functions.documents import is_object, extract_text
from ingot.functions.masking import mask
from ingot.functions.text import cell
from ingot.plans.definition import DeclaredColumn
from ingot.sources.api.records import parse_json_for_columns
from ingot.sources.contents import FILE_COLUMNS


def fixed_width(lines_df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Extract the trimmed text at each column's ``positions``, or null if it is blank."""
    return _drop_blank_lines(lines_df).select(
        *FILE_COLUMNS, *map(_extract_fixed_width_field, columns)
    )


def parse_json_lines(
    lines_df: DataFrame, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Extract the text at each column's JSON path.

    A line that is not a JSON object is stored in ``corrupt_line``. Its fields cannot be masked
    individually, so the whole line is redacted if any column is masked.
    """
    values = [
        extract_text("_record", c.json_path, c.type).alias(c.name) for c in columns
    ]
    line = mask(
        col("_line"), "redact" if any(c.masked for c in columns) else "none", None
    )
    corrupt_line = when(~is_object("_record"), line).alias("corrupt_line")
    parsed_df = _drop_blank_lines(lines_df).withColumn(
        "_record", parse_json_for_columns(columns, "_line")
    )
    return parsed_df.select(*FILE_COLUMNS, *values, corrupt_line)


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("_line").rlike(r"(?U)\S"))


def _extract_fixed_width_field(column: DeclaredColumn) -> Column:
    match = re.fullmatch(r"([1-9]\d*)-(\d+)", column.positions or "")
    if not match or int(match[2]) < int(match[1]):
        raise DefinitionError(f"Column {column.name} requires positions such as 1-12")
    start, end = map(int, match.groups())
    return cell(substring("_line", start, end - start + 1)).alias(column.name)
