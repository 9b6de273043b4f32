"""Helpers for files represented as rows of ``file_path``, ``modified_at`` and ``file_content``.

Optional ``text_encoding`` and ``field_delimiter`` columns provide per-file overrides. Readers
prefix their temporary columns with an underscore, so they cannot collide with normalized names.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    split,
    when,
)

from ingot.errors import DefinitionError
from ingot.functions.names import file_name
from ingot.functions.text import matches
from ingot.functions.times import to_iso_string

# Lineage columns identifying a record's source file, mapped to their types.
FILE_COLUMNS = {
    "source_file_path": "string",
    "source_file_name": "string",
    "source_file_size_bytes": "bigint",
    "source_file_modified_timestamp": "string",
}
RECORD_NUMBER = "source_record_no"
LATIN_1 = "latin-1"
_ENCODING_ALIASES = {
    "utf-8": "utf-8",
    "utf-8-sig": "utf-8",
    "ascii": "utf-8",
    "iso8859-1": LATIN_1,
}


def normalize_encoding(name: str) -> str:
    """Normalize an encoding name or alias to ``utf-8`` or ``latin-1``."""
    try:
        return _ENCODING_ALIASES[codecs.lookup(name).name]
    except LookupError as error:
        raise DefinitionError(f"Unsupported encoding: {name}") from error


def matches_wildcard(text: Column | str, pattern: str) -> Column:
    """Match text against a pattern where ``*`` is any string and ``?`` is any single character."""
    return matches(
        text, "(?s)" + re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    )


def file_metadata_columns(
    path: Column | str, size: Column | str, modified_at: Column | str
) -> list[Column]:
    """Build the ``FILE_COLUMNS`` expressions added to every record of a file."""
    path, size = (
        col(value) if isinstance(value, str) else value for value in (path, size)
    )
    values = (path, file_name(path), size.cast("bigint"), to_iso_string(modified_at))
    return [value.alias(name) for name, value in zip(FILE_COLUMNS, values, strict=True)]


def select_file_metadata(files: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each file's ``FILE_COLUMNS`` plus any additional ``columns``."""
    size = octet_length("file_content")
    return files.select(
        *file_metadata_columns("file_path", size, "modified_at"), *columns
    )


def decode(content: str, is_latin_1: Column) -> Column:
    """Decode bytes to a string, stripping the BOM and replacing invalid UTF-8 with U+FFFD."""
    without_bom = (
        f"if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})"
    )
    return when(is_latin_1, expr(f"decode({without_bom}, 'ISO-8859-1')")).otherwise(
        expr(f"make_valid_utf8(string({without_bom}))")
    )


def texts(files: DataFrame, encoding: str = "utf-8", delimiter: str = ",") -> DataFrame:
    """Decode files into ``_text`` and add ``_delimiter``. Per-file settings override arguments."""
    encodings = [lit(normalize_encoding(encoding))]
    delimiters = [lit(delimiter)]
    if "text_encoding" in files.columns:
        encodings.insert(0, col("text_encoding"))
    if "field_delimiter" in files.columns:
        delimiters.insert(
            0, expr("if(length(field_delimiter) = 1, field_delimiter, NULL)")
        )
    text = decode("file_content", coalesce(*encodings) == LATIN_1)
    return select_file_metadata(
        files, text.alias("_text"), coalesce(*delimiters).alias("_delimiter")
    )


def lines(file_texts: DataFrame) -> DataFrame:
    """Explode each file's text into one row per ``_line``, without line terminators."""
    return file_texts.select(
        *FILE_COLUMNS, explode(split("_text", r"\r?\n")).alias("_line")
    )
