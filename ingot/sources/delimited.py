"""Parse delimited text files that each have their own header and delimiter.

Spark's CSV reader applies a single layout to all files. These expressions take the layout from
each file's row instead, so any number of layouts can be read in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrays_overlap,
    col,
    concat,
    contains,
    expr,
    greatest,
    lit,
    nvl,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    transform,
    when,
)

from ingot.errors import DefinitionError
from ingot.functions.names import normalize_header
from ingot.functions.text import (
    first_matching_label,
    concat_matching_labels,
    matches,
    quoted,
    sql_string,
    string_array_literal,
)
from ingot.operators.keyed import with_column_computed_once
from ingot.plans.definition import DeclaredColumn
from ingot.sources.contents import FILE_COLUMNS

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "None")
_DELIMITER_PLACEHOLDER = "<delimiter>"


@dataclass(frozen=True)
class Dialect:
    """Format options for a feed's delimited files.

    If ``escape_char`` is not set, quotes inside a quoted field are escaped by doubling. If
    ``multiline`` is false, each line is a separate record regardless of quoting.
    """

    delimiter: str = ","
    header: bool = True
    encoding: str = "utf-8"
    quote_char: str = '"'
    escape_char: str | None = None
    multiline: bool = True
    na_values: Sequence[str] = NULL_MARKERS

    def __post_init__(self) -> None:
        if any(
            len(char) != 1 for char in (self.delimiter, self.quote_char, self.escape)
        ):
            raise DefinitionError(
                "Delimiter, quote and escape must be one character each"
            )

    @property
    def escape(self) -> str:
        """The character that escapes a quote inside a quoted field."""
        return self.escape_char or self.quote_char

    def record_pattern(self) -> Column:
        """Return a regex that matches one record, skipping empty lines."""
        if not self.multiline:
            return lit(r"(?:[^\r\n]++|\r(?!\n))++")
        field = rf"(?:{self._quoted})?+(?:[^{_DELIMITER_PLACEHOLDER}\r\n]++|\r(?!\n))*+"
        return _substitute_delimiter(
            rf"(?!\r?\n|\z){field}(?:{_DELIMITER_PLACEHOLDER}{field})*+"
        )

    def field_pattern(self) -> Column:
        """Return a regex that matches one field and its trailing delimiter."""
        return _substitute_delimiter(
            rf"((?:{self._quoted})?+[^{_DELIMITER_PLACEHOLDER}]*+){_DELIMITER_PLACEHOLDER}"
        )

    def ends_inside_quotes(self, line: Column | str) -> Column:
        """Return whether a line ends inside an unterminated quoted field."""
        quote = _escape_regex_char(self.quote_char)
        delimiter = _escape_regex_char(self.delimiter)
        field = f"(?:{self._quoted}|(?!{quote}))[^{delimiter}]*+{delimiter}"
        has_quote = contains(line, lit(self.quote_char))
        return has_quote & matches(line, f"(?:{field})*+{quote}{self._inside}")

    def closes_quotes(self, line: Column | str) -> Column:
        """Return whether a line would close a quoted field opened on an earlier line."""
        return ~matches(line, self._inside)

    def is_plain_record(self, line: Column) -> Column:
        """Return whether a line is empty or a single record that all CSV readers parse alike."""
        quote = _escape_regex_char(self.quote_char)
        delimiter = _escape_regex_char(self.delimiter)
        special_chars = rf"{quote}{_escape_regex_char(self.escape)}\r\x00\uFEFF\uFFFD"
        doubled_quote = f"|{quote * 2}" if self.escape == self.quote_char else ""
        field = f"(?:{quote}(?:[^{special_chars}]++{doubled_quote})*+{quote}|[^{special_chars}{delimiter}]*+)"
        is_plain = matches(line, rf"(?![\x00-\x20]++\z){field}(?:{delimiter}{field})*+")
        return is_plain & lit("" in self.na_values and self.delimiter != " ")

    def unquoted(self, field: Column) -> Column:
        """Unquote and unescape a quoted field, leaving other fields unchanged."""
        quote = _escape_regex_char(self.quote_char)
        escape = _escape_regex_char(self.escape)
        content = regexp_replace(field, rf"\A{quote}({self._inside}){quote}?", "$1")
        unescaped = regexp_replace(content, f"{escape}([{quote}{escape}])", "$1")
        return when(field.startswith(self.quote_char), unescaped).otherwise(field)

    def present(self, text: Column) -> Column:
        """Return the text, or null if it is one of ``na_values``."""
        markers = list(map(str, self.na_values))
        too_long = octet_length(text) > max(
            (len(marker.encode()) for marker in markers), default=0
        )
        return when(
            too_long | ~array_contains(string_array_literal(markers), text), text
        )

    @property
    def _inside(self) -> str:
        quote = _escape_regex_char(self.quote_char)
        escape = _escape_regex_char(self.escape)
        escaped = quote * 2 if quote == escape else f"{escape}(?s:.?)"
        return f"(?:[^{quote}{escape}]++|{escaped})*+"

    @property
    def _quoted(self) -> str:
        """Regex for a quoted field. An unclosed quote is literal and consumes no later records."""
        return f"{_escape_regex_char(self.quote_char)}{self._inside}{_escape_regex_char(self.quote_char)}"


def with_header(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add ``_header``: the unique, normalized column names from each file's first record."""
    first_record = regexp_substr("_text", dialect.record_pattern())
    names = normalize_header(_fields(first_record, dialect.field_pattern(), dialect))
    return with_column_computed_once(texts_df, "_header", nvl(names, array()))


def records(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per data record, with a 1-based ``_record_no`` and a ``_values`` array."""
    passthrough_cols = [
        name for name in texts_df.columns if name not in ("_text", "_delimiter")
    ]
    raw_records = regexp_extract_all("_text", dialect.record_pattern(), 0)
    values = transform(_fields("_record", "_pattern", dialect), dialect.present)
    return (
        texts_df.withColumn("_pattern", dialect.field_pattern())
        .select("*", posexplode(raw_records).alias("_record_no", "_record"))
        .withColumn("_record_no", col("_record_no") + int(not dialect.header))
        .where("_record_no > 0")
        .select(*passthrough_cols, "_record_no", values.alias("_values"))
    )


def locate(headers_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``_header`` with ``_positions``: each name's index in the header, or -1 if absent."""
    positions_sql = ", ".join(
        f"array_position(_header, {sql_string(name)}) - 1" for name in names
    )
    return headers_df.selectExpr(
        "* EXCEPT (_header)", f"array({positions_sql})::array<int> AS _positions"
    )


def values_to_columns(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand ``_values`` into columns, by ``_positions`` if ``locate`` added it, else in order."""
    index_template = "_positions[{}]" if "_positions" in records_df.columns else "{}"
    value_exprs = [
        f"get(_values, {index_template.format(i)}) AS {quoted(n)}"
        for i, n in enumerate(names)
    ]
    passthrough_cols = [
        name for name in records_df.columns if name not in ("_values", "_positions")
    ]
    return records_df.selectExpr(*passthrough_cols, *value_exprs)


def read_columns(
    texts_df: DataFrame, dialect: Dialect, names: Sequence[str]
) -> DataFrame:
    """Read the named columns as strings, by each file's header or by position if headerless."""
    if dialect.header:
        texts_df = locate(with_header(texts_df, dialect), names)
    return values_to_columns(records(texts_df, dialect), names)


def missing_header_columns(columns: Sequence[DeclaredColumn]) -> Column:
    """Return the declared columns missing from ``_header`` as a sorted, comma-separated string."""
    missing_conditions = {
        column.name: ~arrays_overlap(
            "_header", string_array_literal(column.source_names)
        )
        for column in sorted(columns, key=lambda column: column.name)
    }
    return concat_matching_labels(missing_conditions)


def detect_header_drift(
    texts_df: DataFrame, dialect: Dialect, columns: Sequence[DeclaredColumn]
) -> DataFrame:
    """Detect schema drift by comparing each file's header with the declared columns.

    The ``verdict`` is ``rejected`` if a required column is missing, ``evolved`` if the file adds
    columns, ``padded`` if it only lacks nullable columns, and ``unchanged`` otherwise.
    """
    declared_names = string_array_literal(
        name for column in columns for name in column.source_names
    )
    total_records = regexp_count("_text", dialect.record_pattern())
    drift_df = with_header(texts_df, dialect).select(
        *FILE_COLUMNS,
        size("_header").alias("column_count"),
        missing_header_columns(columns).alias("missing_columns"),
        array_join(sort_array(array_except("_header", declared_names)), ",").alias(
            "added_columns"
        ),
        greatest(total_records - 1, lit(0)).cast("bigint").alias("record_count"),
        missing_header_columns(
            [column for column in columns if not column.nullable]
        ).alias("_unmet"),
    )
    verdict_conditions = {
        "rejected": "_unmet != ''",
        "evolved": "added_columns != ''",
        "padded": "missing_columns != ''",
    }
    return drift_df.withColumn(
        "verdict", first_matching_label(verdict_conditions, "unchanged")
    ).drop("_unmet")


def cells(texts_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Unpivot each file to one row per record and ``column_name``, with a nullable ``text``.

    The header also produces rows, with ``is_value`` false, so that the columns of a header-only
    file are preserved.
    """
    headers_df = with_header(texts_df, dialect)
    return (
        records(headers_df, replace(dialect, header=False))
        .selectExpr(
            "source_file_path",
            "_record_no > 1 AS is_value",
            "inline(arrays_zip(_header, slice(_values, 1, size(_header)))) AS (column_name, text)",
        )
        .withColumn("text", expr("if(is_value, text, NULL)"))
    )


def _fields(record: Column | str, pattern: Column | str, dialect: Dialect) -> Column:
    raw_fields = regexp_extract_all(concat(record, "_delimiter"), pattern, 1)
    return transform(raw_fields, dialect.unquoted)


def _substitute_delimiter(pattern: str) -> Column:
    """Replace the placeholder in a regex with each file's ``_delimiter``."""
    return F.replace(
        lit(pattern), lit(_DELIMITER_PLACEHOLDER), expr(r"r'\Q' || _delimiter || r'\E'")
    )


def _escape_regex_char(character: str) -> str:
    """Escape a character so that a regex matches it literally."""
    return rf"\x{{{ord(character):x}}}"
