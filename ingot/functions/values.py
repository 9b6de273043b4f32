"""Conversions to the eight declared types. Malformed values become null and never fail a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    nvl,
    overlay,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from ingot.errors import DefinitionError
from ingot.functions.text import FALSE_WORDS, TRUE_WORDS, trim
from ingot.functions.times import (
    parse_formatted_timestamp,
    from_utc_ntz,
    to_iso_string,
    to_utc_date,
)

SPARK_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "integer": LongType(),
    "bigint": LongType(),
    "decimal": DoubleType(),
    "float": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
DECLARED_TYPES = tuple(SPARK_TYPES)

# Valid formats. Spark's casts accept far more ("1d", "2026-1", "t") and are slow on invalid input.
_SHORT_INTEGER_PATTERN = "[+-]?[0-9]{1,18}+"
_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BOOLEAN_PATTERN = f"(?i:{'|'.join(TRUE_WORDS + FALSE_WORDS)})"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
_OFFSET_PATTERN = "[+-][0-9]{2}:[0-9]{2}"
_TIMESTAMP_TZ_PATTERN = rf"{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?(?:Z|{_OFFSET_PATTERN})"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def parse(
    text: Column | str, declared_type: str, time_formats: Sequence[str] = ()
) -> Column:
    """Trim and parse a string column as the declared type. The ``string`` type is left unchanged.

    Dates and timestamps that are not in ISO format fall back to ``time_formats``.
    """
    if time_formats and declared_type in ("date", "timestamp"):
        timestamp = coalesce(
            *(parse_formatted_timestamp(trim(text), fmt) for fmt in time_formats)
        )
        return nvl(
            parse(text, declared_type),
            convert(timestamp, TimestampType(), declared_type),
        )
    match declared_type:
        case "string":
            return col(text) if isinstance(text, str) else text
        case "integer" | "bigint":
            return _cast_fast_path(text, _SHORT_INTEGER_PATTERN, "bigint").otherwise(
                _parse_integer(text)
            )
        case "decimal" | "float":
            fallback = _extract_valid_text(text, _NUMBER_PATTERN).try_cast("double")
            return _cast_fast_path(text, _NUMBER_PATTERN, "double").otherwise(fallback)
        case "boolean":
            return _extract_valid_text(text, _BOOLEAN_PATTERN).try_cast("boolean")
        case "date":
            return _extract_valid_text(text, _DATE_PATTERN).try_cast("date")
        case "timestamp":
            return _cast_fast_path(text, _TIMESTAMP_TZ_PATTERN, "timestamp").otherwise(
                _parse_timestamp(text)
            )
    raise DefinitionError(f"Unsupported type: {declared_type}")


def convert(value: Column, source_type: DataType, declared_type: str) -> Column:
    """Convert a column of any Spark type to a declared type, treating naive timestamps as UTC."""
    target_type = SPARK_TYPES[declared_type]
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case StringType(), _:
            return parse(value, declared_type)
        case (IntegralType() | BooleanType(), LongType()):
            return value.cast("bigint")
        case (NumericType() | BooleanType(), DoubleType()):
            return value.cast("double")
        case NumericType(), BooleanType():
            return when(value.isin(0, 1), value == 1)
        case TimestampNTZType(), TimestampType():
            return from_utc_ntz(value)
        case TimestampNTZType(), DateType():
            return value.cast("date")
        case TimestampType(), DateType():
            return to_utc_date(value)
        case TimestampType(), StringType():
            return to_iso_string(value)
    return parse(value.cast("string"), declared_type)


def infer_declared_type(source_type: DataType) -> str | None:
    """Map a source column's Spark type to a declared type, or None for binary and nested types."""
    match source_type:
        case LongType():
            return "bigint"
        case IntegralType():
            return "integer"
        case DecimalType():
            return "decimal"
        case FractionalType():
            return "float"
        case BooleanType():
            return "boolean"
        case DateType():
            return "date"
        case TimestampType() | TimestampNTZType():
            return "timestamp"
        case BinaryType() | ArrayType() | MapType() | StructType() | VariantType():
            return None
    return "string"


def _cast_fast_path(text: Column | str, pattern: str, spark_type: str) -> Column:
    """Build a ``when`` branch for the common case: strings that are safe to cast directly."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(spark_type))


def _extract_valid_text(text: Column | str, pattern: str, suffix: str = "") -> Column:
    """Strip outer whitespace and the ``suffix`` regex; null unless the rest matches ``pattern``."""
    extracted = regexp_extract(
        text, rf"\A{_PADDING_PATTERN}({pattern}){suffix}{_PADDING_PATTERN}\z", 1
    )
    return nullif(extracted, lit(""))


def _parse_integer(text: Column | str) -> Column:
    # Values like 2.0 and 1e3 are parsed via decimal. The cast truncates fractions, so accept the
    # result only if it has the same significant digits as the input.
    truncated = (
        _extract_valid_text(text, _NUMBER_PATTERN)
        .try_cast("decimal(38,19)")
        .try_cast("bigint")
    )
    is_exact = _significant_digits(truncated) == _significant_digits(text)
    return coalesce(
        _extract_valid_text(text, _SHORT_INTEGER_PATTERN).try_cast("bigint"),
        when(is_exact, truncated),
    )


def _significant_digits(number: Column | str) -> Column:
    return btrim(regexp_replace(number, "[eE].*|[^0-9]", ""), lit("0"))


def _parse_timestamp(text: Column | str) -> Column:
    # The cast requires seconds before an offset, and uses the session time zone if none is given.
    # An offset is valid after a time, but not after a date alone.
    local_datetime = _extract_valid_text(
        text,
        f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?",
        f"(?:(?<!-[0-9]{{2}})(?:Z|{_OFFSET_PATTERN}))?",
    )
    with_seconds = overlay(lit("1970-01-01T00:00:00"), local_datetime, 1)
    utc_offset = regexp_extract(text, _OFFSET_PATTERN, 0)
    return concat(with_seconds, lit("UTC"), utc_offset).try_cast("timestamp")
