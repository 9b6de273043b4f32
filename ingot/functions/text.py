"""Column helpers for parsing free text: trimming, booleans, integers and comma-separated lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    expr,
    lit,
    nullif,
    nvl,
    regexp_extract_all,
    regexp_substr,
    rlike,
    split,
    try_element_at,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Accepted boolean strings, in lowercase.
TRUE_WORDS = ("true", "yes", "y", "1")
FALSE_WORDS = ("false", "no", "n", "0")


def quoted(name: str) -> str:
    """Quote a column name with backticks so dots and special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal, typed as ``array<string>`` even when empty."""
    return expr(f"array({', '.join(map(sql_string, values))})::array<string>")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def cell(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return nvl(value, lit(default))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Null input returns null."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def contains_pattern(text: Column | str, pattern: str) -> Column:
    """Check for a case-insensitive regex match anywhere in the string. Null input returns false."""
    return fill_null(rlike(text, lit(f"(?iU){pattern}")), False)


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the string if it fully matches the regex, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def flag(text: Column | str, default: bool | None) -> Column:
    """Parse a boolean: true for ``TRUE_WORDS``, ``default`` for null or blank, otherwise false."""
    return fill_null(matches(cell(text), f"(?i){'|'.join(TRUE_WORDS)}"), default)


def count(text: Column | str) -> Column:
    """Parse a signed integer of up to 18 digits, returning null for any other input."""
    return null_unless_matches(trim(text), "[+-]?[0-9]{1,18}").cast("bigint")


def split_comma_list(text: Column | str) -> Column:
    """Split on commas into trimmed, non-blank items. Null input returns an empty array."""
    return array_remove(
        split(trim(fill_null(text, "")), r"(?U)(?:(?<!\s)\s++)?,\s*"), ""
    )


def join_comma_list(items: Column | str, default: str = "") -> Column:
    """Join array items with commas, returning ``default`` if the result is null or empty."""
    return fill_null(nullif(array_join(items, ","), lit("")), default)


def extract_attribute(text: Column | str, key: str) -> Column:
    """Extract and trim the last value of ``key`` in a string like ``a=1; b=2``; null if absent."""
    values = regexp_extract_all(text, lit(rf"(?U)(?:\A|;)\s*\Q{key}\E\s*=([^;]*)"))
    return trim(try_element_at(values, lit(-1)))


def matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the labels whose condition (Column or SQL) is true, in input order."""
    return array_compact(array(*_build_label_columns(conditions)))


def concat_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Join the matching labels with commas. Unlike ``matching_labels``, this supports codegen."""
    return concat_ws(",", *_build_label_columns(conditions))


def first_matching_label(
    conditions: Mapping[str, Column | str], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition (Column or SQL) is true, or ``otherwise``."""
    return coalesce(*_build_label_columns(conditions), lit(otherwise))


def _build_label_columns(conditions: Mapping[str, Column | str]) -> list[Column]:
    return [
        when(expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in conditions.items()
    ]
