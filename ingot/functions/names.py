"""Normalize column names and identifiers.

The rules have two implementations: Python functions for the columns of a single DataFrame, and
column expressions for names stored as data, such as in a catalog or a set of file headers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

from ingot.functions.text import WHITE_SPACE, fill_null

UNNAMED = "unnamed_column"
# Characters removed after lowercasing. Any remaining non-alphanumerics are word separators.
_INVALID_CHARS_PATTERN = f"[^a-z0-9_{WHITE_SPACE}-]"
_SEPARATOR_PATTERN = "[^a-z0-9]+"


def normal_name(name: str) -> str:
    """Normalize a column name to snake case: `` Customer-ID `` becomes ``customer_id``."""
    cleaned = re.sub(_INVALID_CHARS_PATTERN, "", name.lower())
    return re.sub(_SEPARATOR_PATTERN, "_", cleaned).strip("_") or UNNAMED


def normalize_names(names: Iterable[str]) -> list[str]:
    """Normalize names to snake case, suffixing duplicates with the first free ``_2``, ``_3``, ..."""
    allocator = UniqueNameAllocator()
    return [add_suffix(base, allocator.claim(base)) for base in map(normal_name, names)]


def field_name(keys: Iterable[str]) -> str:
    """Build a column name from JSON path keys: ``model``, ``runID`` become ``model_run_id``."""
    return normal_name(re.sub(r"\.|(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(keys)))


def add_suffix(base: str, suffix: int) -> str:
    """Append a numeric suffix unless it is 1: ``base``, ``base_2``, ``base_3``, ..."""
    return base if suffix == 1 else f"{base}_{suffix}"


class UniqueNameAllocator:
    """Allocates unique names, resolving collisions with numeric suffixes."""

    def __init__(self) -> None:
        self._taken: set[str] = set()
        self._last: dict[str, int] = {}

    def claim(self, base: str) -> int:
        """Reserve the first available name for ``base`` and return its suffix number."""
        suffix = self._last.get(base, 0) + 1
        while add_suffix(base, suffix) in self._taken:
            suffix += 1
        self._taken.add(add_suffix(base, suffix))
        self._last[base] = suffix
        return suffix


def base_name(name: Column | str) -> Column:
    """Normalize a name to snake case; the column expression equivalent of ``normal_name``."""
    cleaned = regexp_replace(lower(name), _INVALID_CHARS_PATTERN, "")
    normalized = btrim(regexp_replace(cleaned, _SEPARATOR_PATTERN, "_"), lit("_"))
    return regexp_replace(normalized, r"\A\z", UNNAMED)


def normalize_header(header: Column | str) -> Column:
    """Normalize an array of names; the column expression equivalent of ``normalize_names``."""

    def append_unique_name(acc: Column, base: Column) -> Column:
        suffixes = sequence(lit(2), size(acc) + 1)
        available = array_except(
            transform(suffixes, lambda n: concat_ws("_", base, n)), acc
        )
        return array_append(
            acc, when(array_contains(acc, base), available[0]).otherwise(base)
        )

    return aggregate(
        transform(header, base_name), array().cast("array<string>"), append_unique_name
    )


def slugify(text: Column | str) -> Column:
    """Convert text to lowercase ASCII alphanumeric words joined by ``_``; empty for null input."""
    return btrim(
        regexp_replace(lower(fill_null(text, "")), "[^a-z0-9]+", "_"), lit("_")
    )


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path before its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def stem(name: Column | str) -> Column:
    """Return a file name without its last extension."""
    return regexp_replace(name, r"\.[^.]*\z", "")
