"""Parse JSON documents once into Spark's VARIANT type, then extract values by path.

A path is a dotted string such as ``$.data[*]`` or ``timeInterval.start``, or a sequence of keys.
Paths traverse objects only; any other intermediate value yields null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    isnotnull,
    isnull,
    lit,
    nvl,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from ingot.functions.text import quoted

Path = str | Sequence[str]

_END_MARKER = "end of the document"
_ANY_OBJECT_SCHEMA = "struct<_:variant>"
_FLOAT_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def split_json_path(path: Path) -> tuple[str, ...]:
    """Split a JSON path into its keys."""
    if not isinstance(path, str):
        return tuple(path)
    return tuple(
        key for key in path.removeprefix("$").removesuffix("[*]").split(".") if key
    )


def parse_document(text: Column | str, text_paths: Sequence[Path] = ()) -> Column:
    """Parse a string as a VARIANT, returning null unless it is exactly one valid JSON value.

    Spark ignores trailing content after the first value. To detect it, the input is wrapped in
    an array whose second element must be a known end marker.

    VARIANT does not preserve number formatting, so ``7.10`` would become ``7.1``. Such numbers
    are quoted before parsing when their key matches the last key of any of ``text_paths``.
    """
    return _parse_if_valid(
        text, text_paths, lambda wrapped: try_variant_get(wrapped, "$[0]", "variant")
    )


def parse_records(
    text: Column | str,
    path: Path,
    field_types: Mapping[str, str],
    text_paths: Sequence[Path] = (),
) -> Column:
    """Parse the records at a JSON path into structs; null whenever ``parse_document`` is null.

    Records are selected as in ``extract_records``. ``field_types`` maps each key to extract to its
    Spark type. Struct fields are named ``_0``, ``_1``, ... because Spark names are
    case-insensitive. No intermediate copy of the document or its records is made.
    """
    field_types = field_types or {"_": "variant"}
    record_schema = f"struct<{','.join(f'{quoted(key)}:{dtype}' for key, dtype in field_types.items())}>"
    positional_fields = ",".join(
        f"_{index}:{dtype}" for index, dtype in enumerate(field_types.values())
    )

    def extract_structs(wrapped: Column) -> Column:
        record_array = _extract_nested_value(
            wrapped, "$[0]", path, f"array<{record_schema}>"
        )
        single_record = array(
            _extract_nested_value(wrapped, "$[0]", path, record_schema)
        )
        return F.filter(coalesce(record_array, single_record), isnotnull)

    return _parse_if_valid(text, text_paths, extract_structs).cast(
        f"array<struct<{positional_fields}>>"
    )


def extract_value(
    document: Column | str, path: Path, as_type: str = "variant"
) -> Column:
    """Extract the value at a path as a Spark type, or null if it is missing or incompatible."""
    return _extract_nested_value(document, "$", path, as_type)


def extract_text(
    document: Column | str, path: Path, declared_type: str = "string"
) -> Column:
    """Extract the scalar at a path as a string, ready to be parsed as ``declared_type``.

    Arrays and objects yield null when ``declared_type`` is ``string``. Other types skip this
    check, since they reject serialized arrays and objects when parsed.
    """
    text = extract_value(document, path, "string")
    if declared_type != "string":
        return text
    is_not_array = isnull(extract_value(document, path, "array<variant>"))
    return when(
        is_not_array & isnull(extract_value(document, path, _ANY_OBJECT_SCHEMA)), text
    )


def is_object(value: Column | str) -> Column:
    """Return whether the value is a JSON object."""
    return isnotnull(extract_value(value, (), _ANY_OBJECT_SCHEMA))


def extract_records(document: Column | str, path: Path) -> Column:
    """Extract the objects in the array at a path, in order. A single object yields one record."""
    items = nvl(
        extract_value(document, path, "array<variant>"),
        array(extract_value(document, path)),
    )
    return F.filter(items, is_object)


def _parse_if_valid(
    text: Column | str, text_paths: Sequence[Path], extract: Callable[[Column], Column]
) -> Column:
    """Parse ``[document, end marker]`` and apply ``extract``; null if the marker check fails."""
    if key_pattern := "|".join(
        re.escape(key) for path in text_paths for key in split_json_path(path)[-1:]
    ):
        text = regexp_replace(
            text, rf'("(?:{key_pattern})"\s*+:\s*+)({_FLOAT_PATTERN})', '$1"$2"'
        )
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))

    def extract_if_valid(items: Column) -> Column:
        return when(
            try_variant_get(items, "$[1]", "string") == _END_MARKER, extract(items)
        )

    return transform(array(wrapped), extract_if_valid)[0]


def _extract_nested_value(
    document: Column | str, variant_path: str, path: Path, as_type: str
) -> Column:
    for key in split_json_path(path):
        if '"' in key:
            document = try_variant_get(document, variant_path, "map<string,variant>")[
                key
            ]
            variant_path = "$"
        else:
            variant_path += f'["{key}"]'
    return try_variant_get(document, variant_path, as_type)
