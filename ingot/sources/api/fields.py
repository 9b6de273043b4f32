"""Flatten and profile JSON records with an unknown schema.

VARIANT sorts keys and loses the original number formatting, and Spark cannot recurse to an
arbitrary depth. Leaf values are therefore extracted by a short Python traversal on the executors.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr

from ingot.functions.documents import Path, split_json_path
from ingot.functions.names import field_name
from ingot.operators.expand import flat_map_column

KeyPath = tuple[str, ...]
Leaf = tuple[KeyPath, str, str | None]


def flatten(pages_df: DataFrame, record_path: Path) -> DataFrame:
    """Explode each page's ``body`` into one row per scalar or null in its records, at any depth.

    Replaces ``body`` with ``record_no``, ``field_name``, ``value_kind``, ``text_value`` and
    ``number_value``. Lists are dropped. If field names collide in a record, the first is kept.
    """
    record_keys = split_json_path(record_path)
    name_cache = {}

    def iter_fields(body: str | None) -> Iterator[tuple]:
        for record_no, record in enumerate(
            _parse_records(body, record_keys, _dict_keeping_first), 1
        ):
            seen = set()
            for keys, kind, text in _iter_leaves(record):
                name = name_cache.get(keys) or name_cache.setdefault(
                    keys, field_name(keys)
                )
                if kind != "list" and name not in seen:
                    seen.add(name)
                    yield record_no, name, kind, text
        if len(name_cache) > 100_000:
            name_cache.clear()

    schema = "record_no int, field_name string, kind string, text string"
    is_number = "kind IN ('bigint', 'float')"
    return flat_map_column(pages_df, "body", iter_fields, schema).selectExpr(
        "* EXCEPT (kind, text)",
        f"if({is_number}, 'number', kind) AS value_kind",
        f"if({is_number}, NULL, text) AS text_value",
        f"double(if({is_number}, text, NULL)) AS number_value",
    )


def field_kinds(pages_df: DataFrame, record_path: Path) -> DataFrame:
    """Replace each ``body`` with counts (``values``) per key path (``keys``) and type (``kind``).

    The types are null, list, boolean, string, bigint (no decimal point or exponent) and float.
    """
    record_keys = split_json_path(record_path)

    def count_kinds(body: str | None) -> Iterator[tuple]:
        records = _parse_records(body, record_keys)
        counts = Counter(
            leaf[:2] for record in records for leaf in _iter_leaves(record)
        )
        return ((keys, kind, count) for (keys, kind), count in counts.items())

    return flat_map_column(
        pages_df, "body", count_kinds, "keys array<string>, kind string, values bigint"
    )


def common_kind() -> Column:
    """Return an aggregate that infers the common type of a field's values, or ``mixed``."""
    distinct_kinds = "collect_set(nullif(kind, 'null'))"
    return expr(f"""CASE
            WHEN size({distinct_kinds}) <= 1 THEN coalesce(get({distinct_kinds}, 0), 'string')
            WHEN sort_array({distinct_kinds}) = array('bigint', 'float') THEN 'float'
            ELSE 'mixed'
        END""")


def summarize_fields(kinds_df: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize ``field_kinds`` per ``field_path``: counts, inferred type, first and last seen."""
    return kinds_df.groupBy(
        *group_cols, array_join("keys", ".").alias("field_path")
    ).agg(
        expr("sum(values) AS occurrences"),
        expr("sum(if(kind = 'null', values, 0)) AS null_values"),
        common_kind().alias("inferred_type"),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
    )


def get_nested_value(value: object, keys: KeyPath) -> object:
    """Return the value at a key path in a parsed page, or None if the path does not exist."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def extract_records(page: object, keys: KeyPath) -> list[dict]:
    """Return the objects in the list at a key path. A single object is treated as one record."""
    value = get_nested_value(page, keys)
    items = value if isinstance(value, list) else [value]
    return [item for item in items if isinstance(item, dict)]


def _dict_keeping_first(pairs: list[tuple[str, object]]) -> dict:
    entries = dict(pairs)
    return entries if len(entries) == len(pairs) else entries | dict(reversed(pairs))


def _parse_records(
    body: str | None, keys: KeyPath, pairs_hook: Callable | None = None
) -> list[dict]:
    """Parse a page's records, reading numbers as ``(kind, text)`` tuples. NaN is invalid JSON."""
    try:
        page = json.loads(
            body or "",
            parse_int=lambda text: ("bigint", text),
            parse_float=lambda text: ("float", text),
            parse_constant=int,
            object_pairs_hook=pairs_hook,
        )
    except (ValueError, RecursionError):
        return []
    return extract_records(page, keys)


def _iter_leaves(record: dict, parent_keys: KeyPath = ()) -> Iterator[Leaf]:
    for key, value in record.items():
        keys = (*parent_keys, key)
        match value:
            case str():
                yield keys, "string", value
            case tuple():
                yield keys, *value
            case dict():
                yield from _iter_leaves(value, keys)
            case bool():
                yield keys, "boolean", "true" if value else "false"
            case _:
                yield keys, "null" if value is None else "list", None
