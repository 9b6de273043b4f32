"""Discover API fields missing from the declared schema and assign them column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ingot.errors import SchemaError
from ingot.functions.documents import split_json_path
from ingot.functions.names import field_name
from ingot.operators.keyed import lookup_join
from ingot.plans.definition import DeclaredColumn, Definition
from ingot.plans.schema import MAX_COLUMNS, discovered_rows
from ingot.session import checkpoint
from ingot.sources.api.fields import common_kind, field_kinds
from ingot.sources.api.rows import record_path, get_series_layout

# Objects with more distinct fields than this are assumed to have dynamic keys.
MAX_OBJECT_FIELDS = 1000
WHOLE_RECORD = "record_json"
_ARRAY_WILDCARD = "[*]"


@dataclass(frozen=True)
class UndeclaredField(DeclaredColumn):
    """A field outside the declared schema. Its path is a tuple because keys may contain dots."""

    keys: tuple[str, ...] = ()
    in_list: bool = False
    whole: bool = False

    @property
    def json_path(self) -> tuple[str, ...]:
        return self.keys

    @property
    def is_json_list(self) -> bool:
        return self.in_list

    @property
    def keeps_json(self) -> bool:
        return self.whole

    @property
    def place(self) -> list[str]:
        """The field's path as recorded in the manifest."""
        return _place(self.keys, self.in_list)


def discover_undeclared_fields(
    pages: DataFrame, definition: Definition, known_paths: Mapping[str, list[str]]
) -> list[UndeclaredField]:
    """Discover the fields to ingest alongside the declared columns in one pass over the pages.

    Declared columns take precedence over fields with the same name. Source fields of masked
    columns are skipped so they are never written unmasked. Colliding flattened names are
    suffixed with ``_2``, ``_3``, etc. ``known_paths`` maps previously assigned names to their
    paths (``place``). Objects with dynamic keys are stored as a single JSON string.
    """
    fields = _fields(pages.select("body"), definition)
    masked_columns = {
        split_json_path(column.json_path): column
        for column in definition.columns
        if column.masked
    }
    is_series = get_series_layout(definition) is not None
    columns_to_validate = {
        path: column
        for path, column in masked_columns.items()
        if column.is_json_list or not is_series
    }
    _validate_mask_coverage(fields, columns_to_validate)
    declared_names = {column.name.lower() for column in definition.columns}
    names_by_path = {tuple(path): name for name, path in known_paths.items()}
    used_names = set(known_paths)
    undeclared_fields = []
    for keys, in_list, kind in sorted(fields):
        base_name = field_name(keys[-1:] if in_list else keys) if keys else WHOLE_RECORD
        if base_name in declared_names or tuple(keys) in masked_columns:
            continue
        candidate_names = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        available_names = (
            name
            for name in candidate_names
            if name not in used_names and name not in declared_names
        )
        used_names.add(
            name := names_by_path.get(tuple(_place(keys, in_list)))
            or next(available_names)
        )
        data_type = (
            "string"
            if kind == "json"
            else definition.schema_policy.default_unmodeled_type
        )
        data_type = data_type or ("string" if kind == "mixed" else kind)
        field_kwargs = {
            "keys": tuple(keys),
            "in_list": in_list,
            "whole": kind == "json",
        }
        undeclared_fields.append(UndeclaredField(name, data_type, **field_kwargs))
    return undeclared_fields


def _place(keys: Sequence[str], in_list: bool) -> list[str]:
    return [*keys, _ARRAY_WILDCARD] if in_list else list(keys)


def _fields(bodies: DataFrame, definition: Definition) -> list[Row]:
    """Infer each field's ``keys``, ``in_list`` and ``kind`` (``json`` for unflattened objects)."""
    kind = common_kind().alias("kind")
    if layout := get_series_layout(definition):
        return discovered_rows(
            layout.field_kinds(bodies).groupBy("keys", "in_list").agg(kind)
        )
    field_types = field_kinds(bodies, record_path(definition)).where("kind != 'list'")
    leaf_fields = field_types.groupBy("keys", lit(False).alias("in_list")).agg(kind)
    if len(fields := leaf_fields.take(MAX_OBJECT_FIELDS + 1)) <= MAX_OBJECT_FIELDS:
        return fields
    leaf_fields = checkpoint(leaf_fields.withColumn("top", F.slice("keys", 1, 1)))
    wide_objects = (
        leaf_fields.groupBy("top").count().where(col("count") > MAX_OBJECT_FIELDS)
    )
    collapsed_fields = lookup_join(leaf_fields, wide_objects, ["top"]).selectExpr(
        "nvl2(count, top, keys) AS keys", "in_list", "nvl2(count, 'json', kind) AS kind"
    )
    fields = collapsed_fields.distinct().take(MAX_COLUMNS + 1)
    return (
        fields
        if len(fields) <= MAX_COLUMNS
        else [Row(keys=[], in_list=False, kind="json")]
    )


def _validate_mask_coverage(
    fields: list[Row], masked_columns: Mapping[tuple, DeclaredColumn]
) -> None:
    """Raise if a masked value could leak through an unflattened object or a misspelled path."""
    paths = {tuple(keys) for keys, _, _ in fields}
    unflattened_paths = {tuple(keys) for keys, _, kind in fields if kind == "json"}
    for path, column in masked_columns.items():
        if unflattened_paths & {(), path[:1]}:
            raise SchemaError(
                f"The masked column {column.name} lies in an object that lands whole"
            )
        if paths and path not in paths and not column.optional:
            raise SchemaError(f"No page has the masked column {column.name}")
