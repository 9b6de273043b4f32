"""Parse YAML files into typed columns.

Each file is a row with ``file_path``, ``modified_at`` and ``file_content``. Definitions are under
``sources/`` and storage configs under ``storage/``. Values that are missing, null, empty or of the
wrong type are parsed as null, so one malformed file cannot fail the whole job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    MapType,
    StructType,
)

from ingot.functions.text import FALSE_WORDS, TRUE_WORDS
from ingot.operators.expand import flat_map_column
from ingot.operators.keyed import latest, lookup_join
from ingot.plans.storage import Storage
from ingot.plans.yaml_files import require_yaml, safe_loader
from ingot.sources.api.requests import REQUEST_SETTINGS
from ingot.store.files import Files, escape_glob

DEFINITION_SCHEMA = f"""
    object_id string, source_system string, source_type string, object_name string,
    enabled boolean, load_strategy string,
    extraction struct<
        file_type string, path string,
        db_type string, connection_name string, schema_name string, table_name string,
        query string, username_secret_ref string, password_secret_ref string,
        incremental_column string, watermark_type string,
        watermark struct<column string, initial_value string, value_type string>,
        method string, auth_type string, api_key_secret_ref string, response_record_path string,
        response_shape string, time_path string, array_parent_path string,
        parameter_sets array<struct<
            set_name string, path string, columns array<struct<column_name string>>>>,
        {", ".join(f"{name} {dtype}" for name, dtype in REQUEST_SETTINGS.items())}>,
    schema_policy struct<mode string, allow_schema_evolution boolean>,
    schema struct<columns map<string, struct<type string, mask_policy string>>>,
    target struct<
        storage_name string, zone string, format string, write_mode string, compression string>,
    audit struct<dq_checks array<string>, primary_key array<string>>,
    security struct<
        classification string, contains_bcsi boolean, contains_pii boolean,
        encryption_required boolean, masking_required boolean,
        raw_payload_retention_days bigint, access_group string>,
    orchestration struct<load_type string, schedule string, retries int, max_active_runs int>"""
_STORAGES_SCHEMA = f"""
    storages map<string, struct<
        {", ".join(f"{field.name} string" for field in fields(Storage) if field.name != "encryption")},
        encryption struct<supported boolean, mode string>>>"""
# Unquoted scalars that keep their YAML meaning (null or merge key) regardless of the schema.
_YAML_TAGS = dict.fromkeys(("~", "null", "Null", "NULL"), "tag:yaml.org,2002:null")
_YAML_TAGS["<<"] = "tag:yaml.org,2002:merge"
_BOOLEAN_VALUES = dict.fromkeys((*TRUE_WORDS, "on"), True) | dict.fromkeys(
    (*FALSE_WORDS, "off"), False
)


def read_definition_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the YAML files under ``root``, with paths relative to it."""
    files = spark.read.load(
        escape_glob(root),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{yaml,yml}",
    )
    prefix = Files(spark, root).address(root)
    return files.selectExpr(
        f"substring(path, {len(prefix) + 2}) AS file_path",
        "modificationTime AS modified_at",
        "make_valid_utf8(string(content)) AS file_content",
    )


def parse_source_files(files: DataFrame, schema: str = DEFINITION_SCHEMA) -> DataFrame:
    """Parse every file under ``sources/`` into definition columns and a ``readable`` flag."""
    documents = _parse_documents(files, "sources/", schema)
    return documents.withColumn(
        "enabled", expr("if(readable, enabled IS NOT FALSE, NULL)")
    )


def definitions(
    files: DataFrame, source_type: str | None = None, schema: str = DEFINITION_SCHEMA
) -> DataFrame:
    """Return the readable rows of ``parse_source_files``, optionally filtered by source type.

    Files containing neither the source type nor an escape sequence are skipped before parsing.
    A ``schema`` field named ``key#label`` reads ``key`` again, for keys that accept two types.
    """
    if source_type is None:
        return parse_source_files(files, schema).where("readable")
    content = col("file_content")
    candidates = files.where(content.contains(source_type) | content.contains("\\"))
    return parse_source_files(candidates, schema).where(
        col("source_type") == source_type
    )


def storages(files: DataFrame) -> DataFrame:
    """Return the ``storage`` settings for each ``storage_name``.

    If several files define the same name, the one whose path sorts last takes precedence.
    """
    entries = _parse_documents(files, "storage/", _STORAGES_SCHEMA).selectExpr(
        "file_path AS storage_file",
        "explode_outer(storages) AS (storage_name, storage)",
    )
    return latest(
        entries.dropna(subset="storage_name"), ["storage_name"], ["storage_file"]
    )


def with_storage(definitions: DataFrame, storage_configs: DataFrame) -> DataFrame:
    """Join each definition to its target ``storage``. ``storage_file`` is null if none matches."""
    keyed_definitions = definitions.withColumn(
        "storage_name", col("target.storage_name")
    )
    return lookup_join(keyed_definitions, storage_configs, ["storage_name"])


def _parse_documents(files: DataFrame, folder: str, schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    parse_node = _build_node_parser(struct_type)
    null_row = (None,) * len(struct_type)
    loader = _build_untyped_loader()

    def parse_yaml(text: str) -> Iterator[tuple]:
        yaml = require_yaml()
        try:
            values = parse_node(yaml.compose(text, loader))
        except (yaml.YAMLError, RecursionError):
            values = None
        yield values is not None, *(values or null_row)

    folder_files = files.where(col("file_path").startswith(folder))
    return flat_map_column(
        folder_files, "file_content", parse_yaml, f"readable boolean, {schema}"
    )


def _build_untyped_loader() -> type:
    """Build a YAML loader that skips type inference for speed, since the schema defines types."""

    class UntypedLoader(safe_loader()):
        def resolve(
            self, kind: type, value: str | None, implicit: tuple[bool, bool]
        ) -> str:
            return _YAML_TAGS[value] if value in _YAML_TAGS and implicit[0] else ""

    return UntypedLoader


def _build_node_parser(dtype: DataType) -> Callable[[Any], Any]:
    """Build a function that parses a YAML node as ``dtype``, returning None on a type mismatch."""
    match dtype:
        case StructType():
            field_parsers = {
                field.name: _build_node_parser(field.dataType) for field in dtype
            }
            node_kind, parse = "mapping", lambda node: _parse_struct(
                _resolve_mapping(node), field_parsers
            )
        case MapType():
            parse_value = _build_node_parser(dtype.valueType)
            node_kind, parse = "mapping", lambda node: [
                (k, parse_value(v)) for k, v in _resolve_mapping(node).items()
            ]
        case ArrayType():
            parse_element = _build_node_parser(dtype.elementType)
            node_kind, parse = "sequence", lambda node: [
                parse_element(child) for child in node.value
            ]
        case BooleanType():
            node_kind, parse = "scalar", lambda node: _BOOLEAN_VALUES.get(
                node.value.strip().lower()
            )
        case IntegralType():
            bits = 64 if dtype == LongType() else 32
            node_kind, parse = "scalar", lambda node: _parse_integer(node.value, bits)
        case _:
            node_kind, parse = "scalar", _text
    return lambda node: (
        parse(node) if node is not None and node.id == node_kind else None
    )


def _parse_struct(
    entries: dict[str, Any], field_parsers: dict[str, Callable[[Any], Any]]
) -> tuple:
    return tuple(
        parse(entries.get(name.partition("#")[0]))
        for name, parse in field_parsers.items()
    )


def _resolve_mapping(mapping: Any) -> dict[str, Any]:
    """Return a mapping's value nodes by key, with merge keys (``<<``) resolved."""
    entries = {key.value: value for key, value in mapping.value if key.id == "scalar"}
    if "<<" in entries:
        require_yaml().constructor.SafeConstructor().flatten_mapping(mapping)
        return {key.value: value for key, value in mapping.value if key.id == "scalar"}
    return entries


def _text(scalar: Any) -> str | None:
    return None if scalar.tag.endswith(":null") else scalar.value or None


def _parse_integer(text: str, bits: int) -> int | None:
    integer_part, _, fractional_part = text.strip().partition(".")
    try:
        number = int(integer_part)
    except ValueError:
        return None
    return (
        number
        if not fractional_part.strip("0") and number.bit_length() < bits
        else None
    )
