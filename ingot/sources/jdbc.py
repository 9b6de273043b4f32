"""JDBC source with parallel, range-partitioned reads."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ingot.errors import DefinitionError
from ingot.functions.names import normalize_names
from ingot.functions.source_types import normalize_dialect
from ingot.functions.text import quoted
from ingot.functions.values import SPARK_TYPES, convert
from ingot.plans import secrets
from ingot.plans.definition import SQL_IDENTIFIER, require_identifier
from ingot.plans.run import Run
from ingot.plans.schema import RunSchema
from ingot.plans.statements import as_subquery, sql_literal
from ingot.sources.jdbc_ranges import build_partition_predicates

DEFAULT_FETCH_SIZE = 10_000
# JDBC URL template and default port for each database type.
URL_TEMPLATES = {
    "sql_server": (
        "jdbc:sqlserver://{host}:{port};databaseName={database};encrypt=true",
        1433,
    ),
    "postgresql": ("jdbc:postgresql://{host}:{port}/{database}", 5432),
    "mysql": ("jdbc:mysql://{host}:{port}/{database}?useCursorFetch=true", 3306),
    "oracle": ("jdbc:oracle:thin:@//{host}:{port}/{database}", 1521),
    "sqlite": ("jdbc:sqlite:{database}", None),
}
# The JDBC option for each credential.
_CREDENTIAL_OPTIONS = {"username": "user", "password": "password"}
_RANGE_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)
_MAX_RANGE_COLUMNS = 6


def secret_locations(extraction: Mapping[str, Any]) -> dict[str, str]:
    """Return the secret locations of the database credentials.

    A server resolved by connection name requires both a username and a password.
    """
    default_port = URL_TEMPLATES.get(
        normalize_dialect(extraction["db_type"]), (None, None)
    )[1]
    if default_port and "connection_string" not in extraction:
        return secrets.get_secret_locations(extraction, _CREDENTIAL_OPTIONS)
    declared_credentials = (
        name for name in _CREDENTIAL_OPTIONS if f"{name}_secret_ref" in extraction
    )
    return secrets.get_secret_locations(extraction, declared_credentials)


@dataclass(frozen=True)
class JdbcDatabase:
    """Source that reads a definition's table or query over JDBC.

    ``options``, including credentials, are passed to Spark's reader, and the watermark filter is
    pushed down to the database. Rows are read in parallel in up to ``max_connections`` similarly
    sized range partitions, each fetching ``fetch_size`` rows at a time. The partition column is
    ``extraction.partition_column`` if set, otherwise the first column that splits evenly, trying
    the primary key before the table's numeric and date/time columns.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def declared_in(
        cls, extraction: Mapping[str, Any], resolve_secret: secrets.SecretResolver
    ) -> JdbcDatabase:
        """Create a source from ``connection_string``, falling back to environment variables.

        A connection named ``erp`` uses ``ERP_HOST``, and optionally ``ERP_PORT`` and
        ``ERP_DATABASE``.
        """
        raw_url = str(
            extraction.get("connection_string") or _url_from_environment(extraction)
        )
        url, options = (
            (raw_url, {})
            if raw_url.startswith("jdbc:")
            else _parse_connection_url(raw_url)
        )
        for setting, location in secret_locations(extraction).items():
            options[_CREDENTIAL_OPTIONS[setting.removesuffix("_secret_ref")]] = (
                resolve_secret(location)
            )
        return cls(
            url, options, int(extraction.get("max_connections", cls.max_connections))
        )

    def extract(self, run: Run) -> DataFrame:
        relation = _qualified_table_name(run)
        source_df = self._read(run, relation)
        execute_query = partial(
            self._ask, run, f"{relation}{_watermark_clause(run, source_df.schema)}"
        )
        columns = _candidate_partition_columns(run, source_df.schema)
        dialect = _dialect(run)
        if not (
            predicates := build_partition_predicates(
                execute_query, columns, self.max_connections, dialect
            )
        ):
            return source_df
        df = self._read(run, relation, predicates)
        return (
            df.where(self._known_by_now(run, source_df))
            if run.definition.watermark
            else df
        )

    def _known_by_now(self, run: Run, source_df: DataFrame) -> Column:
        """Build a filter that excludes rows beyond the source's current high watermark.

        Partitions are read at different times. Without a shared upper bound, a later partition
        could advance the watermark past rows that arrived in one that was already read.
        """
        watermark = replace(run.definition.watermark, operator=">")
        normalized_df = source_df.toDF(*normalize_names(source_df.columns))
        column = RunSchema(normalized_df.schema, run.definition.columns).require(
            watermark.column
        )
        source_field = source_df.schema[normalized_df.columns.index(column.source.name)]
        value = col(quoted(source_field.name))
        data_type = source_field.dataType
        if column.time_formats:
            value = replace(column, source=source_field).value()
            data_type = column.spark_type
        elif isinstance(data_type, _RANGE_TYPES) and re.fullmatch(
            SQL_IDENTIFIER, source_field.name
        ):
            query = f"SELECT MAX({source_field.name}) AS {source_field.name} FROM {_qualified_table_name(run)}"
            source_df = self._read(run, f"({query}) newest")
        max_value = F.max(convert(value, data_type, watermark.value_type))
        (upper_bound,) = source_df.agg(
            convert(max_value, SPARK_TYPES[watermark.value_type], "string")
        ).first()
        return ~watermark.is_new(
            value, data_type, watermark.value(upper_bound)
        ) | isnull(value)

    def _ask(self, run: Run, relation: str, aggregates: Sequence[str]) -> Sequence:
        select_list = ", ".join(
            f"{aggregate} AS a{i}" for i, aggregate in enumerate(aggregates)
        )
        return self._read(run, f"(SELECT {select_list} FROM {relation}) asked").first()

    def _read(
        self, run: Run, relation: str, predicates: list[str] | None = None
    ) -> DataFrame:
        defaults = {
            "fetchsize": str(
                run.definition.extraction.get("fetch_size", DEFAULT_FETCH_SIZE)
            ),
            # Prevent timezone-naive timestamps from being shifted by the machine's time zone.
            "preferTimestampNTZ": "true",
        }
        options = defaults | dict(self.options)
        return run.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )


def _parse_connection_url(raw_url: str) -> tuple[str, dict[str, str]]:
    """Convert a URL such as ``postgresql://user@host/database`` to a JDBC URL and options."""
    parts = urlsplit(raw_url)
    if (
        dialect := normalize_dialect(parts.scheme.partition("+")[0])
    ) not in URL_TEMPLATES:
        raise DefinitionError(
            "The connection_string of this database must be a JDBC URL"
        )
    template, port = URL_TEMPLATES[dialect]
    url = template.format(
        host=parts.hostname, port=parts.port or port, database=parts.path[1:]
    )
    raw_credentials = {
        option: getattr(parts, name) for name, option in _CREDENTIAL_OPTIONS.items()
    }
    credentials = {
        option: unquote(value) for option, value in raw_credentials.items() if value
    }
    return url, dict(parse_qsl(parts.query)) | credentials


def _url_from_environment(extraction: Mapping[str, Any]) -> str:
    name = extraction["connection_name"]
    dialect = normalize_dialect(extraction["db_type"])
    if dialect not in URL_TEMPLATES:
        raise DefinitionError(
            f"Unknown connection {name}: it needs a connection_string"
        )
    (template, port), prefix = URL_TEMPLATES[dialect], secrets.env_var_name(name)
    parts = {"host": None, "port": port, "database": extraction.get("database_name")}
    parts = {
        part: os.environ.get(f"{prefix}_{part.upper()}", default)
        for part, default in parts.items()
    }
    if missing := [
        part for part, value in parts.items() if not value and f"{{{part}}}" in template
    ]:
        raise DefinitionError(
            f"Unknown connection {name}: {prefix}_{missing[0].upper()} is not set"
        )
    return template.format(**parts)


def _dialect(run: Run) -> str:
    return normalize_dialect(run.definition.extraction["db_type"])


def _watermark_literal(run: Run) -> str | None:
    return sql_literal(run.lower_bound, _dialect(run))


def _qualified_table_name(run: Run) -> str:
    if query := run.definition.query:
        return f"{as_subquery(query, _watermark_literal(run))} extracted"
    extraction = run.definition.extraction
    supports_schemas = normalize_dialect(extraction["db_type"]) != "sqlite"
    schema = extraction.get("schema_name") if supports_schemas else None
    return ".".join(filter(None, [schema, extraction["table_name"]]))


def _watermark_clause(run: Run, source_schema: StructType) -> str:
    """Build a WHERE clause so that partition bounds are computed from new rows only.

    Otherwise all new rows would fall into the last partition.
    """
    if not run.definition.watermark or run.definition.query:
        return ""
    column = RunSchema(source_schema, ()).find(run.definition.watermark.column)
    if (
        not column
        or column.type == "string"
        or not re.fullmatch(SQL_IDENTIFIER, column.name)
    ):
        return ""
    return f" WHERE {column.name} >= {_watermark_literal(run)}"


def _candidate_partition_columns(run: Run, source_schema: StructType) -> list[str]:
    schema = RunSchema(source_schema, ())
    if partition_column := run.definition.extraction.get("partition_column"):
        return [require_identifier(schema.require(partition_column).name)]
    key_fields = [
        column.source
        for column in map(schema.find, run.definition.primary_key)
        if column
    ]
    # Skip non-key string columns: they may be LOB types, which the database cannot compare.
    names = [
        f.name
        for f in key_fields
        if isinstance(f.dataType, (*_RANGE_TYPES, StringType))
    ]
    names += [f.name for f in source_schema if isinstance(f.dataType, _RANGE_TYPES)]
    valid_names = [
        name for name in dict.fromkeys(names) if re.fullmatch(SQL_IDENTIFIER, name)
    ]
    return valid_names[:_MAX_RANGE_COLUMNS]
