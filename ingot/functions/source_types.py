"""Map source database type names to declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, translate, when

from ingot.functions.text import first_matching_label

# Accepted aliases for each supported dialect.
DIALECT_NAMES = {
    "sql_server": ("sql_server", "mssql"),
    "postgresql": ("postgresql", "postgres"),
    "sqlite": ("sqlite", "sqlite3"),
}
# Dialect -> declared type -> regex searched for in the lowercased source type name. The first
# match wins, and unmatched types default to string.
TYPE_RULES = {
    "sql_server": {
        "bigint": "bigint",
        "integer": "int",
        "decimal": "decimal|numeric|money",
        "float": "float|real|double",
        "boolean": "bit|bool",
        "timestamp": "datetime|timestamp",
        "date": r"\bdate\b",
    },
    "postgresql": {
        "bigint": "bigint",
        "integer": "integer|smallint|serial",
        "decimal": "numeric|decimal|money",
        "float": "double|real|float",
        "boolean": "bool",
        "timestamp": "timestamp|time with time zone|time without time zone",
        "date": r"\bdate\b",
    },
    "sqlite": {
        "bigint": "bigint",
        "integer": "int",
        "float": "real|double|float",
        "decimal": "numeric|decimal",
        "boolean": "bool",
        "timestamp": "datetime|timestamp",
        "date": r"\bdate\b",
    },
}


def normalize_dialect(db_type: object) -> str:
    """Return the canonical dialect name: ``MSSQL`` becomes ``sql_server``."""
    normalized = str(db_type).lower().replace(" ", "_")
    return next(
        (name for name, aliases in DIALECT_NAMES.items() if normalized in aliases),
        normalized,
    )


def normalize_db_type(db_type: Column | str) -> Column:
    """Lowercase a database type and replace spaces: ``SQL Server`` becomes ``sql_server``."""
    return translate(lower(db_type), " ", "_")


def dialect(db_type: Column | str) -> Column:
    """Resolve a database type to its dialect key in ``TYPE_RULES``, or ``other``."""
    normalized = normalize_db_type(db_type)
    return first_matching_label(
        {name: normalized.isin(*aliases) for name, aliases in DIALECT_NAMES.items()},
        "other",
    )


def mapped_type(source_dialect: Column, type_name: Column | str) -> Column:
    """Map a source database type to its declared type, or null for an unsupported dialect."""
    lowercase_type = lower(type_name)
    dialect_cases = [
        when(
            source_dialect == name,
            first_matching_label(
                {
                    declared_type: lowercase_type.rlike(pattern)
                    for declared_type, pattern in rules.items()
                },
                "string",
            ),
        )
        for name, rules in TYPE_RULES.items()
    ]
    return coalesce(*dialect_cases)
