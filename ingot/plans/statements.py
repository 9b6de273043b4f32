"""Prepare custom queries for database sources and render watermarks as SQL literals."""

from __future__ import annotations

import re
from datetime import date, datetime

from ingot.errors import SourceError
from ingot.plans.watermark import WatermarkValue, format_sql_value

WATERMARK_MARKER = ":last_watermark"
# Placeholders and semicolons are ignored inside quoted text and comments.
_QUOTED = r"""'[^']*'|"[^"]*\""""
_COMMENT = r"--[^\n]*+|(?>/\*.*?\*/)"
_MARKER_PATTERN = re.compile(
    rf"{_QUOTED}|{_COMMENT}|(?<!:)({WATERMARK_MARKER})\b", re.DOTALL
)
_TRAILER_PATTERN = re.compile(
    rf"((?:\s|;|{_COMMENT})++\Z)|{_QUOTED}|{_COMMENT}", re.DOTALL
)
# Date and timestamp literal templates: standard SQL, then per-dialect overrides.
_STANDARD_LITERALS = ("DATE '{}'", "TIMESTAMP '{}'")
_LITERALS = {
    "spark": ("DATE '{}'", "TIMESTAMP '{}Z'"),
    "derby": ("DATE('{}')", "TIMESTAMP('{}')"),
    "sql_server": ("CAST('{}' AS DATE)", "CAST('{}' AS DATETIME2)"),
}


def binds_watermark(query: str) -> bool:
    """Return whether the query does its own incremental filtering via the watermark placeholder."""
    return any(match[1] for match in _MARKER_PATTERN.finditer(query))


def as_subquery(query: str, watermark_literal: str | None) -> str:
    """Strip trailing semicolons and comments, bind the watermark and parenthesize the query."""
    body = _TRAILER_PATTERN.sub(lambda match: "" if match[1] else match[0], query)
    if watermark_literal is not None:
        body = _MARKER_PATTERN.sub(
            lambda match: watermark_literal if match[1] else match[0], body
        )
    return f"({body.strip()})"


def sql_literal(value: WatermarkValue | None, dialect: str) -> str | None:
    """Render a watermark value as a typed literal in the given SQL dialect."""
    if value is None:
        return None
    if isinstance(value, str):
        if "\\" in value:
            raise SourceError(
                "A text watermark with a backslash cannot be quoted safely"
            )
        return "'" + value.replace("'", "''") + "'"
    if not isinstance(value, date):
        return str(value)
    if dialect == "sqlite":
        return f"'{value.isoformat()}'".replace("+00:00", "Z")
    date_template, timestamp_template = _LITERALS.get(dialect, _STANDARD_LITERALS)
    return (
        timestamp_template if isinstance(value, datetime) else date_template
    ).format(format_sql_value(value))
