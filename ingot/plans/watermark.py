"""Watermarks for incremental loads, stored as strings but always compared as typed values."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from ingot.errors import DefinitionError
from ingot.functions.values import convert
from ingot.plans.settings import build_dataclass, require_one_of, section

WatermarkValue = int | Decimal | date | datetime | str

# Default initial watermark per type, used when the definition does not set one.
INITIAL_VALUES = {"integer": "0", "bigint": "0", "date": "1900-01-01"}
INITIAL_TIMESTAMP = "1900-01-01T00:00:00Z"
_FRACTIONAL_TYPES = ("decimal", "float")
_TYPES = (*INITIAL_VALUES, *_FRACTIONAL_TYPES, "timestamp", "string")


@dataclass(frozen=True)
class Watermark:
    """Incremental filter settings. ``overlap`` is the lookback window for late-arriving rows."""

    column: str
    value_type: str = "timestamp"
    initial_value: str | None = None
    operator: str = ">"
    overlap: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        require_one_of(self.value_type, _TYPES, "watermark type")
        require_one_of(self.operator, (">", ">="), "watermark operator")
        if self.overlap and self.value_type not in ("date", "timestamp"):
            raise DefinitionError(
                "A late-arrival overlap needs a date or timestamp watermark"
            )
        self.value(None)

    @classmethod
    def declared_in(cls, extraction: Mapping[str, Any]) -> Watermark | None:
        """The watermark block, with ``incremental_column`` and ``watermark_type`` as fallbacks."""
        config = section(extraction.get("watermark"), "extraction.watermark")
        column = config.get("column") or extraction.get("incremental_column")
        if not column:
            return None
        type_name = (
            config.get("value_type") or extraction.get("watermark_type") or "timestamp"
        )
        is_timestamp = re.search("(?i)datetime|timestamp", str(type_name))
        return build_dataclass(
            cls,
            config,
            "extraction.watermark",
            column=str(column),
            value_type="timestamp" if is_timestamp else str(type_name).lower(),
            overlap=_parse_duration(config.get("late_arriving_overlap", 0)),
        )

    @property
    def reads_again(self) -> bool:
        """Whether a run can re-read rows extracted by an earlier run."""
        return bool(self.overlap) or self.operator == ">="

    def value(self, stored: str | None) -> WatermarkValue:
        """Parse the stored watermark, or return the initial value if none is stored."""
        default = (
            "0"
            if self.value_type in _FRACTIONAL_TYPES
            else INITIAL_VALUES.get(self.value_type)
        )
        text = stored or self.initial_value or default or INITIAL_TIMESTAMP
        try:
            return self._parse(text)
        except (ArithmeticError, ValueError) as error:
            raise DefinitionError(
                f"Not a watermark of type {self.value_type}: {text}"
            ) from error

    def lower_bound(self, stored: str | None) -> WatermarkValue:
        """Return the incremental filter's lower bound. No overlap is applied on the first run."""
        value = self.value(stored)
        if not (self.overlap and stored):
            return value
        return value + (
            -self.overlap if self.value_type == "timestamp" else self._days_back()
        )

    def advanced(self, stored: str | None, max_loaded: str | None) -> str | None:
        """Return ``max_loaded`` if it exceeds the watermark (which never decreases), else None."""
        return (
            max_loaded
            if max_loaded and self.value(max_loaded) > self.value(stored)
            else None
        )

    def is_new(
        self, column: Column, column_type: DataType, bound: WatermarkValue
    ) -> Column:
        """Build the new-row predicate, leaving the column uncast where possible for pushdown."""
        inclusive = self.operator == ">="
        if self.value_type == "timestamp" and not inclusive:
            # A database with higher timestamp precision than Spark would return its last row again.
            bound = bound + timedelta(microseconds=1)
            inclusive = True
        if isinstance(column_type, TimestampNTZType) and self.value_type == "timestamp":
            bound_literal = lit(format_sql_value(bound)).cast("timestamp_ntz")
        elif isinstance(column_type, NumericType) and isinstance(bound, int | Decimal):
            bound_literal = lit(bound)
        else:
            column = convert(column, column_type, self.value_type)
            bound_literal = convert(lit(str(bound)), StringType(), self.value_type)
        return column >= bound_literal if inclusive else column > bound_literal

    def _days_back(self) -> timedelta:
        return timedelta(days=(-self.overlap).days)

    def _parse(self, text: str) -> WatermarkValue:
        if self.value_type == "string":
            return text
        if self.value_type in _FRACTIONAL_TYPES:
            return Decimal(text)
        if self.value_type in ("integer", "bigint"):
            return int(Decimal(text))
        timestamp = datetime.fromisoformat(text.strip())
        timestamp = (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
        return timestamp.date() if self.value_type == "date" else timestamp


def initial_value(value_type: Column) -> Column:
    """Map a column of watermark types to their default initial values."""
    cases = [
        when(value_type == name, default) for name, default in INITIAL_VALUES.items()
    ]
    return coalesce(*cases, lit(INITIAL_TIMESTAMP))


def format_sql_value(value: WatermarkValue) -> str:
    """Format a value for use inside a SQL literal. Timestamps are UTC, with no offset."""
    return str(value.replace(tzinfo=None) if isinstance(value, datetime) else value)


def _parse_duration(text: object) -> timedelta:
    """Parse a duration such as ``90 minutes``. The unit defaults to minutes."""
    match = re.fullmatch(
        r"(\d+)\s*(?:(second|minute|hour|day)s?)?", str(text).strip().lower()
    )
    if not match:
        raise DefinitionError(f"Not a duration: {text}")
    return timedelta(**{f"{match[2] or 'minute'}s": int(match[1])})
