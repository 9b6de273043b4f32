"""Text and JSON parsing helpers for the reference implementations."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count as naturals

NOW = datetime(2026, 7, 1, tzinfo=UTC)
TYPES = (
    "string",
    "integer",
    "bigint",
    "decimal",
    "float",
    "boolean",
    "date",
    "timestamp",
)
INVALID = object()

# Python treats the four ASCII separator characters as whitespace; Unicode does not.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_BOOLEAN_VALUES = dict.fromkeys(["true", "yes", "y", "1"], True)
_BOOLEAN_VALUES |= dict.fromkeys(["false", "no", "n", "0"], False)
_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
)


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def trim(text):
    return (text or "").strip(_WHITESPACE)


def cell(text):
    return trim(text) or None


def flag(text, default):
    return _BOOLEAN_VALUES.get(trim(text).lower(), False) if trim(text) else default


def count(text):
    return int(trim(text)) if re.fullmatch(r"[+-]?[0-9]{1,18}", trim(text)) else None


def split_comma_list(text):
    return [trim(item) for item in (text or "").split(",") if trim(item)]


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def first_true_label(conditions, default=None):
    return next(
        (label for label, condition in conditions.items() if condition), default
    )


def true_labels(conditions):
    return [label for label, condition in conditions.items() if condition]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def typed(text, kind):
    if text is None or kind == "string":
        return text
    text = trim(text)
    if kind == "boolean":
        return _BOOLEAN_VALUES.get(text.lower())
    if not re.fullmatch(
        {"date": _DATE_PATTERN, "timestamp": _TIMESTAMP_PATTERN}.get(
            kind, _NUMBER_PATTERN
        ),
        text,
        re.A,
    ):
        return None
    if kind in ("decimal", "float"):
        return float(text)
    if kind in ("integer", "bigint"):
        number = Decimal(text)
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )
    try:
        if kind == "date":
            return date.fromisoformat(text)
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def slugify(text):
    return re.sub("[^a-z0-9]+", "_", (text or "").lower()).strip("_")


def base_name(name):
    underscored = re.sub(f"[{_WHITESPACE}-]+", "_", trim(name).lower())
    return (
        re.sub("_+", "_", re.sub("[^a-z0-9_]", "", underscored)).strip("_")
        or "unnamed_column"
    )


def deduplicate_names(base_names):
    used_names = {}
    for base in base_names:
        candidates = (
            base if suffix == 1 else f"{base}_{suffix}" for suffix in naturals(1)
        )
        used_names[next(name for name in candidates if name not in used_names)] = None
    return list(used_names)


def document(text):
    """Parse text as JSON, returning ``INVALID`` if parsing fails."""
    try:
        return json.loads(
            text or "", parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return INVALID


def get_nested(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def scalar(value, kind="string"):
    if isinstance(value, bool):
        value = str(value).lower()
    return typed(str(value), kind) if isinstance(value, str) else None


def extract_fields(record, field_types):
    return tuple(
        scalar(get_nested(record, path), kind) for path, kind in field_types.items()
    )
