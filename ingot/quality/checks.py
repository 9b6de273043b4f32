"""Define and parse data quality checks.

A definition lists checks by name, such as ``load_ts_not_null``; the check kind and column are
inferred from the name. Use a mapping instead to set ``kind``, ``columns`` and ``severity``, or
settings that cannot be inferred: ``values``, ``pattern``, ``time_format``, ``parent`` and
``parent_columns``. A custom check has a Spark SQL ``condition`` that no row may violate.
Spreadsheets supply these settings in a single ``check_config`` string, either as a JSON object
or as key-value pairs such as ``columns=flag; values=Y,N``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

from ingot.errors import DefinitionError
from ingot.plans.settings import build_dataclass, require_one_of

ROW_COUNT = "row_count_gt_zero"
SEVERITIES = ("info", "warning", "error")
# Evaluated on each row independently.
COLUMN_KINDS = (
    "not_null",
    "populated",
    "accepted_values",
    "positive",
    "not_future",
    "format",
)
ROW_KINDS = (*COLUMN_KINDS, "condition")
# Evaluated across rows or against another table.
SET_KINDS = ("unique", "distinct_rows", "foreign_key")
# Evaluated at run level. An attestation cannot be verified from a single run.
RUN_KINDS = (
    "count_match",
    "column_match",
    "mask_form",
    "no_leak",
    "kms",
    "attestation",
)

# Default settings for built-in checks, by name.
_BUILTIN_CHECKS: dict[str, dict[str, Any]] = {
    ROW_COUNT: {"kind": "row_count"},
    "no_duplicate_rows": {"kind": "distinct_rows"},
    "row_count_match_per_table": {"kind": "count_match"},
    "schema_column_count_match": {"kind": "column_match"},
    "tokenize_cols_masked": {"kind": "mask_form", "policy": "tokenize"},
    "hash_cols_applied": {"kind": "mask_form", "policy": "hash"},
    "redact_applied_at_silver": {"kind": "mask_form", "policy": "redact"},
    "passwords_redacted": {"kind": "mask_form", "policy": "redact"},
    "no_raw_sensitive_in_target": {"kind": "no_leak"},
    "sse_kms_encryption_verified": {"kind": "kms", "severity": "warning"},
    "access_group_enforced": {"kind": "attestation"},
    "all_tables_extracted": {"kind": "attestation"},
    "changetype_valid_values": {"values": ("I", "U", "D")},
    "active_flag_valid_values": {"values": ("Y", "N")},
}
# Primary key check names, mapped to their check kind.
_PRIMARY_KEY_CHECKS = {
    "primary_key_not_null": "not_null",
    "composite_pk_not_null": "not_null",
    "null_check_key_cols": "not_null",
    "primary_key_unique": "unique",
    "composite_pk_unique": "unique",
    "unique_key": "unique",
}
# Check name patterns that capture a column name, mapped to their check kind.
_COLUMN_CHECK_PATTERNS = {
    "(.+)_not_null": "not_null",
    "(.+)_populated": "populated",
    "(.+)_unique": "unique",
    "(.+)_valid_values": "accepted_values",
    "(.+)_positive": "positive",
    "(.+)_format_check": "format",
    "(.+)_fk_check": "foreign_key",
    "no_future_(.+)": "not_future",
}
_KINDS = ("row_count", *ROW_KINDS, *SET_KINDS, *RUN_KINDS)


@dataclass(frozen=True)
class Check:
    """A data quality check. ``guessed`` is true if its column was inferred from its name."""

    name: str
    kind: str
    columns: tuple[str, ...] = ()
    severity: str = "error"
    values: Sequence[Any] = ()
    pattern: str | None = None
    time_format: str | None = None
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()
    policy: str | None = None
    condition: str | None = None
    expected_columns: int | None = None
    guessed: bool = False

    def __post_init__(self) -> None:
        require_one_of(self.kind, _KINDS, f"kind of check {self.name}")
        require_one_of(self.severity, SEVERITIES, f"severity of check {self.name}")

    @property
    def decidable(self) -> bool:
        """Whether the check can be evaluated; e.g. ``x_fk_check`` alone lacks a parent table."""
        requirements = {
            "accepted_values": self.values,
            "format": self.pattern or self.time_format,
            "foreign_key": self.parent,
            "condition": self.condition,
            "attestation": False,
        }
        needs_columns = self.kind in (*COLUMN_KINDS, "unique", "foreign_key")
        return bool(
            requirements.get(self.kind, True) and (self.columns or not needs_columns)
        )


def parse_checks(
    entries: Iterable[Any] | str, primary_key: Sequence[str]
) -> tuple[Check, ...]:
    """Parse a definition's ``dq_checks``.

    Identical checks are deduplicated. A different check that reuses a name gets a numeric suffix.
    """
    parsed = []
    for entry in entries.split(",") if isinstance(entries, str) else entries:
        settings = dict(entry) if isinstance(entry, Mapping) else {"name": entry}
        if (
            name := str(settings.get("name") or settings.get("kind") or "")
            .strip()
            .lower()
        ):
            check_config = _parse_check_config(
                name, str(settings.pop("check_config", "")).strip()
            )
            parsed.append(_build_check(name, check_config | settings, primary_key))
    checks: dict[str, Check] = {}
    for check in (check for i, check in enumerate(parsed) if check not in parsed[:i]):
        candidates = (
            f"{check.name}_{suffix}" if suffix > 1 else check.name
            for suffix in count(1)
        )
        unique_name = next(name for name in candidates if name not in checks)
        checks[unique_name] = replace(check, name=unique_name)
    return tuple(checks.values())


def require_decidable(checks: Iterable[Check]) -> None:
    """Raise if an error-severity check cannot be evaluated. Attestations are exempt."""
    for check in checks:
        if (
            check.severity == "error"
            and check.kind != "attestation"
            and not check.decidable
        ):
            raise DefinitionError(
                f"The check {check.name} cannot be decided: "
                "its columns, values, format or parent table are missing or unknown"
            )


def _parse_check_config(name: str, text: str) -> dict[str, Any]:
    try:
        if text.startswith("{"):
            return json.loads(text)
        pairs = (item.split("=", 1) for item in text.split(";") if item.strip())
        settings: dict[str, Any] = {key.strip(): value.strip() for key, value in pairs}
    except ValueError as error:
        raise DefinitionError(f"Check {name} has a malformed check_config") from error
    if "values" in settings:
        settings["values"] = [value.strip() for value in settings["values"].split(",")]
    return settings


def _build_check(
    name: str, settings: dict[str, Any], primary_key: Sequence[str]
) -> Check:
    inferred: dict[str, Any] = {"kind": name} if name in _KINDS else {}
    if "condition" in settings:
        inferred = {"kind": "condition"}
    elif name in _PRIMARY_KEY_CHECKS:
        inferred = {"kind": _PRIMARY_KEY_CHECKS[name], "columns": primary_key}
    else:
        for pattern, kind in _COLUMN_CHECK_PATTERNS.items():
            if match := re.fullmatch(pattern, name):
                is_column_inferred = "columns" not in settings
                inferred = {
                    "kind": kind,
                    "columns": [match[1]],
                    "guessed": is_column_inferred,
                }
    settings = inferred | _BUILTIN_CHECKS.get(name, {}) | settings
    if "kind" not in settings:
        raise DefinitionError(f"Unknown quality check: {name}")
    return build_dataclass(Check, settings, f"Check {name}", name=name)
