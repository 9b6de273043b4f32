"""Build dataclasses from the config sections of a definition."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import MISSING, fields
from typing import Any, TypeVar

from ingot.errors import DefinitionError
from ingot.functions.text import FALSE_WORDS, TRUE_WORDS

Settings = TypeVar("Settings")


def section(raw_config: Any, label: str) -> dict[str, Any]:
    """Return a config section as a dict, dropping null and empty-string values."""
    if not isinstance(raw_config or {}, Mapping):
        raise DefinitionError(f"{label} must be a mapping")
    return {
        str(key): value
        for key, value in (raw_config or {}).items()
        if value not in (None, "")
    }


def require(values: Mapping[str, Any], names: Iterable[str], label: str) -> None:
    """Raise ``DefinitionError`` if any of the named settings is missing."""
    if missing := [name for name in names if values.get(name) is None]:
        raise DefinitionError(f"{label} requires: {', '.join(missing)}")


def require_one_of(value: Any, allowed: Collection[str], label: str) -> None:
    """Raise ``DefinitionError`` if a setting is not one of the allowed values."""
    if value not in allowed:
        raise DefinitionError(
            f"Unsupported {label}: {value}. Supported: {', '.join(allowed)}"
        )


def build_dataclass(
    dataclass_type: type[Settings], raw_config: Any, label: str, **overrides: Any
) -> Settings:
    """Build a dataclass from a section, coercing values to field types and ignoring unknown keys."""
    values = section(raw_config, label)
    fields_by_name = {
        field.name: field
        for field in fields(dataclass_type)
        if field.name not in overrides
    }
    required = (
        n
        for n, f in fields_by_name.items()
        if f.default is MISSING and f.default_factory is MISSING
    )
    require(values, required, label)
    for name in fields_by_name.keys() & values.keys():
        try:
            overrides[name] = _read(values[name], fields_by_name[name].type)
        except (TypeError, ValueError) as error:
            raise DefinitionError(
                f"{label} has a malformed {name}: {values[name]!r}"
            ) from error
    return dataclass_type(**overrides)


def parse_bool(value: Any) -> bool:
    """Parse a YAML boolean or a recognized true/false string."""
    normalized = str(value).strip().lower()
    if normalized not in TRUE_WORDS + FALSE_WORDS:
        raise DefinitionError(f"Not a truth value: {value!r}")
    return normalized in TRUE_WORDS


def _read(value: Any, annotation: str) -> Any:
    match annotation.removesuffix(" | None"):
        case "bool":
            return parse_bool(value)
        case "int":
            return int(value)
        case "float":
            return float(value)
        case "str" if isinstance(value, Mapping | list):
            raise TypeError("text expected")
        case "str":
            return str(value)
        case "tuple[str, ...]":
            items = value.split(",") if isinstance(value, str) else value
            return tuple(text for item in items if (text := str(item).strip()))
    return value
