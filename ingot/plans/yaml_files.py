"""YAML helpers. PyYAML is imported lazily because it is only needed to read definition files."""

from __future__ import annotations

from importlib.resources.abc import Traversable
from pathlib import Path
from types import ModuleType
from typing import Any

from ingot.errors import DefinitionError

# A local file path or a package resource.
YamlFile = str | Path | Traversable


def require_yaml() -> ModuleType:
    """Import and return the ``yaml`` module."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "Reading definition files needs the PyYAML package"
        ) from error
    return yaml


def safe_loader() -> type:
    """Return PyYAML's safe loader, preferring the C implementation when available."""
    yaml = require_yaml()
    return getattr(yaml, "CSafeLoader", yaml.SafeLoader)


def parse_mapping(text: str, origin: str = "The document") -> dict[str, Any]:
    """Parse a YAML string whose top level must be a mapping."""
    yaml = require_yaml()
    try:
        document = yaml.load(text, safe_loader())
    except (yaml.YAMLError, ValueError) as error:
        raise DefinitionError(f"{origin} is not valid YAML: {error}") from error
    if not isinstance(document, dict):
        raise DefinitionError(f"{origin} is not a YAML mapping")
    return document


def read_mapping(path: YamlFile) -> dict[str, Any]:
    """Read a YAML file whose top level must be a mapping."""
    file = Path(path) if isinstance(path, str) else path
    return parse_mapping(file.read_text(encoding="utf-8"), str(path))
