"""Secret resolution. Definitions hold only references; a caller-provided resolver looks them up."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from ingot.errors import DefinitionError
from ingot.plans.settings import require

SecretResolver = Callable[[str], str]


def env_var_name(text: str) -> str:
    """The environment variable for a text: ``vault:db/erp#user`` is ``VAULT_DB_ERP_USER``."""
    return re.sub("[^A-Z0-9]+", "_", text.removeprefix("env:").upper()).strip("_")


def from_environment(location: str) -> str:
    """Read a secret from an environment variable.

    This is the default resolver, for secrets injected by a vault agent or the cluster.
    """
    if not is_in_environment(location):
        raise DefinitionError(
            f"A secret's environment variable is not set: {hint(location)}"
        )
    return os.environ[env_var_name(location)]


def is_in_environment(location: str) -> bool:
    """Return whether ``from_environment`` can resolve the location."""
    return bool(os.environ.get(env_var_name(location)))


def hint(location: str) -> str:
    """Return the env var name to set, redacted if the location might be a plaintext secret."""
    return env_var_name(location) if is_secret_reference(location) else "(not shown)"


def is_secret_reference(text: str) -> bool:
    """Return whether the text has the form ``env:NAME`` or ``path#field``."""
    return bool(re.fullmatch(r"env:\w+|.+#[a-z_]+", text))


def get_secret_locations(
    extraction: Mapping[str, Any], names: Iterable[str]
) -> dict[str, str]:
    """Map each ``<name>_secret_ref`` to its location, defaulting to ``<connection_name>#<name>``."""
    locations = {}
    for name in names:
        key = f"{name}_secret_ref"
        if key not in extraction:
            require(extraction, ["connection_name"], f"A source without {key}")
        locations[key] = (
            extraction.get(key) or f"{extraction['connection_name']}#{name}"
        )
    return locations
