"""Build authentication headers from an API definition."""

from __future__ import annotations

import json
from base64 import b64encode
from collections.abc import Mapping
from typing import Any
from urllib.parse import urlencode

from ingot.errors import SourceError
from ingot.plans import secrets
from ingot.plans.settings import require, require_one_of
from ingot.sources.api.fetch import Transport

# Required secrets for each auth_type.
SECRETS_BY_AUTH_TYPE = {
    "none": (),
    "api_key_header": ("api_key",),
    "api_key": ("api_key",),
    "bearer_token": ("token",),
    "basic": ("username", "password"),
    "oauth2_client_credentials": ("client_id", "client_secret"),
}


def secret_locations(extraction: Mapping[str, Any]) -> dict[str, str]:
    """Return the secret locations for the definition's ``auth_type``, keyed by setting name."""
    auth_type = extraction.get("auth_type", "none")
    require_one_of(auth_type, SECRETS_BY_AUTH_TYPE, "auth_type")
    return secrets.get_secret_locations(extraction, SECRETS_BY_AUTH_TYPE[auth_type])


def build_auth_headers(
    extraction: Mapping[str, Any],
    resolve_secret: secrets.SecretResolver,
    transport: Transport,
) -> dict[str, str]:
    """Build the auth headers for all calls in a run. An OAuth token is fetched once, up front."""
    credentials = [
        resolve_secret(location) for location in secret_locations(extraction).values()
    ]
    match extraction.get("auth_type", "none"):
        case "api_key_header" | "api_key":
            require(extraction, ["api_key_header_name"], "Signing in with an API key")
            return {extraction["api_key_header_name"]: credentials[0]}
        case "bearer_token":
            return {"Authorization": f"Bearer {credentials[0]}"}
        case "basic":
            return _basic_auth_header(*credentials)
        case "oauth2_client_credentials":
            token = _fetch_access_token(
                extraction, _basic_auth_header(*credentials), transport
            )
            return {"Authorization": f"Bearer {token}"}
    return {}


def _basic_auth_header(user: str, password: str) -> dict[str, str]:
    return {
        "Authorization": "Basic " + b64encode(f"{user}:{password}".encode()).decode()
    }


def _fetch_access_token(
    extraction: Mapping[str, Any], headers: dict[str, str], transport: Transport
) -> str:
    require(extraction, ["token_url"], "Signing in with client credentials")
    form = {"grant_type": "client_credentials"}
    if scope := extraction.get("scope"):
        form["scope"] = scope
    status, body = transport(
        "POST", extraction["token_url"], headers, urlencode(form).encode(), 30
    )
    if status != 200:
        raise SourceError(f"The token endpoint answered with status {status}")
    return json.loads(body)["access_token"]
