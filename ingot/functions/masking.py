"""Masking policies. Each produces a string and preserves nulls."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnotnull,
    length,
    lit,
    lpad,
    right,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from ingot.errors import DefinitionError
from ingot.functions.text import matches

REDACTED = "***REDACTED***"
_HEX_DIGITS = "0123456789abcdef"
# The token alphabet excludes digits and vowels to avoid accidentally forming numbers or words.
_TOKEN_LETTERS = "BCDFGHJKLMNPQRST"
# Regex matching the output of each policy.
MASK_PATTERNS = {
    "redact": re.escape(REDACTED),
    "hash": f"[{_HEX_DIGITS}]{{64}}",
    "tokenize": f"tok_[{_TOKEN_LETTERS}]{{32}}",
    "partial": r"(?s)\*{0,4}|\*+.{4}",
}
POLICIES = ("none", *MASK_PATTERNS)
# These policies preserve uniqueness, so they are safe for key columns.
KEY_PRESERVING_POLICIES = ("none", "hash", "tokenize")


def mask(text: Column, policy: str, token_key: str | None = None) -> Column:
    """Apply a masking policy to a string column.

    ``redact`` returns a constant, ``hash`` returns the SHA-256 hex digest, and ``partial`` replaces
    all but the last four characters with asterisks (values of up to four are fully masked).
    ``tokenize`` returns 128 bits of an HMAC-SHA-256 keyed with ``token_key``: tokens work as
    join keys, but cannot be derived from the raw values without the secret key.
    """
    match policy:
        case "none":
            return text
        case "redact":
            return when(isnotnull(text), REDACTED)
        case "hash":
            return sha2(text, 256)
        case "partial":
            visible_suffix = when(length(text) > 4, right(text, lit(4))).otherwise("")
            return lpad(visible_suffix, length(text), "*")
        case "tokenize" if token_key:
            digest = substring(_hmac(text, token_key.encode()), 1, 32)
            return concat(lit("tok_"), translate(digest, _HEX_DIGITS, _TOKEN_LETTERS))
        case "tokenize":
            raise DefinitionError("The mask policy tokenize needs a token key")
    raise DefinitionError(f"Unsupported mask policy: {policy}")


def matches_mask_format(masked: Column | str, policy: str) -> Column:
    """Return whether an ingested value matches the policy's output format; null for null input."""
    return matches(masked, MASK_PATTERNS[policy])


def _hmac(text: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) hex digest."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = sha2(concat(inner_pad, text.cast("binary")), 256)
    return sha2(concat(outer_pad, unhex(inner_digest)), 256)
