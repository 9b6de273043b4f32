"""Redact credentials from error messages.

The standard rules match unquoted ``password=...`` assignments and passwords in PostgreSQL and
SQL Server URLs. The strict rules also match quoted values and URLs of any scheme.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from ingot.functions.masking import REDACTED

MAX_MESSAGE_LENGTH = 2000

# In each pattern, group 1 captures the prefix to preserve; the rest of the match is the secret.
_ASSIGNMENT = r"((?:pwd|password|passwd|secret|token)\s*+=\s*+)"
_BARE_VALUE = r"""[^\s;"']+"""
_QUOTED_VALUE = r""""[^"]*+"|'[^']*+'"""
_URL_PASSWORD = r"({scheme}://[^:/\s]++:)[^@\s]++(?=@)"
_STANDARD_PATTERNS = (
    _ASSIGNMENT + _BARE_VALUE,
    _URL_PASSWORD.format(scheme="(?:postgresql|postgres|mssql)"),
)
_STRICT_PATTERNS = (
    f"{_ASSIGNMENT}(?:{_QUOTED_VALUE}|{_BARE_VALUE})",
    _URL_PASSWORD.format(scheme=""),
)


def redact(message: Column | str, strict: bool = False) -> Column:
    """Redact the secrets in a message column without truncating it."""
    for pattern in _STRICT_PATTERNS if strict else _STANDARD_PATTERNS:
        message = regexp_replace(message, f"(?iU){pattern}", f"$1{REDACTED}")
    return message


def sanitize_error_message(error: BaseException | str) -> str:
    """Redact an error message with the strict rules, then truncate it for the ledger."""
    message = str(error)
    for pattern in _STRICT_PATTERNS:
        message = re.sub(pattern, rf"\g<1>{REDACTED}", message, flags=re.IGNORECASE)
    return message[:MAX_MESSAGE_LENGTH]
