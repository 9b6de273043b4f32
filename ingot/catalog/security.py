"""Evaluate security policies and list required secrets across all definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from ingot.catalog.documents import with_storage
from ingot.catalog.listing import MASKED_COLUMN_COUNT
from ingot.functions.source_types import dialect
from ingot.functions.text import first_matching_label
from ingot.plans.storage import ADLS_TYPES, S3_TYPES

VAULT_PREFIX = "vault:"
_IS_SQL_SERVER = "source_type = 'database' AND dialect = 'sql_server'"
_USES_ACCOUNT_KEY = "storage.auth_method <=> 'account_key'"
# Config section -> secret field -> SQL condition under which the secret is required.
_REQUIRED_SECRET_CONDITIONS = {
    "extraction": {
        "username_secret_ref": _IS_SQL_SERVER,
        "password_secret_ref": _IS_SQL_SERVER,
        "api_key_secret_ref": "source_type = 'api' AND extraction.auth_type = 'api_key_header'",
    },
    "storage": {
        "access_key_ref": f"storage.type IN {S3_TYPES}",
        "secret_key_ref": f"storage.type IN {S3_TYPES}",
        "account_key_ref": f"storage.type IN {ADLS_TYPES} AND {_USES_ACCOUNT_KEY}",
        "client_secret_ref": f"storage.type IN {ADLS_TYPES} AND NOT {_USES_ACCOUNT_KEY}",
    },
}


def evaluate_security_policies(
    definitions: DataFrame, storages: DataFrame
) -> DataFrame:
    """Return the ``verdict`` that the loader's security checks would give each definition."""
    unencrypted_bcsi = (
        "security.contains_bcsi AND storage.encryption.supported IS NOT TRUE"
    )
    verdict_conditions = {
        "skipped": "NOT enabled",
        "unknown_storage": "storage_file IS NULL",
        "bcsi_needs_encryption": f"{unencrypted_bcsi} AND security.encryption_required",
        "bcsi_on_plain_local": f"{unencrypted_bcsi} AND storage.type = 'local'",
        "mask_missing": "security.masking_required AND masked_columns = 0",
    }
    with_mask_counts = definitions.withColumn(
        "masked_columns", expr(MASKED_COLUMN_COUNT)
    )
    return with_storage(with_mask_counts, storages).select(
        "file_path",
        "object_id",
        "storage_name",
        first_matching_label(verdict_conditions, "allowed").alias("verdict"),
    )


def list_required_secrets(
    definitions: DataFrame, storages: DataFrame, prefix: str = VAULT_PREFIX
) -> DataFrame:
    """Return one row per definition and required ``secret_field``, with its configuration status.

    If a source secret is omitted, it is derived from the connection name. Only values that
    start with ``prefix`` are returned, since any other value could be a plaintext secret.
    """
    secret_structs = ", ".join(
        f"('{name}' AS secret_field, '{section}' AS section, {section}.{name} AS value, "
        f"{condition} AS needed)"
        for section, conditions in _REQUIRED_SECRET_CONDITIONS.items()
        for name, condition in conditions.items()
    )
    status_conditions = {
        "reference": col("value").startswith(prefix),
        "not_a_reference": "value IS NOT NULL",
        "derived": "section = 'extraction' AND connection_name IS NOT NULL",
    }
    return (
        with_storage(
            definitions.withColumn("dialect", dialect("extraction.db_type")), storages
        )
        .selectExpr(
            "file_path",
            "extraction.connection_name",
            f"inline(array({secret_structs}))",
        )
        .where("needed")
        .select(
            "file_path",
            "secret_field",
            first_matching_label(status_conditions, "missing").alias("status"),
            when(status_conditions["reference"], col("value")).alias("secret_location"),
        )
    )
