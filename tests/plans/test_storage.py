"""Tests for storage configuration and secret resolution. All secrets are dummy values."""

import pytest

from ingot import Storage, load_storages
from ingot.errors import DefinitionError
from ingot.plans import secrets

S3_STORAGE = {
    "type": "s3_compatible",
    "bucket": "raw",
    "base_prefix": "/landing/",
    "endpoint_url": "https://store.example.test",
    "access_key_ref": "vault:store#access",
    "secret_key_ref": "vault:store#secret",
}
LAKE = {"type": "adls_gen2", "account_name": "lake", "filesystem": "raw"}


def test_s3_credentials_are_scoped_to_bucket():
    storage = Storage.from_mapping(S3_STORAGE)
    settings = storage.hadoop_settings(str.upper)
    assert storage.root == "s3a://raw/landing"
    assert settings["fs.s3a.bucket.raw.secret.key"] == "VAULT:STORE#SECRET"
    assert all(key.startswith("fs.s3a.bucket.raw.") for key in settings)


def test_adls_authenticates_with_account_key_or_service_principal():
    host = "lake.dfs.core.windows.net"
    key_storage = Storage.from_mapping(
        LAKE | {"auth_method": "account_key", "account_key_ref": "key"}
    )
    assert key_storage.root == f"abfss://raw@{host}"
    assert (
        key_storage.hadoop_settings(str.upper)[f"fs.azure.account.key.{host}"] == "KEY"
    )

    principal = {
        "tenant_id": "tenant",
        "client_id": "vault:lake#id",
        "client_secret_ref": "secret",
    }
    settings = Storage.from_mapping(LAKE | principal).hadoop_settings(str.upper)
    assert settings[f"fs.azure.account.oauth2.client.secret.{host}"] == "SECRET"
    assert settings[f"fs.azure.account.oauth2.client.id.{host}"] == "VAULT:LAKE#ID"
    assert "/tenant/" in settings[f"fs.azure.account.oauth2.client.endpoint.{host}"]


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"type": "tape"}, "Unsupported storage type"),
        ({"type": "local"}, "requires: base_path"),
        (S3_STORAGE | {"bucket": ""}, "requires: bucket"),
        (LAKE, "requires: tenant_id, client_id, client_secret_ref"),
        (LAKE | {"auth_method": "magic"}, "Unsupported auth_method"),
    ],
)
def test_rejects_invalid_storage_config(settings, message):
    with pytest.raises(DefinitionError, match=message):
        Storage.from_mapping(settings)


def test_only_relative_base_paths_resolve_against_base_directory(tmp_path):
    path = tmp_path / "storage.yaml"
    path.write_text(
        "storages: {a: {type: local, base_path: x}, b: {type: local, base_path: /y/}}"
    )
    assert [storage.root for storage in load_storages(path, "/base").values()] == [
        "/base/x",
        "/y",
    ]


def test_resolves_secrets_from_environment(monkeypatch):
    monkeypatch.setenv("VAULT_DB_ERP_PASSWORD", "made up")
    for secret_ref in (
        "vault:db/erp#password",
        "env:VAULT_DB_ERP_PASSWORD",
        "VAULT_DB_ERP_PASSWORD",
    ):
        assert secrets.from_environment(secret_ref) == "made up"
    with pytest.raises(DefinitionError, match="VAULT_DB_ERP_USER"):
        secrets.from_environment("vault:db/erp#user")


def test_error_does_not_leak_password_passed_as_secret_ref():
    with pytest.raises(DefinitionError) as exc_info:
        secrets.from_environment("HUNTER2")
    assert "HUNTER2" not in str(exc_info.value)
