"""Storage targets: a local directory, an S3 bucket or an Azure Data Lake file system."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

from ingot.plans.secrets import SecretResolver, is_secret_reference
from ingot.plans.settings import build_dataclass, require, require_one_of, section
from ingot.plans.yaml_files import YamlFile, read_mapping
from ingot.store.files import resolve_path

S3_TYPES = ("s3", "s3_compatible")
ADLS_TYPES = ("adls", "adls_gen2")
DEFAULT_ADLS_AUTH = "service_principal"
# Required settings for each storage type and each ADLS authentication method.
REQUIRED_BY_TYPE = {
    "local": ("base_path",),
    **dict.fromkeys(
        S3_TYPES, ("bucket", "endpoint_url", "access_key_ref", "secret_key_ref")
    ),
    **dict.fromkeys(ADLS_TYPES, ("account_name", "filesystem")),
}
REQUIRED_BY_AUTH = {
    "service_principal": ("tenant_id", "client_id", "client_secret_ref"),
    "account_key": ("account_key_ref",),
}


@dataclass(frozen=True)
class Encryption:
    """Encryption-at-rest settings, as declared by the storage owner."""

    supported: bool = False
    mode: str = "none"


@dataclass(frozen=True)
class Storage:
    """Bronze layer storage. Settings ending in ``_ref`` hold secret references, never secrets."""

    type: str
    base_path: str | None = None
    base_prefix: str = ""
    bucket: str | None = None
    endpoint_url: str | None = None
    region: str = "us-east-1"
    access_key_ref: str | None = None
    secret_key_ref: str | None = None
    account_name: str | None = None
    filesystem: str | None = None
    auth_method: str = DEFAULT_ADLS_AUTH
    tenant_id: str | None = None
    client_id: str | None = None
    client_secret_ref: str | None = None
    account_key_ref: str | None = None
    encryption: Encryption = Encryption()

    def __post_init__(self) -> None:
        require_one_of(self.type, REQUIRED_BY_TYPE, "storage type")
        if self.type in ADLS_TYPES:
            require_one_of(self.auth_method, REQUIRED_BY_AUTH, "auth_method")
        require(asdict(self), self._required(), f"Storage of type {self.type}")

    @classmethod
    def from_mapping(cls, raw_config: Any) -> Storage:
        """Build a ``Storage`` from one entry of a ``storages`` mapping."""
        encryption = build_dataclass(
            Encryption, section(raw_config, "storage").get("encryption"), "encryption"
        )
        return build_dataclass(cls, raw_config, "storage", encryption=encryption)

    @property
    def root(self) -> str:
        """The root path or URI that Spark uses to access the storage."""
        if self.type == "local":
            return self.base_path.rstrip("/")
        if self.type in S3_TYPES:
            container_uri = f"s3a://{self.bucket}"
        else:
            container_uri = f"abfss://{self.filesystem}@{self._lake_host}"
        return f"{container_uri}/{self.base_prefix.strip('/')}".rstrip("/")

    @property
    def renames_folders(self) -> bool:
        """Whether a directory can be renamed without copying its files."""
        return self.type not in S3_TYPES

    @property
    def secret_locations(self) -> dict[str, str]:
        """The secret references required for authentication, keyed by setting name."""
        settings = {name: getattr(self, name) for name in self._required()}
        return {
            k: v
            for k, v in settings.items()
            if k.endswith("_ref") or is_secret_reference(v)
        }

    def hadoop_settings(self, resolve_secret: SecretResolver) -> dict[str, str]:
        """Return Hadoop authentication settings scoped to this bucket or account only."""
        if self.type == "local":
            return {}
        if self.type in S3_TYPES:
            bucket_settings = {
                "endpoint": self.endpoint_url,
                "endpoint.region": self.region,
                "path.style.access": str(self.type == "s3_compatible").lower(),
                "access.key": resolve_secret(self.access_key_ref),
                "secret.key": resolve_secret(self.secret_key_ref),
            }
            return {
                f"fs.s3a.bucket.{self.bucket}.{k}": v
                for k, v in bucket_settings.items()
            }
        account_settings = self._lake_sign_in(resolve_secret)
        return {
            f"fs.azure.account.{k}.{self._lake_host}": v
            for k, v in account_settings.items()
        }

    @property
    def _lake_host(self) -> str:
        return f"{self.account_name}.dfs.core.windows.net"

    def _lake_sign_in(self, resolve_secret: SecretResolver) -> dict[str, str]:
        if self.auth_method == "account_key":
            return {
                "auth.type": "SharedKey",
                "key": resolve_secret(self.account_key_ref),
            }
        ids = (self.tenant_id, self.client_id)
        tenant_id, client_id = (
            resolve_secret(v) if is_secret_reference(v) else v for v in ids
        )
        token_url = f"https://login.microsoftonline.com/{tenant_id}/oauth2/token"
        return {
            "auth.type": "OAuth",
            "oauth.provider.type": "org.apache.hadoop.fs.azurebfs.oauth2.ClientCredsTokenProvider",
            "oauth2.client.endpoint": token_url,
            "oauth2.client.id": client_id,
            "oauth2.client.secret": resolve_secret(self.client_secret_ref),
        }

    def _required(self) -> tuple[str, ...]:
        auth_fields = (
            REQUIRED_BY_AUTH[self.auth_method] if self.type in ADLS_TYPES else ()
        )
        return REQUIRED_BY_TYPE[self.type] + auth_fields


def load_storages(path: YamlFile, base_dir: str = "") -> dict[str, Storage]:
    """Load ``storages`` from YAML by name, resolving relative base paths against ``base_dir``."""
    storages = {}
    for name, entry in section(read_mapping(path).get("storages"), "storages").items():
        storage = Storage.from_mapping(entry)
        if storage.base_path:
            storage = replace(
                storage, base_path=resolve_path(base_dir, storage.base_path)
            )
        storages[name] = storage
    return storages
