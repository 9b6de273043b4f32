"""Source object definitions: where data is extracted from and how it is written."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from ingot.errors import DefinitionError, PolicyViolation
from ingot.functions.masking import KEY_PRESERVING_POLICIES, POLICIES
from ingot.functions.names import normal_name
from ingot.functions.values import DECLARED_TYPES
from ingot.plans.settings import build_dataclass, require, require_one_of, section
from ingot.plans.storage import Storage
from ingot.plans.watermark import Watermark
from ingot.plans.yaml_files import YamlFile, read_mapping
from ingot.quality.checks import Check, parse_checks, require_decidable

LOAD_STRATEGIES = ("full", "incremental", "snapshot")
SCHEMA_MODES = ("explicit", "infer", "hybrid")
COMPRESSIONS = ("snappy", "gzip", "zstd", "lz4", "none")
DATE_PARTITION_COLUMNS = ("ingest_year", "ingest_month", "ingest_day")
DEFAULT_RETENTION_DAYS = 30
SECURITY_FLAGS = (
    "contains_bcsi",
    "contains_pii",
    "encryption_required",
    "masking_required",
)
# Required extraction settings by source type.
REQUIRED_EXTRACTION = {
    "file": ("file_type", "path"),
    "database": ("db_type", "connection_name"),
    "api": ("base_url", "endpoint"),
}
# Matches identifiers that are safe to interpolate into SQL without quoting.
SQL_IDENTIFIER = "[A-Za-z_][A-Za-z0-9_]*"


@dataclass(frozen=True)
class DeclaredColumn:
    """A target column and its source mapping, if the source uses a different name or location.

    A column missing from the source is filled with nulls, or omitted if it is ``optional``. The
    run fails instead if it is ``required`` (non-nullable, or masked and not optional), since the
    source may just spell it differently.

    ``positions`` is the inclusive character range in a fixed-width line, such as ``13-23``.
    ``source_xml_path`` names a child element, or an attribute as in ``@id``. ``time_formats``
    are patterns such as ``MM/dd/yyyy`` for parsing non-ISO dates and timestamps.
    """

    name: str
    type: str
    nullable: bool = True
    optional: bool = False
    mask_policy: str = "none"
    source_column_name: str | None = None
    source_json_path: str | None = None
    source_xml_path: str | None = None
    positions: str | None = None
    time_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "mask_policy", self.mask_policy.lower())
        require_one_of(self.type, DECLARED_TYPES, f"type of column {self.name}")
        require_one_of(self.mask_policy, POLICIES, f"mask policy of column {self.name}")

    @property
    def masked(self) -> bool:
        """Whether the column has a mask policy."""
        return self.mask_policy != "none"

    @property
    def required(self) -> bool:
        """Whether the column must exist in the source."""
        return not self.nullable or (self.masked and not self.optional)

    @property
    def keeps_json(self) -> bool:
        """Whether a nested object at the column's path is stored as a JSON string."""
        return False

    @property
    def json_path(self) -> str | tuple[str, ...]:
        """The path to the value in a JSON record."""
        return self.source_json_path or self.name

    @property
    def is_json_list(self) -> bool:
        """Whether the path refers to one of the parallel arrays of a time series."""
        return self.json_path.endswith("[*]")

    @property
    def source_names(self) -> tuple[str, str]:
        """The normalized source column names to match, in priority order."""
        return normal_name(self.source_column_name or self.name), normal_name(self.name)


@dataclass(frozen=True)
class SchemaPolicy:
    """Policy for handling undeclared columns.

    Undeclared columns in tables and delimited files are always loaded. Undeclared JSON fields are
    loaded only with ``include_unmodeled_columns``, or as a single JSON string with
    ``capture_unmapped_payload``. Their types are inferred from the data; set
    ``default_unmodeled_type`` to keep them stable across runs.
    """

    mode: str = "explicit"
    allow_schema_evolution: bool = True
    include_unmodeled_columns: bool = False
    infer_types: bool = False
    capture_unmapped_payload: bool = False
    default_unmodeled_type: str | None = None
    column_discovery: str | None = None
    type_discovery: str | None = None

    def __post_init__(self) -> None:
        require_one_of(self.mode, SCHEMA_MODES, "schema mode")
        require_one_of(
            self.default_unmodeled_type or "string", DECLARED_TYPES, "unmodeled type"
        )


@dataclass(frozen=True)
class Target:
    """Output settings.

    ``partition_by`` columns other than the date partitions act as sort keys within each file.
    """

    storage_name: str
    zone: str
    format: str
    write_mode: str = "append"
    compression: str = "snappy"
    partition_by: tuple[str, ...] = DATE_PARTITION_COLUMNS

    def __post_init__(self) -> None:
        require_one_of(self.format, ("parquet",), "target format")
        require_one_of(self.write_mode, ("append", "overwrite"), "write mode")
        require_one_of(self.compression, COMPRESSIONS, "compression")


@dataclass(frozen=True)
class Security:
    """Data sensitivity settings. BCSI is protected grid information; PII is personal data."""

    classification: str
    raw_payload_retention_days: int
    access_group: str
    contains_bcsi: bool = False
    contains_pii: bool = False
    encryption_required: bool = False
    masking_required: bool = False


@dataclass(frozen=True)
class _Audit:
    dq_checks: Any = ()
    primary_key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Definition:
    """A validated source definition. Construction raises ``DefinitionError`` if it is invalid.

    ``extraction`` is passed through to the source. Only incremental loads have a ``watermark``.
    """

    object_id: str
    source_system: str
    source_type: str
    object_name: str
    load_strategy: str
    extraction: Mapping[str, Any]
    target: Target
    security: Security
    enabled: bool = True
    schema_policy: SchemaPolicy = SchemaPolicy()
    columns: tuple[DeclaredColumn, ...] = ()
    primary_key: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    watermark: Watermark | None = None

    def __post_init__(self) -> None:
        require_one_of(self.source_type, REQUIRED_EXTRACTION, "source_type")
        require_one_of(self.load_strategy, LOAD_STRATEGIES, "load_strategy")
        require(self.extraction, REQUIRED_EXTRACTION[self.source_type], "extraction")
        for name in (
            self.source_system,
            self.object_name,
            *self.target.zone.split("/"),
        ):
            require_folder_name(name)
        if self.source_type == "database":
            self._validate_database()
        if self.watermark:
            self._validate_watermark(self.watermark)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Definition:
        """Build a definition from a parsed YAML or JSON document."""
        extraction = section(config.get("extraction"), "extraction")
        audit = build_dataclass(_Audit, config.get("audit"), "audit")
        columns = section(config.get("schema"), "schema").get("columns")
        is_incremental = config.get("load_strategy") == "incremental"
        return build_dataclass(
            cls,
            config,
            "A definition",
            extraction=extraction,
            target=build_dataclass(Target, config.get("target"), "target"),
            security=build_dataclass(Security, config.get("security"), "security"),
            schema_policy=build_dataclass(
                SchemaPolicy, config.get("schema_policy"), "schema_policy"
            ),
            columns=tuple(
                build_dataclass(DeclaredColumn, settings, f"Column {name}", name=name)
                for name, settings in section(columns, "schema.columns").items()
            ),
            primary_key=audit.primary_key,
            checks=parse_checks(audit.dq_checks, audit.primary_key),
            watermark=Watermark.declared_in(extraction) if is_incremental else None,
        )

    @classmethod
    def load(cls, path: YamlFile) -> Definition:
        """Load a definition from a YAML file."""
        return cls.from_mapping(read_mapping(path))

    @property
    def identity(self) -> dict[str, str]:
        """The fields that identify the object in manifests and in the ledger."""
        names = ("object_id", "source_system", "source_type", "object_name")
        return {name: getattr(self, name) for name in names}

    @property
    def query(self) -> str:
        """The custom query of a database source; empty if it reads a whole table."""
        return str(self.extraction.get("query", "")).strip()

    @property
    def column_names(self) -> list[str]:
        """The names of the declared columns, in order."""
        return [column.name for column in self.columns]

    def mask_policy_of(self, name: str) -> str:
        """Return the mask policy for a target or source column name."""
        matches = (
            column
            for column in self.columns
            if normal_name(name) in column.source_names
        )
        return next((column.mask_policy for column in matches if column.masked), "none")

    def require_allowed_on(self, storage: Storage) -> None:
        """Validate the security policy against the storage before any data is read."""
        security = self.security
        if security.contains_bcsi and not storage.encryption.supported:
            if security.encryption_required:
                raise PolicyViolation(
                    "Protected grid information requires an encrypting storage"
                )
            if storage.type == "local":
                raise PolicyViolation(
                    "Protected grid information must not land on a plain disk"
                )
        self.require_enforceable()

    def require_enforceable(self) -> None:
        """Raise if required masking or error-level quality checks cannot be enforced."""
        if self.security.masking_required and not any(
            column.masked for column in self.columns
        ):
            raise PolicyViolation(
                "Masking is required, but no column has a mask policy"
            )
        require_decidable(self.checks)

    def _validate_database(self) -> None:
        if self.load_strategy == "incremental" and not self.watermark:
            raise DefinitionError("An incremental load requires a watermark column")
        if self.query:
            return
        require(self.extraction, ("table_name",), "A database source without a query")
        names = [self.extraction.get("schema_name"), self.extraction["table_name"]]
        for name in filter(None, [*names, self.watermark and self.watermark.column]):
            require_identifier(name)

    def _validate_watermark(self, watermark: Watermark) -> None:
        if self.mask_policy_of(watermark.column) != "none":
            raise DefinitionError(
                "A watermark is stored in clear, so its column cannot be masked"
            )
        if self.target.write_mode == "overwrite":
            raise DefinitionError(
                "Overwriting would lose the earlier increments of the same day"
            )
        policies = {self.mask_policy_of(name) for name in self.primary_key}
        if watermark.reads_again and not (
            policies and policies <= set(KEY_PRESERVING_POLICIES)
        ):
            raise DefinitionError(
                "Reading behind the watermark requires a primary key that survives masking"
            )


def require_identifier(name: object) -> str:
    """Validate that the name is a safe unquoted SQL identifier and return it."""
    if not re.fullmatch(SQL_IDENTIFIER, str(name)):
        raise DefinitionError(f"Unsafe database identifier: {name!r}")
    return str(name)


def require_folder_name(name: str) -> str:
    """Validate that the folder name does not allow path traversal and return it."""
    if name in ("", ".", "..") or re.search(r"[/\\:\x00-\x1f]", name):
        raise DefinitionError(f"Not usable as a folder name: {name!r}")
    return name
