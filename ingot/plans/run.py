"""A single ingestion run, which writes and commits one object's extracted rows to bronze."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ingot.errors import ConcurrentWrite, IngestionError, SchemaError
from ingot.functions.names import normalize_names
from ingot.functions.redaction import sanitize_error_message
from ingot.functions.text import quoted
from ingot.functions.values import SPARK_TYPES, convert
from ingot.plans.definition import DATE_PARTITION_COLUMNS, SECURITY_FLAGS, Definition
from ingot.plans.new_rows import (
    identity_range_metrics,
    deduplicate_against_bronze,
    filter_after_watermark,
)
from ingot.plans.schema import RunSchema
from ingot.plans.secrets import SecretResolver, from_environment
from ingot.plans.storage import Storage
from ingot.plans.watermark import WatermarkValue
from ingot.quality.gate import CheckResult, QualityGate, require_passed
from ingot.sources.contents import FILE_COLUMNS, RECORD_NUMBER
from ingot.store.bronze import MANIFEST, METADATA_COLUMNS, BronzeObject, Manifest
from ingot.store.files import escape_glob, write_table
from ingot.store.ledger import LedgerEntry

# Caps files at roughly 1 GB when a task reads a very large source partition.
MAX_ROWS_PER_FILE = 20_000_000
# Each row group is read by one task, so small row groups let the pages of a long paginated
# request be processed in parallel.
_REPORT_OPTIONS = {"parquet.block.size": 1 << 20}


class Source(Protocol):
    """Interface for extracting the input data of a run."""

    def extract(self, run: Run) -> DataFrame:
        """Extract rows with their source column names and types. The run applies the watermark."""


@dataclass(frozen=True)
class Resources:
    """Caller-provided dependencies shared across runs.

    ``secrets`` resolves a secret reference to its value, ``token_key`` is the key for the tokenize
    policy, and ``parents`` holds the tables referenced by foreign-key checks.
    """

    secrets: SecretResolver = from_environment
    token_key: str | None = field(default=None, repr=False)
    parents: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run.

    ``status`` is SUCCESS, FAILED, SKIPPED (disabled) or REJECTED (not allowed to start).
    """

    object_id: str
    status: str
    run_id: str | None = None
    rows_extracted: int = 0
    rows_written: int = 0
    target_path: str | None = None
    manifest: Manifest | None = None
    checks: tuple[CheckResult, ...] = ()
    error: Exception | None = None

    def require_success(self) -> RunResult:
        """Return this result if the run succeeded; otherwise raise its error."""
        if self.status != "SUCCESS":
            raise self.error or IngestionError(
                f"{self.object_id} was {self.status.lower()}"
            )
        return self

    def summary(self) -> dict[str, object]:
        """Return a serializable summary with secrets redacted."""
        names = (
            "object_id",
            "status",
            "run_id",
            "rows_extracted",
            "rows_written",
            "target_path",
        )
        return {name: getattr(self, name) for name in names} | {
            "manifest_path": self.manifest and f"{self.target_path}/{MANIFEST}",
            "error": self.error and sanitize_error_message(self.error),
        }


@dataclass
class Run:
    """An active run. The commit order is data, manifest, ledger, watermark.

    ``write`` scans the source once: the row count, maximum watermark and row-level check metrics
    are observed during the write. Any ``notes`` set by the source are added to the manifest.
    """

    spark: SparkSession
    definition: Definition
    storage: Storage
    bronze: BronzeObject
    entry: LedgerEntry
    resources: Resources
    run_id: str
    now: datetime
    _reports: dict[str, str] = field(default_factory=dict, init=False)
    notes: Manifest = field(default_factory=dict, init=False)
    _checks: tuple[CheckResult, ...] = field(default=(), init=False)
    _manifest: Manifest = field(default_factory=dict, init=False)

    @property
    def key(self) -> str:
        """The path of the run folder, relative to the storage root."""
        return self.bronze.run_key(self.now.date(), self.run_id)

    @property
    def folder(self) -> str:
        """The full path of the run folder."""
        return f"{self.bronze.root}/{self.key}"

    @property
    def lower_bound(self) -> WatermarkValue | None:
        """The watermark lower bound for an incremental run, or None without a watermark."""
        watermark = self.definition.watermark
        return watermark.lower_bound(self.entry.watermark) if watermark else None

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a side output, register it in the manifest, and return the stored rows."""
        self._reports[name] = self._side_folder(f"reports/{name}")
        return write_table(
            df, f"{self.bronze.root}/{self._reports[name]}", **_REPORT_OPTIONS
        )

    def write(self, df: DataFrame, dedup_keys: Sequence[str] = ()) -> None:
        """Cast, validate, mask and write the rows. They are not visible until ``publish``.

        If ``dedup_keys`` is set, drop duplicate rows and rows whose key already exists in bronze.
        """
        if self.definition.source_type != "api":
            df = df.toDF(*normalize_names(df.columns))
        schema = RunSchema(df.schema, self.definition.columns)
        self._require_known_columns(schema)
        gate = QualityGate(
            self.definition, schema, self.storage, self.now, self.resources.parents
        )
        df = self._new_rows(df, schema, dedup_keys)

        observation = Observation()
        id_metrics = identity_range_metrics(
            [schema.require(name) for name in dedup_keys]
        )
        observed_df = df.observe(
            observation, *gate.measures(), *self._watermark_measure(schema), *id_metrics
        )
        output_df = schema.mask(observed_df, self.resources.token_key).withColumns(
            self._metadata()
        )
        write_path = self._write_files(output_df)
        written_df = (
            self.spark.read.parquet(escape_glob(write_path))
            if gate.reads_back
            else None
        )
        self._checks = gate.results(observation.get, df, written_df)
        require_passed(self._checks)
        if write_path != self.folder:
            self.bronze.files.move(write_path, self.folder)
        self._manifest = self._describe(schema, output_df, observation.get)

    def publish(self) -> None:
        """Write the manifest, which makes the run's rows visible."""
        self.entry.require_active()
        self.bronze.files.create_json(f"{self.folder}/{MANIFEST}", self._manifest)

    def complete(self) -> RunResult:
        """Mark a published run as successful, then commit its watermark."""
        manifest = self._manifest
        self.entry.succeed(manifest)
        counts = {name: manifest[name] for name in ("rows_extracted", "rows_written")}
        return self._result(
            "SUCCESS", target_path=self.folder, manifest=manifest, **counts
        )

    def fail(self, error: Exception) -> RunResult:
        """Mark an unpublished run as failed without advancing the watermark."""
        # If another run took over, it has already marked this one as failed.
        with suppress(ConcurrentWrite):
            self.entry.fail(sanitize_error_message(error))
        return self._result("FAILED", error=error)

    def _side_folder(self, prefix: str) -> str:
        """Build a unique path outside the zone. Cleanup relies on it ending in the run ID."""
        return f"{prefix}/{self.bronze.key}/{uuid.uuid4().hex}/run_id={self.run_id}"

    def _result(self, status: str, **details: object) -> RunResult:
        object_id = self.definition.object_id
        return RunResult(object_id, status, self.run_id, checks=self._checks, **details)

    def _require_known_columns(self, schema: RunSchema) -> None:
        """Reject new columns when schema evolution is disabled.

        Each column must be declared or present in the previous non-empty run. The first run sets
        the baseline schema, unless it reads a file source with declared columns.
        """
        definition = self.definition
        if definition.schema_policy.allow_schema_evolution:
            return
        previous_runs = next(
            ([run] for run in self.bronze.runs() if run["rows_written"]), []
        )
        if previous_runs or (definition.source_type == "file" and definition.columns):
            known_cols = {
                *self.bronze.read_runs(previous_runs).columns,
                *FILE_COLUMNS,
                RECORD_NUMBER,
            }
            if new_cols := [c.name for c in schema.columns if c.name not in known_cols]:
                raise SchemaError(
                    f"Schema evolution is not allowed; new: {', '.join(new_cols)}"
                )

    def _new_rows(
        self, df: DataFrame, schema: RunSchema, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Conform rows to the schema, applying any watermark filter and deduplication."""
        definition = self.definition
        watermark = self.definition.watermark
        if watermark:
            df = filter_after_watermark(df, definition, schema, self.lower_bound)
            if watermark.reads_again:
                dedup_keys = (*definition.primary_key, watermark.column)
        df = schema.conform(df)
        if not dedup_keys:
            return df
        key_columns = [schema.require(name) for name in dedup_keys]
        return deduplicate_against_bronze(
            df,
            key_columns,
            self.bronze,
            watermark,
            self.lower_bound,
            self.resources.token_key,
        )

    def _watermark_measure(self, schema: RunSchema) -> list[Column]:
        if not (watermark := self.definition.watermark):
            return []
        column = schema.require(watermark.column)
        value = convert(
            col(quoted(column.name)), column.spark_type, watermark.value_type
        )
        max_watermark = convert(
            F.max(value), SPARK_TYPES[watermark.value_type], "string"
        )
        return [max_watermark.alias("greatest_watermark")]

    def _metadata(self) -> dict[str, Column]:
        definition = self.definition
        lineage = (
            definition.source_system,
            definition.source_type,
            definition.object_name,
        )
        values = (self.run_id, self.now.isoformat(), *lineage, definition.load_strategy)
        return dict(zip(METADATA_COLUMNS, map(lit, values), strict=True))

    def _write_files(self, df: DataFrame) -> str:
        """Write to a staging folder, or directly to the target if a rename would copy the data."""
        target = self.definition.target
        staging_path = f"{self.bronze.root}/{self._side_folder('staging')}"
        write_path = staging_path if self.storage.renames_folders else self.folder
        if sort_cols := [
            quoted(name)
            for name in target.partition_by
            if name not in DATE_PARTITION_COLUMNS
        ]:
            df = df.sortWithinPartitions(*sort_cols)
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.parquet(write_path, compression=target.compression)
        return write_path

    def _describe(
        self, schema: RunSchema, output_df: DataFrame, metrics: Mapping
    ) -> Manifest:
        definition = self.definition
        security = self.definition.security
        files = self.bronze.files.find(self.folder, "*.parquet")
        manifest = {
            "run_id": self.run_id,
            **definition.identity,
            "load_strategy": definition.load_strategy,
            "rows_extracted": metrics["total_rows"],
            "rows_written": metrics["total_rows"],
            "run_folder": self.key,
            "target_files": [f"{self.key}/{name}" for name in files],
            "created_at_utc": self.now.isoformat(),
            "classification": security.classification,
            **{name: getattr(security, name) for name in SECURITY_FLAGS},
            "masking_policy_applied": schema.applies_masks,
            "storage_encryption_mode": self.storage.encryption.mode,
            "schema": output_df.schema.jsonValue(),
            "checks": [asdict(result) for result in self._checks],
            "reports": self._reports,
            "replaces": [],
            **{name: metrics[name] for name in metrics if name.startswith("identity_")},
            **self.notes,
        }
        if definition.source_type == "database":
            policy = definition.schema_policy
            fetch_size = definition.extraction.get("fetch_size")
            manifest |= {
                "schema_mode": policy.mode,
                "column_discovery": policy.column_discovery,
                "type_discovery": policy.type_discovery,
                "runtime_schema_columns": len(schema.columns),
                "write_mode": (
                    "streaming_chunks" if fetch_size else definition.target.write_mode
                ),
            }
        if watermark := definition.watermark:
            manifest["lower_bound"] = str(self.lower_bound)
            max_watermark = manifest["greatest_watermark"] = metrics[
                "greatest_watermark"
            ]
            manifest["watermark_value"] = watermark.advanced(
                self.entry.watermark, max_watermark
            )
        if definition.target.write_mode == "overwrite":
            same_day_runs = self.bronze.runs(self.now.date(), self.now.date())
            manifest["replaces"] = [
                run_id
                for run in same_day_runs
                for run_id in (run["run_id"], *run.get("replaces", ()))
            ]
        return manifest
