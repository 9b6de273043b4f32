"""Orchestration of ingestion runs from source definitions."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ingot.errors import ConcurrentWrite, DefinitionError
from ingot.plans.definition import Definition, require_folder_name
from ingot.plans.run import Resources, Run, RunResult, Source
from ingot.plans.storage import Storage
from ingot.plans.yaml_files import YamlFile
from ingot.session import run_concurrently, apply_default_settings
from ingot.sources.api.source import HttpApi
from ingot.sources.folders import FileFolder
from ingot.sources.jdbc import JdbcDatabase
from ingot.store.bronze import BronzeObject, Manifest
from ingot.store.ledger import Ledger

_log = logging.getLogger(__name__)


class Loader:
    """Loads source objects into their target storage and records every run in the ledger.

    ``sources`` maps a ``connection_name`` to its source. If a definition has no matching entry,
    it is read from the file path, database or URL in its own extraction settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        storages: Mapping[str, Storage],
        ledger: Ledger | str,
        sources: Mapping[str, Source] | None = None,
        resources: Resources | None = None,
    ) -> None:
        self.spark = apply_default_settings(spark)
        self.ledger = Ledger(spark, ledger) if isinstance(ledger, str) else ledger
        self._storages = storages
        self._sources = sources or {}
        self._resources = resources or Resources()
        self._manifests: dict[str, Manifest] = {}

    def run(
        self,
        definition: Definition,
        source: Source | None = None,
        *,
        run_id: str | None = None,
        now: datetime | None = None,
        once_by: Sequence[str] = (),
        take_over: bool = False,
    ) -> RunResult:
        """Load one object and return the result. Call its ``require_success`` to raise on failure.

        ``once_by`` lists deduplication keys: rows whose key already exists in bronze are skipped.
        Set ``take_over`` only if the object's unfinished run is known to be no longer running.
        """
        if not definition.enabled:
            return RunResult(definition.object_id, "SKIPPED")
        try:
            source = source or self._source_of(definition)
            run = self.start(definition, run_id=run_id, now=now, take_over=take_over)
        except (DefinitionError, ConcurrentWrite) as error:
            return _log_result(RunResult(definition.object_id, "REJECTED", error=error))
        try:
            with self.ledger.keeping_alive(definition.object_id):
                run.write(source.extract(run), once_by)
            run.publish()
        except Exception as error:
            return _log_result(run.fail(error))
        return _log_result(run.complete())

    def run_many(
        self,
        definitions: Iterable[Definition | YamlFile],
        parallelism: int = 8,
        now: datetime | None = None,
    ) -> list[RunResult]:
        """Run multiple definitions or YAML definition files concurrently.

        Loading small tables sequentially would underutilize the cluster. Failures are isolated,
        so one failed object does not affect the others.
        """
        tasks = (partial(self._run_isolated, item, now) for item in definitions)
        return run_concurrently(self.spark, tasks, parallelism)

    def start(
        self,
        definition: Definition,
        *,
        run_id: str | None = None,
        now: datetime | None = None,
        take_over: bool = False,
    ) -> Run:
        """Validate the security policy and register an active run for the caller to execute."""
        storage = self._storage_of(definition)
        definition.require_allowed_on(storage)
        now = (now or datetime.now(UTC)).astimezone(UTC)
        run_id = require_folder_name(
            run_id or f"{now:%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
        )
        bronze = self.bronze(definition)
        run_path = f"{bronze.root}/{bronze.run_key(now.date(), run_id)}"
        if bronze.files.exists(run_path):
            raise ConcurrentWrite(f"The run folder exists already: {run_path}")
        entry = self.ledger.start(definition, run_id, run_path, take_over)
        return Run(
            self.spark, definition, storage, bronze, entry, self._resources, run_id, now
        )

    def bronze(self, definition: Definition) -> BronzeObject:
        """Configure storage access and return the object's bronze dataset."""
        storage = self._storage_of(definition)
        for key, value in storage.hadoop_settings(self._resources.secrets).items():
            self.spark.conf.set(key, value)
        return BronzeObject(self.spark, storage, definition, self._manifests)

    def landed(self, definition: Definition, result: RunResult) -> DataFrame:
        """Read the rows written by a run, or raise its error if it failed."""
        return self.bronze(definition).read_runs([result.require_success().manifest])

    def _run_isolated(
        self, item: Definition | YamlFile, now: datetime | None
    ) -> RunResult:
        try:
            definition = item if isinstance(item, Definition) else Definition.load(item)
        except (DefinitionError, OSError, UnicodeError) as error:
            return _log_result(RunResult(Path(str(item)).stem, "REJECTED", error=error))
        self.spark.sparkContext.setJobDescription(f"Load {definition.object_id}")
        try:
            return self.run(definition, now=now)
        except Exception as error:
            return _log_result(RunResult(definition.object_id, "FAILED", error=error))

    def _storage_of(self, definition: Definition) -> Storage:
        if definition.target.storage_name not in self._storages:
            raise DefinitionError(f"Unknown storage: {definition.target.storage_name}")
        return self._storages[definition.target.storage_name]

    def _source_of(self, definition: Definition) -> Source:
        if source := self._sources.get(definition.extraction.get("connection_name")):
            return source
        if definition.source_type == "database":
            return JdbcDatabase.declared_in(
                definition.extraction, self._resources.secrets
            )
        return FileFolder() if definition.source_type == "file" else HttpApi()


def _log_result(result: RunResult) -> RunResult:
    _log.info("Run ended: %s", result.summary())
    return result
