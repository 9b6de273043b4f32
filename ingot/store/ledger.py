"""The run ledger, which tracks each object's run events and watermark."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from ingot.errors import ConcurrentWrite, DefinitionError
from ingot.plans.definition import Definition
from ingot.store.bronze import MANIFEST
from ingot.store.files import Files, escape_glob
from ingot.store.journal import Journal

RUN_TIMEOUT = timedelta(minutes=60)
EVENT_SCHEMA = (
    "event_id bigint, run_id string, object_id string, source_system string, event_type string, "
    "event_at timestamp, rows_extracted bigint, rows_written bigint, target_path string, "
    "error_message string, watermark_value string"
)


class Ledger:
    """Stores one event journal per object under ``ledger_dir``.

    Each event carries the object's current watermark forward, so a run only needs the latest one.
    The reports in ``ingot.audit.runs`` read all events as a table.
    """

    def __init__(
        self, spark: SparkSession, ledger_dir: str, timeout: timedelta = RUN_TIMEOUT
    ) -> None:
        self._spark = spark
        self._folder = ledger_dir.rstrip("/")
        self._timeout = timeout
        self._files = Files(spark, ledger_dir)

    def events(self) -> DataFrame:
        """Read the events of all objects."""
        schema = f"{EVENT_SCHEMA}, source_type string, object_name string"
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.json(
            [escape_glob(self._folder)] if self._files.exists(self._folder) else []
        )

    def watermark(self, object_id: str) -> str | None:
        """Return the last committed watermark as a string."""
        return self._journal(object_id).last.get("stored_watermark")

    def runs_started(self, object_id: str) -> int:
        """Return the number of loads started for the object, regardless of outcome."""
        return self._journal(object_id).last.get("runs_started", 0)

    def set_watermark(self, definition: Definition, value: str) -> None:
        """Set a watermark manually, to migrate an object from another loader or to reload it.

        Values that are invalid for the watermark's type are rejected.
        """
        if not definition.watermark:
            raise DefinitionError(f"{definition.object_id} has no watermark")
        definition.watermark.value(value)
        run_id = f"set-watermark-{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}"
        self.start(definition, run_id).succeed({"watermark_value": value})

    def start(
        self,
        definition: Definition,
        run_id: str,
        run_folder: str | None = None,
        take_over: bool = False,
    ) -> LedgerEntry:
        """Record the start of a run. Raise ``ConcurrentWrite`` if the object has an active run.

        An unfinished run with no event or heartbeat within the timeout is closed first. Setting
        ``take_over`` ignores the timeout; the caller must ensure that the earlier run has stopped.
        """
        journal = self._journal(definition.object_id)
        if journal.last.get("unfinished"):
            event_at = datetime.fromisoformat(journal.last["event_at"])
            heartbeat_at = (
                self._files.modified_at(self._heartbeat(definition.object_id))
                or event_at
            )
            if (
                datetime.now(UTC) - max(event_at, heartbeat_at) < self._timeout
                and not take_over
            ):
                raise ConcurrentWrite(
                    f"Run {journal.last['run_id']} of {definition.object_id} is still active"
                )
            self._close_dead_run(journal, definition)
        entry = LedgerEntry(journal, definition, run_id, run_folder)
        runs_started = journal.last.get("runs_started", 0) + (run_folder is not None)
        entry.record("RUNNING", unfinished=True, runs_started=runs_started)
        return entry

    @contextmanager
    def keeping_alive(self, object_id: str) -> Iterator[None]:
        """Send heartbeats in the background so that a load can run longer than the timeout."""
        stop_event = threading.Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(
                (self._timeout or RUN_TIMEOUT).total_seconds() / 4
            ):
                self._files.touch(self._heartbeat(object_id))

        threading.Thread(target=send_heartbeats, daemon=True).start()
        try:
            yield
        finally:
            stop_event.set()

    def _close_dead_run(self, journal: Journal, definition: Definition) -> None:
        """Close a stale run. If it wrote a manifest, its data is committed and it succeeded."""
        last_event = journal.last
        run_folder = last_event["target_path"]
        stale_entry = LedgerEntry(journal, definition, last_event["run_id"], run_folder)
        if last_event["event_type"] == "SUCCESS":
            stale_entry.commit_watermark(last_event["pending_watermark"])
        elif run_folder and (
            manifest := Files(self._spark, run_folder).read_json(
                f"{run_folder}/{MANIFEST}"
            )
        ):
            stale_entry.succeed(manifest)
        else:
            stale_entry.fail("The run stopped without reporting an outcome")

    def _journal(self, object_id: str) -> Journal:
        return Journal(self._files, self._object_folder(object_id))

    def _heartbeat(self, object_id: str) -> str:
        return f"{self._object_folder(object_id)}/_heartbeat"

    def _object_folder(self, object_id: str) -> str:
        return f"{self._folder}/object-{quote(object_id, safe='')}"


class LedgerEntry:
    """Records the events of one run. Further writes fail once another run takes over."""

    def __init__(
        self,
        journal: Journal,
        definition: Definition,
        run_id: str,
        run_folder: str | None,
    ) -> None:
        self._journal = journal
        self._identity = {
            "run_id": run_id,
            "target_path": run_folder,
            **definition.identity,
        }

    @property
    def watermark(self) -> str | None:
        """The object's last committed watermark."""
        return self._journal.last.get("stored_watermark")

    def require_active(self) -> None:
        """Raise ``ConcurrentWrite`` if another run has taken over the object."""
        self._journal.require_current()

    def succeed(self, manifest: dict[str, Any]) -> None:
        """Record the run's success first, then commit its new watermark, if any."""
        new_watermark = manifest.get("watermark_value")
        counts = {
            name: manifest.get(name) for name in ("rows_extracted", "rows_written")
        }
        self.record(
            "SUCCESS",
            **counts,
            unfinished=new_watermark is not None,
            pending_watermark=new_watermark,
        )
        if new_watermark is not None:
            self.commit_watermark(new_watermark)

    def commit_watermark(self, value: str) -> None:
        """Commit the watermark that the next run starts from."""
        self.record("WATERMARK", watermark_value=value, stored_watermark=value)

    def fail(self, message: str) -> None:
        """Record a failure. The message must not contain secrets."""
        self.record("FAILED", error_message=message)

    def record(self, event_type: str, **details: Any) -> None:
        """Append an event that carries the object's state forward."""
        event = {
            "event_id": self._journal.length + 1,
            "event_type": event_type,
            "event_at": datetime.now(UTC).isoformat(),
            "stored_watermark": self.watermark,
            "runs_started": self._journal.last.get("runs_started", 0),
        }
        self._journal.append(event | self._identity | details)
