"""Stream into bronze. Each micro-batch is a run with its own directory, manifest and ledger entry.

Input is deduplicated against committed runs, so there is no separate state store to grow, and
duplicates are detected however late they arrive. A stream must be its object's only writer, and
takes over any run that its previous attempt left unfinished.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ingot.operators.keyed import latest, lookup_join
from ingot.operators.repeats import split_duplicate_candidates
from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import Run
from ingot.sources.files import DropZone
from ingot.streaming.batches import drain

HANDLED_FILES = "handled_files"


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by an existing DataFrame."""

    rows: DataFrame

    def extract(self, run: Run) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class UnprocessedFileSource:
    """A source of the latest drop zone file for each path that no committed run has processed.

    Each run reports its paths, so later runs read one row per processed file instead of per record.
    """

    files: DataFrame

    def extract(self, run: Run) -> DataFrame:
        files_df = self.files
        if (
            processed_df := run.bronze.report(HANDLED_FILES, run.bronze.runs())
        ) is not None:
            files_df = lookup_join(files_df, processed_df, ["file_path"], "left_anti")
        unique_df, candidates_df = split_duplicate_candidates(files_df, ["file_path"])
        files_df = unique_df.unionByName(
            latest(candidates_df, ["file_path"], ["modified_at", "file_content"])
        )
        run.report(HANDLED_FILES, files_df.select("file_path"))
        return DropZone(files_df).extract(run)


def land_rows(
    stream_df: DataFrame,
    loader: Loader,
    definition: Definition,
    once_by: Sequence[str],
    checkpoint_dir: str,
) -> None:
    """Ingest available rows, deduplicating redelivered rows on the ``once_by`` columns."""

    def ingest_batch(batch_df: DataFrame) -> None:
        loader.run(
            definition, DataFrameSource(batch_df), once_by=once_by, take_over=True
        ).require_success()

    drain(stream_df, checkpoint_dir, ingest_batch)


def land_files(
    stream_df: DataFrame, loader: Loader, definition: Definition, checkpoint_dir: str
) -> None:
    """Ingest available drop zone files, processing each path exactly once."""

    def ingest_batch(batch_df: DataFrame) -> None:
        loader.run(
            definition, UnprocessedFileSource(batch_df), take_over=True
        ).require_success()

    drain(
        DropZone(stream_df).select(definition.extraction), checkpoint_dir, ingest_batch
    )
