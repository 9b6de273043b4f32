"""List the files of a bronze store as a table for the ``ingot.audit.inventory`` reports.

Spark's readers ignore files whose names start with an underscore, so they would miss every
manifest. Instead, tasks list the directories directly through PyArrow file systems.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from ingot.operators.expand import flat_map_column
from ingot.store.bronze import MANIFEST
from ingot.store.files import Files

# Directory depth of each listing step: zone to objects, objects to runs, and runs to files.
_LEVELS = (3, 4, 1)
LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp, row_count bigint, manifest string"


def list_store(
    spark: SparkSession, root: str, zone: str = "bronze", side_outputs: bool = False
) -> DataFrame:
    """Return one row per file in a zone, with its path relative to the storage ``root``.

    Set ``side_outputs`` to also list the staged data and reports of all runs.

    Data files include the ``row_count`` from their Parquet footer, and manifests include their
    text. Paths are repartitioned after each step to avoid skew when one object has most of the
    runs. Every action lists the store again, so write the result out before reusing it.
    """
    root_uri = re.sub("^s3a:", "s3:", Files(spark, root).address(root))
    files, base = FileSystem.from_uri(root_uri.removeprefix("file:"))
    dir_names = (zone, "staging", "reports") if side_outputs else (zone,)
    start_paths = [f"{base}/{name}" for name in dir_names]
    paths_df = spark.sql("SELECT explode(:starts) AS path", {"starts": start_paths})
    for depth in _LEVELS:
        paths_df = flat_map_column(
            paths_df, "path", partial(_list_at_depth, files, depth), "path string"
        )
        paths_df = paths_df.repartition(spark.sparkContext.defaultParallelism, "path")
    return flat_map_column(
        paths_df, "path", partial(_describe, files, base), LISTING_SCHEMA
    )


def _list_at_depth(files: FileSystem, depth: int, path: str) -> Iterator[tuple[str]]:
    if depth == 0 or files.get_file_info(path).is_file:
        yield (path,)
        return
    for entry in files.get_file_info(FileSelector(path, allow_not_found=True)):
        yield from _list_at_depth(files, depth - 1, entry.path)


def _describe(files: FileSystem, base: str, path: str) -> Iterator[tuple]:
    entries = [files.get_file_info(path)]
    if not entries[0].is_file:
        entries = files.get_file_info(
            FileSelector(path, allow_not_found=True, recursive=True)
        )
    for entry in (entry for entry in entries if entry.is_file):
        row_count = (
            _row_count(files, entry.path) if entry.extension == "parquet" else None
        )
        manifest = _text(files, entry.path) if entry.base_name == MANIFEST else None
        yield entry.path.removeprefix(
            f"{base}/"
        ), entry.size, entry.mtime, row_count, manifest


def _row_count(files: FileSystem, path: str) -> int | None:
    try:
        return pq.read_metadata(path, filesystem=files).num_rows
    except pa.ArrowInvalid:
        return None


def _text(files: FileSystem, path: str) -> str:
    with files.open_input_stream(path) as stream:
        return stream.read().decode(errors="replace")
