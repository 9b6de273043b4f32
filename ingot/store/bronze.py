"""Define the bronze directory layout and read an object's committed runs as one table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import groupby, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from ingot.functions.text import quoted
from ingot.functions.values import SPARK_TYPES, convert
from ingot.operators.keyed import union_by_name
from ingot.plans.definition import Definition
from ingot.plans.storage import Storage
from ingot.sources.contents import FILE_COLUMNS
from ingot.store.files import Files, escape_glob

MANIFEST = "_manifest.json"
# Path templates for an object (relative to the storage root) and a run (relative to its object).
OBJECT_LAYOUT = "%s/source_type=%s/source_system=%s/object=%s"
RUN_LAYOUT = "ingest_year={0:%Y}/ingest_month={0:%m}/ingest_day={0:%d}/run_id={1}"
# String columns that a run adds to every row.
METADATA_COLUMNS = (
    "_ingest_run_id",
    "_ingest_timestamp_utc",
    "_source_system",
    "_source_type",
    "_source_object",
    "_load_strategy",
)
_MANIFEST_READERS = 16

Manifest = dict[str, Any]


class BronzeObject:
    """Provides access to the run directories of one source object.

    A run is visible once it has a readable manifest, until a later run on the same day marks it as
    replaced. Only files listed in those manifests are read. Manifests are immutable, so each is
    read once and cached in ``manifest_cache``.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: Storage,
        definition: Definition,
        manifest_cache: dict[str, Manifest],
    ) -> None:
        self._spark, self._definition = spark, definition
        self.root = storage.root
        self.files = Files(spark, self.root)
        self.key = OBJECT_LAYOUT % (
            definition.target.zone,
            definition.source_type,
            definition.source_system,
            definition.object_name,
        )
        self._manifests = manifest_cache

    def run_key(self, day: date, run_id: str) -> str:
        """Return a run's directory, relative to the storage root."""
        return f"{self.key}/{RUN_LAYOUT.format(day, run_id)}"

    def runs(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> Iterator[Manifest]:
        """Yield the manifests of committed runs in an ingest date range, newest first.

        Manifests are fetched one month at a time, and only month partitions in range are listed.
        """
        object_dir = f"{self.root}/{self.key}"
        first_partition, last_partition = (
            _day_folder(day) for day in (first_day, last_day)
        )
        for month in reversed(
            self.files.find(object_dir, "ingest_year=*/ingest_month=*")
        ):
            if first_partition[: len(month)] <= month <= last_partition:
                manifest_paths = self.files.find(
                    f"{object_dir}/{month}", f"ingest_day=*/run_id=*/{MANIFEST}"
                )
                paths_by_day = {
                    day: [f"{object_dir}/{month}/{path}" for path in paths]
                    for day, paths in groupby(
                        manifest_paths, lambda path: path.partition("/")[0]
                    )
                    if first_partition <= f"{month}/{day}" <= last_partition
                }
                self._fetch([path for paths in paths_by_day.values() for path in paths])
                for paths in reversed(paths_by_day.values()):
                    yield from self._standing_runs(paths)

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read the committed runs in an ingest date range without scanning any other files."""
        return self.read_runs(list(self.runs(first_day, last_day)))

    def read_latest(self) -> DataFrame:
        """Read the latest committed run, which is the current snapshot of a full-load object."""
        return self.read_runs(list(islice(self.runs(), 1)))

    def report(self, name: str, manifests: Iterable[Manifest]) -> DataFrame | None:
        """Read a side output of the given runs, e.g. ``rejected_files``; None if no run has it."""
        paths = [
            run["reports"][name] for run in manifests if name in run.get("reports", ())
        ]
        return self._spark.read.parquet(*map(self._address, paths)) if paths else None

    def read_runs(self, manifests: Sequence[Manifest]) -> DataFrame:
        """Read the given runs, merging their schemas with the declared columns.

        Schemas come from the manifests, so planning the scan reads no Parquet footers. A column
        whose type differs between runs is widened to double if always numeric, otherwise to string.
        """
        if not manifests:
            file_cols = FILE_COLUMNS if self._definition.source_type == "file" else ()
            empty_df = self._spark.read.schema(self._declared_schema()).parquet()
            return empty_df.withColumns(
                {n: lit(None).cast(FILE_COLUMNS[n]) for n in file_cols}
            )
        schemas = [StructType.fromJson(manifest["schema"]) for manifest in manifests]
        types_by_column: dict[str, list[DataType]] = defaultdict(list)
        for field in (field for schema in schemas for field in schema):
            if field.dataType not in types_by_column[field.name]:
                types_by_column[field.name].append(field.dataType)
        for field in self._declared_schema():
            types_by_column.setdefault(field.name, [field.dataType])

        paths_by_schema = defaultdict(list)
        for manifest, schema in zip(manifests, schemas, strict=True):
            run_types = {field.name: field.dataType for field in schema}
            read_schema = tuple(
                (name, run_types.get(name, types[0]))
                for name, types in types_by_column.items()
            )
            paths_by_schema[read_schema] += map(self._address, manifest["target_files"])
        widened_types = {
            name: _resolve_common_type(types)
            for name, types in types_by_column.items()
            if len(types) > 1
        }
        return union_by_name(
            self._scan(dict(fields), paths, widened_types)
            for fields, paths in paths_by_schema.items()
        )

    def _address(self, key: str) -> str:
        return escape_glob(f"{self.root}/{key}")

    def _scan(
        self,
        fields: dict[str, DataType],
        paths: list[str],
        widened_types: dict[str, str],
    ) -> DataFrame:
        schema = StructType([StructField(*field) for field in fields.items()])
        df = self._spark.read.schema(schema).parquet(*paths)
        return df.withColumns(
            {
                name: convert(col(quoted(name)), fields[name], dtype)
                for name, dtype in widened_types.items()
            }
        )

    def _fetch(self, paths: list[str]) -> None:
        """Read uncached manifests in parallel and add them to the cache."""
        uncached_paths = [path for path in paths if path not in self._manifests]
        with ThreadPoolExecutor(_MANIFEST_READERS) as pool:
            manifests = (pool.map if len(uncached_paths) > 1 else map)(
                self.files.read_json, uncached_paths
            )
            for path, manifest in zip(uncached_paths, manifests, strict=True):
                if manifest:
                    self._manifests[path] = self._completed(
                        manifest, path.rpartition("/")[0]
                    )

    def _standing_runs(self, paths: list[str]) -> list[Manifest]:
        """Return this object's runs for one day, newest first, excluding replaced runs."""
        manifests = [self._manifests[path] for path in paths if path in self._manifests]
        object_runs = [
            run
            for run in manifests
            if run.get("object_id") == self._definition.object_id
        ]
        replaced_ids = {
            run_id for run in object_runs for run_id in run.get("replaces", ())
        }
        visible_runs = (run for run in object_runs if run["run_id"] not in replaced_ids)
        return sorted(visible_runs, key=lambda run: run["created_at_utc"], reverse=True)

    def _completed(self, manifest: Manifest, run_dir: str) -> Manifest:
        """Infer the schema and file list for runs from other tools, whose manifests lack a schema."""
        if "schema" in manifest:
            return manifest
        key = run_dir.removeprefix(f"{self.root}/")
        files = [f"{key}/{name}" for name in self.files.find(run_dir, "*.parquet")]
        schema = (
            self._spark.read.parquet(escape_glob(run_dir)).schema
            if files
            else StructType()
        )
        return manifest | {"target_files": files, "schema": schema.jsonValue()}

    def _declared_schema(self) -> StructType:
        fields = [
            StructField(
                column.name, SPARK_TYPES["string" if column.masked else column.type]
            )
            for column in self._definition.columns
        ]
        return StructType(
            fields + [StructField(n, StringType()) for n in METADATA_COLUMNS]
        )


def _day_folder(day: date) -> str:
    return f"ingest_year={day.year:04d}/ingest_month={day:%m}/ingest_day={day:%d}"


def _resolve_common_type(types: Sequence[DataType]) -> str:
    return (
        "float" if all(isinstance(dtype, NumericType) for dtype in types) else "string"
    )
