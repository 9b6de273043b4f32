"""Read a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ingot.errors import MissingTable
from ingot.store.files import Files, escape_glob

_SUFFIX = ".parquet"
# Spark's minimum split size for a scan. A task also never reads less than one row group.
_SMALL_SPLIT_BYTES = 4 << 20


class ParquetTables(Mapping[str, DataFrame]):
    """Maps table names to DataFrames read from ``<base_dir>/<name>.parquet`` (file or directory).

    Tables listed in ``schemas`` are read with that schema; other schemas are inferred.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schemas: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = str(base_dir).rstrip("/")
        self._schemas = schemas or {}

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self._spark.read.load(
                self._path(name), "parquet", self._schemas.get(name)
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTable(
                    f"There is no table {name} in {self._folder}"
                ) from error
            raise

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def spread(self, name: str) -> DataFrame:
        """Read an expensive-to-parse table, repartitioning only if too small to use all cores."""
        parallelism = self._spark.sparkContext.defaultParallelism
        size = self._files.size(f"{self._folder}/{name}{_SUFFIX}")
        return (
            self[name].repartition(parallelism)
            if size < parallelism * _SMALL_SPLIT_BYTES
            else self[name]
        )

    def stream(self, name: str, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read a table as a file stream. The table must be listed in ``schemas``."""
        reader = self._spark.readStream.schema(self._schemas[name])
        # The streaming file source only accepts a single file through a glob pattern.
        pattern = f"{escape_glob(self._folder)}/{{{name}{_SUFFIX}}}"
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(pattern)

    @cached_property
    def _files(self) -> Files:
        return Files(self._spark, self._folder)

    @cached_property
    def _names(self) -> list[str]:
        return [
            n.removesuffix(_SUFFIX)
            for n in self._files.find(self._folder, f"*{_SUFFIX}")
        ]

    def _path(self, name: str) -> str:
        return escape_glob(f"{self._folder}/{name}{_SUFFIX}")
