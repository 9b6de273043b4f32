"""A Parquet table with one row per key that supports upserts and deletes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ingot.errors import SourceError
from ingot.operators.keyed import latest, lookup_join, union_by_name
from ingot.store.files import Files, read_table
from ingot.store.journal import Journal

# A part is compacted with all newer parts once they reach this fraction of its size, unless the
# table has only a few parts. This keeps the part count and write amplification logarithmic.
_COMPACTION_RATIO = 0.5
_FOLDER_COUNT_THRESHOLD = 4
# Maximum number of leading key values to push down to the scan for data skipping.
_MAX_PUSHDOWN_VALUES = 1000


class KeyedTable:
    """A merge-on-read table in which each write appends a new data directory (a part).

    Reads return the latest row per key unless ``combine`` is set. That function must reduce any
    rows, including its own output, to one per key. All readers and writers must use the same one.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = table_dir.rstrip("/")
        self._key, self._combine = list(key), combine
        self._files = Files(spark, table_dir)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions().length > 0

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally semi-joined to ``among`` on leading key columns."""
        parts = self._committed_parts()
        df = self._stacked(parts)
        if among is not None:
            leading_key = col(self._key[0])
            values = among.select(leading_key).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
            if len(values) <= _MAX_PUSHDOWN_VALUES:
                df = df.where(
                    leading_key.isin([value for (value,) in values])
                    | leading_key.isNull()
                )
            df = lookup_join(df, among, among.columns, "left_semi")
        current_df = self._merged(df) if len(parts) > 1 else df
        return current_df.where("NOT _deleted").drop("_part", "_deleted")

    def get(self, *key_values: object) -> Row | None:
        """Return the row with the given key, or None if there is no match."""
        key_schema = self.read().select(self._key).schema
        return self.read(self._spark.createDataFrame([key_values], key_schema)).first()

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones. Without ``combine``, keys must be unique."""
        self._append(self._combine(df) if self._combine else df, deleted=False)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys. Not supported when ``combine`` is set."""
        if self._combine:
            raise ValueError(
                "A table that combines its rows must mark deletions in them"
            )
        self._append(keys.select(self._key), deleted=True)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for a cleanup job."""
        referenced_names = {part["name"] for part in self._committed_parts()}
        all_names = self._files.find(self._folder, "data-*")
        return [
            f"{self._folder}/{name}"
            for name in all_names
            if name not in referenced_names
        ]

    def _versions(self) -> Journal:
        return Journal(self._files, f"{self._folder}/versions")

    def _committed_parts(self) -> list[dict]:
        if not (versions := self._versions()).length:
            raise SourceError(f"No table has been written to {self._folder}")
        return versions.last["parts"]

    def _stacked(self, parts: list[dict]) -> DataFrame:
        def read_part(part: dict) -> DataFrame:
            schema = StructType.fromJson(part["schema"])
            return read_table(self._spark, f"{self._folder}/{part['name']}", schema)

        return union_by_name(
            read_part(part).withColumn("_part", lit(i)) for i, part in enumerate(parts)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if not self._combine:
            return latest(df, self._key, ["_part"]).select(*df.columns).drop("_part")
        return self._combine(df.drop("_part", "_deleted")).withColumn(
            "_deleted", lit(False)
        )

    def _append(self, df: DataFrame, deleted: bool) -> None:
        versions = self._versions()
        new_part = self._write(df.withColumn("_deleted", lit(deleted)))
        retained_parts, tail_parts = list(versions.last.get("parts", ())), [new_part]
        if len(retained_parts) >= _FOLDER_COUNT_THRESHOLD:
            while (
                retained_parts
                and sum(part["bytes"] for part in tail_parts)
                >= _COMPACTION_RATIO * retained_parts[-1]["bytes"]
            ):
                tail_parts.insert(0, retained_parts.pop())
        if len(tail_parts) > 1:
            merged_df = self._merged(self._stacked(tail_parts))
            compacted_df = (
                merged_df if retained_parts else merged_df.where("NOT _deleted")
            )
            tail_parts = [self._write(compacted_df.repartitionByRange(*self._key))]
        versions.append({"parts": retained_parts + tail_parts})

    def _write(self, df: DataFrame) -> dict:
        name = f"data-{uuid.uuid4().hex}"
        df.sortWithinPartitions(self._key).write.parquet(
            part_dir := f"{self._folder}/{name}"
        )
        return {
            "name": name,
            "bytes": self._files.size(part_dir),
            "schema": df.schema.jsonValue(),
        }
