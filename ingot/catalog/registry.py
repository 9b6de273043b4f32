"""Persistent catalog with one entry per object ID."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ingot.operators.keyed import latest, lookup_join
from ingot.store.keyed_table import KeyedTable

_MERGE_KEY = ["object_id"]


class Catalog:
    """A table keyed by ``object_id``, with arbitrary metadata columns and audit columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, folder, _MERGE_KEY)

    def exists(self) -> bool:
        """Return whether the catalog table exists."""
        return self._table.exists()

    def entries(self) -> DataFrame:
        """Return all catalog entries."""
        return self._table.read()

    def get(self, object_id: str) -> Row | None:
        """Return the entry for ``object_id``, or None if there is none."""
        return self._table.get(object_id)

    def delete(self, object_id: str) -> None:
        """Delete the entry for ``object_id``."""
        self._table.delete(
            self._spark.sql("SELECT :id AS object_id", {"id": object_id})
        )

    def register_files(self, definitions: DataFrame) -> DataFrame:
        """Upsert each object from its most recently modified definition file."""
        objects = definitions.dropna(subset=_MERGE_KEY).select(
            "object_id", "source_system", "object_name", "modified_at", "file_path"
        )
        latest_objects = latest(objects, _MERGE_KEY, ["modified_at", "file_path"]).drop(
            "file_path"
        )
        return self._merge(
            latest_objects.withColumnRenamed("modified_at", "created_at"), "file_scan"
        )

    def upsert(self, objects: DataFrame, now: datetime, updated_by: str) -> DataFrame:
        """Upsert one row per object and return all entries with their ``change_type``.

        The change type is ``inserted``, ``updated`` or ``kept``. Updates preserve ``created_at``.
        """
        return self._merge(objects.withColumn("created_at", lit(now)), updated_by)

    def _merge(self, objects: DataFrame, updated_by: str) -> DataFrame:
        incoming = objects.withColumns(
            {"updated_at": col("created_at"), "updated_by": lit(updated_by)}
        )
        if not self.exists():
            self._table.upsert(incoming)
            return self.entries().withColumn("change_type", lit("inserted"))
        existing = self.entries().selectExpr("object_id", "created_at AS first_created")
        joined = lookup_join(incoming, existing, _MERGE_KEY)
        created_at = coalesce("first_created", "created_at")
        self._table.upsert(
            joined.withColumn("created_at", created_at).drop("first_created")
        )
        changes = joined.selectExpr(
            "object_id",
            "if(first_created IS NULL, 'inserted', 'updated') AS change_type",
        )
        return lookup_join(self.entries(), changes, _MERGE_KEY).fillna(
            "kept", ["change_type"]
        )
