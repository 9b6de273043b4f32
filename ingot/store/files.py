"""Read and write Parquet tables and small control files on any Spark-supported file system."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, for readers that accept glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_path(base_dir: str, path: str) -> str:
    """Resolve a path against ``base_dir`` unless it is absolute or has a URI scheme."""
    return path if re.match(r"\w+:/", path) else posixpath.join(base_dir, path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory with an explicit schema."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def write_table(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    df.write.options(**options).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


class Files:
    """Wraps the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def address(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's readers report it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime | None:
        """Return a file's modification time, or None if it does not exist."""
        if not self.exists(path):
            return None
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def touch(self, path: str) -> None:
        """Write an empty file."""
        self._fs.create(self._path(path), True).close()

    def find(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
        matches = (
            self._fs.globStatus(self._path(f"{escape_glob(base_dir)}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_json(self, path: str) -> dict[str, Any] | None:
        """Read a JSON object. Return None if the file is missing, malformed or not an object."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            document = json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()
        return document if isinstance(document, dict) else None

    def create_json(self, path: str, document: dict[str, Any]) -> None:
        """Create a new JSON file atomically, so readers never see a partial write."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(document, sort_keys=True).encode())
        finally:
            stream.close()
        self._rename(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a directory to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        self._rename(source, target)

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)
