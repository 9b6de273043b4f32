"""Helpers for building test inputs, reading tables without Spark, and comparing results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ingot import Definition

NOW = datetime(2026, 7, 1, tzinfo=UTC)
# Dummy key, for tests only.
TOKEN_KEY = "made-up token key"


def document(extraction=None, columns=None, **overrides) -> dict:
    """Build the config for a full load of ``things``, merging dict overrides into each section."""
    table_defaults = {
        "db_type": "other",
        "connection_name": "db",
        "table_name": "things",
    }
    is_database = overrides.get("source_type", "database") == "database"
    config = {
        "object_id": "things",
        "source_system": "shop",
        "source_type": "database",
        "object_name": "things",
        "load_strategy": "full",
        "extraction": (table_defaults if is_database else {}) | (extraction or {}),
        "schema": {"columns": columns},
        "target": {"storage_name": "lake", "zone": "bronze", "format": "parquet"},
        "security": {
            "classification": "open",
            "raw_payload_retention_days": 7,
            "access_group": "all",
        },
    }
    for key, value in overrides.items():
        config[key] = config.get(key, {}) | value if isinstance(value, dict) else value
    return config


def make_definition(extraction=None, columns=None, **overrides) -> Definition:
    return Definition.from_mapping(document(extraction, columns, **overrides))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle in its final plan."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


class InMemoryTables(dict):
    """Mapping of table name to a list of rows, lazily loaded from a folder of Parquet tables."""

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def __missing__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self.setdefault(name, [SimpleNamespace(**row) for row in rows])


load_cached_tables = cache(InMemoryTables)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timezone-aware UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )
