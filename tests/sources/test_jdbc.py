"""Tests for JDBC sources, using Spark's bundled in-memory Derby database, which opens no port.

All credentials are dummy values.
"""

import sqlite3
from contextlib import closing
from hashlib import md5

import pytest

from ingot import JdbcDatabase
from ingot.errors import DefinitionError
from ingot.sources.jdbc_ranges import build_partition_predicates
from tests.support import make_definition, collect_rows

URL = "jdbc:derby:memory:things;create=true"
SOURCE = {
    "db_type": "derby",
    "connection_string": URL,
    "fetch_size": 7,
    "max_connections": 4,
}
WATERMARK_CONFIG = {
    "watermark": {"column": "changed", "initial_value": "2026-03-08T02:20:00Z"}
}


@pytest.fixture(scope="module", autouse=True)
def database(spark, tmp_path_factory):
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    changed_expr = (
        "timestamp_ntz'2026-03-08 01:00' + make_dt_interval(0, 0, int(id)) AS CHANGED"
    )
    df = spark.range(1, 101, numPartitions=1).selectExpr(
        "nullif(id, 100) AS ID", changed_expr
    )
    df.write.jdbc(URL, "THINGS")


def ids(df):
    return sorted(
        (value for (value,) in collect_rows(df.select("id"))), key=lambda v: v or 100
    )


def test_full_load_reads_all_rows_in_parallel_partitions(loader):
    result = loader.run(make_definition(SOURCE)).require_success()
    assert ids(loader.landed(make_definition(SOURCE), result)) == [*range(1, 100), None]
    assert len(result.manifest["target_files"]) == 4
    assert result.manifest["write_mode"] == "streaming_chunks"


@pytest.mark.parametrize(
    "query",
    [
        None,
        "SELECT * FROM things -- all",
        "SELECT * FROM things WHERE changed > :last_watermark;",
    ],
)
def test_incremental_load_reads_only_rows_after_watermark(loader, query):
    definition = make_definition(
        SOURCE | WATERMARK_CONFIG | {"query": query}, load_strategy="incremental"
    )
    assert ids(loader.landed(definition, loader.run(definition))) == [
        *range(81, 100),
        None,
    ]
    assert loader.ledger.watermark("things") == "2026-03-08T02:40:00+00:00"
    assert loader.run(definition).require_success().rows_written == 0


def test_row_with_sub_microsecond_timestamp_is_not_reloaded(loader):
    query = "SELECT TIMESTAMP('2026-04-01 00:00:00.1234567') AS changed FROM things WHERE id = 1"
    definition = make_definition(
        SOURCE | WATERMARK_CONFIG | {"query": query}, load_strategy="incremental"
    )
    assert [
        loader.run(definition).require_success().rows_written for _ in range(2)
    ] == [1, 0]


def test_incremental_load_balances_new_rows_across_partitions(loader):
    definition = make_definition(SOURCE | WATERMARK_CONFIG, load_strategy="incremental")
    grouped_by_file = loader.landed(definition, loader.run(definition)).groupBy(
        "_metadata.file_name"
    )
    assert max(row_count for _, row_count in collect_rows(grouped_by_file.count())) <= 7


def test_all_partitions_are_bounded_by_high_watermark_captured_before_read(
    spark, loader
):
    def insert_rows(*values):
        df = spark.createDataFrame(
            [(value, value) for value in values], "ID long, VERSION long"
        )
        df.coalesce(1).write.jdbc(URL, "GROWING", "append")

    insert_rows(*range(1, 41))
    extraction = {
        "table_name": "growing",
        "incremental_column": "version",
        "watermark_type": "integer",
    }
    definition = make_definition(SOURCE | extraction, load_strategy="incremental")
    extracted_df = JdbcDatabase(URL, max_connections=4).extract(
        loader.start(definition)
    )
    insert_rows(41)
    assert extracted_df.rdd.getNumPartitions() == 4 and ids(extracted_df) == list(
        range(1, 41)
    )


@pytest.mark.parametrize(
    "keys",
    [
        [f"CUST-{i:05d}" for i in range(999)],
        [md5(bytes(i)).hexdigest() for i in range(999)],
        [*range(998), 10**12],
    ],
)
def test_string_and_skewed_keys_partition_evenly_when_leading_column_is_constant(keys):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE t (company, code)")
        connection.executemany("INSERT INTO t VALUES (7, ?)", zip([*keys, None]))

        def query_aggregates(aggregates):
            return connection.execute(
                f"SELECT {', '.join(aggregates)} FROM t"
            ).fetchone()

        predicates = build_partition_predicates(
            query_aggregates, ["company", "code"], 4, "sqlite"
        )
        partition_sizes = query_aggregates(
            [f"SUM({predicate})" for predicate in predicates]
        )
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == 1000
        and max(partition_sizes) <= 320
    )


@pytest.mark.parametrize(
    ("address", "url", "options"),
    [
        ("sqlite:///data/shop.db", "jdbc:sqlite:data/shop.db", {}),
        (
            "postgres+psycopg://app:a%40b@db.example.test/shop?sslmode=require",
            "jdbc:postgresql://db.example.test:5432/shop",
            {"user": "app", "password": "a@b", "sslmode": "require"},
        ),
    ],
)
def test_converts_connection_string_to_jdbc_url(address, url, options):
    extraction = {"db_type": "other", "connection_string": address}
    assert JdbcDatabase.declared_in(extraction, str.upper) == JdbcDatabase(url, options)


def test_resolves_database_host_from_environment(monkeypatch):
    extraction = {
        "db_type": "MSSQL",
        "connection_name": "erp-main",
        "database_name": "GEN",
    }
    with pytest.raises(DefinitionError, match="ERP_MAIN_HOST"):
        JdbcDatabase.declared_in(extraction, str.upper)

    monkeypatch.setenv("ERP_MAIN_HOST", "db.example.test")
    database = JdbcDatabase.declared_in(
        extraction | {"password_secret_ref": "hunter2"}, str.upper
    )
    assert (
        database.url
        == "jdbc:sqlserver://db.example.test:1433;databaseName=GEN;encrypt=true"
    )
    assert database.options == {"user": "ERP-MAIN#USERNAME", "password": "HUNTER2"}
    assert "HUNTER2" not in repr(database)
