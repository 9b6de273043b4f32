import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ingot import Ledger
from ingot.catalog.registry import Catalog
from ingot.errors import ConcurrentWrite
from ingot.store.files import Files
from ingot.store.journal import Journal
from ingot.store.keyed_table import KeyedTable
from tests.support import NOW, assert_same_rows, make_definition


def test_journal_rejects_append_from_stale_writer(spark, tmp_path):
    fs = Files(spark, str(tmp_path))
    for number in range(1, 7):
        stale = Journal(fs, str(tmp_path))
        current = Journal(fs, str(tmp_path))
        current.append({"number": number})
        with pytest.raises(ConcurrentWrite):
            stale.append({"number": 0})
        assert Journal(fs, str(tmp_path)).last == {"number": number}


def test_timed_out_run_is_marked_failed(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), timeout=timedelta(0))
    for run_id in ("hung", "next"):
        ledger.start(make_definition(object_id="a/b"), run_id)
    events_df = ledger.events().select("run_id", "event_type")
    assert_same_rows(
        events_df, [("hung", "RUNNING"), ("hung", "FAILED"), ("next", "RUNNING")]
    )


def test_heartbeat_prevents_run_from_timing_out(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), timeout=timedelta(seconds=3))
    ledger.start(make_definition(), "long")
    with ledger.keeping_alive("things"), pytest.raises(ConcurrentWrite):
        time.sleep(3.2)
        ledger.start(make_definition(), "next")
    assert ledger.events().count() == 1


def test_small_upserts_and_deletes_do_not_rewrite_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(100_000).selectExpr("id", "'old' AS value"))
    initial_df = table.read()
    table.delete(spark.range(5, numPartitions=1))
    for start_id in range(99_950, 100_450, 100):
        table.upsert(
            spark.range(start_id, start_id + 100, 1, 1).selectExpr(
                "id", "'new' AS value"
            )
        )
    current_files = set(table.read().inputFiles())
    assert (
        set(initial_df.inputFiles()) < current_files
        and len(current_files - set(initial_df.inputFiles())) <= 4
    )
    assert (table.get(4), table.get(5).value, table.get(99_950).value) == (
        None,
        "old",
        "new",
    )
    assert_same_rows(
        table.read().groupBy("value").count(), [("old", 99_945), ("new", 500)]
    )
    assert initial_df.count() == 100_000 and table.superseded_folders()


def test_compaction_preserves_aggregated_rows(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = KeyedTable(spark, str(tmp_path), ["id"], sum_by_id)
    for _ in range(6):
        table.upsert(
            spark.range(4, numPartitions=1).selectExpr("id % 2 AS id", "1L AS n")
        )
    assert_same_rows(table.read(), [(0, 12), (1, 12)])
    assert len(table.read().inputFiles()) == 2


def test_catalog_entry_can_be_fetched_and_deleted(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    objects_df = spark.createDataFrame(
        [("a", "A"), ("it's", "B")], "object_id string, name string"
    )
    catalog.upsert(objects_df, NOW, "tester")
    assert catalog.get("it's").name == "B"
    catalog.delete("it's")
    assert catalog.get("it's") is None and catalog.get("a").updated_by == "tester"
