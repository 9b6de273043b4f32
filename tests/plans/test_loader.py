import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml

from ingot import ParquetTables, SparkTables
from ingot.errors import ConcurrentWrite, PolicyViolation, SchemaError
from ingot.plans.new_rows import filter_after_watermark
from ingot.plans.schema import RunSchema
from tests.support import (
    NOW,
    assert_same_rows,
    make_definition,
    document,
    get_query_plan,
    collect_rows,
)

ID_WATERMARK = {"incremental_column": "ID", "watermark_type": "integer"}


@pytest.fixture
def things(spark):
    def make_source(num_rows, *columns):
        return SparkTables(
            {"Things": spark.range(1, num_rows + 1, 1, 2).selectExpr("id", *columns)}
        )

    return make_source


@pytest.fixture
def incremental():
    return make_definition(ID_WATERMARK, load_strategy="incremental")


def landed_ids(loader, definition):
    return sorted(
        value
        for (value,) in collect_rows(loader.bronze(definition).read().select("id"))
    )


def ledger_history(loader):
    return collect_rows(
        loader.ledger.events().orderBy("event_id").select("run_id", "event_type")
    )


def test_run_writes_rows_manifest_and_ledger_events(loader, things, tmp_path):
    columns = {
        "price": {"type": "decimal", "source_column_name": "UNIT-COST"},
        "note": {"type": "date"},
        "later": {"type": "date", "optional": True},
    }
    source = things(2, "'1.5' AS `Unit Cost`", "7S AS `a.b`")
    result = loader.run(
        make_definition(columns=columns), source, run_id="r1", now=NOW
    ).require_success()

    assert result.target_path == (
        f"{tmp_path}/lake/bronze/source_type=database/source_system=shop/object=things/"
        "ingest_year=2026/ingest_month=07/ingest_day=01/run_id=r1"
    )
    manifest = json.loads(Path(result.summary()["manifest_path"]).read_text())
    assert (manifest["rows_written"], manifest["runtime_schema_columns"]) == (2, 4)
    first_file = pq.ParquetFile(tmp_path / "lake" / manifest["target_files"][0]).read()
    assert first_file.to_pylist() == [
        {"id": 1, "price": 1.5, "ab": 7, "note": None}
        | {"_ingest_run_id": "r1", "_ingest_timestamp_utc": "2026-07-01T00:00:00+00:00"}
        | {
            "_source_system": "shop",
            "_source_type": "database",
            "_source_object": "things",
        }
        | {"_load_strategy": "full"}
    ]
    assert ledger_history(loader) == [("r1", "RUNNING"), ("r1", "SUCCESS")]


def test_skipped_and_rejected_runs_write_no_files_or_events(loader, things, tmp_path):
    assert loader.run(make_definition(enabled=False), things(1)).status == "SKIPPED"
    assert (
        loader.run(make_definition(target={"storage_name": "moon"}), things(1)).status
        == "REJECTED"
    )
    with pytest.raises(PolicyViolation):
        loader.run(
            make_definition(security={"contains_bcsi": True}), things(1)
        ).require_success()
    assert list(tmp_path.iterdir()) == [] and ledger_history(loader) == []


def test_missing_required_column_fails_run(loader, things):
    result = loader.run(
        make_definition(columns={"code": {"type": "string", "nullable": False}}),
        things(1),
    )
    assert result.status == "FAILED" and isinstance(result.error, SchemaError)


def test_incremental_runs_load_each_row_exactly_once(loader, things, incremental):
    counts = [
        loader.run(incremental, things(num_rows)).rows_written
        for num_rows in (9, 9, 11)
    ]
    assert counts == [9, 0, 2]
    assert landed_ids(loader, incremental) == list(range(1, 12))
    assert loader.ledger.watermark("things") == "11"


def test_parses_string_watermark_with_configured_formats(loader, things):
    columns = {"day": {"type": "date", "time_formats": ["M/d/yyyy", "yyyyMMdd"]}}
    extraction = {
        "watermark": {
            "column": "day",
            "value_type": "date",
            "initial_value": "2026-03-01",
        }
    }
    definition = make_definition(extraction, columns, load_strategy="incremental")
    day_expr = "array('2/28/2026', ' 3/2/2026', '20261001', '2026-03-03', '2/30/2027')[id - 1] AS day"
    loader.run(definition, things(5, day_expr)).require_success()
    assert landed_ids(loader, definition) == [2, 3, 4]
    assert loader.ledger.watermark("things") == "2026-10-01"


def test_run_without_rows_writes_empty_file_with_schema(loader, things, incremental):
    (path,) = Path(loader.run(incremental, things(0)).target_path).glob("*.parquet")
    assert pq.read_schema(path).names[:2] == ["id", "_ingest_run_id"]


def test_failed_run_redacts_error_and_preserves_watermark(loader, things, incremental):
    class FailingSource:
        def extract(self, run):
            # Dummy password for testing.
            raise OSError("Login to postgresql://app:hunter2@db failed")

    loader.run(incremental, things(3))
    assert loader.run(incremental, FailingSource()).status == "FAILED"
    messages_df = loader.ledger.events().select("error_message").dropna()
    assert collect_rows(messages_df) == [
        ("Login to postgresql://app:***REDACTED***@db failed",)
    ]
    assert loader.ledger.watermark("things") == "3"


def test_allows_only_one_active_run_per_object(make_loader, things, incremental):
    first_run = make_loader().start(incremental, run_id="slow")
    first_run.write(things(3).extract(first_run))
    second_loader = make_loader()
    assert second_loader.run(incremental, things(3)).status == "REJECTED"

    second_loader.run(
        incremental, things(4), run_id="next", take_over=True
    ).require_success()
    with pytest.raises(ConcurrentWrite):
        first_run.publish()
    assert landed_ids(second_loader, incremental) == [1, 2, 3, 4]
    assert ("slow", "FAILED") in ledger_history(second_loader)


def test_run_that_crashed_after_writing_manifest_is_not_reloaded(
    loader, things, incremental
):
    crashed_run = loader.start(incremental, run_id="died")
    crashed_run.write(things(3).extract(crashed_run))
    crashed_run.publish()
    assert (
        loader.run(incremental, things(4), run_id="next", take_over=True).rows_written
        == 1
    )
    assert ledger_history(loader)[:3] == [
        ("died", "RUNNING"),
        ("died", "SUCCESS"),
        ("died", "WATERMARK"),
    ]


def test_rejects_second_write_to_same_run_directory(loader, things):
    statuses = [
        loader.run(make_definition(), things(1), run_id="r", now=NOW).status
        for _ in range(2)
    ]
    assert statuses == ["SUCCESS", "REJECTED"]


def test_overlap_loads_late_and_updated_rows_once_with_masked_primary_key(
    spark, loader
):
    definition = make_definition(
        {
            "watermark": {
                "column": "day",
                "value_type": "date",
                "late_arriving_overlap": "2 days",
            }
        },
        {"key": {"type": "string", "mask_policy": "hash"}},
        load_strategy="incremental",
        audit={"primary_key": ["key"]},
    )
    rows = [
        (1, "a", 5),
        (2, "b", 9),
        (3, "late", 8),
        (3, "late", 8),
        (4, "lost", 7),
        (5, "b", 10),
    ]
    for snapshot in (rows[:2], rows, rows):
        source_rows = [
            (row_id, key, date(2026, 1, day)) for row_id, key, day in snapshot
        ]
        source_df = spark.createDataFrame(source_rows, "id int, key string, day date")
        loader.run(definition, SparkTables({"things": source_df})).require_success()
    assert landed_ids(loader, definition) == [1, 2, 3, 5]


def test_deduplicates_null_keys_across_runs(spark, loader):
    source = SparkTables(
        {"things": spark.createDataFrame([(None,), (1,), (1,)], "id bigint")}
    )
    assert [
        loader.run(make_definition(), source, once_by=["id"]).rows_written
        for _ in range(2)
    ] == [2, 0]


def test_query_supports_joins_and_trailing_comment(spark, loader):
    query = "SELECT a.id FROM dbo.A a JOIN b USING (id) WHERE '{x}' != ''; -- all of it"
    definition = make_definition(
        ID_WATERMARK | {"schema_name": "dbo", "query": query},
        load_strategy="incremental",
    )
    database = SparkTables({"a": spark.range(9), "B": spark.range(3)})
    loader.run(definition, database).require_success()
    assert landed_ids(loader, definition) == [1, 2]


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_dir):
    definition = make_definition(
        {"incremental_column": "o_orderdate"}, load_strategy="incremental"
    )
    orders_df = ParquetTables(spark, sample_dir)["orders"]
    lower_bound = datetime(1998, 1, 1, tzinfo=UTC)
    new_rows_df = filter_after_watermark(
        orders_df, definition, RunSchema(orders_df.schema, ()), lower_bound
    )
    assert (
        "GreaterThanOrEqual(o_orderdate,1998-01-01T00:00:00.000001)"
        in get_query_plan(new_rows_df)
    )


def test_run_many_isolates_failures_per_object(make_loader, things, tmp_path):
    (tmp_path / "broken.yaml").write_text("object_id: [")
    (tmp_path / "good.yaml").write_text(yaml.safe_dump(document()))
    missing_table = make_definition({"table_name": "absent"}, object_id="absent")
    results = make_loader({"db": things(2)}).run_many(
        [missing_table, *sorted(tmp_path.glob("*.yaml"))]
    )
    statuses = [(result.object_id, result.status) for result in results]
    assert statuses == [
        ("absent", "FAILED"),
        ("broken", "REJECTED"),
        ("things", "SUCCESS"),
    ]


def test_rejects_new_columns_when_schema_evolution_is_disabled(loader, things):
    definition = make_definition(schema_policy={"allow_schema_evolution": False})
    loader.run(definition, things(1)).require_success()
    with pytest.raises(SchemaError, match="new: colour"):
        loader.run(definition, things(1, "'red' AS colour")).require_success()


def test_read_merges_schemas_across_runs(loader, things):
    columns_per_run = [
        ("1 AS size", "true AS flag"),
        ("1.5D AS size", "'no' AS flag", "'x' AS added"),
    ]
    for day_offset, columns in enumerate(columns_per_run):
        loader.run(
            make_definition(), things(1, *columns), now=NOW + timedelta(day_offset)
        ).require_success()
    bronze = loader.bronze(make_definition())
    assert_same_rows(
        bronze.read().select("size", "flag", "added"),
        [(1.0, "true", None), (1.5, "no", "x")],
    )
    assert_same_rows(bronze.read_latest().select("size", "added"), [(1.5, "x")])
    first_day_df = bronze.read(last_day=NOW.date())
    assert first_day_df.count() == 1 and all(
        "ingest_day=01" in p for p in first_day_df.inputFiles()
    )


def test_reads_external_run_without_file_list_in_manifest(loader):
    bronze = loader.bronze(make_definition())
    run_dir = Path(bronze.root, bronze.run_key(NOW.date(), "old"))
    run_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [4, 5]}), run_dir / "part-00001.parquet")
    manifest = {
        "run_id": "old",
        "object_id": "things",
        "created_at_utc": NOW.isoformat(),
    }
    (run_dir / "_manifest.json").write_text(json.dumps(manifest))
    assert landed_ids(loader, make_definition()) == [4, 5]


def test_raw_values_of_masked_column_appear_in_no_file(loader, things, tmp_path):
    # Dummy card number for testing.
    columns = {"card": {"type": "string", "mask_policy": "tokenize"}}
    definition = make_definition(columns=columns, target={"compression": "none"})
    result = loader.run(
        definition, things(2, "'4000-0000-0002' AS card")
    ).require_success()
    assert result.manifest["masking_policy_applied"]
    assert not any(
        b"4000-0000" in p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()
    )


@pytest.mark.parametrize(
    ("spelling", "optional"), [("TaxID", True), ("taxpayer", False)]
)
def test_masked_column_name_mismatch_fails_before_write(
    spark, loader, tmp_path, spelling, optional
):
    columns = {
        "tax_id": {"type": "string", "mask_policy": "hash", "optional": optional}
    }
    source = SparkTables({"things": spark.range(1).toDF(spelling)})
    assert isinstance(
        loader.run(make_definition(columns=columns), source).error, SchemaError
    )
    assert not list(tmp_path.glob("lake/**/*.parquet"))


def test_masking_is_not_recorded_as_applied_when_column_is_missing(spark, loader):
    columns = {"tax_id": {"type": "string", "mask_policy": "hash", "optional": True}}
    result = loader.run(
        make_definition(columns=columns), SparkTables({"things": spark.range(1)})
    )
    assert result.manifest["masking_policy_applied"] is False


def test_deduplication_skips_runs_that_cannot_contain_incoming_keys(spark, loader):
    def load_ids(*ids):
        source = SparkTables({"things": spark.createDataFrame(zip(ids), "id long")})
        return loader.run(make_definition(), source, once_by=["id"]).require_success()

    _, middle_result, _ = (load_ids(*range(start, start + 10)) for start in (0, 10, 20))
    # Deliberately corrupt these files so that any run that reads them fails.
    for file in Path(middle_result.target_path).glob("*.parquet"):
        file.write_bytes(b"PAR1")
    assert load_ids(3, 25, 30, 30).rows_written == 1
