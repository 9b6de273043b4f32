"""Tests for job output files and rerun behavior."""

import json

import pyarrow.parquet as pq
import pytest

from ingot.catalog import documents
from ingot.errors import QualityError
from ingot.jobs import (
    api_loads,
    catalog,
    file_loads,
    merges,
    onboarding,
    quality,
    replays,
    table_loads,
)
from tests.brute_force import api, files
from tests.support import assert_same_rows, load_cached_tables, collect_rows


def only(paths):
    (path,) = paths
    return path


def test_incremental_rerun_finds_no_rows_and_preserves_watermark(
    spark, odd_dir, tmp_path
):
    table_loads.ingest_table_incremental(spark, odd_dir, tmp_path)
    with pytest.raises(QualityError, match="row_count_gt_zero"):
        table_loads.ingest_table_incremental(spark, odd_dir, tmp_path)
    manifest = json.loads(only(tmp_path.rglob("_manifest.json")).read_text())
    last_event = json.loads(max(tmp_path.glob("ledger/*/*.json")).read_text())
    assert (last_event["run_id"], last_event["event_type"]) == ("run-0002", "FAILED")
    assert last_event["stored_watermark"] == manifest["watermark_value"]


def test_csv_load_reports_rejected_files_and_keeps_undeclared_columns(
    spark, odd_dir, tmp_path
):
    file_loads.ingest_csv_files(spark, odd_dir, tmp_path)
    folder = only(tmp_path.rglob("rejected_files/**/run_id=*"))
    report = pq.read_table(folder, columns=["source_file_path"])
    drift_rows = files.csv_header_drift(load_cached_tables(odd_dir))
    assert_same_rows(report, [row[:1] for row in drift_rows if row[-1] == "rejected"])
    assert (
        "annual_kwh"
        in pq.read_schema(next(tmp_path.glob("lake/bronze/**/*.parquet"))).names
    )


def test_api_load_reports_pagination_stop_reasons(spark, odd_dir, tmp_path):
    api_loads.ingest_api_offset_pages(spark, odd_dir, tmp_path)
    folder = only(tmp_path.rglob("paging/**/run_id=*"))
    report = pq.read_table(folder, columns=["request_id", "stop_reason"])
    pagination_results = api.walks(load_cached_tables(odd_dir), "load_metered")
    assert_same_rows(
        report,
        [(request_id, reason) for request_id, _, _, reason, _ in pagination_results],
    )


def test_snapshot_manifest_lists_replaced_same_day_run(spark, odd_dir, tmp_path):
    replays.ingest_snapshot_overwrite(spark, odd_dir, tmp_path)
    manifests = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.rglob("_manifest.json"))
    ]
    assert [manifest["replaces"] for manifest in manifests] == [[], ["run-0001"], []]
    assert all(
        path.name.endswith(".gz.parquet") for path in tmp_path.rglob("part-*.parquet")
    )


def test_only_objects_passing_quality_checks_are_written(spark, odd_dir, tmp_path):
    table_loads.ingest_quality_gate(spark, odd_dir, tmp_path)
    assert only(tmp_path.glob("lake/bronze/*/*/*")).name == "object=customer_master"
    failure = json.loads(
        max(tmp_path.glob("ledger/object-meter_points/*.json")).read_text()
    )
    assert "primary_key_unique" in failure["error_message"]


def test_union_of_clean_and_quarantined_rows_equals_source(spark, odd_dir, tmp_path):
    quality.dq_quarantine_rows(spark, odd_dir, tmp_path)
    source = pq.read_table(f"{odd_dir}/meter_profile.parquet")
    output = pq.read_table(tmp_path / "readings", columns=source.column_names)
    assert_same_rows(output, collect_rows(source))


def test_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path
):
    expected = collect_rows(
        merges.merge_customer_changes(spark, odd_dir, tmp_path / "a")
    )
    assert_same_rows(
        merges.merge_customer_changes(spark, odd_dir, tmp_path / "a"), expected
    )
    assert_same_rows(
        merges.merge_customer_changes(spark, odd_dir, first_load_up_to=0), expected
    )


def test_catalog_upsert_is_idempotent(spark, odd_dir, tmp_path):
    expected = collect_rows(
        catalog.catalog_upsert(spark, odd_dir, tmp_path).drop("change_type")
    )
    rerun_df = catalog.catalog_upsert(spark, odd_dir, tmp_path)
    assert_same_rows(rerun_df.drop("change_type"), expected)
    assert rerun_df.where("change_type = 'inserted'").isEmpty()


def test_object_selection_applies_filters_and_limit(spark, odd_dir):
    selected_df = catalog.catalog_select_objects(
        spark, odd_dir, source_systems=["ERP"], limit=2
    )
    assert_same_rows(
        selected_df.select("list_position", "source_system"), [(1, "ERP"), (2, "ERP")]
    )


def test_scans_definition_files_recursively(spark, tmp_path):
    (tmp_path / "sources" / "a b").mkdir(parents=True)
    (tmp_path / "sources" / "a b" / "one.yaml").write_text(
        "object_id: one\nenabled: no"
    )
    (tmp_path / "sources" / "broken.yml").write_text("object_id: [")
    (tmp_path / "sources" / "notes.txt").write_text("object_id: none")
    definitions_df = catalog.scan_definition_files(spark, "", tree=str(tmp_path))
    assert_same_rows(
        definitions_df.select("file_path", "readable", "object_id", "enabled"),
        [
            ("sources/a b/one.yaml", True, "one", False),
            ("sources/broken.yml", False, None, None),
        ],
    )


def test_dry_run_writes_nothing(spark, odd_dir, tmp_path):
    assert onboarding.import_workbook_definitions(
        spark, odd_dir, tmp_path, dry_run=True
    ).count()
    assert list(tmp_path.iterdir()) == []
