"""Compare each job's output with its SQL or brute-force reference on sample and edge-case data."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ingot import Definition
from ingot.cli import discover_jobs
from ingot.errors import DefinitionError
from ingot.jobs.site import SQL, get_expected_sql
from tests.brute_force import api, catalog, files, schemas, store, templates, workbook
from tests.brute_force.values import JsonNumber, group_by
from tests.support import (
    assert_same_rows,
    load_cached_tables,
    get_query_plan,
    collect_rows,
    run_sql,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(path.stem for path in SQL.glob("*.sql"))
TESTED_SEPARATELY = {
    "api_capture_unmapped",
    "import_template_tables",
    "ingest_customers_masked",
    "ingest_dropped_feeds",
    "profile_columns_approx",
    "run_duration_quantiles",
    "runtime_schema_merge",
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (api, catalog, files, schemas, store, templates, workbook)
    for name in sorted(JOBS.keys() - TESTED_SEPARATELY)
    if hasattr(module, name)
}


def assert_no_cross_join(df):
    plan = get_query_plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def runnable_definitions(output_dir):
    texts = pq.read_table(output_dir / "definitions")["file_content"].to_pylist()
    definitions = [Definition.from_mapping(json.loads(text)) for text in texts]
    for definition in definitions:
        definition.require_enforceable()
        assert "<TABLE_NAME>" not in definition.query
    return definitions


def test_every_job_is_tested():
    assert JOBS.keys() == {*JOBS_WITH_SQL, *BRUTE_FORCE, *TESTED_SEPARATELY}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(get_expected_sql(name), data_dir)
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))
    assert_no_cross_join(result_df)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(result_df, BRUTE_FORCE[name](load_cached_tables(data_dir)))
    assert_no_cross_join(result_df)


def test_runtime_schemas_match_brute_force(spark, data_dir):
    mapped_rows = collect_rows(run_sql(get_expected_sql("map_source_types"), data_dir))
    types = {row_id: mapped_type for row_id, _, mapped_type in mapped_rows}
    expected = schemas.runtime_schema_merge(load_cached_tables(data_dir), types)
    assert_same_rows(JOBS["runtime_schema_merge"](spark, data_dir), expected)


def test_unmapped_payloads_preserve_full_values(spark, data_dir):
    def parse_json_numbers(value):
        if isinstance(value, dict):
            return {key: parse_json_numbers(item) for key, item in value.items()}
        if isinstance(value, list):
            return list(map(parse_json_numbers, value))
        return json.loads(value) if isinstance(value, JsonNumber) else value

    actual = sorted(collect_rows(JOBS["api_capture_unmapped"](spark, data_dir)))
    expected = api.api_capture_unmapped(load_cached_tables(data_dir))
    assert [(*row, json.loads(payload)) for *row, payload in actual] == [
        (*row, parse_json_numbers(payload)) for *row, payload in expected
    ]


def test_feed_ingestion_report_counts_every_record(spark, data_dir):
    readers = {
        "readings": files.scan_delimited_files,
        "invoices": files.scan_fixed_width_files,
        "outages": files.scan_json_line_files,
        "work_orders": files.scan_xml_files,
    }
    tables = load_cached_tables(data_dir)
    counts = Counter(
        (feed, row[0]) for feed, read in readers.items() for row in read(tables)
    )
    work_orders = files.feed(tables, "work_orders")
    malformed_paths = [
        file.file_path for file in work_orders if not files.parse_xml_root(file)
    ]
    report_df = JOBS["ingest_dropped_feeds"](spark, data_dir)
    assert_same_rows(
        report_df.selectExpr("* EXCEPT (problem)", "problem IS NOT NULL"),
        [
            (
                feed,
                file.file_path,
                counts[feed, file.file_path],
                file.file_path in malformed_paths,
            )
            for feed in readers
            for file in files.feed(tables, feed)
            if feed != "readings" or file.file_path.endswith(".txt")
        ],
    )


def test_every_template_table_is_imported_or_reported(spark, data_dir, tmp_path):
    tables = load_cached_tables(data_dir)
    expected = []
    forms = {form.name: form for form in templates.forms(tables)}
    for name, object_id, table, *_ in templates.split_template_objects(tables):
        columns = [
            c for c in forms[name].columns if c.table == table or not forms[name].tables
        ]
        masked_columns = [c for c in columns if c.mask.lower() != "none"]
        declared_count = sum(
            c.is_key or c.is_watermark or c in masked_columns for c in columns
        )
        mode = "hybrid" if declared_count else "infer"
        expected.append(
            (name, object_id, table, mode, declared_count, bool(masked_columns))
        )
    report_df = JOBS["import_template_tables"](spark, data_dir, str(tmp_path))
    assert_same_rows(report_df.drop("status", "problems"), expected)
    report_rows = report_df.collect()
    assert all(
        (row.status == "imported") == (row.problems == "") for row in report_rows
    )
    imported_ids = sorted(
        row.object_id for row in report_rows if row.status == "imported"
    )
    assert sorted(d.object_id for d in runnable_definitions(tmp_path)) == imported_ids


@pytest.mark.parametrize(
    "name", ["import_requirement_templates", "import_workbook_definitions"]
)
def test_imports_write_only_runnable_definitions(spark, sample_dir, tmp_path, name):
    JOBS[name](spark, sample_dir.replace("sf0.001", "sf0.01"), str(tmp_path))
    assert runnable_definitions(tmp_path)


def test_customer_ingestion_masks_sensitive_columns(spark, data_dir):
    with pytest.raises(DefinitionError, match="needs a key"):
        JOBS["ingest_customers_masked"](spark, data_dir)
    masked_df = JOBS["ingest_customers_masked"](spark, data_dir, token_key="made up")
    expected_sql = """
        SELECT
            row_id, customerid,
            if(COLUMNS('cust_name|addr|contact|phone') IS NULL, NULL, '***REDACTED***'),
            sha256(tax_id),
            lpad(if(len(accountnum) > 4, right(accountnum, 4), ''), len(accountnum)::INTEGER, '*'),
            load_tstz
        FROM customer_master"""
    assert_same_rows(
        masked_df.drop("card_number"), collect_rows(run_sql(expected_sql, data_dir))
    )

    tokens = dict(collect_rows(masked_df.select("row_id", "card_number")))
    customers = load_cached_tables(data_dir)["customer_master"]
    pairs = {(row.card_number, tokens[row.row_id]) for row in customers}
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.values()))
    assert all((card is None) == (token is None) for card, token in pairs)


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, data_dir):
    readings = load_cached_tables(data_dir)["meter_profile"]
    profile = collect_rows(JOBS["profile_columns_approx"](spark, data_dir))
    assert [name for name, *_ in profile] == list(vars(readings[0]))
    for name, total_rows, null_rows, approx_distinct in profile:
        values = [getattr(row, name) for row in readings]
        assert (total_rows, null_rows) == (len(values), values.count(None))
        assert approx_distinct == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    events = sorted(
        load_cached_tables(data_dir)["run_log"], key=lambda e: (e.event_at, e.event_id)
    )
    status_events = (
        e for e in events if e.event_type in ("RUNNING", "SUCCESS", "FAILED")
    )
    run_durations = [
        (run[-1].source_system, (run[-1].event_at - start_times[0]).total_seconds())
        for run in group_by(
            status_events, lambda event: (event.object_id, event.run_id)
        ).values()
        if (
            start_times := [
                event.event_at for event in run if event.event_type == "RUNNING"
            ]
        )
        if run[-1].event_type == "SUCCESS"
    ]
    report = collect_rows(JOBS["run_duration_quantiles"](spark, data_dir))
    assert {system: run_count for system, run_count, *_ in report} == Counter(
        system for system, _ in run_durations
    )
    for system, run_count, max_duration, median, p95 in report:
        durations = sorted(
            seconds for run_system, seconds in run_durations if run_system == system
        )
        assert max_duration == durations[-1]
        for quantile, estimate in ((0.5, median), (0.95, p95)):
            ranks = [
                rank for rank, seconds in enumerate(durations, 1) if seconds == estimate
            ]
            assert any(abs(rank - quantile * run_count) <= 1 for rank in ranks)
