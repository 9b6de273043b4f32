"""Tests for the query plan properties that jobs need to scale to large tables."""

import re

import pytest

from ingot.jobs import api_reports, audits, catalog, file_loads, quality
from tests.support import get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        file_loads.csv_header_drift,
        file_loads.scan_delimited_files,
        file_loads.scan_fixed_width_files,
        file_loads.scan_json_line_files,
        api_reports.api_capture_unmapped,
        catalog.map_source_types,
        quality.dq_raw_sensitive_leaks,
    ],
)
def test_job_scans_once_without_shuffle_or_python_udfs(spark, sample_dir, job):
    plan = get_query_plan(job(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Python|MapInArrow", plan)


def test_pushes_down_feed_filter_and_parses_json_once_each_for_columns_and_payload(
    spark, sample_dir
):
    plan = get_query_plan(api_reports.api_capture_unmapped(spark, sample_dir))
    assert "EqualTo(feed,load_forecast)" in plan and plan.count("parseJson") == 2


@pytest.mark.parametrize(
    ("job", "large_column"),
    [
        (api_reports.api_retry_outcomes, "body"),
        (api_reports.api_rate_limit_audit, "body"),
        (audits.run_daily_report, "error_message"),
        (quality.dq_foreign_key_orphans, "remarks"),
    ],
)
def test_unused_large_columns_are_pruned(spark, sample_dir, job, large_column):
    assert f"{large_column}:string" not in get_query_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [api_reports.api_retry_outcomes, audits.run_history_latest]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, sample_dir))
    )
