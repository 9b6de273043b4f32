"""Tests for cleanup planning. All file listings, including corrupt manifests, are synthetic."""

import json
from datetime import timedelta

import pytest

from ingot.audit.cleanup import build_cleanup_plan
from ingot.store.ledger import EVENT_SCHEMA
from ingot.store.listing import LISTING_SCHEMA
from tests.support import NOW, assert_same_rows, count_shuffled_rows


@pytest.fixture
def plan(spark):
    """Provide a cleanup plan builder for a store whose ``snapshot`` object uses overwrite mode."""
    schema = "object_id string, target struct<write_mode string>"
    definitions_df = spark.createDataFrame(
        [(name, ("overwrite",)) for name in ("snapshot", None)], schema
    )

    def build_plan(files, events=()):
        listing_df = spark.createDataFrame(files, LISTING_SCHEMA)
        return build_cleanup_plan(
            listing_df, definitions_df, spark.createDataFrame(events, EVENT_SCHEMA), NOW
        )

    return build_plan


def file(path, manifest=None, modified_at=NOW):
    return path, 1, modified_at, None, manifest


def manifest(run_dir, modified_at=NOW, **fields):
    return file(f"{run_dir}/_manifest.json", json.dumps(fields), modified_at)


def run(run_dir, num_files, **fields):
    paths = [f"{run_dir}/{i}.parquet" for i in range(num_files)]
    return [manifest(run_dir, target_files=paths, **fields), *map(file, paths)]


def test_active_files_are_shuffled_only_once(plan):
    files = [row for i in range(50) for row in run(f"day/run_id={i}", 20)]
    cleanup_df = plan([*files, file("day/run_id=7/left.tmp")])
    assert sum(count_shuffled_rows(cleanup_df)) < 1.1 * len(files)
    assert_same_rows(cleanup_df, [("day/run_id=7/left.tmp", "stray", 1, None, True)])


def test_small_and_large_manifests_match_only_files_in_their_run_directory(plan):
    files, orphan_paths = [], []
    for run_dir, num_files in {
        "day/run_id=a": 2,
        "day/run_id=b": 500,
        "run_id=c": 0,
    }.items():
        run_paths = [f"{run_dir}/{i}" for i in range(num_files)]
        unrelated_paths = [
            None,
            "",
            "x",
            "/x",
            "day/run_id=z/x",
            f"{run_dir}/below/x",
            f"{run_dir}x",
        ]
        files += [
            manifest(run_dir, target_files=run_paths * 2 + unrelated_paths),
            *map(file, run_paths),
        ]
        orphan_paths += [f"{run_dir}/x", f"{run_dir}/"]
    cleanup_df = plan([*files, *map(file, orphan_paths)])
    assert_same_rows(
        cleanup_df, [(path, "stray", 1, None, True) for path in orphan_paths]
    )


def test_handles_edge_case_paths_nulls_and_timestamp_ties(plan):
    files = [
        *map(file, [None, "", "loose", "run_id=top/x", "reports/handled_files/x"]),
        ("staging//ü", None, None, None, None),
        manifest("/run_id=top"),
        file("cut/run_id=/_manifest.json", '{"object_id":'),
        # On a timestamp tie, the path that sorts last counts as the latest; "/" sorts after "-".
        manifest("day/run_id=a", object_id="snapshot"),
        manifest("day/run_id=a-b", object_id="snapshot"),
        manifest("day/run_id=undated", None),
        manifest("day/run_id=unnamed", NOW + timedelta(1)),
    ]
    events = [
        {"event_id": 1, "run_id": run_id, "event_type": event_type, "event_at": NOW}
        for run_id in ("top", "top", None)
        for event_type in ("RUNNING", "SUCCESS", "WATERMARK", None)
    ]
    assert_same_rows(
        plan(files, events),
        [
            ("run_id=top/x", "uncommitted", 1, "SUCCESS", False),
            ("staging//ü", "side_output", None, None, True),
            ("cut/run_id=/_manifest.json", "uncommitted", 1, None, True),
            ("day/run_id=a-b/_manifest.json", "replaced", 1, None, True),
            ("day/run_id=undated/_manifest.json", "replaced", 1, None, True),
        ],
    )


def test_duplicate_listing_rows_fan_out_only_for_inactive_files(plan):
    files = [
        *run("d/run_id=a", 1),
        *run("d/run_id=b", 1, replaces=["a"]),
        file("d/run_id=b/x"),
    ]
    assert_same_rows(
        plan(files * 2).groupBy("file_path", "reason").count(),
        [
            ("d/run_id=a/_manifest.json", "replaced", 8),
            ("d/run_id=a/0.parquet", "replaced", 8),
            ("d/run_id=b/x", "stray", 4),
        ],
    )


def test_empty_store_needs_no_cleanup(plan):
    assert plan([]).isEmpty()
