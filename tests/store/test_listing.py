import re
from pathlib import Path

from ingot import SparkTables
from ingot.audit.cleanup import build_cleanup_plan
from ingot.audit.inventory import reconcile_row_counts, build_run_inventory
from ingot.session import checkpoint
from ingot.store.ledger import EVENT_SCHEMA
from ingot.store.listing import list_store
from tests.support import NOW, make_definition, get_query_plan, collect_rows


def test_audits_detect_corrupted_runs(spark, loader, tmp_path):
    source = SparkTables({"things": spark.range(10, numPartitions=2)})
    run_folders = {
        run_id: Path(loader.run(make_definition(), source, run_id=run_id).target_path)
        for run_id in ("sound", "cut_manifest", "cut_data", "extra_data")
    }
    # Simulate a truncated manifest, a truncated data file and an extra data file.
    (run_folders["cut_manifest"] / "_manifest.json").write_text('{"run_id":')
    next(run_folders["cut_data"].glob("*.parquet")).write_bytes(b"PAR1")
    valid_file = next(run_folders["sound"].glob("*.parquet"))
    (run_folders["extra_data"] / "extra.parquet").write_bytes(valid_file.read_bytes())

    listing_df = checkpoint(list_store(spark, str(tmp_path / "lake")))
    reconciliation_df = reconcile_row_counts(listing_df, loader.ledger.events()).select(
        "run_id", "verdict"
    )
    assert dict(collect_rows(reconciliation_df)) == {
        "sound": "match",
        "cut_manifest": "not_committed",
        "cut_data": "unverified",
        "extra_data": "mismatch",
    }
    states = dict(
        collect_rows(build_run_inventory(listing_df).select("run_id", "state"))
    )
    assert states == dict.fromkeys(run_folders, "complete") | {
        "cut_manifest": "bad_manifest"
    }


def test_cleanup_plan_retains_current_snapshot_and_active_run_files(spark, loader):
    source = SparkTables({"things": spark.range(3)})
    overwrite_target = {"write_mode": "overwrite"}
    for run_id in ("replaced", "standing"):
        loader.run(
            make_definition(target=overwrite_target), source, run_id=run_id, now=NOW
        ).require_success()
    loader.run(
        make_definition(audit={"dq_checks": ["id_positive"]}),
        source,
        run_id="refused",
        now=NOW,
    )
    loader.start(make_definition(), run_id="active", now=NOW).report(
        "notes", spark.range(1)
    )

    listing_df = checkpoint(
        list_store(spark, loader.bronze(make_definition()).root, side_outputs=True)
    )
    empty_definitions_df = spark.createDataFrame(
        [], "object_id string, target struct<write_mode string>"
    )
    plan_df = build_cleanup_plan(
        listing_df, empty_definitions_df, loader.ledger.events(), NOW
    )
    plan_df = plan_df.where("NOT file_path RLIKE '(_SUCCESS|[.]crc)$'")
    run_id = "regexp_extract(file_path, 'run_id=([a-z]+)')"
    assert set(
        collect_rows(plan_df.selectExpr(run_id, "reason", "ledger_status", "removable"))
    ) == {
        ("replaced", "replaced", "SUCCESS", True),
        ("refused", "side_output", "FAILED", True),
        ("active", "side_output", "RUNNING", False),
    }


def test_cleanup_plan_does_not_broadcast_all_store_paths(spark, tmp_path):
    files_df = spark.range(300).selectExpr(
        "concat('bronze/day=', id, '/run_id=', id) AS folder",
        "explode(array('_manifest.json', 'listed.parquet', 'stray.parquet')) AS name",
    )
    files_df.selectExpr(
        "concat(folder, '/', name) AS file_path",
        "1L AS size_bytes",
        "timestamp_seconds(0) AS modified_at",
        "to_json(struct(array(concat(folder, '/listed.parquet')) AS target_files)) AS manifest",
    ).write.parquet(listing_path := str(tmp_path / "listing"))
    empty_definitions_df = spark.createDataFrame(
        [], "object_id string, target struct<write_mode string>"
    )
    events_df = spark.createDataFrame([], EVENT_SCHEMA)
    plan_df = build_cleanup_plan(
        spark.read.parquet(listing_path), empty_definitions_df, events_df, NOW
    )
    assert not re.search(
        r"BroadcastHashJoin \[coalesce\((folder|day)#", get_query_plan(plan_df)
    )
    expected_orphans = {
        f"bronze/day={n}/run_id={n}/stray.parquet": "stray" for n in range(300)
    }
    assert dict(collect_rows(plan_df.select("file_path", "reason"))) == expected_orphans


def test_missing_store_returns_empty_listing(spark, tmp_path):
    assert list_store(spark, str(tmp_path / "nothing here")).count() == 0
