"""Tests for the command-line interface. All secrets are dummy values."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import yaml

from tests.support import document


@pytest.fixture
def settings(tmp_path):
    """Provide a helper that writes storage and definition files and returns their CLI options."""

    def write_configs(*definitions):
        storage_config = {"type": "local", "base_path": str(tmp_path / "lake")}
        (tmp_path / "storage.yaml").write_text(
            yaml.safe_dump({"storages": {"lake": storage_config}})
        )
        (tmp_path / "sources").mkdir()
        for i, definition in enumerate(definitions):
            (tmp_path / "sources" / f"{i}.yaml").write_text(yaml.safe_dump(definition))
        return [
            "--config",
            tmp_path / "sources",
            "--storage",
            tmp_path / "storage.yaml",
        ]

    return write_configs


def test_run_prints_each_result_and_fails_if_any_load_fails(
    command, settings, sample_dir, tmp_path
):
    options = settings(document({"table_name": "nation"}), document(object_id="absent"))
    exit_code, lines = command(
        "run", *options, "--ledger", tmp_path / "l", "--tables", "db", sample_dir
    )
    results = [
        (result["status"], result["rows_written"]) for result in map(json.loads, lines)
    ]
    assert (exit_code, results) == (1, [("SUCCESS", 25), ("FAILED", 0)])


def test_run_starts_from_manually_set_watermark(
    command, settings, sample_dir, tmp_path
):
    watermark_config = {
        "incremental_column": "n_nationkey",
        "watermark_type": "integer",
    }
    options = settings(
        document(
            {"table_name": "nation"} | watermark_config, load_strategy="incremental"
        )
    )
    ledger_args = ["--ledger", tmp_path / "l"]
    config_args = ["--config", tmp_path / "sources" / "0.yaml"]
    assert command("set-watermark", *ledger_args, *config_args, "twenty")[0] == 1
    assert command("set-watermark", *ledger_args, *config_args, "20")[0] == 0
    _, (result,) = command("run", *options, *ledger_args, "--tables", "db", sample_dir)
    _, (status,) = command("status", *ledger_args)
    assert (
        json.loads(result)["rows_written"],
        json.loads(status)["watermark_value"],
    ) == (4, "24")


def test_check_secrets_does_not_print_secret_values(command, settings, monkeypatch):
    monkeypatch.setenv("DB_USERNAME", "made-up-user")
    options = settings(
        document({"db_type": "sql_server", "password_secret_ref": "hunter2"})
    )
    assert command("check-secrets", *options) == (
        1,
        [
            "ok    things username_secret_ref DB_USERNAME",
            "unset things password_secret_ref (not shown)",
        ],
    )


def test_job_writes_result(command, odd_dir, tmp_path):
    options = [
        "--data-dir",
        odd_dir,
        "--now",
        "2030-01-02",
        "--result",
        tmp_path / "paths",
    ]
    assert command("job", "bronze_target_paths", *options) == (0, [])
    assert (
        "ingest_year=2030" in pq.read_table(tmp_path / "paths")["run_folder"][0].as_py()
    )


def test_unknown_jobs_and_options_are_rejected(command, odd_dir):
    assert command("job", "make_coffee", "--data-dir", odd_dir)[0] == 1
    assert (
        command(
            "job", "map_source_types", "--data-dir", odd_dir, "--now", "2030-01-02"
        )[0]
        == 1
    )


def test_jobs_are_listed_and_documented(command):
    exit_code, lines = command("jobs")
    assert exit_code == 0 and any(
        line.startswith("ingest_table_full ") for line in lines
    )
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(f"| `{line.split()[0]}` |" in jobs_doc for line in lines)
