import runpy

import pyarrow.parquet as pq

from tests.support import load_cached_tables


def test_cli_writes_job_result(spark, sample_dir, tmp_path, monkeypatch):
    path_args = ["--data-dir", sample_dir, "--result", str(tmp_path / "licenses")]
    monkeypatch.setattr("sys.argv", ["ingot.llm", "document_licenses", *path_args])
    monkeypatch.setattr("ingot.session.build_session", lambda master: spark)
    runpy.run_module("ingot.llm", run_name="__main__")
    assert len(pq.read_table(tmp_path / "licenses")) == len(
        load_cached_tables(sample_dir)["documents"]
    )
