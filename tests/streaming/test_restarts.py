"""Tests that streaming results are independent of row arrival order and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ingot.jobs import streams
from ingot.jobs.site import get_expected_sql
from ingot.streaming import batches, landing, upserts
from tests.brute_force import api, files
from tests.support import assert_same_rows, load_cached_tables, collect_rows, run_sql

# Job name -> (source table, whether the job deduplicates redelivered rows).
STREAMS = {
    "stream_csv_files": ("landed_files", True),
    "stream_meter_readings": ("meter_profile", True),
    "stream_api_responses": ("api_responses", True),
    "stream_run_ledger": ("run_log", True),
    "stream_quality_counts": ("meter_profile", False),
}


def expected_rows(job_name, data_dir):
    if reference_impl := getattr(files, job_name, None) or getattr(api, job_name, None):
        return reference_impl(load_cached_tables(data_dir))
    return collect_rows(run_sql(get_expected_sql(job_name), data_dir))


def drain_and_die(stream, checkpoint, handle, **options):
    """Simulate a crash after a micro-batch is processed but before its checkpoint commit."""

    def handle_then_fail(batch_df):
        handle(batch_df)
        raise InterruptedError("Stopped by the test")

    batches.drain(stream, checkpoint, handle_then_fail, **options)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_replayed_batch_and_late_rows(spark, odd_dir, tmp_path, name):
    table_name, deduplicates = STREAMS[name]
    rows = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    early_rows = rows[: len(rows) // 2]
    late_rows = rows[len(rows) // 2 :]
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()

    def run_job():
        return getattr(streams, name)(spark, str(tmp_path), tmp_path / "output")

    pq.write_table(early_rows, input_dir / "first.parquet")
    with pytest.MonkeyPatch.context() as patch:
        for module in (landing, upserts):
            patch.setattr(module, "drain", drain_and_die)
        with pytest.raises(StreamingQueryException, match="Stopped by the test"):
            run_job()

    duplicates = [early_rows[:30], late_rows[:30]] if deduplicates else []
    pq.write_table(
        pa.concat_tables([late_rows, *duplicates]), input_dir / "second.parquet"
    )
    assert_same_rows(run_job(), expected_rows(name, odd_dir))
