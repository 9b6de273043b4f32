"""Run a handler on each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Process all data available since the last checkpoint in micro-batches, then stop."""
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: handler(batch_df))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
