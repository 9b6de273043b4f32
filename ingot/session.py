"""Spark session configuration and shared checkpoint storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spark's default size estimate, in bytes, for a table without statistics.
UNKNOWN_SIZE = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    # Split skewed join partitions at lower thresholds, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Cap Arrow batch size so that long strings do not exhaust Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Avoid a sort when writing to two partitions, such as clean and quarantined.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # INT96 timestamps have no statistics, which prevents data skipping for time filters on bronze.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid in a JSON object; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Redact the tokenize policy's key pads from printed plans and event logs.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{128}",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Build a session for ingestion. If ``master`` is omitted, ``spark-submit`` supplies it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording call sites makes building a wide projection several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Runs of the same object repeat their query plans, so cache more generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Spark's default pattern would leak data lake account keys into the event log.
        "spark.redaction.regex": "(?i)secret|password|token|(access|account)[.]?key",
    }
    builder = SparkSession.builder.appName("ingot").config(map=defaults | settings)
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` without overriding values already set on the session."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="ingot-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/ingot-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and truncate its lineage.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    number of digits grows exponentially until planning takes longer than execution. To prevent
    this, estimates above ``UNKNOWN_SIZE`` are discarded.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpoint_df = df.checkpoint()
    plan = checkpoint_df._jdf.queryExecution()
    if plan.analyzed().stats().sizeInBytes() <= UNKNOWN_SIZE:
        return checkpoint_df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.toRdd(), checkpoint_df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files to free disk space."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting applies only to DataFrames created while it is enabled.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], parallelism: int = 8
) -> list[Result]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Each step inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
