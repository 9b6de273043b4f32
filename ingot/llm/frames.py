"""What the operators do to their input, and to the small tables that they join it with."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingot.functions.text import quoted
from ingot.operators.ordered import with_running_aggregates, running_sum
from ingot.session import checkpoint, apply_default_settings

# Up to this many ids are broadcast, which takes about 100 MB. More are shuffled.
MAX_BROADCAST_IDS = 2_000_000
# A running total is computed in blocks of at most about this many rows.
BLOCK_ROWS = 1 << 20
# A task should get at least this many narrow rows.
_ROWS_PER_TASK = 50_000


def texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id``, ``text`` and ``more``. Bytes that are no UTF-8 read as U+FFFD."""
    apply_default_settings(docs.sparkSession)
    text = make_valid_utf8("text").alias("text")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text, *more)


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """The rows that have a ``key``; of those that share one, the least in ``content``.

    Only keys are shuffled to find out whether there is anything to do.
    """
    rows = rows.where(col(key).isNotNull())
    repeated = (
        rows.select(col(key).alias("id")).groupBy("id").count().where("count > 1")
    )
    if not repeated.count():
        return rows
    ids = broadcast_ids_if_small(repeated.select(col("id").alias(key)))
    whole = struct(*map(quoted, rows.columns))
    order = struct(col(content).isNull(), content, to_json(whole))
    picked = (
        rows.join(ids, key, "semi").groupBy(key).agg(min_by(whole, order).alias("row"))
    )
    return picked.select("row.*").unionByName(rows.join(ids, key, "anti"))


def materialize_rows(rows: DataFrame) -> DataFrame:
    """Narrow rows, computed once into the shared folder."""
    return materialize_and_count(rows)[0]


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """The ``stored`` rows, and how many of them meet a condition, from one job.

    The operators loop over tables that shrink, so these are read back in no more tasks than their
    rows call for.
    """
    seen = Observation()
    counts = expr("count(1) AS total"), expr(f"count_if({condition}) AS meeting")
    result = checkpoint(rows.observe(seen, *counts))
    tasks = max(
        seen.get["total"] // _ROWS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return result.coalesce(tasks), seen.get["meeting"]


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Ids for a semi or anti join. If they are few, the wide side of it is not shuffled."""
    ids, count = materialize_and_count(ids)
    return broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def create_broadcast_df(
    like: DataFrame, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """A few rows that are at hand, as the broadcast side of a join with ``like``."""
    fields = StructType.fromDDL(schema)
    named = [dict(zip(fields.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(named, to_arrow_schema(fields))
    return broadcast(like.sparkSession.createDataFrame(table, fields))


def with_shuffled_offsets(
    rows: DataFrame, group: str, key: str, size: str, row_count: int, seed: int
) -> DataFrame:
    """Add ``offset``: the sum of ``size`` over the group's earlier rows, in a seeded order.

    ``key`` must be unique. ``row_count`` decides only into how many blocks a group is cut.
    """
    rank = xxhash64(key, lit(seed))
    block = shiftright(rank, 64 - max((row_count // BLOCK_ROWS).bit_length(), 8))
    summed = with_running_aggregates(
        rows, [group], [rank, key], {"offset": running_sum(size)}, block
    )
    return summed.withColumn("offset", col("offset") - col(size))
