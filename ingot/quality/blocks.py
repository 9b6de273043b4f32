"""Count duplicate keys in blocks of adjacent keys, with one row per block and a counter per key.

Partial aggregation does not help with a nearly unique key: about as many rows are shuffled as
were read. However, tables are often stored in ranges of consecutive integers or hours, and such a
block of keys can share one row. Counts are exact for any key distribution, and the row size is
fixed regardless of the number of duplicates. One row per key is cheaper only for sparse blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    find_in_set,
    lit,
    overlay,
    pmod,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from ingot.functions.text import quoted
from ingot.quality.keys import count_by_key

NUMBERS_PER_BLOCK = 16
# A block's counters use about as much memory as three individual keys, so it needs more to pay off.
MIN_KEYS_PER_BLOCK = 4

_HOURS = ",".join(f"{hour:02}" for hour in range(24))


class KeyBlocks(NamedTuple):
    """A ``key`` split into a ``block`` of ``size`` slots and a zero-based offset, ``place``."""

    key: list[Column]
    block: list[Column]
    place: Column
    size: int

    def hashes(self) -> Column:
        """Hash each row's key and block with its partition ID, for ``are_blocks_dense``."""
        partition_id = spark_partition_id()
        return struct(
            xxhash64(partition_id, *self.key).alias("key"),
            xxhash64(partition_id, *self.block).alias("block"),
        )

    def repeats(self, df: DataFrame) -> DataFrame:
        """Count rows with a duplicate key per block, as ``_rows``. Keys with nulls are ignored."""
        block_cols = [f"block_{i}" for i in range(len(self.block))]
        offsets_df = df.select(*self.block, self.place).toDF(*block_cols, "place")
        counts = [count_if(col("place") == offset) for offset in range(self.size)]
        duplicate_count = sum(when(count > 1, count).otherwise(0) for count in counts)
        return count_by_key(
            offsets_df, block_cols, duplicate_count.alias("repeated")
        ).selectExpr("repeated AS _rows")


def build_key_blocks(
    df: DataFrame, key_cols: Sequence[str], time_formats: Mapping[str, str]
) -> KeyBlocks | None:
    """Build blocks on a timestamp string's hour, else on an integer column, else return None."""
    columns = {name: col(quoted(name)) for name in key_cols}
    types = {
        name: df.select(column).schema[0].dataType for name, column in columns.items()
    }

    def build_blocks(
        name: str, block_id: Column, offset: Column, size: int
    ) -> KeyBlocks:
        block_cols = columns | {name: block_id}
        return KeyBlocks(
            list(columns.values()), list(block_cols.values()), offset, size
        )

    for name, text in columns.items():
        time_format = time_formats.get(name, "").replace("'", "")
        if types[name] == StringType() and "HH" in time_format:
            hour_pos = time_format.index("HH") + 1
            # Hours map to offsets 1 to 24. A string with no valid hour is kept as is, at offset 0.
            offset = find_in_set(substring(text, hour_pos, 2), lit(_HOURS))
            day = when(offset > 0, overlay(text, lit("HH"), hour_pos, 2)).otherwise(
                text
            )
            return build_blocks(name, day, offset, 25)
    for name, number in reversed(columns.items()):
        if isinstance(types[name], IntegralType):
            offset = pmod(number, NUMBERS_PER_BLOCK)
            return build_blocks(name, number - offset, offset, NUMBERS_PER_BLOCK)
    return None


def are_blocks_dense(hashes: Column) -> Column:
    """Build an aggregate estimating whether partitions have enough keys per block to benefit."""
    key_count, block_count = (
        approx_count_distinct(hashes[field]) for field in ("key", "block")
    )
    return key_count >= MIN_KEYS_PER_BLOCK * block_count
