"""Avoid shuffling rows with unique keys during deduplication.

Corrections and redeliveries affect only a few percent of a table. Detecting them first with 8-byte
key fingerprints means that only those rows need to be grouped by the full key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from ingot.functions.text import quoted
from ingot.session import checkpoint

# Maximum number of fingerprints to broadcast (about 150 MB). Above this, the split itself would
# shuffle every row, so all rows are treated as duplicate candidates.
MAX_BROADCAST_FINGERPRINTS = 2_000_000


class DuplicateSplit(NamedTuple):
    """Unique rows and duplicate candidates.

    Every row is in exactly one DataFrame, and rows with the same key are always in the same one.
    """

    single: DataFrame
    maybe_repeated: DataFrame


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], max_broadcast: int = MAX_BROADCAST_FINGERPRINTS
) -> DuplicateSplit:
    """Split rows whose key is known to be unique from duplicate candidates. Nulls compare equal.

    A hash collision only adds a little work, as both keys become candidates. The input is read
    more than once, so it must not change between reads.
    """
    fingerprint = xxhash64(*map(quoted, keys))
    observation = Observation()
    duplicates_df = checkpoint(
        df.groupBy(fingerprint.alias("_fingerprint"))
        .count()
        .where("count > 1")
        .select("_fingerprint")
        .observe(observation, expr("count(1) AS fingerprints"))
    )
    duplicate_count = observation.get["fingerprints"]
    if not duplicate_count:
        return DuplicateSplit(df, df.where("false"))
    if duplicate_count > max_broadcast:
        return DuplicateSplit(df.where("false"), df)
    duplicates_df = broadcast(duplicates_df)
    condition = fingerprint == col("_fingerprint")
    return DuplicateSplit(
        df.join(duplicates_df, condition, "anti"),
        df.join(duplicates_df, condition, "semi"),
    )
