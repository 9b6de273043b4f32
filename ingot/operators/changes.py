"""Derive the current state from a change data capture (CDC) feed of row versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ingot.operators.keyed import latest
from ingot.operators.repeats import split_duplicate_candidates


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed where the latest version of a ``key`` is determined by ``order``, not arrival.

    A version whose ``change_type`` column equals ``deletion`` is a tombstone for its key.
    """

    key: Sequence[str]
    order: Sequence[str]
    change_type: str = "changetype"
    deletion: str = "D"

    def newest(self, versions_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the latest version of each key.

        Tombstones are retained so that a late-arriving older version cannot undo a delete.
        """
        return latest(versions_df, self.key, self.order, *extra_aggs)

    def live(self, latest_df: DataFrame) -> DataFrame:
        """Filter out keys whose latest version is a tombstone."""
        return latest_df.where(~col(self.change_type).eqNullSafe(self.deletion))

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest row and count of distinct ``versions`` for each non-deleted key."""
        unique_df, candidates_df = split_duplicate_candidates(versions_df, self.key)
        latest_df = self.newest(candidates_df.distinct(), expr("count(*) AS versions"))
        return self.live(
            latest_df.unionByName(unique_df.withColumn("versions", lit(1)))
        )
