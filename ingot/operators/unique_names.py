"""Assign names that are unique within their scope, for all scopes of a table at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    least,
    lit,
    regexp_replace,
    regexp_substr,
    row_number,
)
from pyspark.sql.types import LongType, StructField, StructType

from ingot.functions.names import UniqueNameAllocator
from ingot.operators.keyed import lookup_join
from ingot.operators.ordered import (
    LARGE_GROUP_THRESHOLD,
    has_large_group,
    with_running_aggregates,
    running_count,
)
from ingot.session import checkpoint


def assign_unique_names(
    rows: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    base: str,
    name: str,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Add column ``name`` with the first of ``base``, ``base_2``, ... not yet used in the scope.

    Each name depends on all earlier ones, so a scope is processed sequentially in a single task,
    provided that no scope has more than ``large_group`` rows.
    """
    if has_large_group(rows, scope, large_group):
        numbered_df = _assign_suffixes_by_rank(rows, scope, order, base, large_group)
    else:
        numbered_df = _claim_in_turn(rows, scope, order, base)
    suffix = expr("nullif(_number, 1)")
    return numbered_df.select(*rows.columns, concat_ws("_", base, suffix).alias(name))


def _claim_in_turn(
    rows: DataFrame, scope: Sequence[str], order: Sequence[str], base: str
) -> DataFrame:
    """Assign ``_number`` suffixes sequentially. Spark groups and sorts; tasks only stream rows."""
    is_scope_start = row_number().over(Window.partitionBy(*scope).orderBy(*order)) == 1
    sorted_df = rows.withColumn("_opens_scope", is_scope_start).sortWithinPartitions(
        *scope, *order
    )

    def allocate_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        allocator = UniqueNameAllocator()
        for batch in batches:
            suffixes = []
            base_names = batch[base].to_pylist()
            scope_starts = batch["_opens_scope"].to_pylist()
            for base_name, is_new_scope in zip(base_names, scope_starts, strict=True):
                allocator = UniqueNameAllocator() if is_new_scope else allocator
                suffixes.append(allocator.claim(base_name))
            yield batch.append_column("_number", pa.array(suffixes, pa.int64()))

    schema = StructType([*sorted_df.schema, StructField("_number", LongType())])
    return sorted_df.mapInArrow(allocate_suffixes, schema)


def _assign_suffixes_by_rank(
    rows: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    base: str,
    large_group: int,
) -> DataFrame:
    """Assign ``_number`` suffixes for scopes of any size.

    The n-th row with a given base name gets suffix n, unless the name is duplicated in a scope
    that also contains a suffixed variant of it (``a``, ``a`` and ``a_2``). Only those conflicting
    rows are processed sequentially.
    """
    ranked_df = with_running_aggregates(
        rows, [*scope, base], order, {"_rank": running_count()}, None, large_group
    )
    root = regexp_replace(base, r"(?:_[0-9]++)++\z", "")
    ranked_df = checkpoint(ranked_df.withColumn("_root", root))
    root_keys = [*scope, "_root"]
    existing_suffix = regexp_substr(base, lit(r"(?<=_)[0-9]{1,18}\z")).cast("bigint")
    duplicates_df = (
        ranked_df.where((col("_rank") > 1) | (col(base) != col("_root")))
        .groupBy(*root_keys)
        .agg(F.max("_rank").alias("_repeats"), (count("*") + 1).alias("_members"))
        .where("_repeats > 1")
    )
    # Assigned suffixes never exceed the root group's size, so larger existing ones cannot collide.
    suffixed_df = ranked_df.select(*root_keys, existing_suffix.alias("_reach")).where(
        "_reach > 1"
    )
    conflict_bounds_df = (
        lookup_join(suffixed_df, duplicates_df, root_keys, "inner")
        .where("_reach <= _members")
        .groupBy(*root_keys)
        .agg(F.max("_reach").alias("_reach"))
    )
    # There are no collisions beyond the highest existing suffix, so all later duplicates get the
    # same offset as the row at that rank.
    ranked_df = lookup_join(ranked_df, conflict_bounds_df, root_keys).withColumn(
        "_turn", least("_rank", "_reach")
    )
    resolved_df = _claim_in_turn(
        ranked_df.where("_rank <= _reach"), root_keys, order, base
    )
    join_keys = [*scope, base, "_turn"]
    offsets_df = resolved_df.selectExpr(
        *join_keys, "_number - _rank AS _displaced"
    ).where("_displaced > 0")
    suffix = expr("_rank + nvl(_displaced, 0)")
    return lookup_join(ranked_df, offsets_df, join_keys).withColumn("_number", suffix)
