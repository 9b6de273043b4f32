"""Capture, resolve and compare schema snapshots across all source database tables.

The input has one row per column of a snapshot, which is keyed by ``object_id`` and ``captured_at``.
``row_id`` is the tiebreaker within a snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    dense_rank,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    when,
)

from ingot.functions.names import base_name
from ingot.functions.source_types import dialect, mapped_type
from ingot.functions.text import first_matching_label
from ingot.functions.times import periods_since_epoch
from ingot.operators.keyed import latest, lookup_join
from ingot.operators.ordered import with_running_aggregates, running_count, running_sum
from ingot.operators.unique_names import assign_unique_names
from ingot.session import checkpoint

SNAPSHOT_KEY = ["object_id", "captured_at"]


def capture_schema_snapshot(
    information_schema: DataFrame, definitions: DataFrame, now: datetime
) -> DataFrame:
    """A capture of each defined table of one database, from its ``information_schema.columns``.

    Append the result to the earlier captures. Table names match in any case, and so do schema
    names where a definition has one.
    """
    source_columns = information_schema.selectExpr(
        "lower(table_schema) AS found_in",
        "lower(table_name) AS table_name",
        "int(ordinal_position) AS ordinal",
        "column_name AS column_name",
        "data_type AS type_name",
        "upper(is_nullable) = 'YES' AS is_nullable",
    )
    defined_tables = definitions.selectExpr(
        "object_id",
        "extraction.db_type",
        "lower(extraction.schema_name) AS schema_name",
        "lower(extraction.table_name) AS table_name",
    )
    return (
        source_columns.join(defined_tables.distinct(), "table_name")
        .where("schema_name IS NULL OR schema_name = found_in")
        .withColumns({"captured_at": lit(now), "row_id": col("ordinal").cast("bigint")})
        .select(
            "row_id",
            *SNAPSHOT_KEY,
            "db_type",
            "ordinal",
            "column_name",
            "type_name",
            "is_nullable",
        )
    )


def with_normalized_names(columns: DataFrame) -> DataFrame:
    """Return each column's ``base_name`` and a ``normalized_name`` unique within its snapshot."""
    order_by = ["ordinal", "row_id"]
    base_name_expr = base_name("column_name").alias("base_name")
    with_base_names = columns.select(
        *SNAPSHOT_KEY, *order_by, "column_name", base_name_expr
    )
    return assign_unique_names(
        with_base_names, SNAPSHOT_KEY, order_by, "base_name", "normalized_name"
    )


def with_mapped_types(columns: DataFrame) -> DataFrame:
    """Add ``dialect`` and ``mapped_type``, the declared type for each column's source type."""
    return columns.withColumn("dialect", dialect("db_type")).withColumn(
        "mapped_type", mapped_type(col("dialect"), "type_name")
    )


def resolve_runtime_schemas(columns: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each object's runtime schema by applying overrides to its latest snapshot.

    ``origin`` is ``discovered``, ``overridden`` or ``declared_only``. ``blocks_run`` is true for
    non-nullable ``declared_only`` columns.
    """
    column_key = ["object_id", "column_name"]
    attributes = ["data_type", "is_nullable", "mask_policy"]
    latest_snapshots = columns.groupBy("object_id").agg(
        F.max("captured_at").alias("captured_at")
    )
    source_columns = with_mapped_types(
        lookup_join(columns, latest_snapshots, SNAPSHOT_KEY, "left_semi")
    ).select(
        "object_id",
        base_name("column_name").alias("column_name"),
        expr("nvl(mapped_type, 'string') AS data_type"),
        expr("is_nullable IS NOT FALSE AS is_nullable"),
        expr("'none' AS mask_policy"),
        "row_id",
    )
    declared = lookup_join(
        overrides.where("column_name != ''"),
        latest_snapshots,
        ["object_id"],
        "left_semi",
    )
    source_name = when(isnotnull("source_column_name"), base_name("source_column_name"))
    override_targets = latest(declared, column_key, ["ordinal", "row_id"]).select(
        *column_key,
        *attributes,
        explode(array_compact(array("column_name", source_name))).alias("claimed"),
    )

    join_key = ["object_id", "claimed"]
    discovered = latest(source_columns, column_key, ["row_id"]).withColumn(
        "claimed", col("column_name")
    )
    not_overridden = lookup_join(
        discovered, override_targets.select(join_key).distinct(), join_key, "left_anti"
    )
    overridden = (
        lookup_join(override_targets, discovered.select(*join_key, "row_id"), join_key)
        .groupBy(*column_key, *attributes)
        .agg(expr("if(count(row_id) > 0, 'overridden', 'declared_only') AS origin"))
    )
    return (
        not_overridden.selectExpr(*column_key, *attributes, "'discovered' AS origin")
        .union(overridden)
        .withColumn("blocks_run", expr("origin = 'declared_only' AND NOT is_nullable"))
    )


def detect_schema_drift(columns: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the columns that changed between consecutive snapshots of each object.

    ``blocks_run`` is true for added columns if a definition of the object forbids schema evolution.
    """
    column_counts = columns.groupBy(*SNAPSHOT_KEY).count()
    day = periods_since_epoch("captured_at", 86_400)
    aggregates = {"step": running_count(), "rows_so_far": running_sum("count")}
    history = checkpoint(
        with_running_aggregates(
            column_counts, ["object_id"], ["captured_at"], aggregates, block=day
        )
    )
    snapshots = history.select(*SNAPSHOT_KEY, "step")
    drift_candidates = _drop_unchanged_columns(columns, _find_skewed_objects(history))
    # Use a sort-merge join: with a broadcast, the tasks sorting objects would also hold all snapshots.
    versioned_columns = lookup_join(
        drift_candidates, snapshots.hint("merge"), SNAPSHOT_KEY, "inner"
    )
    # Emit each column twice: as the new side of its snapshot's diff and the old side of the next.
    diff_sides = versioned_columns.selectExpr(
        "object_id",
        "column_name",
        "struct(row_id, type_name, is_nullable) AS side",
        "posexplode(array(step, step + 1)) AS (age, step)",
    )
    change_conditions = {
        "added": "old IS NULL",
        "removed": "new IS NULL",
        "retyped": "NOT lower(old.type_name) <=> lower(new.type_name)",
        "nullability": "NOT old.is_nullable <=> new.is_nullable",
    }
    changes = (
        diff_sides.where("step > 1")
        .groupBy("object_id", "step", "column_name")
        .agg(
            expr("max(if(age = 1, side, NULL)) AS old"),
            expr("max(if(age = 0, side, NULL)) AS new"),
        )
        .withColumn("change_type", first_matching_label(change_conditions))
        .dropna(subset="change_type")
    )
    fixed_schema_objects = definitions.where(
        "NOT schema_policy.allow_schema_evolution"
    ).selectExpr("object_id", "true AS frozen")
    timestamped_changes = lookup_join(
        changes, snapshots, ["object_id", "step"], "inner"
    )
    return lookup_join(
        timestamped_changes, fixed_schema_objects.distinct(), ["object_id"]
    ).selectExpr(
        "object_id",
        "captured_at",
        "column_name",
        "change_type",
        "old.type_name AS old_type",
        "new.type_name AS new_type",
        "change_type = 'added' AND frozen IS TRUE AS blocks_run",
    )


def _find_skewed_objects(history: DataFrame) -> DataFrame:
    """Return the objects with more rows than an average shuffle partition.

    There are always fewer such objects than partitions, so the result is safe to broadcast.
    """
    num_partitions = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    avg_partition_rows = history.select(F.sum("count") / num_partitions).scalar()
    return broadcast(
        history.where(col("rows_so_far") > avg_partition_rows)
        .select("object_id")
        .distinct()
    )


def _drop_unchanged_columns(columns: DataFrame, skewed_objects: DataFrame) -> DataFrame:
    """Filter out columns that are identical in every snapshot of their object (the common case).

    The check sorts each object in a single task, so ``skewed_objects`` skip it and keep all rows.
    """
    rows = columns.select(
        *SNAPSHOT_KEY, "column_name", "row_id", "type_name", "is_nullable"
    )
    non_skewed_rows = lookup_join(rows, skewed_objects, ["object_id"], "left_anti")
    skewed_rows = lookup_join(rows, skewed_objects, ["object_id"], "left_semi")
    object_window = Window.partitionBy("object_id")
    column_window = Window.partitionBy("object_id", "column_name")
    history_window = column_window.orderBy("captured_at")
    same_type = lag("type_name").over(history_window).eqNullSafe(col("type_name"))
    same_nullability = (
        lag("is_nullable").over(history_window).eqNullSafe(col("is_nullable"))
    )
    is_altered = (row_number().over(history_window) > 1) & ~(
        same_type & same_nullability
    )
    return (
        non_skewed_rows.withColumn(
            "captures", dense_rank().over(object_window.orderBy("captured_at"))
        )
        .withColumn("captures", F.max("captures").over(object_window))
        .withColumns(
            {"found_in": dense_rank().over(history_window), "altered": is_altered}
        )
        .withColumns(
            {name: F.max(name).over(column_window) for name in ("found_in", "altered")}
        )
        .where("altered OR found_in < captures")
        .select(rows.columns)
        .union(skewed_rows)
    )
