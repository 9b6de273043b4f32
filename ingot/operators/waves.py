"""Topological layering of a dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ingot.operators.keyed import lookup_join, union_by_name
from ingot.session import checkpoint

# Extending paths through a hub produces the cross product of its incoming and outgoing paths.
# Each iteration skips nodes above this fan-out, unless the join stays under the row threshold.
MAX_FAN_OUT = 8
SMALL_PASS_THRESHOLD = 1_000_000
# Path lengths keep doubling on a cycle, so cap them to prevent overflow.
_INFINITE_LENGTH = 2**61


def assign_dependency_waves(
    nodes: DataFrame, edges: DataFrame, small_pass: int = SMALL_PASS_THRESHOLD
) -> DataFrame:
    """Assign each ``node`` a ``wave``: 1 plus the maximum wave of the nodes it ``needs``.

    Nodes that are in a cycle or depend on one get a null wave. ``edges`` must be distinct and
    reference only known nodes.

    Each path row tracks the longest known distance from a node to a dependency, or to a virtual
    root when ``needs`` is null. A node is resolved and leaves the loop once only its root path
    remains. Each iteration replaces a path with its extensions through the target's own paths
    (pointer jumping), which halves every chain. Only a large graph with high fan-out may need one
    iteration per wave. If an iteration resolves nothing, all remaining nodes are blocked.
    """
    paths = union_by_name([nodes.select("node"), edges.select("node", "needs")])
    paths = paths.withColumn("length", lit(1).cast("bigint"))
    resolved_dfs = []
    while True:
        node_stats = paths.groupBy("node").agg(
            count("needs").alias("open_links"), F.max("length").alias("length")
        )
        resolved_count, open_path_count, max_out_degree = node_stats.selectExpr(
            "count_if(open_links = 0)", "sum(open_links)", "max(open_links)"
        ).first()
        if not (resolved_count and open_path_count):
            wave_expr = "int(if(open_links = 0, length, NULL)) AS wave"
            return union_by_name([*resolved_dfs, node_stats]).selectExpr(
                "node", wave_expr
            )
        resolved_dfs.append(resolved := node_stats.where("open_links = 0"))
        remaining = lookup_join(paths, resolved, ["node"], "left_anti")
        next_hops = remaining = _extend_paths(
            remaining, resolved.withColumn("needs", lit(None))
        )
        if max_out_degree > (
            fan_out_limit := max(MAX_FAN_OUT, small_pass // open_path_count)
        ):
            hubs = node_stats.where(col("open_links") > fan_out_limit)
            next_hops = lookup_join(remaining, hubs, ["node"], "left_anti")
        paths = checkpoint(_extend_paths(remaining, next_hops))


def _extend_paths(paths: DataFrame, next_hops: DataFrame) -> DataFrame:
    lookup_df = next_hops.selectExpr(
        "node AS needs", "needs AS beyond", "length AS further"
    )
    extended = lookup_join(
        paths.where("needs IS NOT NULL"), lookup_df, ["needs"]
    ).selectExpr(
        "node",
        "if(further IS NULL, needs, beyond) AS needs",
        f"least(length + nvl(further, 0), {_INFINITE_LENGTH}) AS length",
    )
    root_paths = paths.where("needs IS NULL")
    return (
        root_paths.union(extended)
        .groupBy("node", "needs")
        .agg(F.max("length").alias("length"))
    )
