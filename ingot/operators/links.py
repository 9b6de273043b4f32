"""Traverse chains of linked nodes, each from its own start node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    col,
    element_at,
    expr,
    least,
    lit,
    size,
    when,
)

from ingot.operators.keyed import lookup_join
from ingot.session import checkpoint

# Chains with up to this many links are collected into one row and traversed as an array.
SMALL_CHAIN_THRESHOLD = 2048


def follow_links(
    links_df: DataFrame, max_hops: int, small_chain: int = SMALL_CHAIN_THRESHOLD
) -> DataFrame:
    """Return each ``chain`` with its ``path``: the rows of the visited nodes, in traversal order.

    ``links_df`` has one row per ``chain`` and ``node``, with the ``next`` node and a ``rank``.
    Traversal starts at the node with the lowest rank. It stops before a missing or already
    visited node, or after ``max_hops`` nodes.
    """
    links_df = checkpoint(links_df)
    large_chains_df = links_df.groupBy("chain").count().where(f"count > {small_chain}")
    if large_chains_df.isEmpty():
        return _traverse_in_array(links_df, max_hops)
    return _traverse_in_array(
        lookup_join(links_df, large_chains_df, ["chain"], "left_anti"), max_hops
    ).unionByName(
        _traverse_by_pointer_doubling(
            lookup_join(links_df, large_chains_df, ["chain"], "left_semi"), max_hops
        )
    )


def _traverse_in_array(links_df: DataFrame, max_hops: int) -> DataFrame:
    """Collect each chain's links into an array sorted by rank and traverse it by index."""

    def visit_next(visited: Column, _: Column) -> Column:
        next_index = element_at("successors", element_at(visited, -1))
        can_advance = (next_index > 0) & ~array_contains(visited, next_index)
        return when(can_advance, array_append(visited, next_index)).otherwise(visited)

    successors = expr("transform(links.next, next -> int(array_position(nodes, next)))")
    steps = F.slice("successors", 2, least(size("successors"), lit(max_hops - 1)))
    return (
        links_df.groupBy("chain")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, struct(*) AS link))).link AS links"
            )
        )
        .withColumn("nodes", col("links.node"))
        .withColumn("successors", successors)
        .withColumn("visited", aggregate(steps, lit([1]), visit_next))
        .selectExpr(
            "chain",
            "transform(visited, position -> element_at(links, position)) AS path",
        )
    )


def _traverse_by_pointer_doubling(links_df: DataFrame, max_hops: int) -> DataFrame:
    """Traverse by pointer doubling: each iteration doubles the path length using two joins."""
    visited_df = links_df.groupBy("chain").agg(
        expr("min_by(node, rank) AS node"), expr("1 AS hop")
    )
    pointers_df = links_df.select("chain", "node", "next")
    for stride in (1 << power for power in range((max_hops - 1).bit_length())):
        frontier_df = visited_df.join(pointers_df, ["chain", "node"]).selectExpr(
            "chain", "next AS node", f"hop + {stride} AS hop"
        )
        visited_df = checkpoint(
            visited_df.union(frontier_df)
            .groupBy("chain", "node")
            .agg(F.min("hop").alias("hop"))
        )
        if visited_df.where(f"hop = {2 * stride}").isEmpty():
            break
        successors_df = pointers_df.selectExpr(
            "chain", "node AS next", "next AS beyond"
        )
        doubled_df = lookup_join(pointers_df, successors_df, ["chain", "next"], "inner")
        pointers_df = checkpoint(
            doubled_df.selectExpr("chain", "node", "beyond AS next")
        )
    return (
        links_df.selectExpr("chain", "node", "struct(*) AS link")
        .join(visited_df.where(f"hop <= {max_hops}"), ["chain", "node"])
        .groupBy("chain")
        .agg(expr("sort_array(collect_list(struct(hop, link))).link AS path"))
    )
