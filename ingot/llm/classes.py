"""Cluster near-duplicate candidates without materializing a row per pair.

The candidate search emits only enough edges to connect its candidates. Each connected group is
then verified once by exact comparison, however often the search found its pairs. Large groups are
split into blocks; a task compares two blocks and emits only a match count and one edge per member.
Counting the matches among ``m`` distinct near duplicates still requires ``m * m`` comparisons, but
no task or table grows quadratically. Exact duplicates are compared only once.

A very large group may consist of sparse chains, such as the revisions of a page. It is searched
again for dense groups, whose members each have many candidates. Only those are compared block by
block. The remaining candidates are compared pair by pair, so a chain's cost scales with its edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ingot.llm.arrays import find_run_offsets, label_components
from ingot.llm.batches import map_batches, map_groups, to_numpy_columns
from ingot.llm.frames import materialize_rows, materialize_and_count
from ingot.operators.keyed import lookup_join, union_by_name

# Takes a tile's contents and two slices of them, and returns the left-by-right match matrix.
MatchPredicate = Callable[[pa.Array, slice, slice], np.ndarray]
# Takes ids and a candidate limit, and returns ``CANDIDATE_SCHEMA`` edges. Two items that both exceed
# the limit need only be connected via ``crowded`` edges; every other pair needs a direct edge.
CandidateSearch = Callable[[DataFrame, int], DataFrame]

CANDIDATE_SCHEMA = "id bigint, other bigint, crowded boolean"
# A block holds about this many members, or fewer if their total cost reaches ``MAX_BLOCK_COST``.
MAX_BLOCK_MEMBERS = 2048
MAX_BLOCK_COST = 1 << 20
# Groups with more blocks than this are split into dense groups and individual pairs.
MAX_BLOCKS = 16
# Members of a dense group have more candidates than this in a single search bucket or leaf.
SPARSE_CANDIDATE_LIMIT = 64

# A tile is either two blocks of one group (``mate`` equals ``group``) or a single pair of ids.
_TILE_KEY = ("group", "mate", "low", "high")
_MATCH_SCHEMA = "id bigint, other bigint, links bigint, whole boolean"


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Return the minimum ``id``, number of ``copies`` and maximum ``cost`` per non-null ``digest``."""
    grouped = items_df.where("digest IS NOT NULL").groupBy("digest")
    aggregations = (
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.max("cost").alias("cost"),
    )
    return materialize_rows(grouped.agg(*aggregations))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` (smallest reachable id) of every non-root node.

    Each batch of edges is first contracted to stars locally. Small-star and large-star steps then
    alternate, so the number of iterations is logarithmic in the component size. A node's
    neighbours are aggregated before each shuffle and never collected.
    """
    oriented_columns = greatest("id", "other").alias("id"), least("id", "other").alias(
        "parent"
    )
    links_df = edges_df.where("id != other").select(*oriented_columns).distinct()
    links_df, num_links = materialize_and_count(
        map_batches(links_df, _contract_edges, "id bigint, parent bigint")
    )
    while num_links and not _is_star_forest(links_df):
        min_parent_df = links_df.groupBy("id").agg(F.min("parent").alias("least"))
        small_star_df = lookup_join(links_df, min_parent_df, ["id"]).selectExpr(
            "if(parent = least, id, parent) AS id", "least AS parent"
        )
        large_star_df = lookup_join(
            small_star_df, min_parent_df.toDF("parent", "least"), ["parent"]
        )
        links_df = materialize_rows(
            large_star_df.selectExpr(
                "id", "coalesce(least, parent) AS parent"
            ).distinct()
        )
    return links_df.selectExpr("id", "parent AS component")


def build_candidate_edges(
    ids: np.ndarray, roots: np.ndarray, pairs: list[np.ndarray]
) -> list[np.ndarray]:
    """Build the ``CANDIDATE_SCHEMA`` columns from indices into ``ids``.

    Each id is linked to the root of its dense group. ``pairs`` holds two-row index matrices; pairs
    within the same dense group need no edge.
    """
    non_roots = np.flatnonzero(ids != ids[roots])
    cross_group_pairs = (pair[:, roots[pair[0]] != roots[pair[1]]] for pair in pairs)
    left, right = np.hstack(
        [np.stack([non_roots, roots[non_roots]]), *cross_group_pairs]
    )
    return [ids[left], ids[right], np.arange(len(left)) < len(non_roots)]


def cluster_verified_matches(
    items_df: DataFrame,
    distinct_df: DataFrame,
    search: CandidateSearch,
    fetch_contents: Callable[[DataFrame], DataFrame],
    linked: MatchPredicate,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return each item's ``id``, ``n_links`` and ``class_id`` (the smallest id in its cluster).

    ``distinct_df`` is the output of ``deduplicate_items``, in which ``search`` finds candidates.
    ``fetch_contents`` must return ``id`` and ``content`` for at least the given ids.
    """
    ids_df, assignments_df = assign_tiles(distinct_df, search, block_members)
    tiles_df = assignments_df.join(fetch_contents(ids_df), "id")
    compare = partial(_compare_tiles, linked)
    matches_df = materialize_rows(
        map_groups(tiles_df, _TILE_KEY, compare, _MATCH_SCHEMA, ["block", "id"])
    )

    # A single-block group is processed entirely by one task, so its clusters are already final.
    local_components_df = matches_df.selectExpr(
        "id", "links", "if(whole, other, id) AS component"
    )
    merged_components_df = connected_components(matches_df.where("NOT whole"))
    totals_df = (
        local_components_df.unionByName(merged_components_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    by_digest_df = distinct_df.join(totals_df, "id", "left").selectExpr(
        "digest",
        "copies - 1 + zeroifnull(links) AS n_links",
        "nvl(component, id) AS class_id",
    )
    return lookup_join(
        items_df.select("id", "digest"), by_digest_df, ["digest"]
    ).selectExpr(
        "id", "zeroifnull(n_links) AS n_links", "nvl(class_id, id) AS class_id"
    )


def assign_tiles(
    distinct_df: DataFrame, search: CandidateSearch, block_members: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ids that have candidates, and their assignments with one row per id and tile.

    Each candidate pair is compared in exactly one tile.
    """
    groups_df = _assign_blocks(
        search(distinct_df.select("id"), 0), distinct_df, block_members
    )
    members_df, num_oversized_members = materialize_and_count(
        groups_df, f"blocks > {MAX_BLOCKS}"
    )
    assignments_df = _assign_block_tiles(members_df.where(col("blocks") <= MAX_BLOCKS))
    if num_oversized_members:
        oversized_df = members_df.where(col("blocks") > MAX_BLOCKS)
        edges_df = materialize_rows(
            search(oversized_df.select("id"), SPARSE_CANDIDATE_LIMIT)
        )
        dense_groups_df = materialize_rows(
            _assign_blocks(edges_df.where("crowded"), distinct_df, block_members)
        )
        pair_tiles_df = _assign_pair_tiles(
            edges_df.where("NOT crowded"), dense_groups_df
        )
        split_tiles_df = union_by_name(
            [
                _assign_block_tiles(dense_groups_df),
                pair_tiles_df.join(oversized_df.select("id", "copies"), "id"),
            ]
        )
        assignments_df = assignments_df.unionByName(
            split_tiles_df.withColumn("whole", lit(False))
        )
    return members_df.select("id"), assignments_df


def _contract_edges(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Link each node to the smallest node reachable through this batch's edges."""
    ids, endpoints = np.unique(
        np.concatenate(to_numpy_columns(batch, "id", "parent")), return_inverse=True
    )
    roots = ids[label_components(len(ids), *endpoints.reshape(2, -1))]
    return [ids[ids != roots], roots[ids != roots]]


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = links_df.selectExpr("stack(2, id, 1, parent, 0) AS (node, parents)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("parents").alias("parents"), count("*").alias("links")
    )
    return not degrees_df.where("parents > 0 AND links > 1").count()


def _assign_blocks(
    edges_df: DataFrame, distinct_df: DataFrame, block_members: int
) -> DataFrame:
    """Assign each node its connected ``group``, the group's number of ``blocks`` and a ``block``."""
    components_df = connected_components(edges_df)
    roots_df = components_df.selectExpr("component AS id", "component").distinct()
    members_df = (
        components_df.union(roots_df).toDF("id", "group").join(distinct_df, "id")
    )
    blocks_needed = greatest(count("*") / block_members, F.sum("cost") / MAX_BLOCK_COST)
    large_groups_df = (
        members_df.groupBy("group")
        .agg(ceil(blocks_needed).alias("blocks"))
        .where("blocks > 1")
    )
    with_block_counts_df = lookup_join(members_df, large_groups_df, ["group"]).fillna(
        1, ["blocks"]
    )
    block_col = pmod(xxhash64("id"), "blocks").alias("block")
    return with_block_counts_df.select("id", "copies", "group", "blocks", block_col)


def _assign_block_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member into one tile per block of its group."""
    partner_col = explode(sequence(lit(0), col("blocks") - 1))
    tile_exprs = (
        "group AS mate",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    return members_df.withColumn("partner", partner_col).selectExpr(
        "id", "copies", "block", "blocks = 1 AS whole", "group", *tile_exprs
    )


def _assign_pair_tiles(edges_df: DataFrame, dense_groups_df: DataFrame) -> DataFrame:
    """Create a two-row tile for each edge whose endpoints are not in the same dense group."""
    pairs_df = edges_df.selectExpr(
        "least(id, other) AS group", "greatest(id, other) AS mate"
    ).distinct()
    membership_df = dense_groups_df.select("id", "group")
    pairs_df = lookup_join(pairs_df, membership_df.toDF("group", "ours"), ["group"])
    pairs_df = lookup_join(pairs_df, membership_df.toDF("mate", "theirs"), ["mate"])
    return pairs_df.where("(ours = theirs) IS NOT TRUE").selectExpr(
        "stack(2, group, 0L, mate, 1L) AS (id, block)",
        "group",
        "mate",
        "0L AS low",
        "1L AS high",
    )


def _compare_tiles(linked: MatchPredicate, batch: pa.RecordBatch) -> list[np.ndarray]:
    ids, copies, is_whole_group, block = to_numpy_columns(
        batch, "id", "copies", "whole", "block"
    )
    group, mate, low, high = to_numpy_columns(batch, *_TILE_KEY)
    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start, end in pairwise(find_run_offsets(group, mate, low, high)):
        tile, tile_size = slice(start, end), end - start
        low_block_size = np.count_nonzero(block[tile] == low[start])
        rows = slice(0, low_block_size)
        columns = slice(0 if low[start] == high[start] else low_block_size, tile_size)
        match_matrix = linked(batch["content"][tile], rows, columns)
        left, right = np.nonzero(
            np.triu(match_matrix, 1) if rows == columns else match_matrix
        )
        right += columns.start
        np.add.at(match_counts[tile], left, copies[tile][right])
        np.add.at(match_counts[tile], right, copies[tile][left])
        roots[tile] = start + label_components(tile_size, left, right)
    return [
        column[match_counts > 0]
        for column in (ids, ids[roots], match_counts, is_whole_group)
    ]
