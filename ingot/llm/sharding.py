"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed. Each iteration
joins every document to its neighbours' shards and requests a move to the shard with the most edge
weight. Requests are aggregated into groups, and as many groups are approved as shard capacities
allow, including swaps between full shards. Unlinked documents then fill the remaining capacity.
Only the group totals are collected to the driver; their number depends on the shard count, not on
the data size.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ingot.functions.text import quoted
from ingot.llm.frames import (
    broadcast_ids_if_small,
    with_shuffled_offsets,
    create_broadcast_df,
    materialize_rows,
    materialize_and_count,
)
from ingot.operators.keyed import lookup_join
from ingot.operators.ordered import with_running_aggregates, running_count
from ingot.session import checkpoint, apply_default_settings

# Per-row overhead in bytes, on top of the text, to account for the ID.
ROW_BYTES = 8
# Up to this many rows with the same ID and text share a node. Beyond that, each row gets its own.
MAX_COPIES = 8
# Stop once two consecutive iterations together gain less than this fraction of total edge weight.
_MIN_GAIN = 0.0005


class MoveRequest(NamedTuple):
    """A request to move a group of nodes with similar gain per byte and the same hash bucket."""

    shard: int
    wanted: int
    urgency: int
    lot: int
    size: int
    gain: float


class ShardLimits(NamedTuple):
    """Shard size bounds: at most ``ceiling``, and at least ``floor`` after adding ``loose`` bytes."""

    floor: float
    ceiling: float
    loose: int


def shard_documents(
    docs_df: DataFrame,
    num_shards: int,
    links_df: DataFrame | None = None,
    slack: float = 0.01,
    max_iterations: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in bytes, zero-based ``shard``, and ``slot`` within that shard.

    Identical texts are linked, as are the ``doc_id`` and ``other_id`` of each row of ``links_df``.
    Shards stay within ``slack`` of their mean size as far as document sizes allow, so a group too
    large for one shard is split. Slots are contiguous from 0, in a seeded order. Existing columns
    with any of the three names are replaced.

    Every row is assigned, even if its ``doc_id`` is null. A null text has no bytes and no links,
    and long texts are never split. Up to ``MAX_COPIES`` rows with the same ID and text get
    consecutive slots; larger sets of duplicates are treated like any other group. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    apply_default_settings(docs_df.sparkSession)
    passthrough_cols = [
        name
        for name in docs_df.columns
        if name.lower() not in ("size", "shard", "slot")
    ]
    rows_df = docs_df.select(
        xxhash64("doc_id", "text").alias("node"),
        (zeroifnull(octet_length("text")).cast("long") + ROW_BYTES).alias("size"),
        struct(*map(quoted, passthrough_cols)).alias("row"),
    )
    nodes_df, num_heavy_nodes = materialize_and_count(
        _build_nodes(rows_df), f"copies > {MAX_COPIES}"
    )
    if num_heavy_nodes:
        rows_df = _split_heavy_nodes(
            rows_df, nodes_df.where(col("copies") > MAX_COPIES)
        )
        nodes_df = materialize_rows(_build_nodes(rows_df))
    graph = nodes_df.drop("doc_id", "digest"), _build_edges(nodes_df, links_df)
    assignments_df, num_nodes = materialize_and_count(
        partition_graph(*graph, num_shards, slack, max_iterations)
    )
    offsets_df = with_shuffled_offsets(
        assignments_df.drop("size"), "shard", "node", "copies", num_nodes, seed
    )
    # Duplicates can differ only in columns other than ID and text, so their order does not matter.
    copy_idx = row_number().over(Window.partitionBy("node").orderBy("node")) - 1
    slot = (col("offset") + copy_idx).alias("slot")
    return rows_df.join(offsets_df, "node").select("row.*", "size", "shard", slot)


def partition_graph(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    num_shards: int,
    slack: float = 0.01,
    max_iterations: int = 8,
) -> DataFrame:
    """Assign a ``shard`` to each node. Requires a unique integer ``node`` and a positive ``size``.

    Each row of ``edges_df`` is an undirected edge between ``node`` and ``other`` with a ``weight``.
    """
    reversed_edges_df = edges_df.selectExpr("other AS node", "node AS other", "weight")
    symmetric_edges_df = materialize_rows(
        edges_df.unionByName(reversed_edges_df).where("node != other")
    )
    linked_df = symmetric_edges_df.select("node").distinct()
    total_size = nodes_df.agg(F.sum("size")).first()[0] or 0
    loads = [0] * num_shards
    labels_df = materialize_rows(
        _assign_shards_greedily(nodes_df.join(linked_df, "node", "semi"), loads)
    )
    limits = ShardLimits(
        (1 - slack) * total_size / num_shards,
        (1 + slack) * total_size / num_shards,
        total_size - sum(loads),
    )

    min_gain = _MIN_GAIN * (symmetric_edges_df.agg(F.sum("weight")).first()[0] or 0) / 2
    gains = []
    while len(gains) < max_iterations and (
        len(gains) < 2 or sum(gains[-2:]) > min_gain
    ):
        requests_df = materialize_rows(
            _ask(
                labels_df,
                symmetric_edges_df,
                num_shards,
                toward_smaller=len(gains) % 2 == 0,
            )
        )
        request_groups = (
            requests_df.where("gain > 0")
            .groupBy(*MoveRequest._fields[:4])
            .sum("size", "gain")
            .collect()
        )
        if not request_groups:
            break
        approved = approve_moves(
            [MoveRequest(*group) for group in request_groups if group.lot is not None],
            loads,
            limits,
        )
        schema = "shard int, wanted int, urgency bigint, lot bigint, moved int"
        moves_df = create_broadcast_df(
            requests_df, [(*move[:4], move.wanted) for move in approved], schema
        )
        joined_df = requests_df.join(moves_df, list(MoveRequest._fields[:4]), "left")
        labels_df = joined_df.withColumn("shard", coalesce("moved", "shard")).select(
            *labels_df.columns
        )
        gains.append(sum(move.gain for move in approved))
    return labels_df.unionByName(
        _assign_shards_greedily(nodes_df.join(linked_df, "node", "anti"), loads)
    )


def approve_moves(
    requests: Sequence[MoveRequest], loads: list[int], limits: ShardLimits
) -> list[MoveRequest]:
    """Return the requests that fit within the shard limits, updating ``loads`` in place.

    All requests start out approved. While a limit is violated, the lowest-priority request that
    contributes to the violation is rolled back. Existing violations may persist but never worsen.
    """
    max_loads = [max(load, limits.ceiling) for load in loads]
    min_loads = [min(load, limits.floor) for load in loads]

    def compute_deficit() -> float:
        return sum(max(limits.floor - load, 0) for load in loads)

    def apply_move(request: MoveRequest, sign: int) -> None:
        loads[request.shard] -= sign * request.size
        loads[request.wanted] += sign * request.size

    max_deficit = max(limits.loose, compute_deficit())
    approved = set(requests)
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for request in sorted(requests, key=lambda r: (-r.urgency, r.lot, r)):
        incoming[request.wanted].append(request)
        outgoing[request.shard].append(request)
        apply_move(request, 1)
    while True:
        rollback_queues = [
            incoming[shard]
            for shard, load in enumerate(loads)
            if load > max_loads[shard]
        ]
        if not rollback_queues and compute_deficit() > max_deficit:
            rollback_queues = [
                outgoing[shard]
                for shard, load in enumerate(loads)
                if load < min_loads[shard]
            ]
        if not rollback_queues:
            return sorted(approved)
        for queue in rollback_queues:
            if (request := queue.pop()) in approved:
                approved.remove(request)
                apply_move(request, -1)


def _build_nodes(rows_df: DataFrame) -> DataFrame:
    digest = when(col("row.text").isNotNull(), xxhash64("row.text"))
    return rows_df.groupBy("node").agg(
        F.sum("size").alias("size"),
        count("*").alias("copies"),
        F.min("row.doc_id").alias("doc_id"),
        F.min(digest).alias("digest"),
    )


def _split_heavy_nodes(rows_df: DataFrame, heavy_nodes_df: DataFrame) -> DataFrame:
    """Return all rows, assigning a distinct node ID to each row of a node in ``heavy_nodes_df``.

    Duplicates are numbered nondeterministically, so they are checkpointed to keep reads consistent.
    """
    heavy_ids_df = broadcast_ids_if_small(heavy_nodes_df.select("node"))
    duplicates_df = rows_df.join(heavy_ids_df, "node", "semi").withColumn(
        "serial", monotonically_increasing_id()
    )
    numbered_df = with_running_aggregates(
        duplicates_df, ["node"], ["serial"], {"copy": running_count()}
    )
    split_df = checkpoint(
        numbered_df.withColumn("node", xxhash64("node", "copy")).select(rows_df.columns)
    )
    return rows_df.join(heavy_ids_df, "node", "anti").unionByName(split_df)


def _build_edges(nodes_df: DataFrame, links_df: DataFrame | None) -> DataFrame:
    """Build a star graph for each group of identical texts and add the caller's links."""
    text_groups = nodes_df.where("digest IS NOT NULL").groupBy("digest")
    hubs_df = text_groups.agg(F.min("node").alias("other"), count("*").alias("members"))
    # Larger groups get lower edge weights, so they are split first when a split is unavoidable.
    weight = (1 / log2("members")).alias("weight")
    stars_df = lookup_join(nodes_df, hubs_df.where("members > 1"), ["digest"], "inner")
    edges_df = stars_df.select("node", "other", weight)
    if links_df is None:
        return edges_df
    node_lookup_df = (
        nodes_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("node").alias("node"))
    )
    link_edges_df = lookup_join(
        links_df.select("doc_id", "other_id"), node_lookup_df, ["doc_id"], "inner"
    )
    link_edges_df = lookup_join(
        link_edges_df, node_lookup_df.toDF("other_id", "other"), ["other_id"], "inner"
    )
    return edges_df.union(link_edges_df.select("node", "other", lit(1.0)))


def _node_hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("node", lit(num_buckets)), lit(num_buckets))


def _assign_shards_greedily(nodes_df: DataFrame, loads: list[int]) -> DataFrame:
    """Assign groups of similarly sized nodes, largest first, to the least loaded ``shard``.

    Updates ``loads`` in place.
    """
    num_buckets = 16 * len(loads)
    bucketed_df = nodes_df.withColumn(
        "cell", F.floor(log2("size")) * num_buckets + _node_hash_bucket(num_buckets)
    )
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    group_sizes = bucketed_df.groupBy("cell").sum("size").collect()
    for group_id, size in sorted(group_sizes, key=lambda row: (-row[1], row[0])):
        shard = load_heap[0][1]
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))
        assignments.append((group_id, shard))
    return bucketed_df.join(
        create_broadcast_df(nodes_df, assignments, "cell bigint, shard int"), "cell"
    ).drop("cell")


def _ask(
    labels_df: DataFrame, edges_df: DataFrame, num_shards: int, toward_smaller: bool
) -> DataFrame:
    """Add each node's target shard (``wanted``), the move's ``gain``, and its request group keys.

    Neighbours that moved simultaneously would just swap shards, so iterations alternate: in one, a
    node may only move to a shard holding a neighbour with a smaller ID, and in the next, a larger
    ID. Nodes whose move is deferred get a null ``lot``.
    """
    neighbour_labels_df = labels_df.selectExpr("node AS other", "shard AS wanted")
    is_eligible = (col("other") < col("node")) == lit(toward_smaller)
    shard_weights_df = (
        edges_df.join(neighbour_labels_df, "other")
        .groupBy("node", "wanted")
        .agg(
            F.round(F.sum("weight"), 9).alias("pull"), F.max(is_eligible).alias("leads")
        )
    )
    options = collect_list(struct("pull", "leads", "wanted")).alias("options")
    best_option = array_max("options")
    current_weight = zeroifnull(
        get(F.filter("options", lambda option: option.wanted == col("shard")), 0).pull
    )
    gain = best_option.pull - current_weight
    return labels_df.join(shard_weights_df.groupBy("node").agg(options), "node").select(
        *labels_df.columns,
        best_option.wanted.alias("wanted"),
        gain.alias("gain"),
        F.floor(log2(gain / col("size"))).alias("urgency"),
        when(
            best_option.leads, _node_hash_bucket(max(8192 // num_shards**2, 1))
        ).alias("lot"),
    )
