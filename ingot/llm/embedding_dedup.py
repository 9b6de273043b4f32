"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively splits a label's vectors at the median of a random projection. Vectors near
the median spill into both children, so close pairs are rarely separated. Spark computes the upper
splits from projections alone. Once a node fits in one task, that task builds its subtree and
compares the vectors within each leaf. Candidate pairs are verified in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    size,
    when,
    xxhash64,
)

from ingot.llm import arrays, batches, classes
from ingot.llm.frames import broadcast_ids_if_small, deduplicate_by_key
from ingot.operators.keyed import lookup_join, union_by_name
from ingot.session import checkpoint, apply_default_settings

# Upper bound on the cosine error from using half-precision unit vectors in the trees.
_FLOAT16_TOLERANCE = 0.002
# Maximum rank error of Spark's approximate quantiles, as a fraction of the node size.
_RANK_TOLERANCE = 0.002
_UNIT_VECTOR_SCHEMA = "id bigint, node bigint, digest binary, cost int, unit binary"
_FOREST_SCHEMA = "node bigint, size bigint, trees int"


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    min_trees: int = 8,
    spill: float = 0.05,
    leaf_size: int = 256,
    task_size: int = 16_384,
    block_members: int = classes.MAX_BLOCK_MEMBERS,
    seed: int = 0,
    recall: float = 0.999,
) -> DataFrame:
    """Cluster rows within each ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (number of direct matches),
    ``component_id`` (smallest id in its connected component) and ``kept`` (true for that id).
    Each child of a split receives ``0.5 + spill`` of its parent. Each label uses at least
    ``min_trees`` trees, and enough to reach ``recall`` for pairs right at the threshold. Labels
    that are large or whose vectors share a direction need more trees. The estimate assumes
    normally distributed projections with the same variance in every node as in the whole label,
    so recall may be lower for a label made up of several tight clusters.

    A vector never matches if its label is null, if it is null, empty or zero, or if it has a null
    or non-finite component. Vectors of different dimensions never match. Rows with a null
    ``vec_id`` are ignored, and duplicate ids keep only the vector that sorts first. Empty input
    produces an empty result.
    """
    if not 0 <= spill <= 0.25 or not 8 <= leaf_size <= task_size:
        raise ValueError(
            "spill must lie in [0, 0.25], and leaf_size between 8 and task_size"
        )
    if not 0 < recall < 1:
        raise ValueError("recall must lie in (0, 1)")
    apply_default_settings(vectors.sparkSession)
    renamed = vectors.selectExpr(
        "bigint(vec_id) AS id", "label", "embedding AS content"
    )
    deduplicated = deduplicate_by_key(renamed, "id", "content")
    keyed = deduplicated.select(
        "id",
        xxhash64("label", size("content")).alias("node"),
        when(col("label").isNotNull(), col("content")).alias("content"),
    )
    unit_vectors = checkpoint(
        batches.map_batches(keyed, _normalize, _UNIT_VECTOR_SCHEMA)
    )
    distinct_items = classes.deduplicate_items(unit_vectors)

    def find_candidates(ids: DataFrame, few: int) -> DataFrame:
        points = unit_vectors.select("id", "node", "unit").join(ids, "id")
        estimate_sizes = partial(
            _estimate_forest_sizes, threshold, recall, min_trees, spill, leaf_size
        )
        forests = checkpoint(
            batches.map_batches(
                _compute_node_variances(points), estimate_sizes, _FOREST_SCHEMA
            )
        )
        nodes = _split_in_spark(points, forests, spill, task_size, seed)
        # Cap the neighbor threshold so dense clusters are detectable even in small leaves.
        few = min(few, leaf_size // 8)
        search_nodes = partial(
            _search_nodes, threshold - _FLOAT16_TOLERANCE, spill, leaf_size, few
        )
        return batches.map_groups(
            nodes, ["node"], search_nodes, classes.CANDIDATE_SCHEMA, ["id"]
        )

    def fetch_contents(ids: DataFrame) -> DataFrame:
        return deduplicated.select("id", "content").join(
            broadcast_ids_if_small(ids), "id", "semi"
        )

    verify_matches = partial(_meets_cosine_threshold, threshold)
    clusters = classes.cluster_verified_matches(
        unit_vectors,
        distinct_items,
        find_candidates,
        fetch_contents,
        verify_matches,
        block_members,
    )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def _compute_node_variances(points: DataFrame) -> DataFrame:
    """Compute the ``size`` of each ``node`` and its ``variance`` along a random direction."""
    partial_sums = batches.map_batches(
        points, _sum_unit_vectors, "node bigint, size bigint, sums array<double>"
    )
    return (
        partial_sums.selectExpr("node", "size", "posexplode(sums) AS (axis, total)")
        .groupBy("node", "axis")
        .agg(expr("sum(size) AS size"), expr("sum(total) / sum(size) AS mean"))
        .groupBy("node")
        .agg(expr("max(size) AS size"), expr("1 - sum(mean * mean) AS variance"))
    )


def _sum_unit_vectors(batch: pa.RecordBatch) -> list:
    batch = batch.sort_by("node")
    (nodes,), (data, offsets) = batches.to_numpy_columns(
        batch, "node"
    ), batches.get_byte_buffers(batch["unit"])
    rows = []
    for start, end in pairwise(arrays.find_run_offsets(nodes)):
        points = (
            data[offsets[start] : offsets[end]]
            .view(np.float16)
            .reshape(end - start, -1)
        )
        rows.append((nodes[start], end - start, points.sum(axis=0, dtype=np.float64)))
    return batches.rows_to_columns(rows)


def _estimate_forest_sizes(
    threshold: float,
    recall: float,
    least: int,
    spill: float,
    leaf_size: int,
    batch: pa.RecordBatch,
) -> list:
    """Estimate the trees needed for a pair at the threshold to share a leaf with probability ``recall``.

    Returns ``_FOREST_SCHEMA`` columns, with ``least`` as the minimum tree count.
    """
    sizes, variances = batches.to_numpy_columns(batch, "size", "variance")
    depths = np.ceil(
        np.log(leaf_size / sizes) / math.log(0.5 + spill + _RANK_TOLERANCE)
    ).clip(0)
    # A pair's projections are bivariate normal, with correlation equal to the cosine of this angle.
    angles = np.arccos((1 - (1 - threshold) / variances.clip(1e-9)).clip(0, 1 - 1e-9))
    # Sheppard's integral gives the probability that they fall on opposite sides of the spill region.
    spill_boundary = NormalDist().inv_cdf(0.5 + spill)
    steps = np.outer(angles, np.arange(0.5, 64) / 64)
    separation_prob = (
        angles
        / math.pi
        * np.exp(-0.5 * (spill_boundary / np.sin(steps / 2)) ** 2).mean(axis=1)
    )
    same_leaf_prob = ((1 - separation_prob) ** depths).clip(max=recall)
    tree_counts = np.ceil(np.log1p(-recall) / np.log1p(-same_leaf_prob)).clip(least)
    return [batch["node"], sizes, tree_counts.astype(np.int64)]


def _split_in_spark(
    points: DataFrame, forests: DataFrame, spill: float, task_size: int, seed: int
) -> DataFrame:
    """Split nodes until each fits in a task, and return ``id``, ``unit`` and ``node`` per member."""
    max_node_size = forests.agg(F.max("size")).first()[0] or 1
    num_levels = math.ceil(
        math.log(task_size / max_node_size, 0.5 + spill + _RANK_TOLERANCE)
    )
    root = xxhash64("node", "tree", lit(seed)).alias("node")
    root_members = (
        points.join(broadcast_ids_if_small(forests.drop("size")), "node")
        .withColumn("tree", expr("explode(sequence(0, trees - 1))"))
        .select("id", "unit", root, "tree")
    )
    if num_levels <= 0:
        return root_members.drop("tree")

    project = partial(_project, num_levels, seed)
    members = batches.map_batches(
        root_members, project, "id bigint, node bigint, along array<float>"
    )
    completed_nodes = []
    for level in range(num_levels):
        # Multiples of a vector have equal projections. Add id-based jitter to break ties at the median.
        projection = col("along")[0] + xxhash64("id", "node") * 1e-27
        quantiles = percentile_approx(
            projection, [0.5 - spill, 0.5 + spill], round(1 / _RANK_TOLERANCE)
        )
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), quantiles.alias("cut")
        )
        split_points = checkpoint(
            node_stats.where(col("size") > task_size).drop("size")
        )
        sides = array(
            when(col("cut").isNull(), 0),
            when(projection <= col("cut")[1], 1),
            when(projection > col("cut")[0], 2),
        )
        routed = lookup_join(members, split_points, ["node"]).withColumn(
            "side", explode(sides)
        )
        child_members = checkpoint(
            routed.where("side IS NOT NULL").select(
                "id",
                "side",
                xxhash64("node", "side").alias("node"),
                F.slice("along", 2, num_levels - level - 1).alias("along"),
            )
        )
        completed_nodes.append(child_members.where("side = 0"))
        members = child_members.where("side > 0").drop("side")
    return (
        union_by_name([*completed_nodes, members])
        .select("id", "node")
        .join(points.drop("node"), "id")
    )


def _group_by_dimension(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of vectors for each distinct nonzero dimension."""
    dimensions = np.diff(offsets)
    for dimension in np.unique(dimensions[dimensions > 0]):
        mask = dimensions == dimension
        yield np.flatnonzero(mask), values[np.repeat(mask, dimensions)].reshape(
            -1, dimension
        )


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _normalize(batch: pa.RecordBatch) -> list:
    """Normalize a batch into ``_UNIT_VECTOR_SCHEMA`` columns. Invalid vectors get a null digest."""
    values, offsets = batches.to_ragged_array(batch["content"])
    (nodes,) = batches.to_numpy_columns(batch, "node")
    digests = [None] * len(nodes)
    unit_vectors = [None] * len(nodes)
    for rows, matrix in _group_by_dimension(values, offsets):
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        vectors_fp16 = _l2_normalize_rows(matrix[is_valid]).astype(np.float16)
        for row, vector, vector_fp16 in zip(
            rows[is_valid], matrix[is_valid], vectors_fp16, strict=True
        ):
            digests[row] = blake2b(
                vector, digest_size=16, salt=nodes[row].tobytes()
            ).digest()
            unit_vectors[row] = vector_fp16.tobytes()
    return [batch["id"], nodes, digests, np.diff(offsets), unit_vectors]


def _project(count: int, seed: int, batch: pa.RecordBatch) -> list:
    """Project each vector onto ``count`` random directions, one per upper level of its tree."""
    data, offsets = batches.get_byte_buffers(batch["unit"])
    (tree_ids,) = batches.to_numpy_columns(batch, "tree")
    projections = np.empty((batch.num_rows, count), np.float32)
    for rows, matrix in _group_by_dimension(data.view(np.float16), offsets // 2):
        for tree_id in np.unique(tree_ids[rows]):
            in_tree = tree_ids[rows] == tree_id
            rng = np.random.default_rng([seed, tree_id])
            projections[rows[in_tree]] = matrix[in_tree] @ rng.standard_normal(
                (matrix.shape[1], count)
            )
    projection_column = batches.to_list_column(
        projections.ravel(), np.arange(batch.num_rows + 1) * count
    )
    return [batch["id"], batch["node"], projection_column]


def _iter_leaves(
    points: np.ndarray, spill: float, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Build a spill tree over the points and yield the point indices in each leaf."""
    stack = [np.arange(len(points))]
    while stack:
        members = stack.pop()
        if len(members) <= leaf_size:
            yield members
        else:
            direction = rng.standard_normal(points.shape[1], np.float32)
            sorted_members = members[
                np.argsort(points[members] @ direction, kind="stable")
            ]
            child_size = math.ceil(len(members) * (0.5 + spill))
            stack += [sorted_members[:child_size], sorted_members[-child_size:]]


def _search_nodes(
    least: float, spill: float, leaf_size: int, few: int, batch: pa.RecordBatch
) -> list:
    """Split each node into leaves and connect same-leaf vectors with approximate cosine >= ``least``."""
    ids, nodes = batches.to_numpy_columns(batch, "id", "node")
    data, offsets = batches.get_byte_buffers(batch["unit"])
    members = []
    representatives = []
    sparse_pairs = []
    for start, end in pairwise(arrays.find_run_offsets(nodes)):
        values_fp16 = data[offsets[start] : offsets[end]].view(np.float16)
        points = values_fp16.reshape(end - start, -1).astype(np.float32)
        rng = np.random.default_rng(nodes[start].view(np.uint64))
        for leaf in _iter_leaves(points, spill, leaf_size, rng):
            similar_pairs = np.stack(
                np.nonzero(np.triu(points[leaf] @ points[leaf].T >= least, 1))
            )
            is_dense = (
                np.bincount(similar_pairs.ravel())[similar_pairs].min(axis=0) > few
            )
            members.append(start + leaf)
            representatives.append(
                start
                + leaf[arrays.label_components(len(leaf), *similar_pairs[:, is_dense])]
            )
            sparse_pairs.append(start + leaf[similar_pairs[:, ~is_dense]])
    roots = arrays.label_components(
        len(ids), np.concatenate(members), np.concatenate(representatives)
    )
    return classes.build_candidate_edges(ids, roots, sparse_pairs)


def _meets_cosine_threshold(
    threshold: float, contents: pa.Array, rows: slice, columns: slice
) -> np.ndarray:
    unit_vectors = _l2_normalize_rows(
        batches.to_ragged_array(contents)[0].reshape(len(contents), -1)
    )
    return unit_vectors[rows] @ unit_vectors[columns].T >= threshold
