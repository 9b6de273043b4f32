"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen (2018). Each document's shingle set is embedded as a set of
``TOKENS`` MinHash tokens. Each run samples tokens and buckets the documents that share one. Small
buckets are searched by brute force, and large ones are split recursively by sampling again.
Runs repeat until the target recall is met for the depth they reached. Candidates are then
verified against their full shingle sets, so every reported match is exact.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zip_with,
)

from ingot.llm import arrays, classes
from ingot.llm.batches import (
    to_list_column,
    map_groups,
    map_texts,
    to_numpy_columns,
    to_ragged_array,
)
from ingot.llm.frames import (
    broadcast_ids_if_small,
    deduplicate_by_key,
    materialize_rows,
    materialize_and_count,
    texts,
)
from ingot.llm.words import Hashes, word_hashes
from ingot.operators.keyed import lookup_join, union_by_name

TOKENS = 128
# Depth assumed when planning the initial runs, so that additional runs are rarely needed.
_DEFAULT_DEPTH = 4
# A run's first split partitions the whole corpus, so it samples from this many 32-bit tokens.
# Later splits partition a single bucket, so one byte per token is enough.
_WIDE_TOKENS = 32
# Shingles in more than this many documents of a tile are counted by matrix product, not pairwise.
_MIN_DENSE_FREQUENCY = 16
_MATRIX_COLUMNS = 1024
_SIGNATURE_SCHEMA = (
    "id bigint, digest struct<a bigint, b bigint>, cost int, tokens array<int>, "
    "sketch array<tinyint>"
)


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 512,
    block_members: int = classes.MAX_BLOCK_MEMBERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents whose lowercased word shingles have Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``class_id`` (smallest id in its connected
    component), ``n_links`` (number of direct matches) and ``kept`` (true for the smallest id).
    Pairs right at the threshold are found with probability ``recall``, and more similar pairs
    with higher probability. ``bucket_limit`` and ``block_members`` limit the work per task
    without dropping any data.

    Text shorter than a shingle is treated as a single shingle. Text that is null or has no words
    never matches. Long texts are not truncated. Rows with a null ``doc_id`` are ignored, and
    duplicate ids keep only the text that sorts first. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    corpus = deduplicate_by_key(texts(docs), "doc_id", "text")
    signatures = materialize_rows(
        map_texts(
            corpus, partial(_compute_signatures, shingle_words, seed), _SIGNATURE_SCHEMA
        )
    )
    distinct_items = classes.deduplicate_items(signatures)
    valid_signatures = signatures.where("digest IS NOT NULL")
    find_candidates = partial(
        _candidates, valid_signatures, threshold, recall, bucket_limit
    )

    def fetch_contents(ids: DataFrame) -> DataFrame:
        return corpus.toDF("id", "content").join(
            broadcast_ids_if_small(ids), "id", "semi"
        )

    verify_matches = partial(_meets_jaccard_threshold, threshold, shingle_words)
    clusters = classes.cluster_verified_matches(
        signatures,
        distinct_items,
        find_candidates,
        fetch_contents,
        verify_matches,
        block_members,
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def false_negative_rate(threshold: float, depth: int) -> float:
    """Return the probability that one run separates a pair at the threshold within ``depth`` splits.

    Each bucket samples ``1 / threshold`` tokens on average, so such a pair shares one in expectation.
    """
    extra_token_prob, num_sampled = math.modf(1 / threshold)
    miss_prob = 0.0
    for _ in range(depth):
        branch_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = branch_miss_prob**num_sampled * (
            1 - extra_token_prob + extra_token_prob * branch_miss_prob
        )
    return miss_prob


def min_matching_tokens(threshold: float, max_miss_prob: float) -> int:
    """Return the number of matching tokens required of a candidate pair.

    A pair at the threshold falls below this count with probability at most ``max_miss_prob``.
    """
    binomial_pmf = (
        math.comb(TOKENS, n) * threshold**n * (1 - threshold) ** (TOKENS - n)
        for n in range(TOKENS + 1)
    )
    return sum(
        cumulative_prob <= max_miss_prob for cumulative_prob in accumulate(binomial_pmf)
    )


def _candidates(
    signed: DataFrame,
    threshold: float,
    recall: float,
    limit: int,
    ids: DataFrame,
    few: int,
) -> DataFrame:
    """Return candidate edges connecting pairs that share a small bucket and enough tokens."""
    # Split the false-negative budget across sketch filtering, path sampling, and path sampling
    # in the second search of a pair's group.
    max_miss_prob = (1 - recall) / 3
    min_matches = min_matching_tokens(threshold, max_miss_prob)
    small_buckets = []
    dense_edges = []
    num_runs = 0
    miss_prob = 1.0
    depth = _DEFAULT_DEPTH
    while miss_prob > max_miss_prob:
        extra_runs = math.ceil(
            math.log(
                max_miss_prob / miss_prob,
                max(false_negative_rate(threshold, depth), max_miss_prob),
            )
        )
        roots = signed.withColumn(
            "path", explode(lit(list(range(num_runs, num_runs + extra_runs))))
        )
        paths = (
            _extend_paths(roots, "tokens", threshold)
            .select("id", "path")
            .join(ids, "id")
        )
        frontier = _drop_singleton_buckets(paths).join(
            signed.select("id", "sketch"), "id"
        )
        depth = 1
        while True:
            buckets, large_bucket_row_count = materialize_and_count(
                frontier, f"size > {limit}"
            )
            small_buckets.append(buckets.where(col("size") <= limit))
            if not large_bucket_row_count:
                break
            edges, remaining = _extract_dense_clusters(
                buckets.where(col("size") > limit), min_matches
            )
            dense_edges.append(edges.withColumn("crowded", lit(True)))
            frontier = _drop_singleton_buckets(
                _extend_paths(remaining, "sketch", threshold)
            )
            depth = depth + 1
        num_runs = num_runs + extra_runs
        miss_prob = miss_prob * false_negative_rate(threshold, depth) ** extra_runs
    search_buckets = partial(_compare_within_buckets, min_matches, few)
    bucket_edges = map_groups(
        union_by_name(small_buckets).drop("size"),
        ["path"],
        search_buckets,
        classes.CANDIDATE_SCHEMA,
        ["id"],
    )
    return union_by_name([bucket_edges, *dense_edges])


def _extend_paths(rows: DataFrame, tokens_col: str, threshold: float) -> DataFrame:
    """Emit a row per sampled token, extending ``path`` with the row's value for that token."""
    uniform_sample = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
    choices = explode(
        sequence(lit(1), floor(uniform_sample + 1 / threshold).cast("int"))
    )
    token_index = pmod(xxhash64("path", "choice"), size(tokens_col)).cast("int")
    path = xxhash64("path", "choice", col(tokens_col)[token_index])
    return rows.withColumn("choice", choices).withColumn("path", path).drop("choice")


def _drop_singleton_buckets(rows: DataFrame) -> DataFrame:
    """Drop single-row buckets and add the bucket ``size`` to the remaining rows."""
    bucket_sizes = rows.groupBy("path").agg(count("*").alias("size")).where("size > 1")
    return lookup_join(rows, bucket_sizes, ["path"], "inner")


def _extract_dense_clusters(
    large_buckets: DataFrame, agreement: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges for clusters too dense to split, and the rows that still need splitting.

    A bucket is dense if two sampled members share at least ``agreement`` tokens. Members that
    match the first sample, the pivot, leave the bucket for exact verification. To avoid losing
    their matches, all members within twice that distance of the pivot also become candidates.
    """
    sample_key = xxhash64("path", "id")
    pivots = (
        large_buckets.groupBy("path")
        .agg(
            min_by("id", sample_key).alias("other"),
            min_by("sketch", sample_key).alias("pivot"),
            max_by("sketch", sample_key).alias("witness"),
        )
        .where(_count_matching_tokens("pivot", "witness") >= agreement)
        .drop("witness")
    )
    match_count = when(
        col("other").isNotNull(), _count_matching_tokens("pivot", "sketch")
    ).alias("agreeing")
    scored = materialize_rows(
        lookup_join(large_buckets, pivots, ["path"])[
            "path", "id", "sketch", "other", match_count
        ]
    )
    edges = scored.where(col("agreeing") >= 2 * agreement - TOKENS).select(
        "id", "other"
    )
    return edges, scored.where(f"nvl(agreeing, -1) < {agreement}").select(
        "path", "id", "sketch"
    )


def _count_matching_tokens(left: str, right: str) -> Column:
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False))


def _shingles(contents: pa.Array, width: int) -> Hashes:
    return word_hashes(contents).padded(width).shingles(width)


def _compute_signatures(width: int, seed: int, batch: pa.RecordBatch) -> list:
    """Compute each text's 128-bit shingle digest, 32-bit tokens and 8-bit sketch of all tokens."""
    values, offsets = _shingles(batch["text"], width)
    shingle_counts = np.diff(offsets)
    has_shingles = shingle_counts > 0
    starts = offsets[:-1][shingle_counts > 0]
    minhashes = [
        np.minimum.reduceat(values * m, starts)
        for m in arrays.multipliers(TOKENS, seed)
    ]
    tokens = arrays.splitmix64(np.stack(minhashes, axis=1))
    hash_sums = np.zeros((2, len(shingle_counts)), np.uint64)
    hash_sums[:, has_shingles] = [
        np.add.reduceat(v, starts) for v in (values, arrays.splitmix64(values))
    ]
    digests = pa.StructArray.from_arrays(
        hash_sums.view(np.int64), ["a", "b"], mask=pa.array(~has_shingles)
    )
    token_columns = (
        to_list_column(
            matrix.ravel(), arrays.lengths_to_offsets(has_shingles * matrix.shape[1])
        )
        for matrix in (
            tokens[:, :_WIDE_TOKENS].astype(np.int32),
            tokens.astype(np.int8),
        )
    )
    return [batch["doc_id"], digests, shingle_counts, *token_columns]


def _compare_within_buckets(
    agreement: int, few: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Compare sketches within each bucket, skipping pairs already in the same dense cluster."""
    paths, members = to_numpy_columns(batch, "path", "id")
    sketches = to_ragged_array(batch["sketch"])[0].reshape(-1, TOKENS)
    ids, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(ids))
    degrees = np.zeros(len(members), np.int64)
    sparse_pairs = []
    for left, right in arrays.iter_pairs_in_runs(paths):
        is_cross_cluster = roots[node_indices[left]] != roots[node_indices[right]]
        left = left[is_cross_cluster]
        right = right[is_cross_cluster]
        is_similar = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= agreement
        if is_similar.any():
            similar_pairs = np.stack([left[is_similar], right[is_similar]])
            np.add.at(degrees, similar_pairs.ravel(), 1)
            is_dense = degrees[similar_pairs].min(axis=0) > few
            sparse_pairs.append(node_indices[similar_pairs[:, ~is_dense]])
            roots = arrays.label_components(
                len(ids), *roots[node_indices[similar_pairs[:, is_dense]]]
            )[roots]
    return classes.build_candidate_edges(ids, roots, sparse_pairs)


def _meets_jaccard_threshold(
    threshold: float, width: int, contents: pa.Array, rows: slice, columns: slice
) -> np.ndarray:
    """Return a ``rows`` by ``columns`` mask of text pairs with Jaccard similarity >= ``threshold``."""
    values, offsets = _shingles(contents, width)
    order = np.argsort(values, kind="stable")
    values = values[order]
    doc_indices = arrays.owners(offsets)[order]
    unique_indices = arrays.find_run_offsets(values, doc_indices)[:-1]
    values = values[unique_indices]
    doc_indices = doc_indices[unique_indices]
    scaled_sizes = np.bincount(doc_indices, minlength=len(contents)) * (
        threshold / (1 + threshold)
    )
    overlaps = _intersection_sizes(values, doc_indices, len(contents), rows, columns)
    return overlaps >= np.add.outer(scaled_sizes[rows], scaled_sizes[columns] - 1e-7)


def _intersection_sizes(
    shingles: np.ndarray,
    doc_indices: np.ndarray,
    num_docs: int,
    rows: slice,
    columns: slice,
) -> np.ndarray:
    """Count the shingles each text in ``rows`` shares with each later text in ``columns``.

    ``shingles`` must be sorted.
    """
    overlaps = np.zeros((rows.stop, num_docs - columns.start), np.int32)
    doc_frequency = np.diff(arrays.find_run_offsets(shingles))
    is_frequent = np.repeat(doc_frequency > _MIN_DENSE_FREQUENCY, doc_frequency)
    rare_doc_indices = doc_indices[~is_frequent]
    for earlier, later in arrays.iter_pairs_in_runs(shingles[~is_frequent]):
        left = rare_doc_indices[earlier]
        right = rare_doc_indices[later] - columns.start
        in_tile = (left < rows.stop) & (right >= 0)
        np.add.at(
            overlaps.ravel(), (left * overlaps.shape[1] + right)[in_tile], np.int32(1)
        )
    offsets = arrays.lengths_to_offsets(
        doc_frequency[doc_frequency > _MIN_DENSE_FREQUENCY]
    )
    doc_indices = doc_indices[is_frequent]
    for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
        chunk_offsets = offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((num_docs, len(chunk_offsets) - 1), np.float32)
        incidence[
            doc_indices[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.owners(chunk_offsets),
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return overlaps
