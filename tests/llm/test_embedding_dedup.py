import math

import numpy as np
from pyspark.sql.functions import lit

from ingot.llm import jobs
from ingot.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpus import index_by_id, brute_force_components
from tests.support import load_cached_tables


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return df.withColumns(
        dict.fromkeys(["id", "node", "content", "kept"], lit("extra"))
    )


def collect_components(df):
    rows = index_by_id(df, "vec_id")
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in rows.items()
    )
    return {
        vec_id: (row["component_id"], row["n_links"]) for vec_id, row in rows.items()
    }


def brute_force_cosine_components(rows):
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector, _ in rows
    }
    unit_vectors = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    return brute_force_components(
        unit_vectors,
        lambda a, b: labels[a] == labels[b]
        and unit_vectors[a] @ unit_vectors[b] >= 0.93,
    )


def make_vector_with_similarity(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (r.vec_id, r.embedding, r.label)
        for r in load_cached_tables(sample_dir)["embeddings"]
    ]
    assert collect_components(
        jobs.cluster_near_duplicate_embeddings(spark, sample_dir)
    ) == brute_force_cosine_components(rows)


def test_deep_trees_find_near_threshold_pairs_and_dense_clusters(spark):
    rng = np.random.default_rng(0)
    bases = rng.standard_normal((402, 32))
    neighbours = [
        make_vector_with_similarity(rng, v, 0.9301 if n % 4 else 0.9299)
        for n, v in enumerate(bases[2:])
    ]
    dense_cluster = [
        make_vector_with_similarity(rng, bases[0], 0.97) for _ in range(150)
    ]
    scaled_copies = [bases[1] * 2.0 ** (n - 70) for n in range(140)]
    vectors = [
        *bases[2:],
        *neighbours,
        *dense_cluster,
        *scaled_copies,
        *[bases[1]] * 20,
    ]
    rows = [(n, vector.tolist(), 7) for n, vector in enumerate(vectors)]
    result_df = cluster_embeddings(
        make_embeddings_df(spark, rows), leaf_size=16, task_size=128, block_members=64
    )
    actual = collect_components(result_df)
    expected = brute_force_cosine_components(rows)
    assert all(actual[n] == expected[n] for n in range(800, len(rows)))
    assert all(actual[n] in (expected[n], (n, 0)) for n in range(800))
    assert sum(actual[n][1] for n in range(800)) >= 0.99 * 600


def test_finds_isolated_pairs_among_vectors_with_common_direction(spark):
    rng = np.random.default_rng(0)
    bases = [base / np.linalg.norm(base) for base in rng.standard_normal((1500, 96))]
    # With the shared component, cosine similarity is ~0.7 if unrelated and 0.931 within a pair.
    residuals = [
        *bases,
        *(make_vector_with_similarity(rng, base, 0.77) for base in bases),
    ]
    rows = [
        (n, [math.sqrt(0.7), *(math.sqrt(0.3) * v).tolist()], 7)
        for n, v in enumerate(residuals)
    ]
    actual = collect_components(
        cluster_embeddings(
            make_embeddings_df(spark, rows), leaf_size=16, task_size=1024
        )
    )
    assert all(actual[n] in ((n % 1500, 1), (n, 0)) for n in range(3000))
    assert sum(degree for _, degree in actual.values()) >= 0.995 * 3000


def test_finds_all_edges_in_random_walk_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    walk = [rng.standard_normal(32)]
    for _ in range(499):
        walk.append(make_vector_with_similarity(rng, walk[-1], 0.98))
    dense_cluster = [
        make_vector_with_similarity(rng, walk[250], 0.98) for _ in range(200)
    ]
    rows = [
        (n, vector.tolist(), 7)
        for n, vector in enumerate(walk + dense_cluster + walk[::10], -100)
    ]
    assert collect_components(
        cluster_embeddings(make_embeddings_df(spark, rows), block_members=32)
    ) == brute_force_cosine_components(rows)


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (31, [5.0, 0.0], 1),
    ]
    rows += [(32, [1e38, 2e38], 1), (33, [1e-40, 2e-40], 1)]
    singletons = {n: (n, 0) for n in (*range(12), 20, 21, 22, 23)}
    clustered = dict.fromkeys((30, 31, 32, 33), (30, 3))
    assert (
        collect_components(cluster_embeddings(make_embeddings_df(spark, rows)))
        == singletons | clustered
    )


def test_handles_empty_input(spark):
    assert collect_components(cluster_embeddings(make_embeddings_df(spark, []))) == {}
