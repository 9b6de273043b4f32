import random

import pytest

from ingot.llm import jobs
from ingot.llm.classes import connected_components, assign_tiles
from ingot.llm.jaccard_join import (
    cluster_by_jaccard,
    min_matching_tokens,
    false_negative_rate,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    apply_random_edits,
    jaccard_components,
    generate_text,
)
from tests.support import load_cached_tables


def collect_components(df):
    rows = index_by_id(df)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: (row["class_id"], row["n_links"]) for doc_id, row in rows.items()}


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        row.doc_id: row.text for row in load_cached_tables(sample_dir)["documents"]
    }
    assert collect_components(
        jobs.cluster_near_duplicate_documents(spark, sample_dir)
    ) == jaccard_components(texts)


def test_bucket_splitting_and_tiling_preserve_all_edges(spark):
    dense_cluster = [
        apply_random_edits(generate_text(0, 200), n, n % 5) for n in range(120)
    ]
    sliding_windows = [
        " ".join(generate_text(1, 400).split()[8 * n : 8 * n + 100]) for n in range(30)
    ]
    boilerplate = [
        f"{generate_text(2, 30)} {generate_text(n, 70)}" for n in range(10, 110)
    ]
    texts = dict(
        enumerate(
            random.Random(0).sample(dense_cluster + sliding_windows + boilerplate, 250),
            -50,
        )
    )
    result_df = cluster_by_jaccard(
        documents(spark, texts.items()), bucket_limit=24, block_members=50
    )
    assert collect_components(result_df) == jaccard_components(texts)


def test_finds_all_edges_in_long_chain_with_dense_cluster_and_duplicates(spark):
    words = generate_text(1, 1400).split()
    chain = [" ".join(words[4 * n : 4 * n + 100]) for n in range(300)]
    dense_cluster = [apply_random_edits(chain[150], n, 1) for n in range(150)]
    texts = dict(
        enumerate(
            random.Random(0).sample(chain + dense_cluster + chain[::6], 500), -250
        )
    )
    result_df = cluster_by_jaccard(documents(spark, texts.items()), block_members=20)
    assert collect_components(result_df) == jaccard_components(texts)


def test_sparse_component_is_tiled_by_edge_instead_of_all_pairs(spark):
    distinct_df = spark.range(5000).selectExpr("id", "1L AS copies", "1 AS cost")

    def find_candidate_edges(ids_df, limit):
        edge_exprs = "id", "id DIV 8 AS other", f"{limit == 0} AS crowded"
        return ids_df.where("id > 0").selectExpr(*edge_exprs)

    ids_df, assignments_df = assign_tiles(
        distinct_df, find_candidate_edges, block_members=50
    )
    assert (ids_df.count(), assignments_df.count()) == (5000, 2 * 4999)


def test_handles_edge_cases(spark):
    long_text = generate_text(0, 150_000)
    words = generate_text(1, 14).split()
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \n",
        5: "Two words",
        6: "two\tWORDS",
        7: "two",
    }
    texts |= {
        8: long_text,
        9: apply_random_edits(long_text, 0, 20),
        10: long_text[:400_000],
    }
    # Doc 11 shares 8 of its 10 shingles with doc 12 (exactly the threshold) and 7 with doc 13.
    texts |= {11: " ".join(words), 12: " ".join(words[:12]), 13: " ".join(words[3:])}
    rows = [*texts.items(), (5, "Two words"), (7, "zebra"), (7, None), (None, "two")]
    actual = collect_components(cluster_by_jaccard(documents(spark, rows)))
    assert actual == jaccard_components(texts)
    assert [actual[n] for n in (2, 6, 9, 12, 13)] == [
        (2, 0),
        (5, 1),
        (8, 1),
        (11, 1),
        (13, 0),
    ]


def test_handles_empty_input(spark):
    assert collect_components(cluster_by_jaccard(documents(spark, []))) == {}


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_connected_components_on_path_and_star_graphs(spark, configure, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(200, 300)), (900, 900)]
    actual = connected_components(
        spark.createDataFrame(edges, "id long, other long")
    ).collect()
    expected_star = dict.fromkeys([*range(201, 300), 500], 200)
    assert sorted(actual) == sorted(
        (dict.fromkeys(range(1, 100), 0) | expected_star).items()
    )


def test_recall_bounds():
    assert false_negative_rate(0.8, 1) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2)
    assert (
        false_negative_rate(0.8, 1) < false_negative_rate(0.8, 5) < 1
        and false_negative_rate(1, 5) == 0
    )
    assert (
        80 < min_matching_tokens(0.8, 0.0005) < 90
        and min_matching_tokens(1, 0.0005) == 128
    )
