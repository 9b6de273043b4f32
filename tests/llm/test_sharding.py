import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from ingot.llm import jobs
from ingot.llm.sharding import ShardLimits, MoveRequest, approve_moves, shard_documents
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import load_cached_tables

SHARD = st.integers(0, 3)
SMALL = st.integers(0, 5)
REQUESTS = st.builds(
    MoveRequest, SHARD, SHARD, SMALL, SMALL, st.integers(1, 20), st.just(1.0)
)


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@given(
    st.sets(REQUESTS.filter(lambda r: r.shard != r.wanted), max_size=12),
    st.integers(0, 30),
)
def test_approved_moves_respect_shard_limits(requests, max_deficit):
    shard_sizes = [100] * 4
    approved = approve_moves(
        list(requests), shard_sizes, ShardLimits(95, 110, max_deficit)
    )
    for shard, size in enumerate(shard_sizes):
        net_inflow = sum(
            r.size * ((r.wanted == shard) - (r.shard == shard)) for r in approved
        )
        assert size == 100 + net_inflow <= 110
    assert sum(max(95 - size, 0) for size in shard_sizes) <= max_deficit


def test_full_shards_swap_highest_priority_nodes():
    swap = [MoveRequest(0, 1, 5, 0, 10, 1.0), MoveRequest(1, 0, 1, 0, 10, 1.0)]
    assert (
        approve_moves(
            [*swap, MoveRequest(0, 1, 2, 0, 10, 1.0)], [50, 50], ShardLimits(50, 50, 0)
        )
        == swap
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    result = index_by_id(jobs.assign_document_shards(spark, sample_dir))
    shards_by_text = defaultdict(set)
    rows = load_cached_tables(sample_dir)["documents"]
    for row in rows:
        assignment = result[row.doc_id]
        data = row.text.encode()
        assert (assignment["size"], assignment["text_crc32"]) == (
            len(data) + 8,
            zlib.crc32(data),
        )
        assert (assignment["law"], assignment["grown_shard"]) == ("bytes", None)
        shards_by_text[row.text].add(assignment["shard"])
    shard_sizes = get_shard_sizes(result.values())
    max_doc_size = max(row["size"] for row in result.values())
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert shard_sizes.keys() == set(range(24))
    assert max(shard_sizes.values()) <= max(
        1.05 * shard_sizes.total() / 24, max_doc_size
    )


def test_label_propagation_keeps_edge_cut_low(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + m) for n in range(600) for m in rng.sample(range(10), 4)
    ]
    links_df = spark.createDataFrame(
        [*edges, (1, 9999), (None, 1)], "doc_id long, other_id long"
    )
    docs_df = documents(spark, [(n, generate_text(n, 20)) for n in range(600)])
    result = index_by_id(shard_documents(docs_df, 4, links_df, slack=0.05))
    shard_sizes = get_shard_sizes(result.values())
    assert all(
        abs(size / (shard_sizes.total() / 4) - 1) <= 0.05
        for size in shard_sizes.values()
    )
    # Random shard assignment would cut two thirds of the edges.
    assert sum(result[a]["shard"] != result[b]["shard"] for a, b in edges) < 0.1 * len(
        edges
    )


def test_splits_skewed_group_but_not_small_groups(spark):
    texts = [generate_text("hot", 20)] * 300 + [
        generate_text(n // 2, 20) for n in range(100)
    ]
    rows = list(enumerate(texts + [generate_text(n, 20) for n in range(100, 600)]))
    result = index_by_id(shard_documents(documents(spark, rows), 6))
    shard_sizes = get_shard_sizes(result.values())
    assert max(shard_sizes.values()) <= 1.03 * min(shard_sizes.values())
    assert all(result[n]["shard"] == result[n + 1]["shard"] for n in range(300, 400, 2))


def test_splits_skewed_group_of_identical_rows(spark):
    rows = [(None, generate_text("hot", 20))] * 300 + [
        (n, generate_text(n, 20)) for n in range(600)
    ]
    result = shard_documents(documents(spark, rows), 6).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    shard_sizes = get_shard_sizes(result)
    assert len(shard_sizes) == 6 and max(shard_sizes.values()) <= 1.03 * min(
        shard_sizes.values()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "é"),
        (4, "é"),
        (4, "other"),
        (None, "no id"),
    ]
    rows.append((5, "long " * 200_000))
    result = shard_documents(documents(spark, rows), 3).toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert sorted(row["size"] for row in result) == [8, 8, 8, 10, 10, 13, 13, 1_000_008]
    assert (
        max(get_shard_sizes(result).values()) == 1_000_008
        and result[0]["a.b"] == "extra"
    )
    assert shard_documents(documents(spark, []), 3).count() == 0
