from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm import jobs
from ingot.llm.mixing import capped_targets, draw_counts, mix_sources, permute
from tests.llm.corpus import index_by_id, documents, tokenize
from tests.support import load_cached_tables, collect_rows


def redistribute_targets(sizes, weights, total):
    capped = set()
    while True:
        remaining = total - sum(2 * sizes[n] for n in capped)
        scale = remaining / sum(w for n, w in enumerate(weights) if n not in capped)
        targets = [
            2 * sizes[n] if n in capped else scale * w for n, w in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 2 * sizes[n]}
        ):
            return targets
        capped |= over_cap


def check_usage(usage, rows):
    sizes, sampled_tokens = Counter(), Counter()
    for doc_id, text, source in rows:
        assert (
            0
            <= usage[doc_id]["taken"]
            <= 2 * usage[doc_id]["size"]
            == 2 * len(tokenize(text))
        )
        sizes[source] += usage[doc_id]["size"]
        sampled_tokens[source] += usage[doc_id]["taken"]
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = [(3, 1, 2)[n % 3] for n in range(len(sources))]
    targets = dict(
        zip(
            sources,
            redistribute_targets(
                [sizes[name] for name in sources], weights, 1.5 * sizes.total()
            ),
        )
    )
    assert len(usage) == len(rows)
    for doc_id, _, source in rows:
        assert usage[doc_id]["source_size"] == sizes[source]
        assert usage[doc_id]["target"] == pytest.approx(targets[source])
        assert abs(sampled_tokens[source] - targets[source]) <= 0.5001


def numbered_words(doc_id, count):
    return "  ".join(f"{doc_id}.{n}" for n in range(count))


@given(
    st.lists(st.tuples(st.integers(0, 500), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    total = 1.5 * sum(sizes)
    expected = redistribute_targets(sizes, weights, total)
    assert capped_targets(sizes, weights, total, 2) == pytest.approx(expected)


@settings(deadline=None)
@given(st.integers(1, 300), st.integers(0, 2**64 - 1))
def test_permute_returns_each_index_exactly_once(count, key):
    permuted = permute(
        np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
    )
    assert sorted(permuted) == list(range(count)) and (
        count < 20 or list(permuted) != sorted(permuted)
    )


def test_draw_counts_approximate_multinomial_and_respect_quotas():
    rng = np.random.default_rng(0)
    first_source_counts = [
        draw_counts(rng, np.array([3000, 1000]), 100)[0] for _ in range(2000)
    ]
    assert np.mean(first_source_counts) == pytest.approx(75, abs=0.5)
    assert np.var(first_source_counts) == pytest.approx(100 * 0.75 * 0.25, rel=0.15)
    assert list(draw_counts(rng, np.array([5, 0, 95]), 100)) == [5, 0, 95]


def test_sample_mix_meets_token_targets(spark, sample_dir):
    rows = [
        (r.doc_id, r.text, r.source)
        for r in load_cached_tables(sample_dir)["documents"]
    ]
    check_usage(index_by_id(jobs.mix_document_sources(spark, sample_dir)), rows)


def test_blocks_and_texts_contain_same_tokens_regardless_of_partitioning(spark):
    rows = [(n, numbered_words(n, n % 37), None, "abca"[n % 4]) for n in range(200)]
    weights = {"a": 1, "b": 3}
    mix, repartitioned_mix = (
        mix_sources(
            documents(spark, rows, num_partitions),
            weights,
            0.6,
            block_tokens=16,
            shard_blocks=20,
        )
        for num_partitions in (2, 5)
    )
    blocks = collect_rows(mix.blocks())
    assert sorted(collect_rows(repartitioned_mix.blocks())) == sorted(blocks)
    slots = defaultdict(list)
    sources = defaultdict(set)
    for shard, slot, source, tokens in blocks:
        slots[shard].append(slot)
        sources[shard].add(source)
        assert {"abca"[int(token.split(".")[0]) % 4] for token in tokens} == {source}
    assert all(
        sorted(slots[shard]) == list(range(20)) for shard in range(len(slots) - 1)
    )
    assert (
        sources[0] == {"a", "b"} and sum(len(block[3]) != 16 for block in blocks) <= 3
    )

    token_counts = Counter(token for block in blocks for token in block[3])
    texts_df = mix.texts()
    text_rows = texts_df.collect()
    assert (
        Counter(word for row in text_rows for word in tokenize(row.text))
        == token_counts
    )
    assert (
        max(token_counts.values()) == 2
        and texts_df.columns == documents(spark, []).columns
    )
    untruncated_rows = [
        row for row in text_rows if len(tokenize(row.text)) == row.doc_id % 37
    ]
    assert untruncated_rows and all(
        row.text == rows[row.doc_id][1] for row in untruncated_rows
    )


def test_packs_pretokenized_input(spark):
    rows = [(1, [5, 6, 7], "a"), (2, None, "a")]
    docs_df = spark.createDataFrame(rows, "doc_id long, ids array<int>, source string")
    blocks_df = mix_sources(docs_df, {"a": 1}, block_tokens=2, tokens="ids").blocks()
    assert sorted(row.tokens for row in blocks_df.collect()) == [[5, 6], [7]]


def test_handles_edge_cases(spark):
    rows = [(1, None, "a"), (2, " ", "blank"), (3, "x y z", None), (4, "b b b", "É")]
    rows += [(5, numbered_words(5, 150_000), "Z"), (6, "one two", "a")]
    input_rows = [*rows, rows[-1], (6, "other", "a"), (None, "no id", "a")]
    docs_df = documents(
        spark, [(doc_id, text, None, source) for doc_id, text, source in input_rows]
    )
    check_usage(index_by_id(jobs.plan_production_mix(docs_df).usage()), rows)
    empty_mix = jobs.plan_production_mix(documents(spark, []))
    assert empty_mix.usage().count() == empty_mix.blocks().count() == 0
