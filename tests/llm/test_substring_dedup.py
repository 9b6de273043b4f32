from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm import arrays, chaining, jobs, substring_dedup
from ingot.llm.chaining import (
    Segment,
    align_chain,
    build_collinear_chains,
    edit_distance,
)
from ingot.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    index_by_id,
    documents,
    apply_random_edits,
    generate_text,
    make_shingles,
    tokenize,
)
from tests.support import load_cached_tables

ITEMS = st.lists(st.integers(0, 3), max_size=12)
SEGMENTS = st.builds(
    Segment, st.integers(0, 200), st.integers(0, 200), st.integers(1, 30)
)


def reference_edit_distance(target, source):
    row = list(range(len(source) + 1))
    for i, target_item in enumerate(target, 1):
        prev_row, row = row, [i]
        for j, source_item in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (target_item != source_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def segment_gaps(first, second):
    return [second[n] - first[n] - first.length for n in (0, 1)]


@given(ITEMS, ITEMS, st.integers(0, 12))
def test_edit_distance(target, source, max_distance):
    expected = reference_edit_distance(target, source)
    assert edit_distance(target, source, max_distance) == (
        expected if expected <= max_distance else None
    )


@settings(deadline=None)
@given(st.lists(SEGMENTS, min_size=1, max_size=25, unique=True).map(sorted))
def test_first_chain_score_matches_exhaustive_search(segments):
    best_scores = {}
    for segment in segments:
        scores = [
            v - sum(segment_gaps(s, segment)) / 8
            for s, v in best_scores.items()
            if min(segment_gaps(s, segment)) >= 0
        ]
        best_scores[segment] = segment.length + max([0, *scores])
    chains = build_collinear_chains(segments, overlap=0)
    gaps = [segment_gaps(*pair) for pair in zip(chains[0], chains[0][1:])]
    assert sum(s.length for s in chains[0]) - sum(map(sum, gaps)) / 8 == max(
        best_scores.values()
    )
    assert sorted(sum(chains, [])) == segments and all(
        min(gap_pair) >= 0 for gap_pair in gaps
    )


def get_removed_passages(target, source, chain, min_words=50, min_identity=0.8):
    """Return the passages removed from the target, given its chain against a single source.

    The target and source are lists of integer word IDs.
    """
    texts = pa.array([" ".join(f"w{n}" for n in words) for words in (target, source)])
    block_ids = [list(range(len(source) // 64 + 1))]
    source_batch = pa.record_batch(
        {"doc_id": [1], "text": texts[1:], "blocks": block_ids}
    )
    blocks = pa.record_batch(
        substring_dedup._split_into_blocks(source_batch),
        ["source_id", "block", "words"],
    )
    segments = pa.RecordBatch.from_pylist(
        [{"chain": 0, "id": 1} | s._asdict() for s in chain]
    )
    match_columns = {
        "segments": pa.ListArray.from_arrays(
            [0, len(segments)], segments.to_struct_array()
        ),
        "blocks": pa.ListArray.from_arrays([0, len(blocks)], blocks.to_struct_array()),
        "windows": pa.nulls(1, pa.list_(pa.struct([("start", pa.int32())]))),
    }
    batch = pa.record_batch({"doc_id": [2], "text": texts[:1]} | match_columns)
    return substring_dedup._BatchSteps(min_words, min_identity, 4).cut(batch)[-1][0]


def test_prefilter_rejects_reordered_phrases_without_wavefront_search(monkeypatch):
    calls = []
    original_wavefronts = chaining._wavefronts
    monkeypatch.setattr(
        chaining, "_wavefronts", lambda *a: calls.append(a) or original_wavefronts(*a)
    )
    phrases = [list(range(start, start + 5)) for start in range(0, 105, 5)]
    assert (
        get_removed_passages(
            sum(phrases, []), sum(phrases[::-1], []), [Segment(50, 50, 5)]
        )
        == []
    )
    assert len(calls) == 0


def test_alignment_prefilter_has_no_false_negatives():
    # The texts and their edits are synthetic test data.
    rng = np.random.default_rng(0)
    outcomes = Counter()

    def make_reader(words):
        return lambda start, end: words[max(start, 0) : end]

    threshold_cases = (50, 0.8), (20, 0.9), (120, 0.7)
    for thresholds, vocab_size, edit_rate, _ in product(
        threshold_cases, (4, 30, 9999), (0.2, 0.3, 0.5, 1), range(8)
    ):
        target, source, chain = [], [], []
        for length in [*rng.choice([4, 9, 30], rng.integers(1, 4)).tolist(), 0]:
            for word, other in rng.integers(
                0, vocab_size, (rng.integers(90), 2)
            ).tolist():
                edit = ([], [other], [word, other])[rng.integers(3)]
                target.append(word)
                source += edit if rng.random() < edit_rate else [word]
            chain += [Segment(len(target), len(source), length)] * bool(length)
            shared = rng.integers(0, vocab_size, length).tolist()
            target, source = target + shared, source + shared
        aligned = align_chain(
            chain, make_reader(target), make_reader(source), *thresholds[::-1]
        )
        expected = {
            pos for passage in aligned for pos in range(passage.start, passage.end)
        }
        removed = get_removed_passages(target, source, chain, *thresholds)
        assert {
            pos for _, start, end, *_ in removed for pos in range(start, end)
        } == expected
        outcomes[bool(expected)] += 1
    assert min(outcomes[True], outcomes[False]) > 50


def test_removes_exactly_the_duplicate_passages_from_sample(spark, sample_dir):
    texts = {
        row.doc_id: row.text for row in load_cached_tables(sample_dir)["documents"]
    }
    words = {n: tokenize(text.lower()) for n, text in texts.items()}
    result = index_by_id(jobs.deduplicate_document_passages(spark, sample_dir))
    shingle_counts = Counter()
    for n, row in result.items():
        removed_positions = {
            pos for p in row["passages"] for pos in range(p["start"], p["end"])
        }
        retained_words = [
            word
            for pos, word in enumerate(tokenize(texts[n]))
            if pos not in removed_positions
        ]
        assert tokenize(row["text"]) == retained_words and (
            removed_positions or row["text"] == texts[n]
        )
        assert (row["n_words"], row["removed_words"]) == (
            len(words[n]),
            len(removed_positions),
        )
        masked_words = [
            (n, pos) if pos in removed_positions else word
            for pos, word in enumerate(words[n])
        ]
        shingle_counts.update(make_shingles(masked_words, 50))
        for p in row["passages"]:
            target = words[n][p["start"] : p["end"]]
            source = words[p["source_id"]][p["source_start"] : p["source_end"]]
            edits = 0 if target == source else reference_edit_distance(target, source)
            assert p["source_id"] < n and len(target) >= 50
            assert 1 - edits / len(target) >= p["identity"] >= 0.8
    assert result.keys() == texts.keys() and max(shingle_counts.values()) == 1
    assert any(row["passages"] for row in result.values())


def test_removes_exact_fuzzy_reordered_and_fragment_masked_passages(spark):
    first = generate_text("a", 300)
    second = generate_text("b", 80)
    masked = generate_text("c", 50).split()
    fragments = {
        n: " ".join(masked[start : start + 45]) for n, start in ((10, 0), (11, 5))
    }
    texts = {
        1: f"{generate_text(1, 70)} {first} {generate_text(-1.5, 200)} {second}",
        2: f"Before.\n{apply_random_edits(first, 1, 18)} after",
        3: f"{second.upper()} between {first}",
        4: f"{generate_text(4, 30)} {' '.join(first.split()[100:149])} {generate_text(4.5, 30)}",
        **fragments,
        **{n: f"own{n} {' '.join(masked)} end{n}" for n in range(12, 60)},
    }
    result = index_by_id(remove_repeated_passages(documents(spark, texts.items())))
    expected_changes = {2: "Before.\nafter", 3: "between"} | {
        n: f"own{n} end{n}" for n in range(13, 60)
    }
    assert {n: row["text"] for n, row in result.items()} == texts | expected_changes
    (fuzzy,) = result[2]["passages"]
    assert (fuzzy["source_id"], fuzzy["source_start"], fuzzy["source_end"]) == (
        1,
        70,
        370,
    )
    assert 0.93 < fuzzy["identity"] < 0.96


def test_removes_short_passages_regardless_of_edit_positions(spark):
    # The passages and their edits are synthetic test data.
    pairs = []
    for size, step, trial in product((50, 60, 100), (5, 7, 10), range(20)):
        words = generate_text(len(pairs), size).split()
        if trial < 3:
            edit_positions = range(1 + trial, size - 1, step)
        else:
            edit_positions = range(trial, trial + size // step)
        source = " ".join(
            f"x{n}" if n in edit_positions else word for n, word in enumerate(words)
        )
        if trial >= 6:
            middle = apply_random_edits(" ".join(words[1:-1]), len(pairs), size // step)
            source = f"{words[0]} {middle} {words[-1]}"
        pairs.append((source, " ".join(words)))
    texts = {}
    for n, (source, target) in enumerate(pairs):
        source_pad = generate_text(f"a{n}", 30, "0123")
        target_pad = generate_text(f"b{n}", 20, "4567")
        texts |= {
            n: f"{source_pad} {source} {source_pad}",
            1000 + n: f"{target_pad} {target} {target_pad}",
        }
    result = index_by_id(remove_repeated_passages(documents(spark, texts.items())))
    missed = [n for n in range(len(pairs)) if result[1000 + n]["removed_words"] < 50]
    assert len(missed) == 0
    for n, (_, target) in enumerate(pairs):
        assert result[n]["text"] == texts[n]
        for p in result[1000 + n]["passages"]:
            assert p["source_id"] == n and p["identity"] >= 0.8
            assert 20 <= p["start"] < p["end"] <= 20 + len(target.split())


def test_matches_fuzzy_passage_of_common_phrases_to_source(spark):
    # The passage and its edits are synthetic test data.
    words = generate_text("common", 60).split()
    texts = {n: " ".join(words[n : n + 6]) for n in range(55)} | {100: " ".join(words)}
    near_duplicate = " ".join(
        f"x{n}" if n % 10 == 5 else word for n, word in enumerate(words)
    )
    result = index_by_id(
        remove_repeated_passages(
            documents(spark, [*texts.items(), (101, near_duplicate)])
        )
    )
    assert {n: row["text"] for n, row in result.items()} == texts | {101: ""}


def test_spurious_phrase_match_does_not_fetch_source_blocks(spark, monkeypatch):
    words = generate_text("source", 3000).split()
    texts = {-(2**63): " ".join(words), 2**63 - 1: " ".join(words[2020:2080])}
    for n in range(200):
        phrase = " ".join(words[15 * n : 15 * n + 4])
        texts[n] = (
            f"{generate_text(f'a{n}', 60, '0123')} {phrase} {generate_text(f'b{n}', 60, '4567')}"
        )
    original_source_blocks = substring_dedup._source_blocks
    requesting_ids = set()

    def spy_source_blocks(corpus, segments):
        requesting_ids.update(
            row.doc_id for row in segments.where("source_id < 0").collect()
        )
        return original_source_blocks(corpus, segments)

    monkeypatch.setattr(substring_dedup, "_source_blocks", spy_source_blocks)
    result = index_by_id(remove_repeated_passages(documents(spark, texts.items())))
    assert {n: row["text"] for n, row in result.items()} == texts | {2**63 - 1: ""}
    assert requesting_ids == {2**63 - 1}


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varint_round_trip(numbers):
    data, _ = arrays.to_varints(np.array(numbers, np.int64))
    assert arrays.from_varints(data).tolist() == numbers


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 150_000)
    doubled_text = f"{generate_text(1, 60)} " * 2
    repeated_word = "la " * 500
    texts = {
        1: None,
        2: "",
        3: " ",
        4: "short",
        5: "short",
        6: long_text,
        7: doubled_text,
        8: repeated_word,
    }
    rows = [
        *texts.items(),
        (7, doubled_text),
        (7, None),
        (None, generate_text(2, 60)),
        (9, generate_text(2, 60)),
    ]
    rows += [
        (10, f"new {long_text[-2000:].partition(' ')[2]}"),
        (11, repeated_word),
        (12, long_text),
    ]
    result = index_by_id(remove_repeated_passages(documents(spark, rows)))
    expected = texts | {9: generate_text(2, 60), 10: "new", 11: "", 12: ""}
    assert {n: row["text"] for n, row in result.items()} == expected
    assert remove_repeated_passages(documents(spark, [])).count() == 0
