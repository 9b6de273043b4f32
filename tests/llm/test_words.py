import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm import arrays
from ingot.llm.words import Hashes, word_counts, word_hashes, word_spans
from tests.llm.corpus import brute_force_components, tokenize

TEXTS = st.lists(st.none() | st.text("abAé É\t\n. 語😀", max_size=60), max_size=6)
no_deadline = settings(deadline=None)


@no_deadline
@given(TEXTS)
def test_hashes_match_iff_words_match_ignoring_case(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    result = word_hashes(column)
    expected = [tokenize((text or "").lower()) for text in texts]
    assert (
        list(word_counts(column))
        == list(np.diff(result.bounds))
        == list(map(len, expected))
    )
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(result.values))
        == len(set(zip(all_words, result.values)))
    )


@no_deadline
@given(st.text("ab1é語 .,«“\n", max_size=40))
def test_word_spans_use_character_offsets(text):
    for punctuation, expected in (
        (True, tokenize(text)),
        (False, re.findall(r"\w+", text)),
    ):
        assert [text[a:b] for a, b in zip(*word_spans(text, punctuation))] == expected


@no_deadline
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=20), max_size=4), st.integers(1, 7)
)
def test_winnowing_selects_first_minimum_per_window(rows, window_size):
    values = np.array([value << 32 for row in rows for value in row], np.uint64)
    offsets = arrays.lengths_to_offsets([len(row) for row in rows])
    expected = {
        start + int(values[start : start + window_size].argmin())
        for row_start, row_end in zip(offsets, offsets[1:])
        for start in range(row_start, row_end - window_size + 1)
    }
    assert list(Hashes(values, offsets).winnow(window_size)) == sorted(expected)


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_labels_connected_components_with_min_node_id(edges):
    expected = brute_force_components(
        range(15), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    result = arrays.label_components(15, *np.array(edges, int).reshape(-1, 2).T)
    assert list(result) == [root for root, _ in expected.values()]


@no_deadline
@given(st.lists(st.integers(0, 4), max_size=15).map(sorted))
def test_pairs_in_runs(keys):
    result = [
        pair
        for index_arrays in arrays.iter_pairs_in_runs(np.array(keys))
        for pair in zip(*index_arrays)
    ]
    pairs = combinations(range(len(keys)), 2)
    assert sorted(result) == [(a, b) for a, b in pairs if keys[a] == keys[b]]
