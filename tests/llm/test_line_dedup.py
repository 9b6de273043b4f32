from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ingot.llm import jobs
from ingot.llm.line_dedup import patience_diff, remove_repeated_lines
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import load_cached_tables

ITEMS = st.lists(st.integers(0, 7), max_size=14)


def lines(*seeds):
    return "\n".join(
        seed if isinstance(seed, str) else generate_text(seed, 12) for seed in seeds
    )


def run_line_dedup(spark, rows, **kwargs):
    rows_by_id = index_by_id(remove_repeated_lines(documents(spark, rows), **kwargs))
    return {doc_id: row["text"] for doc_id, row in rows_by_id.items()}


@given(ITEMS, ITEMS)
def test_aligned_items_are_equal_and_in_order(left, right):
    alignment = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in alignment)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(alignment))


@given(st.permutations(range(9)))
def test_unique_items_align_as_longest_common_subsequence(permutation):
    lcs_lengths = []
    for item in permutation:
        lcs_lengths.append(
            1
            + max(
                (n for n, prev in zip(lcs_lengths, permutation) if prev < item),
                default=0,
            )
        )
    assert len(patience_diff(permutation, range(9))) == max(lcs_lengths)


def test_repeated_items_align_between_unique_anchors():
    assert patience_diff("x-a--b-y", "z-a--b-w") == [(n, n) for n in range(1, 7)]


def test_sample_matches_brute_force_pairwise_alignment(spark, sample_dir):
    docs = {
        row.doc_id: row.text.split("\n")
        for row in load_cached_tables(sample_dir)["documents"]
    }
    doc_ids_by_line = defaultdict(set)
    expected = defaultdict(set)
    for doc_id, doc_lines in docs.items():
        for line in doc_lines:
            doc_ids_by_line[line].add(doc_id)
    for doc_id, doc_lines in docs.items():
        for source_id in {
            other_id
            for line in doc_lines
            for other_id in doc_ids_by_line[line]
            if other_id < doc_id
        }:
            alignment = dict(patience_diff(doc_lines, docs[source_id]))
            runs = groupby(
                range(len(doc_lines)),
                lambda i: alignment[i] - i if i in alignment else None,
            )
            for block in (list(run) for offset, run in runs if offset is not None):
                if (
                    len(block) == len(doc_lines)
                    or sum(len(doc_lines[i]) for i in block) >= 50
                ):
                    expected[doc_id].update(block)
    actual = index_by_id(jobs.deduplicate_document_lines(spark, sample_dir))
    assert expected and actual.keys() == docs.keys()
    for doc_id, doc_lines in docs.items():
        assert (actual[doc_id]["removed_lines"], actual[doc_id]["n_lines"]) == (
            sorted(expected[doc_id]),
            len(doc_lines),
        )
        assert actual[doc_id]["text"] == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in expected[doc_id]
        )


def test_removes_duplicate_blocks_from_later_documents_but_keeps_short_matches(spark):
    footer = "This footer stands below every page of the site, and says nothing."
    texts = {
        1: lines(1, 2, "", "}", 3, 4, "Yes."),
        2: lines(10, f"  {lines(2)}\r", "", "}", 3, 11, "Yes.", 12),
        3: lines(20, 10, 21, 4),
        **{n: lines(n, footer) for n in range(30, 40)},
        **{n: lines(n, 5, 6, 7, 8) for n in range(40, 50)},
        **dict.fromkeys(range(50, 60), "A short copy"),
    }
    deduplicated = {2: lines(10, 11, "Yes.", 12), 3: lines(20, 21)}
    deduplicated |= {n: lines(n) for n in range(31, 40)}
    deduplicated |= {n: lines(n) for n in range(41, 50)} | dict.fromkeys(
        range(51, 60), ""
    )
    assert run_line_dedup(spark, texts.items(), rare=4) == texts | deduplicated


@pytest.mark.parametrize("holders", [3, 17, 40])
def test_removes_duplicate_block_regardless_of_document_frequency(spark, holders):
    block = [
        "",
        "Home and garden tools",
        "",
        "Terms of delivery",
        "Write to our shop",
        "Top",
        "",
    ]
    texts = {n: lines(n, line, -n - 0.5) for n, line in enumerate(block)}
    texts |= {n: lines(n, *block, n + 0.5) for n in range(100, 100 + holders)}
    texts |= {200: lines(*block[3:5]), 201: lines(201, *block[3:5])}
    deduplicated = {n: lines(n, n + 0.5) for n in range(101, 100 + holders)} | {200: ""}
    assert run_line_dedup(spark, texts.items()) == texts | deduplicated


def test_removes_frequent_block_even_if_first_document_does_not_align(spark):
    texts = {0: lines(1, 2, 3, 2, 4)} | {n: lines(n, 2, n + 0.5) for n in range(10, 30)}
    deduplicated = {n: lines(n, n + 0.5) for n in range(10, 30)}
    assert run_line_dedup(spark, texts.items()) == texts | deduplicated


def test_handles_edge_cases(spark):
    long_text = lines(*range(100, 20_000))
    texts = {
        1: None,
        2: None,
        3: "",
        4: "",
        5: "\n \n",
        6: "\n \n",
        7: lines(1, 1),
        8: long_text,
    }
    rows = [
        *texts.items(),
        (9, lines(long_text, "new")),
        (7, lines(1, 1)),
        (7, None),
        (None, lines(2)),
    ]
    assert run_line_dedup(spark, [*rows, (10, lines(2))]) == texts | {
        9: "new",
        10: lines(2),
    }
    assert run_line_dedup(spark, []) == {}
