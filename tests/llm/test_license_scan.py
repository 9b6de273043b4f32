import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.llm import jobs
from ingot.llm.license_scan import align_in_band, load_bundled_templates, scan_licenses
from tests.llm.corpus import index_by_id, documents, apply_random_edits, generate_text
from tests.support import load_cached_tables, get_query_plan

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "All-Rights-Reserved": "All rights reserved",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def plain(template):
    return re.sub(r"[\[\]]", "", template)


def licenses(row):
    return [match["license"] for match in row["matches"]]


@settings(deadline=None)
@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, template_word in enumerate(template):
        for j, doc_word in enumerate(words):
            diagonal = scores[i, j] + (2 if template_word == doc_word else -1)
            scores[i + 1, j + 1] = max(
                diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1, 0
            )
    score, alignment = align_in_band(np.array(template), np.array(words), 0, 12)
    assert score == scores.max() <= 2 * len(alignment)
    assert all(template[i] == words[j] for i, j in alignment.items())


def test_sample_matches_substring_search(spark, sample_dir):
    actual = index_by_id(jobs.document_licenses(spark, sample_dir))
    for row in load_cached_tables(sample_dir)["documents"]:
        text = re.sub(r"\W+", " ", row.text.lower())
        expected = [
            license_id
            for license_id, notice in NOTICES.items()
            if re.sub(r"\W+", " ", notice.lower()) in text
        ]
        assert actual[row.doc_id]["licenses"] == sorted(expected)
    assert any(row["licenses"] for row in actual.values())


def test_each_template_matches_only_its_own_license(spark):
    templates = [
        (license_id, text)
        for license_id, variants in load_bundled_templates().items()
        for text in variants.values()
    ]
    rows = [
        (n, f"{generate_text(n, 40)}\n{plain(t)} {generate_text(-n, 9)}")
        for n, (_, t) in enumerate(templates)
    ]
    actual = index_by_id(scan_licenses(documents(spark, rows)))
    for (doc_id, text), (license_id, template) in zip(rows, templates):
        (match,) = actual[doc_id]["matches"]
        assert (match["license"], match["coverage"]) == (license_id, 1)
        assert text[match["start"] : match["end"]] == plain(template).rstrip("./")


def test_reports_coverage_and_spans_for_modified_texts(spark):
    mit_text = load_bundled_templates()["MIT"]["text"]
    edited_text = f"Größe {apply_random_edits(mit_text, 3, 12).upper()}"
    non_matches = [
        "Released under the Nonesuch License.",
        "Licensed under CC BY-XY 4.0",
        mit_text[:300],
    ]
    actual = index_by_id(
        scan_licenses(
            documents(spark, enumerate([edited_text, mit_text[:800], *non_matches]))
        )
    )
    (fuzzy,), (partial,) = actual[0]["matches"], actual[1]["matches"]
    assert 0.9 < fuzzy["coverage"] < 1 and 0.7 < partial["coverage"] < 0.85
    span_texts = [edited_text[span["start"] : span["end"]] for span in fuzzy["spans"]]
    assert (
        len(span_texts) > 3
        and span_texts[0].startswith("PERMISSION")
        and "X3Y" not in "".join(span_texts)
    )
    assert not any(actual[n]["matches"] for n in (2, 3, 4))


def test_match_does_not_require_exact_word_trigram(spark):
    # The shortened notices and the corrupted text are synthetic test data.
    words = re.findall(r"\w+", load_bundled_templates()["MIT"]["text"])
    corrupted = " ".join("blot" if n % 3 == 2 else word for n, word in enumerate(words))
    texts = [
        "Released under MIT License",
        "Licensed under MIT License",
        corrupted,
        "A MIT License",
    ]
    actual = index_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert [licenses(actual[n]) for n in range(4)] == [["MIT"], ["MIT"], ["MIT"], []]
    coverages = [actual[n]["matches"][0]["coverage"] for n in range(3)]
    assert coverages == pytest.approx([0.8, 0.8, 2 / 3], abs=0.01)


def test_handles_edge_cases(spark):
    long_text = f"{generate_text(0, 150_000)} {NOTICES['MIT']}"
    repeated_notice = "All rights reserved. " * 2
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, repeated_notice),
        (4, repeated_notice),
        (None, NOTICES["GPL-3.0"]),
    ]
    actual = (
        scan_licenses(documents(spark, rows)).orderBy("doc_id").toArrow().to_pylist()
    )
    repeated_ids = ["All-Rights-Reserved"] * 2
    assert list(map(licenses, actual)) == [
        ["GPL-3.0"],
        [],
        [],
        ["MIT"],
        repeated_ids,
        repeated_ids,
    ]
    assert actual[3]["matches"][0]["end"] == len(long_text)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scan_breaks_ties_by_template_order_and_avoids_shuffle(spark):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "'free for all to use' AS text")
    result_df = scan_licenses(
        docs_df, dict.fromkeys("BA", {"notice": "Free for all to use"})
    )
    assert licenses(index_by_id(result_df)[0]) == [
        "B"
    ] and "Exchange" not in get_query_plan(result_df)
    with pytest.raises(ValueError, match="under 3 words"):
        scan_licenses(docs_df, {"A": {"notice": "Too short"}})
