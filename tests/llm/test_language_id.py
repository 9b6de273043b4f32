import math
import re
import zlib
from collections import Counter

import pytest

from ingot.llm import jobs
from ingot.llm.language_id import BUCKET_BITS, filter_by_language, train_language_model
from tests.llm.corpus import index_by_id, documents, generate_text
from tests.support import load_cached_tables

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "αβγδ語"}


def predict_languages(spark, model, texts):
    docs_df = documents(spark, enumerate(texts))
    predictions = index_by_id(
        docs_df.select("doc_id", model.predict(spark, "text").alias("guess"))
    )
    return [
        tuple(predictions[doc_id]["guess"].values()) for doc_id in range(len(texts))
    ]


def ngrams(text):
    padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    grams = (
        padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "abc", None),
        (2, "123", "no letters"),
        rows[0],
    ]
    return train_language_model(documents(spark, rows + edge_case_rows))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    actual = index_by_id(jobs.predict_document_languages(spark, sample_dir))
    rows = load_cached_tables(sample_dir)["documents"]
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0]
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == {
        row.doc_id for row in held_out
    }
    assert sum(actual[r.doc_id]["lang_pred"] == r.lang for r in held_out) >= 0.97 * len(
        held_out
    )
    assert len(actual) == len(rows) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )


def test_scores_match_reference_naive_bayes(spark):
    rows = [
        (1, "The cat, the hat", "en"),
        (2, "that bat", "en"),
        (3, "Der Hut hat 3 Ecken", "de"),
    ]
    log_probs = {}
    for language, prior in (("en", 2 / 3), ("de", 1 / 3)):
        counts = Counter(
            gram for row in rows if row[2] == language for gram in ngrams(row[1])
        )
        total = counts.total() + 0.1 * 2**BUCKET_BITS
        likelihoods = [(counts[gram] + 0.1) / total for gram in ngrams("A hat!")]
        log_probs[language] = math.log(prior) + sum(map(math.log, likelihoods))
    expected = 1 / (1 + math.exp((log_probs["de"] - log_probs["en"]) / 10))
    actual = predict_languages(
        spark, train_language_model(documents(spark, rows, 1)), ["A hat!"] * 5
    )
    assert actual == [("en", pytest.approx(expected, rel=1e-5))] * 5


def test_handles_edge_cases(spark, model):
    long_text = f"{generate_text(0, 10_000, ALPHABETS['aa'])} {generate_text(0, 100_000, ALPHABETS['bb'])}"
    actual = predict_languages(
        spark, model, [None, "", "12 + 3 😀", "ABBA CAB", "語γ", long_text]
    )
    assert model.languages == ("aa", "bb", "cc") and actual[:3] == [("und", 0)] * 3
    assert [language for language, _ in actual[3:]] == ["aa", "cc", "bb"]
    assert predict_languages(spark, model, []) == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("yy", 0.5)]
    assert predict_languages(
        spark, train_language_model(documents(spark, [])), ["same"]
    ) == [("und", 0)]


def test_filter_drops_low_confidence_texts_and_unselected_languages(spark, model):
    texts = [
        generate_text(9, 20, ALPHABETS["aa"]),
        generate_text(9, 20, ALPHABETS["bb"]),
        "e",
        None,
        "42",
    ]
    docs_df = documents(spark, enumerate(texts))
    assert index_by_id(filter_by_language(docs_df, model)).keys() == {0, 1}
    assert index_by_id(filter_by_language(docs_df, model, languages=["bb"])) == {
        1: index_by_id(docs_df)[1]
    }
