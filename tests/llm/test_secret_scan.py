"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ingot.llm import secret_scan
from ingot.llm.secret_features import FeatureExtractor, cues
from tests.llm.corpus import documents, generate_text
from tests.support import get_query_plan, collect_rows

FINDINGS = "path string, before string, value string, after string, is_secret boolean"
DICTIONARY = (
    "change your password here example value please insert default sample".split()
)
MADE_UP_KEY = "q7Lm2Xv9Rt4Kp8Zw3Nc6Hy1B"


def make_labelled_findings(seed, count):
    """Generate secrets and false positives, each identifiable by value, context or path alone."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        length = rng.randint(20, 30)
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        placeholder = "".join(word.title() for word in rng.choices(DICTIONARY, k=4))
        prefix = rng.choice(["token = ", "password: ", ""])
        rows.append((rng.choice(["app/main.py", None]), prefix, key, "", True))
        false_positives = [
            ("app/main.py", prefix, placeholder),
            ("", "commit ", key),
            ("tests/main.py", prefix, key),
        ]
        rows.append((*rng.choice(false_positives), "", False))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, None, None, True),
        ("a", "b", "unlabelled", "c", None),
    ]
    findings_df = spark.createDataFrame(
        make_labelled_findings(0, 400) + edge_case_rows, FINDINGS
    )
    return secret_scan.train_secret_filter(findings_df, DICTIONARY, max_findings=600)


def test_held_out_accuracy_in_session_with_observed_metrics(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    predictions = model.judge(
        spark.createDataFrame(make_labelled_findings(1, 200), FINDINGS)
    ).collect()
    assert sum(
        (row.probability >= 0.5) == row.is_secret for row in predictions
    ) >= 0.97 * len(predictions)


def test_candidates_include_offsets_and_context(spark):
    text = f'é😀 first\nDB_PASSWORD = "hunter2x"; see db://app:s3cr3t@host\n{MADE_UP_KEY} key=abc'
    candidates_df = secret_scan.find_candidates(
        documents(spark, [(0, "x\ny"), (1, text)], 1), "path"
    )
    rows = candidates_df.orderBy("start").collect()
    expected = (
        ("assignment", "hunter2x"),
        ("url_password", "s3cr3t"),
        ("long_token", MADE_UP_KEY),
    )
    assert tuple((row.kind, row.value) for row in rows) == expected
    assert all(
        text[row.start : row.end] == row.value and row.path == "extra" for row in rows
    )
    assert (rows[0].before, rows[2].after) == ('DB_PASSWORD = "', " key=abc")


def test_scan_distinguishes_secrets_from_false_positives(spark, model):
    rows = [
        (1, f"token = {MADE_UP_KEY}", "app/main.py"),
        (2, f"token = {MADE_UP_KEY}", "tests/main.py"),
        (3, f"commit {MADE_UP_KEY}", None),
        (4, "token = PleaseInsertYourValue", "app/main.py"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, file string")
    findings_df = secret_scan.scan_secrets(docs_df, model, "file")
    assert dict(collect_rows(findings_df["doc_id", "is_secret"])) == {
        1: True,
        2: False,
        3: False,
        4: False,
    }
    assert MADE_UP_KEY not in str(
        collect_rows(findings_df)
    ) and "Exchange" not in get_query_plan(findings_df)


def test_handles_edge_cases(spark, model):
    secret_text = f"password: {MADE_UP_KEY}"
    long_text = f"{generate_text(0, 150_000)} {secret_text}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, secret_text),
        (4, secret_text),
        (None, secret_text),
    ]
    findings_df = secret_scan.scan_secrets(
        documents(spark, rows), model, "source"
    ).orderBy("doc_id")
    end_offsets = [
        (None, len(secret_text)),
        (3, len(long_text)),
        (4, len(secret_text)),
        (4, len(secret_text)),
    ]
    assert collect_rows(findings_df.where("is_secret")["doc_id", "end"]) == end_offsets
    assert secret_scan.scan_secrets(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="Training needs"):
        secret_scan.train_secret_filter(spark.createDataFrame([], FINDINGS), [])


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = documents(
        spark, enumerate(["The cat, the dog.", "a cat 123 the\nzebra año", None])
    )
    assert secret_scan.build_corpus_dictionary(docs_df, 3) == ["the", "cat", "dog"]
    assert secret_scan.build_corpus_dictionary(documents(spark, [])) == []


def test_dictionary_coverage_and_context_features():
    assert (
        FeatureExtractor(["pass", "sword", "here"], []).covered("xpassword9here") == 12
    )
    expected = {
        "path:tests",
        "before:api",
        "before:key",
        "last:key",
        "sign:=",
        "after:now",
    }
    assert cues("Tests", "apiKey=", " now") == expected
