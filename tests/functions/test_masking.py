"""Tests for masking and redaction. All card numbers, keys and credentials are synthetic."""

import hashlib
import hmac

import pytest
from pyspark.sql.functions import col, lit

from ingot.errors import DefinitionError
from ingot.functions.masking import MASK_PATTERNS, matches_mask_format, mask
from ingot.functions.redaction import redact, sanitize_error_message
from tests.support import get_query_plan, collect_rows

VALUES = [None, "", "1234", "12345", " 4000 0000 0000 0002", "𝒜𝒜𝒜𝒜𝒜\n"]


@pytest.fixture
def values(spark):
    return spark.createDataFrame([(value,) for value in VALUES], "value string")


def test_partial_mask_reveals_only_suffix_of_longer_values(values):
    masked = [
        text for (text,) in collect_rows(values.select(mask(col("value"), "partial")))
    ]
    assert masked == [None, "", "****", "*2345", "*" * 16 + "0002", "**𝒜𝒜𝒜\n"]


@pytest.mark.parametrize("key", ["short", "long" * 20])
def test_tokenize_matches_standard_hmac(values, key):
    hex_to_letters = str.maketrans("0123456789abcdef", "BCDFGHJKLMNPQRST")
    digests = (
        hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest()
        for v in VALUES[1:]
    )
    expected = [(f"tok_{digest[:32].translate(hex_to_letters)}",) for digest in digests]
    assert collect_rows(values.select(mask(col("value"), "tokenize", key))) == [
        (None,),
        *expected,
    ]


def test_query_plan_does_not_expose_token_key(values):
    plan = get_query_plan(
        values.select(mask(col("value"), "tokenize", "k").alias("token"))
    )
    assert "3636363636" not in plan and "5C5C5C5C5C" not in plan


def test_tokenize_requires_key(spark):
    with pytest.raises(DefinitionError, match="token key"):
        mask(col("value"), "tokenize")


@pytest.mark.parametrize("policy", MASK_PATTERNS)
def test_mask_format_matches_masked_but_not_raw_values(values, policy):
    matches_df = values.where("value != ''").select(
        matches_mask_format(mask(col("value"), policy, "key"), policy),
        matches_mask_format("value", policy),
    )
    assert set(collect_rows(matches_df)) == {(True, False)}


def test_error_message_sanitization_matches_strict_redaction(spark):
    message = "Login to mssql+odbc://app:one@db failed; PWD=two; token = 'three four'"
    expected = "Login to mssql+odbc://app:?@db failed; PWD=?; token = ?"
    expected = expected.replace("?", "***REDACTED***")
    assert sanitize_error_message(ValueError(message)) == expected
    assert collect_rows(spark.range(1).select(redact(lit(message), strict=True))) == [
        (expected,)
    ]


def test_error_message_is_redacted_before_truncation():
    message = sanitize_error_message("x" * 1980 + " postgres://app:secret-part@db")
    assert len(message) == 2000 and "sec" not in message
