from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingot.functions.names import field_name, normalize_header, normalize_names
from tests.brute_force.values import base_name, deduplicate_names
from tests.odd_tables import NAMES
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["Customer ID", "Customer-Name"], ["customer_id", "customer_name"]),
        ([" A ", "A", "!!!"], ["a", "a_2", "unnamed_column"]),
        (["A", "a", "A 2"], ["a", "a_2", "a_2_2"]),
        (["a_2", "a", "a"], ["a_2", "a", "a_3"]),
        (["Größe (kWh)", "loadTs"], ["gre_kwh", "loadts"]),
    ],
)
def test_normalizes_names_to_unique_snake_case(names, expected):
    assert normalize_names(names) == expected


@settings(database=None)
@given(st.lists(st.text("aA2 _-é!\u00a0", max_size=5)))
def test_name_normalization_deduplicates_and_is_idempotent(names):
    normalized = normalize_names(names)
    assert normalized == deduplicate_names(map(base_name, names))
    assert normalize_names(normalized) == normalized


def test_normalize_header_matches_normalize_names(spark):
    rng = Random(1)
    headers = [rng.choices(NAMES, k=i % 9) for i in range(100)]
    df = spark.createDataFrame(
        [(header,) for header in headers], "header array<string>"
    )
    assert collect_rows(df.select(normalize_header("header"))) == [
        (normalize_names(h),) for h in headers
    ]


def test_field_name_splits_json_keys_on_camel_case_and_dots():
    assert field_name(["modelRun", "bandMW", "p.90Low"]) == "model_run_band_mw_p_90_low"
