from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from ingot.functions.times import to_iso_string, to_utc_date
from ingot.functions.values import DECLARED_TYPES, convert, parse
from tests.brute_force.values import typed
from tests.odd_tables import FLAGS, NUMBERS, TIMES
from tests.support import assert_same_rows, collect_rows


def string_combinations(*parts):
    return ["".join(combination) for combination in product(*parts)]


def test_parse_matches_reference_implementation(spark):
    numbers = string_combinations(
        ["", "+", "-", "\u2003", "--"],
        ["", "0", "12", "9223372036854775807", "0" * 30 + "5"],
        ["", ".", ".0", ".50", "." + "0" * 25 + "1"],
        ["", "e0", "E+2", "e-1", "e-40", "e", "f", "\n"],
    )
    malformed_times = ["T23:59:59.1234567", "t10:00", "T10:60", "T1:00"]
    timestamps = string_combinations(
        [
            "2024-02-29",
            "2026-02-29",
            "2026-03-08",
            "1899-12-31",
            "2026-13-01",
            " 2026-11-01",
        ],
        ["", "T02:30", " 01:30:59", "T23:59:59.5", *malformed_times],
        ["", "Z", "+05:30", "-11:00", "+0530", " UTC", "z", "\u00a0"],
    )
    inputs = [*numbers, *timestamps, *NUMBERS, *TIMES, *FLAGS, "t", "F", "yeſ"]
    parsed_columns = [
        parse("text", data_type).alias(data_type) for data_type in DECLARED_TYPES
    ]
    assert_same_rows(
        spark.createDataFrame([(text,) for text in inputs], "text string").select(
            *parsed_columns
        ),
        [
            tuple(typed(text, data_type) for data_type in DECLARED_TYPES)
            for text in inputs
        ],
    )


@pytest.mark.parametrize(
    ("value", "declared_type", "expected"),
    [
        ("7Y", "integer", 7),
        ("1001", "string", "1001"),
        ("2.0D", "bigint", 2),
        ("2.5D", "bigint", None),
        ("12.3400BD", "decimal", 12.34),
        ("true", "integer", 1),
        ("1", "boolean", True),
        ("2", "boolean", None),
        ("date'2026-03-08'", "timestamp", datetime(2026, 3, 8, tzinfo=UTC)),
        (
            "timestamp_ntz'2026-03-08 02:30'",
            "timestamp",
            datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
        ),
        ("timestamp'2026-03-08 02:30:00Z'", "date", date(2026, 3, 8)),
        (
            "timestamp'2026-03-08 02:30:00.25Z'",
            "string",
            "2026-03-08T02:30:00.250000+00:00",
        ),
    ],
)
def test_converts_typed_values_to_declared_type(spark, value, declared_type, expected):
    df = spark.sql(f"SELECT {value} AS value")
    converted = convert(col("value"), df.schema["value"].dataType, declared_type)
    assert collect_rows(df.select(converted)) == [(expected,)]


def test_pre_epoch_timestamps_preserve_utc_date(spark):
    df = spark.sql("SELECT timestamp'1969-12-31 23:59:59.999999Z' AS at")
    assert collect_rows(df.select(to_utc_date("at"), to_iso_string("at"))) == [
        (date(1969, 12, 31), "1969-12-31T23:59:59.999999+00:00")
    ]
