"""Tests for foreign key and uniqueness checks. All keys, including malformed ones, are synthetic."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ingot.quality.blocks import build_key_blocks
from ingot.quality.checks import parse_checks
from ingot.quality.keys import find_orphan_keys
from ingot.quality.rules import evaluate_checks
from tests.support import (
    NOW,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    count_shuffled_rows,
)

TIME_FORMAT = "yyyyMMddHHmm"
CHECKS = parse_checks(
    [
        "id_unique",
        "primary_key_unique",
        {"name": "at_format_check", "time_format": TIME_FORMAT},
    ],
    ["meter", "at"],
)


def readings(spark, step):
    """Return 10,000 readings with ids and hours ``step`` apart; the first 2,000 are identical."""
    ids_df = spark.range(10_000, numPartitions=4).selectExpr(
        f"greatest(id, 1999) * {step} AS id"
    )
    timestamp_expr = "timestampadd(HOUR, id, timestamp_ntz'2000-01-01')"
    return ids_df.selectExpr(
        "id", "'m' AS meter", f"left(translate({timestamp_expr}, '-: ', ''), 12) at"
    )


def test_aggregates_child_rows_before_join_when_parent_size_is_underestimated(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    # The parent table is well below the broadcast threshold on disk but well above it in memory.
    parent_df = spark.range(2_000, numPartitions=1).selectExpr(
        "lpad(id, 100, '0') AS key"
    )
    parent_df.write.parquet(parent_path := str(tmp_path / "parents"))
    child_df = spark.range(50_000).selectExpr("lpad(1996 + id % 5, 100, '0') AS key")
    orphans_df = find_orphan_keys(
        child_df, ["key"], spark.read.parquet(parent_path), ["key"]
    )
    assert max(count_shuffled_rows(orphans_df)) == 2_000
    assert_same_rows(orphans_df, [("2000".zfill(100), 10_000)])


def test_orphan_detection_ignores_child_and_parent_keys_with_nulls(spark):
    rows = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 2, 3),
        ("", 1, 4),
        (None, 1, 5),
        ("a", None, 6),
    ]
    child_df = spark.createDataFrame(rows, "name string, part int, id int")
    parent_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", None), (None, 1)], "n string, p int"
    )
    orphans_df = find_orphan_keys(
        child_df, ["name", "part"], parent_df, ["n", "p"], F.min("id")
    )
    assert_same_rows(orphans_df, [("a", 2, 2, 2), ("", 1, 1, 4)])
    assert_same_rows(
        find_orphan_keys(child_df, ["name"], parent_df.limit(0), ["n"]),
        [("a", 4), ("", 1)],
    )


def test_dense_keys_are_grouped_into_blocks_to_reduce_shuffle(spark):
    results_df = evaluate_checks(readings(spark, step=1), CHECKS, NOW)
    assert sum(count_shuffled_rows(results_df)) < 1_000
    assert sorted(row.failed_rows for row in results_df.collect()) == [0, 2_000, 2_000]


def test_sparse_keys_are_counted_without_blocks(spark):
    results_df = evaluate_checks(readings(spark, step=25), CHECKS, NOW)
    assert "block_0" not in get_query_plan(results_df)
    assert sorted(row.failed_rows for row in results_df.collect()) == [0, 2_000, 2_000]


TIMES = ["202601010000", "202601010001", "202601010100", "202601012300", "202601022300"]
MALFORMED_TIMES = [
    f"20260101{suffix}"
    for suffix in ("HH00", "2400", " 100", "+100", "0,00", "1", "01", "")
]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [*TIMES, *MALFORMED_TIMES, "", "ü02601010100", "202601010100 "]),
        (
            "bigint",
            [-(2**63), 1 - 2**63, -17, -16, -1, 0, 1, 15, 16, 2**63 - 2, 2**63 - 1],
        ),
        ("tinyint", [-128, -1, 0, 127]),
    ],
)
def test_edge_case_keys_do_not_collide_in_blocks(spark, kind, values):
    keys = list(product(["a", "b", "", None], [None, *values]))
    for rows in (keys, [key for i, key in enumerate(keys) for _ in range(1 + i % 3)]):
        df = spark.createDataFrame(rows, f"place string, `a.b` {kind}")
        duplicate_counts_df = build_key_blocks(
            df, df.columns, {"a.b": TIME_FORMAT}
        ).repeats(df)
        expected = sum(
            n for key, n in Counter(rows).items() if n > 1 and None not in key
        )
        assert sum(n for (n,) in collect_rows(duplicate_counts_df)) == expected


@pytest.mark.parametrize("size", [0, 3])
def test_uniqueness_checks_pass_for_null_keys_and_empty_input(spark, size):
    df = spark.createDataFrame(
        [(None, None, None)] * size, "id bigint, meter string, at string"
    )
    assert_same_rows(
        evaluate_checks(df, CHECKS, NOW),
        [(check.name, 0, size, True) for check in CHECKS],
    )
