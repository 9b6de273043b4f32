from random import Random

import pytest
from pyspark.sql.functions import desc, expr

from ingot.operators import unique_names as naming
from ingot.operators.ordered import (
    with_global_row_number,
    with_running_aggregates,
    running_count,
    running_max,
)
from ingot.operators.unique_names import assign_unique_names
from tests.brute_force.values import group_by, deduplicate_names
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def several_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("cut", ["none", "by_block", "by_range"])
def test_running_aggregates_are_independent_of_partitioning(spark, cut):
    rng = Random(5)
    keys = rng.choices(["hot", "hot", "cold", None], k=300)
    rows = [
        (key, i, rng.choice([None, rng.randint(0, i)])) for i, key in enumerate(keys)
    ]
    expected = [
        (
            *row,
            count,
            max((v for *_, v in group[:count] if v is not None), default=None),
        )
        for group in group_by(rows, lambda row: row[0]).values()
        for count, row in enumerate(group, 1)
    ]
    options = {
        "by_block": {"block": expr("at DIV 17")},
        "by_range": {"large_group": 10},
    }
    aggregates = {"count": running_count(), "greatest": running_max("value")}
    df = spark.createDataFrame(rows[::-1], "key string, at int, value int")
    assert_same_rows(
        with_running_aggregates(
            df, ["key"], ["at"], aggregates, **options.get(cut, {})
        ),
        expected,
    )


@pytest.mark.parametrize("size", [0, 500])
def test_rows_are_numbered_across_partitions(spark, size):
    numbered_df = with_global_row_number(spark.range(size), [desc("id")], "position")
    assert_same_rows(numbered_df, [(value, size - value) for value in range(size)])


@pytest.mark.parametrize("large_group", [1000, 5])
def test_unique_names_are_assigned_in_order(spark, large_group):
    rng = Random(9)
    base_names = ["a"] * 8 + [
        "a_2",
        "a_2",
        "a_3",
        "a_2_2",
        "a_7",
        "a_02",
        "a_1",
        "b",
        "",
        "_2",
    ]
    rows = [(rng.choice([0, 0, i % 40]), i, rng.choice(base_names)) for i in range(600)]
    expected = [
        (*row, name)
        for group in group_by(rows, lambda row: row[0]).values()
        for row, name in zip(
            group, deduplicate_names(base for *_, base in group), strict=True
        )
    ]
    df = spark.createDataFrame(rows[::-1], "scope int, at int, base string")
    assert_same_rows(
        assign_unique_names(df, ["scope"], ["at"], "base", "name", large_group),
        expected,
    )


def test_out_of_range_suffix_does_not_force_sequential_assignment(spark, monkeypatch):
    sequential_row_counts = []
    assign_sequentially = naming._claim_in_turn

    def assignment_spy(df, *args):
        sequential_row_counts.append(df.count())
        return assign_sequentially(df, *args)

    monkeypatch.setattr(naming, "_claim_in_turn", assignment_spy)
    base_names = ["a_999999999", "a_3", *["a"] * 200]
    rows = [(0, i, base) for i, base in enumerate(base_names)]
    input_df = spark.createDataFrame(rows, "scope int, at int, base string")
    named_df = assign_unique_names(
        input_df, ["scope"], ["at"], "base", "name", large_group=5
    )
    assert_same_rows(
        named_df.select("at", "name"), enumerate(deduplicate_names(base_names))
    )
    assert sequential_row_counts == [5]
