import pytest
from pyspark.sql.functions import count_distinct, expr

from ingot.operators.expand import flat_map_column
from ingot.operators.keyed import with_column_computed_once, latest, lookup_join
from ingot.operators.repeats import split_duplicate_candidates
from tests.support import assert_same_rows, get_query_plan, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_latest_aggregates_before_shuffle_and_ranks_nulls_lowest(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "key string, at int, id int")
    latest_df = latest(df, ["key"], ["at", "id"])
    assert_same_rows(latest_df, [("a", 1, 2), (None, None, 3)])
    assert "partial_max_by" in get_query_plan(latest_df)


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(NO_BROADCAST)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(("max_broadcast", "is_broadcast"), [(2, True), (1, False)])
def test_duplicate_keys_are_broadcast_only_within_limit(
    spark, configure, max_broadcast, is_broadcast
):
    configure(NO_BROADCAST)
    rows = [("a", 1), ("a", 2), (None, 3), (None, 3), ("b", 4)]
    df = spark.createDataFrame(rows, "key string, id int")
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"], max_broadcast)
    assert_same_rows(unique_df, rows[4:] if is_broadcast else [])
    assert_same_rows(candidates_df, rows[:4] if is_broadcast else rows)
    assert ("BroadcastHashJoin" in get_query_plan(unique_df)) == is_broadcast


@pytest.mark.parametrize("size", [0, 3])
def test_unique_keys_produce_no_duplicate_candidates(spark, size):
    unique_df, candidates_df = split_duplicate_candidates(spark.range(size), ["id"])
    assert (unique_df.count(), candidates_df.count()) == (size, 0)


def test_filter_does_not_recompute_expensive_column(spark):
    df = with_column_computed_once(spark.range(3), "digest", expr("md5(string(id))"))
    assert get_query_plan(df.where("digest LIKE 'c%'")).count("md5") == 1


def test_flat_map_column_emits_zero_or_more_rows_per_value(spark):
    sizes_df = spark.createDataFrame(
        [("none", 0), ("many", 40_000), ("one", 1)], "name string, n int"
    )
    expanded_df = flat_map_column(
        sizes_df,
        "n",
        lambda n: ((i, "\ud800") for i in range(n)),
        "at int, text string",
    )
    counts_df = expanded_df.groupBy("name", "text").agg(count_distinct("at"))
    assert sorted(collect_rows(counts_df)) == [("many", "?", 40_000), ("one", "?", 1)]
