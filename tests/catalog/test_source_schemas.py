import json
import random
from datetime import timedelta
from itertools import pairwise, product

import pytest
from pyspark.sql import Row

from ingot.catalog.documents import definitions
from ingot.catalog.source_schemas import capture_schema_snapshot, detect_schema_drift
from tests.brute_force.schemas import classify_column_change
from tests.brute_force.values import group_by
from tests.support import NOW, assert_same_rows, document, count_shuffled_rows

REPORTED_SCHEMA = (
    "TABLE_SCHEMA string, TABLE_NAME string, ORDINAL_POSITION bigint, COLUMN_NAME string, "
    "DATA_TYPE string, IS_NULLABLE string"
)
CAPTURED_SCHEMA = (
    "row_id bigint, object_id string, captured_at timestamp, column_name string, "
    "type_name string, is_nullable boolean"
)
CapturedColumn = Row(
    "row_id", "object_id", "captured_at", "column_name", "type_name", "is_nullable"
)


@pytest.fixture
def undefined(spark):
    schema = "object_id string, schema_policy struct<allow_schema_evolution boolean>"
    return spark.createDataFrame([], schema)


def make_capture_history(spark, object_id_expr):
    """Build 10,000 snapshot rows for 2,000 columns; one column changes type in its last snapshot."""
    return spark.range(10_000).selectExpr(
        "id AS row_id",
        f"string({object_id_expr}) AS object_id",
        "timestamp_seconds(id % 5 * 86400) AS captured_at",
        "string(id DIV 5) AS column_name",
        "if(id = 4, 'text', 'int') AS type_name",
        "true AS is_nullable",
    )


def test_detects_drift_between_two_snapshots(spark):
    strict_definition = document(
        {"schema_name": "dbo"}, schema_policy={"allow_schema_evolution": False}
    )
    files = [("sources/things.yaml", json.dumps(strict_definition))]
    definitions_df = definitions(
        spark.createDataFrame(files, "file_path string, file_content string")
    )
    before = [
        ("DBO", "Things", 1, "Id", "int", "NO"),
        ("old", "things", 1, "Gone", "int", "NO"),
    ]
    after = [
        ("DBO", "Things", 1, "Id", "int", "YES"),
        ("DBO", "Things", 2, "Note", "text", "YES"),
    ]
    before_df, after_df = (
        capture_schema_snapshot(
            spark.createDataFrame(rows, REPORTED_SCHEMA),
            definitions_df,
            NOW + timedelta(days),
        )
        for days, rows in enumerate([before, after])
    )
    drift_df = detect_schema_drift(before_df.union(after_df), definitions_df)
    assert_same_rows(
        drift_df.select("column_name", "change_type", "blocks_run"),
        [("Id", "nullability", False), ("Note", "added", True)],
    )


def test_unchanged_columns_are_shuffled_once(spark, configure, undefined):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drift_df = detect_schema_drift(make_capture_history(spark, "id DIV 500"), undefined)
    assert sum(count_shuffled_rows(drift_df)) < 11_000
    assert_same_rows(drift_df.select("column_name", "change_type"), [("0", "retyped")])


def test_skewed_object_is_not_sorted_in_single_task(spark, configure, undefined):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drift_df = detect_schema_drift(
        make_capture_history(spark, "greatest(id DIV 500, 3)"), undefined
    )
    # The shuffle on object_id excludes the skewed object's 2,000 rows.
    assert max(count_shuffled_rows(drift_df)) == 8_000
    assert_same_rows(drift_df.select("column_name", "change_type"), [("0", "retyped")])


@pytest.mark.parametrize(
    "partitions", [8, 64], ids=["no large objects", "some large objects"]
)
def test_drift_detection_handles_nulls_gaps_and_duplicate_names(
    spark, configure, undefined, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    choice, rows = random.Random(0).choice, []
    timestamps = [None, NOW, NOW + timedelta(hours=1), NOW + timedelta(days=3)]
    column_specs = [
        *[("int", True)] * 12,
        ("INT", True),
        ("text", True),
        (None, True),
        ("int", None),
    ]
    for key in product([None, *map(str, range(60))], timestamps, [None, "", "a", "A"]):
        for _ in range(choice([0, 1, 1, 1, 1, 2])):
            rows += [CapturedColumn(len(rows), *key, *choice(column_specs))] * choice(
                [1, 1, 2]
            )

    expected = []
    for object_id, object_rows in group_by(rows, lambda row: row.object_id).items():
        for previous, current in pairwise(
            group_by(object_rows, lambda row: row.captured_at).values()
        ):
            before, after = (
                {row.column_name: row for row in snapshot}
                for snapshot in (previous, current)
            )
            for name in before | after:
                if change := classify_column_change(before.get(name), after.get(name)):
                    expected.append((object_id, current[0].captured_at, name, change))
    drift_df = detect_schema_drift(
        spark.createDataFrame(rows, CAPTURED_SCHEMA), undefined
    )
    assert_same_rows(drift_df.select(drift_df.columns[:4]), expected)


def test_empty_history_has_no_drift(spark, undefined):
    assert detect_schema_drift(
        spark.createDataFrame([], CAPTURED_SCHEMA), undefined
    ).isEmpty()
