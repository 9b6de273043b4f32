"""Tests for the data quality gate. All personal data is synthetic."""

import pytest

from ingot import SparkTables
from ingot.errors import DefinitionError, QualityError, SchemaError
from ingot.quality.checks import parse_checks
from ingot.quality.keys import run_table_checks
from ingot.quality.rules import evaluate_checks
from tests.support import NOW, make_definition, collect_rows

ROWS = [
    (1, "Zoe Quill", "a", "calls Zoe Quill", 5),
    (2, "Ann Other", "b", None, -1),
    (2, "Ann Other", "b", None, -1),
    (None, "Sam Third", "z", " ", None),
]
MASKED_COLUMNS = {
    "name": {"type": "string", "mask_policy": "redact"},
    "owner": {"type": "string", "mask_policy": "hash"},
}


@pytest.fixture
def people(spark):
    schema = "id int, name string, owner string, note string, score int"
    return SparkTables({"things": spark.createDataFrame(ROWS, schema)})


def test_each_check_type_counts_failed_rows(spark, make_loader, people):
    expected = [
        ("row_count_gt_zero", 0),
        ("primary_key_not_null", 1),
        ("primary_key_unique", 2),
        ("name_unique", 2),
        ("no_duplicate_rows", 1),
        ("note_populated", 3),
        ("score_positive", 2),
        ({"name": "owner_valid_values", "values": ["a", "b"]}, 1),
        ({"name": "name_format_check", "pattern": "[AZ].*"}, 1),
        ({"name": "owner_fk_check", "parent": "owners"}, 2),
        ({"name": "score_above_id", "condition": "score > id"}, 2),
        ("row_count_match_per_table", 0),
        ("schema_column_count_match", 0),
        ("hash_cols_applied", 0),
        ({"name": "passwords_redacted", "columns": ["note"]}, 2),
        ("no_raw_sensitive_in_target", 1),
        ("sse_kms_encryption_verified", 1),
        ("access_group_enforced", None),
        ({"name": "score_fk_check", "severity": "warning"}, None),
    ]
    audit = {"primary_key": ["id"], "dq_checks": [check for check, _ in expected]}
    owners_df = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "owner string")
    loader = make_loader(parents={"owners": owners_df})
    result = loader.run(make_definition(columns=MASKED_COLUMNS, audit=audit), people)
    assert [check.failed_rows for check in result.checks] == [
        failed_rows for _, failed_rows in expected
    ]
    assert isinstance(result.error, QualityError)


def test_warnings_are_recorded_in_manifest(loader, people):
    audit = {"dq_checks": [{"name": "id_unique", "severity": "warning"}]}
    (check_result,) = (
        loader.run(make_definition(audit=audit), people)
        .require_success()
        .manifest["checks"]
    )
    assert (
        check_result["failed_rows"],
        check_result["total_rows"],
        check_result["passed"],
    ) == (2, 4, False)


def test_check_on_missing_column_fails_run(loader, people):
    audit = {"dq_checks": [{"kind": "not_null", "columns": ["absent"]}]}
    assert isinstance(
        loader.run(make_definition(audit=audit), people).error, SchemaError
    )


@pytest.mark.parametrize(
    "check",
    [
        {"name": "custmer_id_not_null"},
        {"name": "primary_key_unique"},
        {"name": "owner_valid_values"},
        {"name": "owner_fk_check", "parent": "unknown"},
    ],
)
def test_misconfigured_error_severity_check_fails_run(loader, people, tmp_path, check):
    result = loader.run(make_definition(audit={"dq_checks": [check]}), people)
    assert isinstance(result.error, DefinitionError) and check["name"] in str(
        result.error
    )
    assert not list(tmp_path.glob("lake/**/*.parquet"))


def test_column_count_check_reports_missing_columns(loader, people):
    check = {"name": "schema_column_count_match"}
    missing_column = make_definition(
        columns={"gone": {"type": "string"}}, audit={"dq_checks": [check]}
    )
    count_mismatch = make_definition(
        audit={"dq_checks": [check | {"expected_columns": 7}]}
    )
    assert [
        loader.run(d, people).checks[0].failed_rows
        for d in (missing_column, count_mismatch)
    ] == [1, 2]


def test_parses_config_strings_and_disambiguates_check_names():
    configs = ["columns=a; values=Y, N", '{"columns": ["b"], "values": [1]}'] * 2
    checks = parse_checks(
        [{"name": "accepted_values", "check_config": c} for c in configs], ()
    )
    assert [(check.name, check.columns, check.values) for check in checks] == [
        ("accepted_values", ("a",), ["Y", "N"]),
        ("accepted_values_2", ("b",), [1]),
    ]


def test_empty_table_fails_only_row_count_check(spark):
    checks = parse_checks("row_count_gt_zero, id_not_null, id_unique", ())
    results_df = evaluate_checks(spark.range(0), checks, NOW).select(
        "check_name", "failed_rows"
    )
    assert dict(collect_rows(results_df)) == {
        "row_count_gt_zero": 1,
        "id_not_null": 0,
        "id_unique": 0,
    }
    assert collect_rows(run_table_checks(spark.range(0), ["id"])) == [
        (0, 1, 0, 0, 0, False)
    ]


def test_evaluating_check_without_required_settings_raises(spark):
    with pytest.raises(DefinitionError, match="id_fk_check"):
        evaluate_checks(spark.range(1), parse_checks(["id_fk_check"], ()), NOW)
