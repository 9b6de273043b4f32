from datetime import UTC, date, datetime

import pytest

from ingot import Definition, Storage
from ingot.errors import DefinitionError, PolicyViolation
from ingot.jobs.site import DEFINITIONS_DIR
from ingot.plans.statements import as_subquery, binds_watermark, sql_literal
from ingot.plans.storage import Encryption
from ingot.plans.watermark import Watermark
from tests.support import make_definition

INCREMENTAL = {"load_strategy": "incremental"}
ID_WATERMARK = {"incremental_column": "id", "watermark_type": "integer"}


def test_all_bundled_definitions_are_valid():
    paths = [
        path for path in DEFINITIONS_DIR.rglob("*.yaml") if path.name != "storage.yaml"
    ]
    assert all(Definition.load(path).object_id for path in paths)


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"object_id": ""}, "requires: object_id"),
        ({"source_type": "queue"}, "Unsupported source_type"),
        ({"source_type": "file"}, "requires: file_type, path"),
        ({"enabled": "perhaps"}, "malformed enabled"),
        ({"object_name": "../up"}, "folder name"),
        ({"target": {"compression": "zip"}}, "Unsupported compression"),
        ({"columns": {"id": {"type": "blob"}}}, "Unsupported type of column id"),
        (
            {"extraction": {"table_name": "t; DROP TABLE t"}},
            "Unsafe database identifier",
        ),
        ({"extraction": {"table_name": None}}, "requires: table_name"),
        ({"audit": {"dq_checks": ["looks_fine"]}}, "Unknown quality check"),
        (INCREMENTAL, "requires a watermark column"),
        (
            INCREMENTAL | {"extraction": {"incremental_column": "a b"}},
            "Unsafe database identifier",
        ),
        (
            INCREMENTAL
            | {"extraction": ID_WATERMARK | {"watermark": {"operator": ">="}}},
            "primary key",
        ),
        (
            INCREMENTAL
            | {"extraction": ID_WATERMARK, "target": {"write_mode": "overwrite"}},
            "would lose",
        ),
        (
            INCREMENTAL
            | {
                "extraction": ID_WATERMARK,
                "columns": {"id": {"type": "integer", "mask_policy": "hash"}},
            },
            "cannot be masked",
        ),
    ],
)
def test_rejects_invalid_definition(changes, message):
    with pytest.raises(DefinitionError, match=message):
        make_definition(**changes)


@pytest.mark.parametrize(
    ("flags", "encrypts", "message"),
    [
        (["contains_bcsi", "encryption_required"], False, "encrypting storage"),
        (["contains_bcsi"], False, "plain disk"),
        (["masking_required"], True, "no column has a mask"),
    ],
)
def test_rejects_security_policy_violations(flags, encrypts, message):
    storage = Storage("local", base_path="lake", encryption=Encryption(encrypts))
    with pytest.raises(PolicyViolation, match=message):
        make_definition(security=dict.fromkeys(flags, True)).require_allowed_on(storage)


def test_watermark_uses_typed_comparison_and_only_advances():
    int_watermark = Watermark("id", "integer")
    timestamp_watermark = Watermark("at")
    assert int_watermark.advanced("999", "1000") == "1000"
    assert int_watermark.advanced("1000", "999") is None
    assert (
        timestamp_watermark.advanced(
            "2026-01-01T05:00:00+05:00", "2026-01-01T00:00:00Z"
        )
        is None
    )
    assert timestamp_watermark.value("") == datetime(1900, 1, 1, tzinfo=UTC)


def test_date_watermark_overlap_rounds_up_to_whole_days():
    config = {
        "column": "day",
        "value_type": "DATE",
        "late_arriving_overlap": "25 hours",
    }
    watermark = Watermark.declared_in({"watermark": config})
    assert watermark.lower_bound("2026-01-10") == date(2026, 1, 8)


def test_database_specific_datetime_type_maps_to_timestamp():
    config = {"incremental_column": "at", "watermark_type": "DATETIME2"}
    assert Watermark.declared_in(config).value_type == "timestamp"


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("SELECT * FROM t WHERE n > :last_watermark;", "(SELECT * FROM t WHERE n > 7)"),
        ("SELECT * FROM t  -- one pass; 187 tables", "(SELECT * FROM t)"),
        ("SELECT 1; /* done */ -- :last_watermark\n", "(SELECT 1)"),
        ("SELECT ':last_watermark; --' AS a", "(SELECT ':last_watermark; --' AS a)"),
    ],
)
def test_wraps_query_as_subquery(query, expected):
    assert as_subquery(query, "7") == expected
    assert binds_watermark(query) == expected.endswith("7)")


def test_sql_literals_match_database_dialect():
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=UTC)
    assert (
        sql_literal(timestamp, "sql_server")
        == "CAST('2026-01-02 03:04:05.000006' AS DATETIME2)"
    )
    assert sql_literal(timestamp.date(), "postgresql") == "DATE '2026-01-02'"
    assert sql_literal("o'clock", "mysql") == "'o''clock'"
