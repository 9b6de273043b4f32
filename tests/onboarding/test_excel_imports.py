"""End-to-end CLI tests for importing Excel workbooks as valid source definitions."""

import json

import pytest

from ingot import Definition
from ingot.catalog.registry import Catalog
from tests.workbooks import workbook

TEMPLATE = """
    section    | field_name      | filled_value                  | field_path | notes
    Source     | source_system   | erp
    Source     | source_type     | Database
    Source     | object_name     | ledger
    Source     | load_strategy   | full
    Extraction | db_type         | SQL Server
    Extraction | connection_name | erp
    Extraction | database_name   | GL
    Extraction | query           | SELECT * FROM <TABLE_NAME>
    Extraction | watermark_type  | N/A
    Schema Policy | allow_schema_evolution | No
    Extraction | password        | made up for the test
    TABLE: Payees
    Schema     | PAYEE_ID        | type=integer; nullable=false  |            | Primary key
    Schema     | IBAN            | type=string; mask_policy=hash
    Schema     | CITY            | type=string
    TABLE: Codes
    Schema     | CODE            | type=string"""


@pytest.fixture
def import_files(command, tmp_path):
    """Provide a function that imports workbooks and returns (definitions by object ID, failures)."""

    def run_import(layout, **files):
        for name, content in files.items():
            (tmp_path / f"{name}.xlsx").write_bytes(content)
            (tmp_path / f"~${name}.xlsx").write_text("a lock file")
        path_args = [
            "--output-dir",
            tmp_path / "import",
            "--yaml-dir",
            tmp_path / "tree",
        ]
        path_args += ["--catalog", tmp_path / "catalog"]
        exit_code, lines = command("import-workbooks", layout, tmp_path, *path_args)
        assert exit_code == bool(lines)
        definitions = map(Definition.load, tmp_path.glob("tree/sources/*/*.yaml"))
        return {definition.object_id: definition for definition in definitions}, list(
            map(json.loads, lines)
        )

    return run_import


def test_imports_objects_workbook(import_files):
    content = workbook(
        Objects="""
            object_id | source_system | connection_name | table_name | incremental_column
            customers | billing       | bills           | CUSTOMERS  | load_tstz
            untold    | billing       |                 | OTHER      | load_tstz""",
        Source_System="""
            source_system | default_target_storage | default_load_strategy
            billing       | lake                   | incremental""",
        Load_Strategy="""
            object_id | initial_watermark_value | late_arriving_overlap
            customers | 2026-01-01T00:00:00Z    | 2 hours""",
        Object_Audit="""
            object_id | dq_check          | check_config        | severity
            customers | row_count_gt_zero
            customers | not_null          | columns=customer_id | Warning""",
        Columns="""
            object_id | ordinal_position | source_column_name | primary_key | mask_policy
            customers | 10               | Full Name          |             | redact
            customers | 9                | Customer ID        | yes""",
    )
    definitions, failures = import_files("objects", billing=content)
    assert failures == [{"object_id": "untold", "problems": ["missing_connection"]}]
    (customers,) = definitions.values()
    assert customers.column_names == ["customer_id", "full_name"]
    assert (customers.primary_key, customers.target.storage_name) == (
        ("customer_id",),
        "lake",
    )
    assert str(customers.watermark.lower_bound(None)) == "2026-01-01 00:00:00+00:00"
    assert (
        str(customers.watermark.lower_bound("2026-01-02"))
        == "2026-01-01 22:00:00+00:00"
    )
    checks = [(check.columns, check.severity) for check in customers.checks]
    assert checks == [((), "error"), (("customer_id",), "warning")]


def test_imports_template_as_single_object(spark, import_files, tmp_path):
    single_table = workbook(Form=TEMPLATE.replace("TABLE: Codes", ""))
    multi_table = workbook(Form=TEMPLATE)
    definitions, failures = import_files(
        "templates", Ledger_template_revised=single_table, two=multi_table
    )
    assert failures == [{"object_id": "two", "problems": ["several_tables"]}]
    assert definitions["ledger"].column_names == ["payee_id", "iban", "city", "code"]
    assert definitions["ledger"].query == "SELECT * FROM Payees"
    assert not definitions["ledger"].schema_policy.allow_schema_evolution
    assert "password" not in definitions["ledger"].extraction
    assert (
        Catalog(spark, str(tmp_path / "catalog")).get("ledger").source_system == "erp"
    )


def test_dry_run_reports_validation_errors_without_writing(command, tmp_path):
    invalid_template = TEMPLATE.replace(
        "TABLE: Codes", "Audit | dq_checks | no_such_check"
    )
    (tmp_path / "a.xlsx").write_bytes(workbook(Form=invalid_template))
    path_args = ["--output-dir", tmp_path / "import", "--yaml-dir", tmp_path / "tree"]
    exit_code, (line,) = command(
        "import-workbooks", "templates", tmp_path, "--dry-run", *path_args
    )
    assert exit_code == 1 and "Unknown quality check" in line
    assert [path.name for path in tmp_path.iterdir()] == ["a.xlsx"]


def test_imports_template_as_one_compact_object_per_table(import_files):
    definitions, _ = import_files(
        "tables", ledger=workbook(Form=TEMPLATE, Lists="type\nstring")
    )
    payees = definitions["erp_gl_payees"]
    codes = definitions["erp_gl_codes"]
    assert (payees.query, payees.column_names) == (
        "SELECT * FROM Payees",
        ["payee_id", "iban"],
    )
    assert payees.security.masking_required and payees.security.contains_pii
    assert (codes.columns, codes.schema_policy.mode) == ((), "infer")


def test_imports_and_grades_multi_sheet_api_workbooks(import_files, command, tmp_path):
    sheets = {
        "Ingestion_Template": """
            field_name           | filled_value
            base_url             | https://grid.example.test
            endpoint             | /load/{day}
            response_record_path | $.data[*]
            pagination_type      | page_number
            method               | GET
            auth_type            | none
            retry_count          | 3""",
        "Query_Parameters": "parameter_name | value_template | required \n page | {page} | yes",
        "Runtime_Parameters": """
            parameter_name | default_strategy   | offset_days
            day            | days_ahead         | 2
            page           | pagination_counter""",
        "Schema_Policy": "field_name | filled_value \n mode | hybrid",
        "Schema": """
            column_name | type      | source_json_path   | nullable | primary_key
            Start UTC   | timestamp | timeInterval.start | NOT NULL | y""",
    }
    static_date_sheet = (
        "parameter_name | type | default_value \n day | Date | 2026-01-01"
    )
    unresolved = workbook(**sheets | {"Runtime_Parameters": static_date_sheet})
    definitions, failures = import_files(
        "api", grid_load_template=workbook(**sheets), x=unresolved
    )
    assert failures == [{"object_id": "x", "problems": ["unresolved_placeholder"]}]
    grid_load = definitions["grid_load"]
    assert (grid_load.source_system, grid_load.object_name) == ("grid", "load")
    assert grid_load.primary_key == ("start_utc",)
    assert (
        not grid_load.columns[0].nullable and grid_load.extraction["retry_count"] == 3
    )
    assert grid_load.extraction["query_parameters"]["page"]["required"]
    assert [param["name"] for param in grid_load.extraction["runtime_parameters"]] == [
        "day",
        "page",
    ]

    exit_code, lines = command("grade-workbooks", "api", tmp_path)
    assert exit_code == 1 and sorted(
        tuple(json.loads(line).values()) for line in lines
    ) == [
        ("grid_load_template.xlsx", "fail", "Response", "missing_sheet", ""),
        (
            "x.xlsx",
            "fail",
            "Response",
            "missing_sheet,unresolved_placeholder",
            "static_date",
        ),
    ]
