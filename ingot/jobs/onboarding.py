"""Jobs that import and validate the onboarding workbook and the requirement templates.

An import writes three outputs to ``output_dir``: a ``definitions`` table with one document per
valid object, a ``report`` table with each object's validation problems, and ``totals.json``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ingot.jobs.site import AS_OF, resolve_output_dir, tables
from ingot.onboarding.output import write_report
from ingot.onboarding.overrides import (
    column_overrides,
    find_columns_to_declare,
    with_positions,
)
from ingot.onboarding.template_grades import GRADES, grades
from ingot.onboarding.template_import import import_tables, import_templates
from ingot.onboarding.templates import Templates
from ingot.onboarding.workbook import Workbook
from ingot.onboarding.workbook_import import import_workbook
from ingot.store.files import write_table


def import_workbook_definitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    dry_run: bool = False,
) -> DataFrame:
    """Write a definition for each valid workbook object, and return the settings of all objects.

    Settings are resolved in order of precedence: the object's own rows, its source system's row,
    then the defaults. With ``dry_run``, nothing is written.
    """
    output_path = None if dry_run else resolve_output_dir(spark, output_dir)
    report_df = import_workbook(
        _read_workbook(spark, data_dir),
        _read_column_overrides(spark, data_dir),
        output_path,
        now,
    )
    return report_df.select(
        "object_id",
        "source_system",
        "source_type",
        "object_name",
        "load_strategy",
        "storage_name",
        "classification",
        "contains_pii",
        "contains_bcsi",
        "masking_required",
        "retention_days",
        "dq_checks",
        "column_count",
        "schema_mode",
    )


def import_workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's declared columns with their ordinal and primary key positions.

    A missing target name defaults to the source column name.
    """
    attribute_columns = [
        "column_name",
        "data_type",
        "mask_policy",
        "is_nullable",
        "is_watermark",
    ]
    columns_df = with_positions(_read_column_overrides(spark, data_dir))
    return columns_df.select(
        "row_id", "object_id", "column_position", *attribute_columns, "key_position"
    )


def import_workbook_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the incremental load settings of each object that has a watermark column.

    Returns the watermark column, type and initial value, the fetch size and the partition
    columns, for review before the first incremental run.
    """
    return _read_workbook(spark, data_dir).watermarks()


def import_workbook_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors in the workbook, so that its owner can fix them in one pass.

    Returns one row for each rule violated by each row of the ``Objects`` sheet.
    """
    return _read_workbook(spark, data_dir).errors(
        _read_column_overrides(spark, data_dir)
    )


def compact_column_overrides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the columns that must be declared explicitly, with the reasons for each.

    Key, watermark, sensitive and renamed columns are kept; schema discovery handles the rest.
    """
    required_columns_df = find_columns_to_declare(
        _read_column_overrides(spark, data_dir)
    )
    return write_table(
        required_columns_df, f"{resolve_output_dir(spark, output_dir)}/column_overrides"
    )


def object_security_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each object's security flags from its columns.

    An object is ``understated`` if its columns imply a flag that the workbook does not set.
    """
    return _read_workbook(spark, data_dir).security_rollup(
        _read_column_overrides(spark, data_dir)
    )


def load_dependency_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort the objects into waves, so that each loads after its dependencies.

    Objects in the same wave can run in parallel. Objects in or downstream of a cycle have no wave.
    """
    return _read_workbook(spark, data_dir).load_waves()


def import_requirement_templates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Write a definition for each valid template, and return the main settings of all templates.

    A missing object id is derived from the file name. A failed template does not block the others.
    """
    report_df = import_templates(
        _read_templates(spark, data_dir), resolve_output_dir(spark, output_dir), now
    )
    settings_df = report_df.select(
        "workbook", "document.*", "given_load_strategy", "column_count"
    )
    return settings_df.selectExpr(
        "workbook",
        "object_id",
        "source_system",
        "object_name",
        "given_load_strategy AS load_strategy",
        "enabled",
        "extraction.db_type",
        "extraction.incremental_column",
        "array_join(audit.dq_checks, ',') AS dq_checks",
        "security.classification",
        "security.masking_required",
        "security.raw_payload_retention_days AS retention_days",
        "column_count",
    )


def import_template_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Write a compact definition for every table in every template.

    This onboards a system with thousands of tables from a few templates: only key, watermark and
    masked columns are declared. Returns each table's status, with its ``problems`` if it failed.
    """
    report_df = import_tables(
        _read_templates(spark, data_dir), resolve_output_dir(spark, output_dir), now
    )
    return report_df.selectExpr(
        "workbook",
        "object_id",
        "document.extraction.table_name",
        "document.schema_policy.mode AS schema_mode",
        "column_count AS declared_columns",
        "document.security.masking_required",
        "status",
        "array_join(problems, ',') AS problems",
    )


def split_template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the templates' column rows, and assign each to the table listed above it.

    Type, nullability and mask policy are parsed from the filled value; key and watermark flags
    are parsed from the notes.
    """
    return _read_templates(spark, data_dir).columns()


def split_template_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand multi-table templates into one source object per table.

    Each object gets its own query and an id that is unique within its template.
    """
    return _read_templates(spark, data_dir).objects().drop("separated")


def validate_database_templates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grade each template as pass, warn or fail, and list the rules it violates.

    Grades are written to the ``report`` table, and their counts to ``totals.json``.
    """
    grades_df = grades(_read_templates(spark, data_dir))
    return write_report(grades_df, GRADES, resolve_output_dir(spark, output_dir))


def _read_workbook(spark: SparkSession, data_dir: str) -> Workbook:
    return Workbook(tables(spark, data_dir)["sheet_rows"])


def _read_column_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_overrides(tables(spark, data_dir)["sheet_columns"])


def _read_templates(spark: SparkSession, data_dir: str) -> Templates:
    return Templates(tables(spark, data_dir)["template_rows"])
