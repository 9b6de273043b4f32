"""End-to-end jobs that load bronze from a completed workbook or template.

Each job imports definitions into ``import`` under its output directory, then runs the loads using
only the persisted definitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ingot.jobs import site
from ingot.jobs.site import AS_OF, create_loader, resolve_output_dir
from ingot.onboarding.output import load_definitions
from ingot.onboarding.overrides import column_overrides
from ingot.onboarding.template_import import import_templates
from ingot.onboarding.templates import Templates
from ingot.onboarding.workbook import Workbook
from ingot.onboarding.workbook_import import import_workbook
from ingot.operators.keyed import union_by_name
from ingot.plans.definition import Definition
from ingot.plans.run import Resources
from ingot.session import run_concurrently, apply_default_settings
from ingot.sources.database import SparkTables
from ingot.sources.folders import FileFolder


def roll_out_workbook(
    sheet_rows: DataFrame,
    column_rows: DataFrame,
    database: Mapping[str, DataFrame],
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load a workbook's tables, enforcing its quality checks, and return each check's result.

    Foreign keys reference tables in the same ``database``. An object is ``published`` only if all
    its error-severity checks pass. If one of those checks cannot be evaluated, the object is
    rejected and its ``failed_rows`` is null.
    """
    spark = apply_default_settings(sheet_rows.sparkSession)
    output_path = resolve_output_dir(spark, output_dir)
    import_workbook(
        Workbook(sheet_rows),
        column_overrides(column_rows),
        f"{output_path}/import",
        now,
    )
    loader = create_loader(spark, None, output_path, Resources(parents=database))

    def load_object(definition: Definition) -> list[tuple]:
        result = loader.run(definition, SparkTables(database), now=now)
        failed_counts = {check.check_name: check.failed_rows for check in result.checks}
        outcome = result.status == "SUCCESS", result.rows_written
        return [
            (
                definition.object_id,
                check.name,
                check.severity,
                failed_counts.get(check.name),
                *outcome,
            )
            for check in definition.checks
        ]

    tasks = [
        partial(load_object, definition)
        for definition in load_definitions(spark, f"{output_path}/import")
    ]
    return site.create_result_df(
        spark,
        [row for rows in run_concurrently(spark, tasks) for row in rows],
        "object_id string, check_name string, severity string, failed_rows bigint, "
        "published boolean, rows_published bigint",
    )


def roll_out_file_templates(
    template_rows: DataFrame,
    delivery_dirs: Sequence[str],
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest files using their templates, one run per delivery, and return the ingested rows.

    A template's path is resolved against each of ``delivery_dirs`` in turn, and its schema policy
    controls whether a delivery may add columns. A failed run commits nothing, records the reason
    in the ledger, and does not block other runs. Adds ``object_id`` and a 1-based ``delivery``
    number to each row.
    """
    spark = apply_default_settings(template_rows.sparkSession)
    output_path = resolve_output_dir(spark, output_dir)
    import_templates(Templates(template_rows), f"{output_path}/import", now)
    loader = create_loader(spark, None, output_path)

    def load_object(definition: Definition) -> DataFrame:
        delivery_dfs = []
        for delivery_number, delivery_dir in enumerate(delivery_dirs, 1):
            run_id = site.next_run_id(loader, definition)
            manifest = loader.run(
                definition, FileFolder(delivery_dir), run_id=run_id, now=now
            ).manifest
            bronze_df = loader.bronze(definition).read_runs(
                [manifest] if manifest else []
            )
            delivery_dfs.append(bronze_df.withColumn("delivery", lit(delivery_number)))
        return union_by_name(delivery_dfs).withColumn(
            "object_id", lit(definition.object_id)
        )

    tasks = [
        partial(load_object, definition)
        for definition in load_definitions(spark, f"{output_path}/import")
    ]
    return union_by_name(run_concurrently(spark, tasks))
