"""Shared job helpers for input tables, bundled definitions and output locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingot.catalog import documents
from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import Resources, RunResult, Source
from ingot.plans.storage import load_storages
from ingot.session import new_scratch_folder, apply_default_settings
from ingot.sources.api.fetch import RESPONSE_SCHEMA
from ingot.sources.database import SparkTables
from ingot.sources.tables import ParquetTables
from ingot.store.ledger import EVENT_SCHEMA
from ingot.store.listing import LISTING_SCHEMA

# Cutoff timestamp of the input tables. Jobs use it as the default for ``now``.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)
# Composite key of a meter reading: meter, channel, time and billing period.
READING_KEY = ("p_mtrid", "p_mtrchn", "p_dtm", "billing_period_dt")
DEFINITIONS_DIR = files(__package__) / "definitions"
SQL = files(__package__) / "sql"


def _string_columns_ddl(column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names.split())


# Explicit input table schemas. Streaming reads require them, and they avoid a Parquet footer read.
SCHEMAS = {
    "meter_profile": (
        "row_id bigint, p_mtrid string, p_mtrchn int, p_dtm string, billing_period_dt timestamp, "
        "p_value double, p_status string, changetype string, etl_batch_nbr bigint, "
        "load_ts timestamp, visible_ts timestamp"
    ),
    "customer_master": (
        "row_id bigint, "
        + _string_columns_ddl(
            "customerid cust_name addr1 addr2 contact phone accountnum tax_id card_number"
        )
        + ", cycleday string, logchannels int, remarks string, changetype string, "
        "etl_batch_nbr bigint, load_tstz timestamp"
    ),
    "landed_files": (
        "file_path string, feed string, modified_at timestamp, field_delimiter string, "
        "text_encoding string, file_content binary"
    ),
    "api_responses": RESPONSE_SCHEMA,
    "sheet_rows": "row_id bigint, "
    + _string_columns_ddl(
        """sheet object_id source_system source_type object_name table_name connection_name enabled
        load_strategy schema_mode fetch_size storage_name partition_by watermark_column
        watermark_type initial_value classification contains_pii contains_bcsi encryption_required
        masking_required retention_days dq_check depends_on"""
    ),
    "sheet_columns": "row_id bigint, "
    + _string_columns_ddl(
        """object_id ordinal_position source_column_name target_column_name data_type is_nullable
        is_primary_key is_watermark mask_policy description"""
    ),
    "source_columns": (
        "row_id bigint, object_id string, db_type string, captured_at timestamp, ordinal int, "
        "column_name string, type_name string, is_nullable boolean"
    ),
    "template_rows": "row_id bigint, "
    + _string_columns_ddl(
        "workbook section_name field_name filled_value field_path notes"
    ),
    "definition_files": "file_path string, modified_at timestamp, file_content string",
    "run_log": EVENT_SCHEMA,
    "bronze_files": LISTING_SCHEMA,
}


def tables(spark: SparkSession, data_dir: str) -> ParquetTables:
    """Return the input tables, keyed by name."""
    return ParquetTables(apply_default_settings(spark), data_dir, SCHEMAS)


def read_catalog_definitions(
    spark: SparkSession,
    data_dir: str,
    source_type: str | None = None,
    schema: str = documents.DEFINITION_SCHEMA,
) -> DataFrame:
    """Return the parseable YAML definitions in the input, optionally filtered by source type."""
    files_df = tables(spark, data_dir).spread("definition_files")
    return documents.definitions(files_df, source_type, schema)


def load_bundled_definition(name: str) -> Definition:
    """Load a bundled job definition by name."""
    return Definition.load(DEFINITIONS_DIR / f"{name}.yaml")


def list_erp_definition_files() -> list[Traversable]:
    """List the definition files for the ERP historical load."""
    return sorted((DEFINITIONS_DIR / "erp").iterdir(), key=str)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a new scratch directory accessible to all executors."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_folder(spark)


def create_loader(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None,
    resources: Resources | None = None,
) -> Loader:
    """Create a loader that writes to ``lake`` and ``ledger`` under the output directory.

    Its database connections are backed by the input tables.
    """
    output_path = resolve_output_dir(spark, output_dir)
    storages = load_storages(DEFINITIONS_DIR / "storage.yaml", base_dir=output_path)
    connections = ("metering", "erp") if data_dir else ()
    databases = {name: SparkTables(tables(spark, data_dir)) for name in connections}
    return Loader(spark, storages, f"{output_path}/ledger", databases, resources)


def next_run_id(loader: Loader, definition: Definition) -> str:
    """Return the object's next sequential run id: ``run-0001``, ``run-0002``, ..."""
    return f"run-{loader.ledger.runs_started(definition.object_id) + 1:04d}"


def run_next(
    loader: Loader, definition: Definition, now: datetime, source: Source | None = None
) -> RunResult:
    """Execute the object's next run, and raise its error if it does not succeed."""
    run_id = next_run_id(loader, definition)
    return loader.run(definition, source, run_id=run_id, now=now).require_success()


def load_once(
    loader: Loader, definition: Definition, now: datetime, source: Source | None = None
) -> DataFrame:
    """Execute the object's next run, and return the rows it ingested."""
    return loader.landed(definition, run_next(loader, definition, now, source))


def create_result_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of job results, one row per run or check."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_expected_sql(job_name: str) -> str:
    """Return the DuckDB SQL for a job's expected result, over views named after the input tables."""
    return (SQL / f"{job_name}.sql").read_text(encoding="utf-8")
