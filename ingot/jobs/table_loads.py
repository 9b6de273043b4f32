"""Ingestion jobs that load database tables into the bronze layer.

Every load passes the security gate, writes a run folder followed by its manifest, and records the
run in the ledger. Rerunning a job with the same ``output_dir`` creates the object's next run.
"""

from __future__ import annotations

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ingot.audit.runs import get_run_states
from ingot.errors import DefinitionError
from ingot.functions.values import parse
from ingot.jobs import site
from ingot.jobs.site import AS_OF, load_bundled_definition, load_once, create_loader
from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import Resources, Source

TOKEN_KEY_SETTING = "spark.ingot.token.secret"
# Manifest fields returned by ``ingest_table_chunked``, mapped to their Spark SQL types.
_MANIFEST_FIELDS = {
    "run_id": "string",
    "object_id": "string",
    "load_strategy": "string",
    "schema_mode": "string",
    "write_mode": "string",
    "classification": "string",
    "storage_encryption_mode": "string",
    "masking_policy_applied": "boolean",
    "rows_extracted": "bigint",
    "rows_written": "bigint",
    "runtime_schema_columns": "int",
}


def ingest_table_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run a full load of the service delivery points, inferring the schema from the source.

    No schema is declared, so a table can be onboarded without listing its columns. Integers land
    as bigint and decimals as double; text is neither trimmed nor parsed. Returns the loaded rows.
    """
    return load_once(
        create_loader(spark, data_dir, output_dir),
        load_bundled_definition("meter_points"),
        now,
    )


def ingest_table_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    since: str = "2026-04-01T00:00:00Z",
) -> DataFrame:
    """Load meter readings newer than the stored watermark, then advance the watermark.

    ``since`` is the initial watermark if the ledger has none. Rows at the watermark or with a null
    load time are excluded. Returns the loaded rows with the ``committed_watermark``.
    """
    loader = create_loader(spark, data_dir, output_dir)
    loaded_df = _load_increment(
        loader, load_bundled_definition("meter_readings"), now, since
    )
    reading_columns = ["row_id", *site.READING_KEY, "p_value", "changetype", "load_ts"]
    watermark_col = parse("committed_watermark", "timestamp").alias(
        "committed_watermark"
    )
    return loaded_df.select(*reading_columns, "_ingest_run_id", watermark_col)


def ingest_query_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    since_batch: int = 999,
) -> DataFrame:
    """Load new customer batches through a custom query, renaming and casting some columns.

    The query binds the watermark, a batch number, as ``:last_watermark``. Columns not declared in
    the definition keep their inferred names and types. Returns the loaded rows with the
    ``committed_watermark``.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("customer_batches")
    loaded_df = _load_increment(loader, definition, now, str(since_batch))
    inferred_columns = ["logchannels", "changetype", "etl_batch_nbr"]
    return loaded_df.select(
        "row_id", *definition.column_names, *inferred_columns, "committed_watermark"
    )


def ingest_table_chunked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    database: Source | None = None,
) -> DataFrame:
    """Load the largest ERP table in chunks and return a summary of the run's manifest.

    Pass a ``JdbcDatabase`` with its credentials as ``database`` to read a live table in parallel
    ranges; otherwise the export in ``data_dir`` is read by file split. No task holds more than
    one chunk. ``rows_read_back`` is the row count of the files listed in the manifest.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("erp/lineitem")
    run_id = site.run_next(loader, definition, now, database).run_id
    bronze = loader.bronze(definition)
    manifest = next(run for run in bronze.runs() if run["run_id"] == run_id)
    return bronze.read_runs([manifest]).agg(
        *(
            lit(manifest[name]).cast(dtype).alias(name)
            for name, dtype in _MANIFEST_FIELDS.items()
        ),
        count("*").alias("rows_read_back"),
        lit(manifest["run_folder"]).alias("run_folder"),
    )


def ingest_many_objects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Run the historical load for all ERP definitions concurrently and report each status.

    A disabled object is SKIPPED and one blocked by the security gate is REJECTED; neither has a
    ``ledger_status``. A missing or empty table is marked FAILED without affecting other objects.
    ``python -m ingot run`` does the same for any definitions, storage backends and ledger.
    """
    loader = create_loader(spark, data_dir, output_dir)
    results = loader.run_many(site.list_erp_definition_files(), now=now)
    results_df = site.create_result_df(
        spark,
        [
            (
                result.object_id,
                result.status,
                result.rows_written,
                bool(result.manifest),
            )
            for result in results
        ],
        "object_id string, status string, rows_written bigint, has_manifest boolean",
    )
    is_current_run = col("run_id").isin(
        [result.run_id for result in results if result.run_id]
    )
    run_states_df = get_run_states(loader.ledger.events().where(is_current_run))
    return results_df.join(
        run_states_df.selectExpr("object_id", "status AS ledger_status"),
        "object_id",
        "left",
    )


def ingest_customers_masked(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
    token_key: str | None = None,
) -> DataFrame:
    """Load the customer master, masking PII before it is written.

    Names, addresses and phone numbers are redacted, tax ids are hashed, and the middle of each
    account number is masked. Card numbers are tokenized with ``token_key``, falling back to the
    session's ``spark.ingot.token.secret``. Raises ``DefinitionError`` if neither is set.
    """
    key = token_key or spark.conf.get(TOKEN_KEY_SETTING, None)
    if not key:
        raise DefinitionError(f"Tokenizing needs a key: set {TOKEN_KEY_SETTING}")
    loader = create_loader(spark, data_dir, output_dir, Resources(token_key=key))
    definition = load_bundled_definition("customers_masked")
    loaded_df = load_once(loader, definition, now)
    return loaded_df.select(
        "row_id", "customerid", *definition.column_names, "load_tstz"
    )


def ingest_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load two tables with data quality checks and return each check result with its run status.

    A failed check with severity ``error`` blocks the whole run from being published; a failed
    warning is only recorded. All checks are evaluated either way.
    """
    definitions = [
        load_bundled_definition("meter_points_checked"),
        load_bundled_definition("customers_checked"),
    ]
    results = create_loader(spark, data_dir, output_dir).run_many(definitions, now=now)
    rows = [
        (definition.object_name, *astuple(check), result.status, result.rows_written)
        for definition, result in zip(definitions, results, strict=True)
        # No check results means the run stopped before its checks, so raise the underlying error.
        for check in result.checks or result.require_success().checks
    ]
    return site.create_result_df(
        spark,
        rows,
        "object_name string, check_name string, severity string, failed_rows bigint, "
        "total_rows bigint, passed boolean, run_status string, rows_published bigint",
    )


def _load_increment(
    loader: Loader, definition: Definition, now: datetime, initial_watermark: str
) -> DataFrame:
    if loader.ledger.watermark(definition.object_id) is None:
        loader.ledger.set_watermark(definition, initial_watermark)
    loaded_df = load_once(loader, definition, now)
    committed_watermark = loader.ledger.watermark(definition.object_id)
    return loaded_df.withColumn("committed_watermark", lit(committed_watermark))
