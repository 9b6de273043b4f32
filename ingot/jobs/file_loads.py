"""Jobs that read files from the drop zone and ingest them into bronze.

Each file is parsed with its own header, delimiter and encoding. Malformed values become null;
the record is never dropped.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ingot.jobs import site
from ingot.jobs.site import AS_OF, load_bundled_definition, load_once, create_loader
from ingot.operators.keyed import union_by_name
from ingot.plans.definition import Definition
from ingot.plans.schema import parse_columns
from ingot.quality.profile import infer_types
from ingot.session import run_concurrently
from ingot.sources import contents, delimited
from ingot.sources.contents import FILE_COLUMNS, RECORD_NUMBER
from ingot.sources.files import REJECTED_FILES, DropZone, get_dialect
from ingot.sources.line_formats import fixed_width, parse_json_lines
from ingot.sources.xml_files import parse_xml_records
from ingot.store.bronze import METADATA_COLUMNS

_OTHER_FEEDS = ("reading_files", "invoice_files", "outage_files", "work_order_files")


def ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest all customer CSV files in one run, regardless of header spelling and column order.

    Files without a customer id column are listed in the run's ``rejected_files`` report.
    Undeclared columns are also ingested. Returns the declared columns of the ingested rows, with
    their source file and run metadata.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definition = load_bundled_definition("customer_files")
    bronze_df = load_once(loader, definition, now, _get_drop_zone(spark, data_dir))
    return bronze_df.select(*definition.column_names, *FILE_COLUMNS, *METADATA_COLUMNS)


def ingest_dropped_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Ingest the delimited, fixed-width, JSON and XML feeds concurrently, and report per file.

    Returns one row per file with its ``landed_rows``, or its rejection reason in ``problem``, so
    that senders can be notified of the outcome of their deliveries.
    """
    loader = create_loader(spark, data_dir, output_dir)
    drop_zone = _get_drop_zone(spark, data_dir)

    def ingest_feed(definition: Definition) -> DataFrame:
        result = site.run_next(loader, definition, now, drop_zone)
        bronze = loader.bronze(definition)
        paths_df = drop_zone.select(definition.extraction).selectExpr(
            "file_path AS source_file_path"
        )
        report_parts = [
            paths_df,
            bronze.read_runs([result.manifest]).groupBy("source_file_path").count(),
        ]
        if (
            rejected_df := bronze.report(REJECTED_FILES, [result.manifest])
        ) is not None:
            report_parts.append(rejected_df)
        return union_by_name(report_parts).withColumn(
            "object_name", lit(definition.object_name)
        )

    report_dfs = run_concurrently(
        spark,
        [partial(ingest_feed, load_bundled_definition(name)) for name in _OTHER_FEEDS],
    )
    by_file = union_by_name(report_dfs).groupBy(
        "object_name", col("source_file_path").alias("file_path")
    )
    return by_file.agg(
        expr("nvl(sum(count), 0) AS landed_rows"), expr("max(problem) problem")
    )


def ingest_customer_workbooks(
    files: DataFrame, output_dir: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Ingest the customer Excel workbooks in ``files``.

    The first sheet of each workbook is parsed with its own header. Corrupt workbooks and those
    without a customer id column are listed in the run's ``rejected_files`` report.
    """
    loader = create_loader(files.sparkSession, None, output_dir)
    definition = load_bundled_definition("customer_workbooks")
    bronze_df = load_once(loader, definition, now, DropZone(files))
    lineage_exprs = ["source_file_path AS file_path", f"{RECORD_NUMBER} AS row_no"]
    return bronze_df.selectExpr(*lineage_exprs, *definition.column_names)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer file's header with the declared columns before ingestion.

    Returns each file's missing and added columns, its record count, and a ``verdict``:
    rejected, evolved, padded or unchanged.
    """
    definition, text_df = _read_feed(spark, data_dir, "customer_files")
    drift_df = delimited.detect_header_drift(
        text_df, get_dialect(definition.extraction), definition.columns
    )
    return drift_df.withColumnRenamed("source_file_path", "file_path").drop(
        *FILE_COLUMNS
    )


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each customer file, for feeds that have no schema.

    The inferred type is the narrowest one that can parse every non-null value, so a single
    malformed value makes the column fall back to string.
    """
    definition, text_df = _read_feed(spark, data_dir, "customer_files")
    cells_df = delimited.cells(text_df, get_dialect(definition.extraction))
    renamed_df = cells_df.withColumnRenamed("source_file_path", "file_path")
    return infer_types(renamed_df, ["file_path", "column_name"])


def scan_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless register reading files, skipping incomplete uploads.

    ``malformed_fields`` counts the fields in a record that are present but cannot be parsed.
    """
    definition, text_df = _read_feed(spark, data_dir, "reading_files")
    raw_df = delimited.read_columns(
        text_df, get_dialect(definition.extraction), definition.column_names
    )
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in definition.column_names
    )
    with_count_df = raw_df.withColumn("given", expr(non_null_count_sql))
    return _apply_schema(
        with_count_df, definition, f"given - ({non_null_count_sql}) AS malformed_fields"
    )


def scan_fixed_width_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixed-width invoice files using the declared layout.

    Positions are in characters, not bytes. Fields missing from a short line are null.
    """
    definition, text_df = _read_feed(spark, data_dir, "invoice_files")
    return _apply_schema(
        fixed_width(contents.lines(text_df), definition.columns), definition
    )


def scan_json_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read outages from JSON Lines files using the declared JSON paths.

    A line that is not a JSON object is kept as a row, with its raw text in ``corrupt_line``.
    """
    definition, text_df = _read_feed(spark, data_dir, "outage_files")
    return _apply_schema(
        parse_json_lines(contents.lines(text_df), definition.columns),
        definition,
        "corrupt_line",
    )


def scan_xml_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the work orders from XML, one row per order.

    Malformed files produce no rows and are listed in the ``rejected_files`` table.
    """
    definition, text_df = _read_feed(spark, data_dir, "work_order_files")
    records_df, rejected_df = parse_xml_records(
        text_df, definition.extraction["record_element"], definition.columns
    )
    rejected_df.write.parquet(
        f"{site.resolve_output_dir(spark, output_dir)}/{REJECTED_FILES}"
    )
    return _apply_schema(records_df, definition)


def _get_drop_zone(spark: SparkSession, data_dir: str) -> DropZone:
    return DropZone(site.tables(spark, data_dir)["landed_files"])


def _read_feed(
    spark: SparkSession, data_dir: str, feed_name: str
) -> tuple[Definition, DataFrame]:
    definition = load_bundled_definition(feed_name)
    return definition, _get_drop_zone(spark, data_dir).texts(definition.extraction)


def _apply_schema(
    df: DataFrame, definition: Definition, *extra_exprs: str
) -> DataFrame:
    return parse_columns(df, definition.columns).selectExpr(
        "source_file_path AS file_path", *definition.column_names, *extra_exprs
    )
