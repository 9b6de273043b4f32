"""Data quality and privacy checks for the source tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ingot.jobs.site import (
    AS_OF,
    READING_KEY,
    load_bundled_definition,
    create_loader,
    resolve_output_dir,
    tables,
)
from ingot.operators.keyed import latest, union_by_name
from ingot.quality import keys, rules
from ingot.quality.checks import ROW_KINDS
from ingot.quality.leaks import leaks
from ingot.quality.profile import profile_columns
from ingot.session import run_concurrently
from ingot.store.files import write_table

# Key columns of each bulk-loaded table.
BULK_KEYS = {
    "customer": ["c_custkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "meter_profile": ["row_id"],
}
# Check name -> (child table, child column, parent table, parent column).
FOREIGN_KEYS = {
    "p_mtrid_fk_check": ("meter_profile", "p_mtrid", "meter_points", "meter_id"),
    "customer_id_fk_check": (
        "meter_points",
        "customerid",
        "customer_master",
        "customerid",
    ),
}
MASKED_COLUMNS = (
    "cust_name",
    "addr1",
    "contact",
    "phone",
    "accountnum",
    "tax_id",
    "card_number",
)


def dq_meter_profile_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Evaluate all declared checks on the meter readings, and write the ``check_results`` table.

    The checks come from the ``meter_readings_checked`` definition. Returns the failing rows per
    check; every row that shares a duplicate key counts as failing.
    """
    inputs = tables(spark, data_dir)
    checks = load_bundled_definition("meter_readings_checked").checks
    results_df = rules.evaluate_checks(
        inputs["meter_profile"], checks, now, parents=inputs
    )
    return write_table(
        results_df, f"{resolve_output_dir(spark, output_dir)}/check_results"
    )


def dq_quarantine_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Split the meter readings into clean and quarantined rows using row-level error checks.

    Both sets are written in full under ``readings``, and together contain every input row. Returns
    each quarantined row with its failed checks and its occurrence count in ``copies``.
    """
    declared_checks = load_bundled_definition("meter_readings_checked").checks
    checks = [
        check
        for check in declared_checks
        if check.kind in ROW_KINDS and check.severity == "error"
    ]
    output_path = f"{resolve_output_dir(spark, output_dir)}/readings"
    _, quarantined_df = rules.quarantine(
        tables(spark, data_dir)["meter_profile"], checks, now, output_path
    )
    counts_df = quarantined_df.groupBy(
        "row_id", "failed_checks", "p_mtrid", "p_dtm"
    ).count()
    return counts_df.selectExpr(
        "row_id", "failed_checks", "count AS copies", "p_mtrid", "p_dtm"
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the meter readings, distinguishing redeliveries from conflicts.

    A key is classified as redelivered if its rows are exact duplicates, conflicting if their
    values differ, and same_value otherwise. Only conflicts need to be resolved.
    """
    readings_df = tables(spark, data_dir)["meter_profile"]
    duplicates_df = keys.find_duplicate_keys(
        readings_df, READING_KEY, "row_id", "p_value", "load_ts"
    )
    return duplicates_df.withColumn("p_mtrchn", col("p_mtrchn").cast("bigint"))


def dq_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that reference unknown meters, and meters that reference unknown customers.

    Returns each orphaned foreign key value with its row count and lowest row id.
    Values must match exactly, and null foreign keys are not treated as orphans.
    """
    inputs = tables(spark, data_dir)
    first_row_id = expr("min(row_id) AS first_row_id")
    return union_by_name(
        keys.find_orphan_keys(
            inputs[child], [child_column], inputs[parent], [parent_column], first_row_id
        ).selectExpr(
            f"'{check_name}' AS check_name",
            f"{child_column} AS orphan_value",
            "_rows AS orphan_rows",
            "first_row_id",
        )
        for check_name, (
            child,
            child_column,
            parent,
            parent_column,
        ) in FOREIGN_KEYS.items()
    )


def dq_bulk_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys, duplicate keys and duplicate rows in each bulk-loaded table.

    These checks require only a declared key. All counts are exact.
    """
    inputs = tables(spark, data_dir)

    def check_table(table_name: str) -> DataFrame:
        counts_df = keys.run_table_checks(inputs[table_name], BULK_KEYS[table_name])
        return counts_df.select(lit(table_name).alias("table_name"), "*")

    return union_by_name(
        run_concurrently(spark, [partial(check_table, name) for name in BULK_KEYS])
    )


def dq_raw_sensitive_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII that would leak into bronze through the unmasked customer remarks.

    Returns the row, the masked column whose value appears in the remarks, and the position of the
    first match. The sensitive value itself is not returned.
    """
    customers_df = tables(spark, data_dir)["customer_master"]
    leaks_df = leaks(customers_df, ["row_id", "customerid"], MASKED_COLUMNS, "remarks")
    return leaks_df.select("row_id", "column_name", "customerid", "first_position")


def masked_keys_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load readings and meters with hashed join keys, and count the readings per hashed customer.

    Hashing is deterministic, so the bronze tables join the same way as the raw ones. Each load
    validates that its masked values match the format of their mask policy.
    """
    loader = create_loader(spark, data_dir, output_dir)
    definitions = [
        load_bundled_definition("meter_readings_masked"),
        load_bundled_definition("meter_points_masked"),
    ]
    readings_df, meters_df = map(
        loader.landed, definitions, loader.run_many(definitions, now=now)
    )
    meter_stats_df = readings_df.groupBy(col("p_mtrid").alias("meter_id")).agg(
        expr("count(*) AS readings"), expr("max(load_ts) AS last_load_ts")
    )
    meter_customers_df = meters_df.selectExpr(
        "meter_id", "customerid AS customer_hash", "row_id"
    )
    return (
        meter_stats_df.join(
            latest(meter_customers_df, ["meter_id"], ["row_id"]).dropna(), "meter_id"
        )
        .groupBy("customer_hash")
        .agg(
            expr("count(*) AS meters"),
            expr("sum(readings) AS readings"),
            expr("max(last_load_ts) AS last_load_ts"),
        )
    )


def profile_columns_approx(
    spark: SparkSession, data_dir: str, table: str = "meter_profile"
) -> DataFrame:
    """Profile every column of a table in one pass, to help choose key and watermark columns.

    Row and null counts are exact. Distinct counts are approximate, with about 1% relative error.
    """
    return profile_columns(tables(spark, data_dir)[table])
