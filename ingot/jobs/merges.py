"""Jobs that merge ingested change records into current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ingot.functions.text import cell, fill_null
from ingot.jobs import site
from ingot.jobs.site import READING_KEY
from ingot.operators.changes import ChangeFeed
from ingot.quality.keys import is_key_complete
from ingot.store.files import write_table
from ingot.store.keyed_table import KeyedTable

CUSTOMER_FEED = ChangeFeed(key=["customerid"], order=["load_tstz", "row_id"])
READING_FEED = ChangeFeed(key=READING_KEY, order=["load_ts", "row_id"])


def merge_customer_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_up_to: int = 2000,
) -> DataFrame:
    """Upsert customer changes into the ``customers`` table in two loads, keyed by customer id.

    The latest version is kept regardless of load order, so a late-arriving version never undoes a
    delete and loads are idempotent. Records missing a key or timestamp are quarantined in
    ``set_aside``. Returns the customers that have not been deleted.
    """
    output_path = site.resolve_output_dir(spark, output_dir)
    changes_df = site.tables(spark, data_dir)["customer_master"]
    is_valid = isnotnull(cell("customerid")) & isnotnull("load_tstz")
    KeyedTable(spark, f"{output_path}/set_aside", ["row_id"]).upsert(
        changes_df.where(~is_valid)
    )

    table = KeyedTable(
        spark, f"{output_path}/customers", CUSTOMER_FEED.key, CUSTOMER_FEED.newest
    )
    in_first_load = fill_null(col("etl_batch_nbr") <= first_load_up_to, False)
    for load_filter in (in_first_load, ~in_first_load):
        table.upsert(changes_df.where(is_valid & load_filter))
    active_df = CUSTOMER_FEED.live(table.read())
    channels = col("logchannels").cast("bigint")
    return active_df.select("customerid", "row_id", "accountnum", channels, "load_tstz")


def merge_meter_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current value of every meter reading, with corrections and deletes applied.

    The result is written to the ``current_readings`` table. ``versions`` counts a reading's
    distinct rows, so duplicate deliveries count once.
    """
    changes_df = (
        site.tables(spark, data_dir)["meter_profile"]
        .where(is_key_complete(READING_KEY))
        .select(*READING_KEY, "row_id", "p_value", "load_ts", "changetype")
        .withColumn("p_mtrchn", col("p_mtrchn").cast("bigint"))
    )
    current_df = READING_FEED.current(changes_df).drop("changetype")
    return write_table(
        current_df, f"{site.resolve_output_dir(spark, output_dir)}/current_readings"
    )
