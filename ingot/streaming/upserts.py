"""Streaming upserts into keyed tables. Late-arriving rows are never dropped."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count_if, expr, isnotnull, posexplode, when

from ingot.audit.runs import RUN_KEY, fold, get_object_states, extract_run_facts
from ingot.functions.documents import extract_records
from ingot.functions.text import first_matching_label
from ingot.operators.keyed import latest
from ingot.plans.definition import Definition
from ingot.quality.keys import is_key_complete
from ingot.session import checkpoint
from ingot.sources.api.paging import SUCCESS_CONDITION
from ingot.sources.api.records import parse_json_for_columns, extract_typed_columns
from ingot.store.keyed_table import KeyedTable
from ingot.streaming.batches import drain


def upsert_records(
    responses_df: DataFrame, definition: Definition, folder: str
) -> KeyedTable:
    """Upsert the latest API record per primary key into ``<folder>/current``.

    Invalid bodies and records with an incomplete key are quarantined in ``<folder>/set_aside``.
    """
    spark = responses_df.sparkSession
    key = definition.primary_key
    deduplicate = partial(
        latest, keys=key, order=["fetched_at", "response_id", "record_no"]
    )
    current = KeyedTable(spark, f"{folder}/current", key, deduplicate)
    quarantine = get_quarantine_table(spark, folder)

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = checkpoint(batch_df)
        invalid_df = batch_df.where("problem IS NOT NULL")
        quarantine.upsert(
            invalid_df.select("response_id", "record_no", "problem", "raw").distinct()
        )
        current.upsert(batch_df.where("problem IS NULL").drop("problem", "raw"))

    drain(
        _validate_records(responses_df, definition),
        f"{folder}/checkpoint",
        upsert_batch,
    )
    return current


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of records rejected by ``upsert_records``."""
    return KeyedTable(spark, f"{folder}/set_aside", ["response_id", "record_no"])


def track_runs(events_df: DataFrame, folder: str) -> KeyedTable:
    """Upsert run states into ``<folder>/runs`` and object states into ``<folder>/objects``.

    A late event can change a run and invalidate its watermark, so the state of each object in
    a batch is recomputed from its stored runs.
    """
    runs = KeyedTable(events_df.sparkSession, f"{folder}/runs", RUN_KEY, fold)
    objects = KeyedTable(events_df.sparkSession, f"{folder}/objects", ["object_id"])

    def upsert_batch(facts_df: DataFrame) -> None:
        runs.upsert(facts_df)
        objects.upsert(
            get_object_states(runs.read(among=facts_df.select("object_id").distinct()))
        )

    drain(extract_run_facts(events_df), f"{folder}/checkpoint", upsert_batch)
    return objects


def track_failures(
    df: DataFrame,
    period_col: str,
    failure_conditions: Mapping[str, Column],
    folder: str,
) -> KeyedTable:
    """Maintain total and per-failure-type row counts for each period in ``<folder>/counts``.

    The running totals are held in Spark's streaming state, with one row per period.
    """
    counts = KeyedTable(df.sparkSession, f"{folder}/counts", [period_col])
    conditions = {
        **failure_conditions,
        "failing_rows": reduce(or_, failure_conditions.values()),
    }
    totals_df = df.groupBy(period_col).agg(
        expr("count(*) AS total_rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    drain(totals_df, f"{folder}/checkpoint", counts.upsert, mode="update")
    return counts


def _validate_records(responses_df: DataFrame, definition: Definition) -> DataFrame:
    """Return typed records, with ``problem`` and ``raw`` populated for invalid ones."""
    extracted = extract_records(
        "document", definition.extraction["response_record_path"]
    )
    # Emit one null record for an invalid body so that posexplode does not drop it.
    records = when(isnotnull("document"), extracted).otherwise(array("document"))
    exploded_df = (
        responses_df.where(SUCCESS_CONDITION)
        .withColumn("document", parse_json_for_columns(definition.columns, "body"))
        .withColumn("invalid", expr("if(document IS NULL, nvl(body, ''), NULL)"))
        .select("response_id", "fetched_at", "invalid", posexplode(records))
        .selectExpr(
            "* EXCEPT (pos, col)",
            "pos + 1 AS record_no",
            "col AS _record",
            "col AS raw",
        )
    )
    problems = {
        "invalid_body": "invalid IS NOT NULL",
        "incomplete_key": ~is_key_complete(definition.primary_key),
    }
    return (
        extract_typed_columns(exploded_df, definition.columns)
        .withColumn("problem", first_matching_label(problems))
        .withColumn(
            "raw", expr("if(problem IS NULL, NULL, nvl(invalid, to_json(raw)))")
        )
        .drop("invalid")
    )
