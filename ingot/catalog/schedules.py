"""Derive orchestrator job names and schedule settings from source definitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    nvl,
    regexp_replace,
    transform,
    translate,
    when,
)

from ingot.functions.text import (
    cell,
    split_comma_list,
    first_matching_label,
    fill_null,
    trim,
)
from ingot.functions.values import parse
from ingot.operators.keyed import repeated
from ingot.session import checkpoint

# Accepted aliases for each load type, and the values that mark a setting as unset.
LOAD_TYPES = {
    "one_time": ("one_time", "once", "oneoff", "one_off", "historical_full"),
    "ongoing": ("ongoing", "recurring", "scheduled", "continuous"),
}
UNSCHEDULED_VALUES = ("manual", "none", "null")
# Read schema for definitions. Typed settings are strings, to tell malformed values from missing.
SCHEDULE_SCHEMA = """
    object_id string, source_system string, source_type string, load_strategy string,
    enabled boolean,
    orchestration struct<
        load_type string, schedule string, retries int, max_active_runs int,
        start_date string, catchup string, retry_delay_minutes string, retry_delay string,
        pool string, priority_weight string, tags array<string>, `tags#text` string>"""


def load_type(one_time_prefix: str = "erp") -> Column:
    """Return a definition's load type, or null if the declared type is unknown.

    If none is declared, full loads from systems whose name starts with ``one_time_prefix``
    default to ``one_time``, and everything else to ``ongoing``.
    """
    declared = translate(
        lower(trim(fill_null("orchestration.load_type", "none"))), "-", "_"
    )
    is_unset = declared.isin(*UNSCHEDULED_VALUES)
    system = col("source_system")
    is_historical = expr("load_strategy = 'full'") & system.startswith(one_time_prefix)
    return first_matching_label(
        {
            "one_time": declared.isin(*LOAD_TYPES["one_time"])
            | (is_unset & is_historical),
            "ongoing": declared.isin(*LOAD_TYPES["ongoing"]) | is_unset,
        }
    )


def build_schedules(definitions: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return each object's job name, load type, schedule and any blocking ``problem``."""
    schedule = trim("orchestration.schedule")
    job_name = concat_ws(
        "_",
        lit("ingest"),
        _sanitize_job_name_part("source_system"),
        _sanitize_job_name_part("object_id"),
    )
    jobs = definitions.dropna(
        subset=["object_id", "source_system", "source_type"]
    ).select(
        "file_path",
        job_name.alias("job_name"),
        load_type().alias("load_type"),
        when(~lower(schedule).isin(*UNSCHEDULED_VALUES), schedule).alias("schedule"),
        expr("nvl(orchestration.retries, 1) AS retries"),
        expr("nvl(orchestration.max_active_runs, 1) AS max_active_runs"),
        *extra_columns,
    )
    problem_conditions = {
        "bad_load_type": "load_type IS NULL",
        "one_time_recurs": "load_type = 'one_time' AND schedule != '@once'",
        "bad_number": "retries < 0 OR max_active_runs < 1",
        "duplicate_name": "repeated",
    }
    flagged_jobs = repeated(checkpoint(jobs), "job_name")
    return flagged_jobs.withColumn(
        "problem", first_matching_label(problem_conditions)
    ).drop("repeated")


def build_full_schedules(
    definitions: DataFrame,
    load_types: Collection[str] = (),
    include_disabled: bool = False,
) -> DataFrame:
    """Build schedules with the extended settings, optionally filtered by ``load_types``."""
    jobs = build_schedules(
        definitions, "enabled", "source_type", "source_system", "orchestration"
    )
    if not include_disabled:
        jobs = jobs.where("enabled")
    if load_types:
        jobs = jobs.where(col("load_type").isin(*load_types))

    def get_setting(name: str) -> Column:
        return cell(f"orchestration.{name}")

    retry_delay = coalesce(
        get_setting("retry_delay_minutes"), get_setting("retry_delay"), lit("5")
    )
    tags = nvl(
        transform("orchestration.tags", cell),
        split_comma_list("orchestration.`tags#text`"),
    )
    settings = {
        "start_date": parse(fill_null(get_setting("start_date"), "2024-01-01"), "date"),
        "catchup": parse(fill_null(get_setting("catchup"), "false"), "boolean"),
        "retry_delay_minutes": parse(retry_delay, "bigint"),
        "pool": get_setting("pool"),
        "priority_weight": parse(get_setting("priority_weight"), "bigint"),
        "tags": concat_ws(",", "source_type", "source_system", "load_type", tags),
    }
    invalid_priority = isnotnull(get_setting("priority_weight")) & expr(
        "nvl(priority_weight, 0) < 1"
    )
    problem_conditions = {
        "bad_start_date": "start_date IS NULL",
        "bad_catchup": "catchup IS NULL",
        "bad_number": expr("nvl(retry_delay_minutes, -1) < 0") | invalid_priority,
    }
    problem = nvl("problem", first_matching_label(problem_conditions)).alias("problem")
    parsed_jobs = jobs.withColumns(settings)
    return parsed_jobs.select("file_path", "job_name", "schedule", *settings, problem)


def _sanitize_job_name_part(column_name: str) -> Column:
    sanitized = lower(
        btrim(regexp_replace(column_name, "[^A-Za-z0-9_]+", "_"), lit("_"))
    )
    return regexp_replace(sanitized, r"\A(?=[0-9])", "object_")
