"""List, filter and summarize definitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    lower,
    nvl,
    transform,
)

from ingot.catalog import documents
from ingot.catalog.schedules import load_type
from ingot.functions.text import cell
from ingot.operators.ordered import with_global_row_number
from ingot.quality.checks import ROW_COUNT
from ingot.session import checkpoint

BULK_FOLDER = "sources/bulk/"
MASKED_COLUMN_COUNT = "nvl(array_size(filter(map_values(schema.columns), c -> lower(c.mask_policy) != 'none')), 0)"


def build_overview(source_files: DataFrame) -> DataFrame:
    """Return each file's main settings with defaults applied, or nulls if it is unreadable."""
    settings = {
        "schema_mode": ("schema_policy.mode", "'explicit'"),
        "storage_name": ("target.storage_name", "NULL"),
        "write_mode": ("target.write_mode", "'append'"),
        "compression": ("target.compression", "'snappy'"),
        "column_count": ("array_size(map_keys(schema.columns))", "0"),
        "primary_key": ("array_join(audit.primary_key, ',')", "''"),
        "retention_days": ("security.raw_payload_retention_days", "NULL"),
    }
    return source_files.selectExpr(
        "file_path",
        "readable",
        "object_id",
        "source_system",
        "source_type",
        "load_strategy",
        "enabled",
        *(
            f"coalesce({value}, if(readable, {default}, NULL)) AS {name}"
            for name, (value, default) in settings.items()
        ),
    )


def select_objects(
    files: DataFrame,
    *,
    source_types: Collection[str] = (),
    source_systems: Collection[str] = (),
    object_ids: Collection[str] = (),
    load_strategies: Collection[str] = (),
    load_types: Collection[str] = (),
    include_bulk: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return enabled definitions matching all filters, ranked newest first in ``list_position``.

    An empty filter matches everything. Definitions of bulk-loaded tables are numerous, so they
    are parsed only when ``include_bulk`` is set.
    """
    if not include_bulk:
        files = files.where(~col("file_path").startswith(BULK_FOLDER))
    selected = documents.definitions(files).where("enabled AND object_id IS NOT NULL")
    selected = selected.withColumn("load_type", load_type())
    filters = {
        "load_type": load_types,
        "source_type": source_types,
        "source_system": source_systems,
        "object_id": object_ids,
        "load_strategy": load_strategies,
    }
    for name, allowed_values in filters.items():
        if allowed_values:
            selected = selected.where(col(name).isin(*allowed_values))

    detail_cols = ["object_id", "source_system", "source_type", "modified_at"]
    sort_order = [desc("modified_at"), desc("file_path")]
    parsed = checkpoint(selected.select("file_path", *detail_cols))
    ranked = with_global_row_number(parsed, sort_order, "list_position")
    if limit is not None:
        ranked = ranked.where(col("list_position") <= limit)
    return ranked.select("file_path", "list_position", *detail_cols)


def summarize_by_system(definitions: DataFrame) -> DataFrame:
    """Count each source system's definitions by load strategy, schema mode, masking and checks."""
    check_names = transform(
        nvl("audit.dq_checks", array()), lambda name: lower(cell(name))
    )
    metrics = {
        "definitions": "true",
        "enabled_definitions": "enabled",
        "incremental_definitions": "load_strategy <=> 'incremental'",
        "inferred_definitions": "schema_policy.mode <=> 'infer'",
        "masking_required": "security.masking_required IS TRUE",
        "masked_columns": MASKED_COLUMN_COUNT,
        "needs_more_checks": f"exists(checks, name -> name != '{ROW_COUNT}')",
    }
    # Each definition is exploded to one row per check. Sum only the first to avoid double counting.
    exploded_checks = (
        definitions.withColumn("checks", array_compact(check_names))
        .selectExpr(
            "source_system", "checks", *(f"int({v}) AS {k}" for k, v in metrics.items())
        )
        .selectExpr("*", "posexplode_outer(checks) AS (at, check)")
    )
    *sums, last_sum = (
        expr(f"sum(if(at > 0, 0, {name})) AS {name}") for name in metrics
    )
    distinct_checks = expr("count(DISTINCT check) AS distinct_checks")
    return exploded_checks.groupBy("source_system").agg(
        *sums, distinct_checks, last_sum
    )
