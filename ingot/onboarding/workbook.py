"""The onboarding workbook: one sheet of objects, plus sheets with additional settings.

All sheets are stored in one table with ``row_id``, ``sheet`` and a string column per cell. Cells
are trimmed, and blanks are treated as missing. If an object has several rows, the first enabled
row is used in ``Objects`` and the last row in the other sheets.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    nullifzero,
    nvl,
    sort_array,
    struct,
    when,
)

from ingot.functions.text import (
    matching_labels,
    cell,
    split_comma_list,
    count,
    flag,
    join_comma_list,
    fill_null,
)
from ingot.onboarding.output import DEFAULT_ACCESS_GROUP, DEFAULT_STORAGE
from ingot.onboarding.overrides import validate_columns, with_sensitivity
from ingot.operators.keyed import latest, lookup_join, union_by_name
from ingot.operators.waves import assign_dependency_waves
from ingot.plans.definition import (
    DATE_PARTITION_COLUMNS,
    DEFAULT_RETENTION_DAYS,
    LOAD_STRATEGIES,
    REQUIRED_EXTRACTION,
    SCHEMA_MODES,
    SECURITY_FLAGS,
)
from ingot.plans.watermark import initial_value
from ingot.quality.checks import ROW_COUNT
from ingot.session import checkpoint

OBJECTS = "Objects"
SYSTEMS = "Source_System"
STRATEGIES = "Load_Strategy"
SECURITY = "Object_Security"
AUDITS = "Object_Audit"
ORCHESTRATION = "Orchestration"
SHEETS = (OBJECTS, SYSTEMS, STRATEGIES, SECURITY, AUDITS, ORCHESTRATION)


class Setting(NamedTuple):
    """A setting's source sheets, highest precedence first, and its default value."""

    sheets: tuple[str, ...] = (OBJECTS,)
    default: str | None = None


SETTINGS = {
    "source_type": Setting((OBJECTS, SYSTEMS), "database"),
    "load_strategy": Setting((STRATEGIES, OBJECTS, SYSTEMS), "full"),
    "schema_mode": Setting(default="auto"),
    "db_type": Setting(default="sql_server"),
    "schema_name": Setting(default="dbo"),
    "file_type": Setting(default="csv"),
    **dict.fromkeys(
        ("object_name", "connection_name", "database_name", "table_name"), Setting()
    ),
    **dict.fromkeys(("query", "fetch_size", "path", "base_url", "endpoint"), Setting()),
    "response_record_path": Setting(),
    "watermark_column": Setting((STRATEGIES, OBJECTS)),
    "watermark_type": Setting((STRATEGIES, OBJECTS), "timestamp"),
    "initial_value": Setting((STRATEGIES,)),
    "watermark_operator": Setting((STRATEGIES,), ">"),
    "late_arriving_overlap": Setting((STRATEGIES,), "0 minutes"),
    "storage_name": Setting((OBJECTS, SYSTEMS), DEFAULT_STORAGE),
    "zone": Setting((OBJECTS, SYSTEMS), "bronze"),
    "write_mode": Setting(default="append"),
    "partition_by": Setting(),
    "classification": Setting((SECURITY, SYSTEMS), "internal"),
    "access_group": Setting((SECURITY, SYSTEMS), DEFAULT_ACCESS_GROUP),
    **dict.fromkeys((*SECURITY_FLAGS, "retention_days"), Setting((SECURITY,))),
}
# Rules that block an object's import, evaluated on its resolved settings and column error flags.
RULES = {
    "unsupported_load_strategy": f"load_strategy NOT IN {LOAD_STRATEGIES}",
    "unsupported_source_type": f"source_type NOT IN {tuple(REQUIRED_EXTRACTION)}",
    "unsupported_schema_mode": f"schema_mode NOT IN {('auto', *SCHEMA_MODES)}",
    "missing_connection": "source_type = 'database' AND connection_name IS NULL",
    "missing_table": "source_type = 'database' AND table_name IS NULL",
    "unnamed_column": "unnamed_column",
    "duplicate_column": "duplicate_column",
    "unsupported_type": "unsupported_type",
}
# Optional audit sheet columns, in addition to the check name.
DQ_CHECK_CELLS = ("severity", "check_config")
_DEFAULT_CHECK = (
    f"struct('{ROW_COUNT}' AS name, NULL AS severity, NULL AS check_config)"
)
_VALIDATED_SETTINGS = (
    "source_type",
    "load_strategy",
    "schema_mode",
    "connection_name",
    "table_name",
)
_READ_SETTINGS = (
    "watermark_column",
    "watermark_type",
    "initial_value",
    "fetch_size",
    "partition_by",
    "watermark_operator",
    "late_arriving_overlap",
)


class Workbook:
    """Resolves object metadata from the sheet rows. Missing cell columns are treated as blank."""

    def __init__(self, sheet_rows: DataFrame) -> None:
        self._cells = [
            name for name in sheet_rows.columns if name not in ("row_id", "sheet")
        ]
        keys = {name: cell(name) for name in ("object_id", "source_system")}
        self._rows = sheet_rows.withColumns(
            keys | {"is_enabled": flag("enabled", True)}
        )

    def objects(self, overrides_df: DataFrame) -> DataFrame:
        """Return one row per object with all ``SETTINGS``, its checks and column error flags."""
        severity, config = (
            cell(name) if name in self._cells else expr("string(NULL)")
            for name in DQ_CHECK_CELLS
        )
        check = struct(
            cell("dq_check").alias("name"),
            lower(severity).alias("severity"),
            config.alias("check_config"),
        )
        is_check = expr(f"sheet = '{AUDITS}' AND is_enabled") & isnotnull(
            cell("dq_check")
        )
        check_list = collect_list(
            when(is_check, struct("row_id", check.alias("check")))
        )
        objects_df = self._picked(
            SETTINGS, sort_array(check_list)["check"].alias("checks")
        )
        checks_expr = f"if(size(checks) > 0, checks, array({_DEFAULT_CHECK})) AS checks"
        resolved_df = self._with_system(
            objects_df.where(isnotnull(_row(OBJECTS))), SETTINGS
        ).select(
            "object_id", "source_system", expr(checks_expr), *self._resolved(SETTINGS)
        )
        mode_expr = (
            "nvl(nullif(schema_mode, 'auto'), if(column_count > 0, 'hybrid', 'infer'))"
        )
        retention_days = fill_null(
            nullifzero(count("retention_days")), DEFAULT_RETENTION_DAYS
        )
        return lookup_join(
            resolved_df, validate_columns(overrides_df), ["object_id"]
        ).withColumns(
            {
                "object_name": nvl("object_name", "table_name"),
                "schema_mode": expr(mode_expr),
                "retention_days": retention_days,
                "dq_checks": array_join("checks.name", ","),
                "column_count": fill_null("column_count", 0),
                **{name: flag(name, False) for name in SECURITY_FLAGS},
                **_derive_read_settings(),
            }
        )

    def watermarks(self) -> DataFrame:
        """Return the read settings of each object that has a watermark column."""
        return (
            self._picked(_READ_SETTINGS)
            .where(isnotnull(_row(OBJECTS)))
            .select("object_id", *self._resolved(_READ_SETTINGS))
            .dropna(subset="watermark_column")
            .withColumns(_derive_read_settings())
        )

    def errors(self, overrides_df: DataFrame) -> DataFrame:
        """Return one row per violated ``rule_name`` for each non-blank, enabled ``Objects`` row."""
        is_populated = isnotnull(cell(concat_ws("", *self._cells)))
        object_cells = self._cells_of(OBJECTS, _VALIDATED_SETTINGS).alias(_row(OBJECTS))
        objects_df = (
            self._enabled_objects()
            .where(is_populated)
            .select("row_id", "object_id", object_cells)
        )
        lookup_df = self._picked(_VALIDATED_SETTINGS).selectExpr(
            "object_id", f"{_row(OBJECTS)}.row_id AS first_row_id", _row(STRATEGIES)
        )
        resolved_df = self._with_system(
            lookup_join(objects_df, lookup_df, ["object_id"]), _VALIDATED_SETTINGS
        ).select(
            "row_id", "object_id", "first_row_id", *self._resolved(_VALIDATED_SETTINGS)
        )
        violations = when(isnull("object_id"), lit(["missing_object_id"])).otherwise(
            matching_labels({"duplicate_object_id": "row_id > first_row_id"} | RULES)
        )
        return lookup_join(
            resolved_df, validate_columns(overrides_df), ["object_id"]
        ).select("row_id", explode(violations).alias("rule_name"), "object_id")

    def catalog_entries(self) -> DataFrame:
        """Return each object's source system and name from its last enabled row."""
        object_name = nvl(cell("object_name"), cell("table_name")).alias("object_name")
        entries_df = self._enabled_objects().select(
            "object_id", "source_system", object_name, "row_id"
        )
        keyed_df = entries_df.dropna(subset="object_id")
        return latest(keyed_df, ["object_id"], ["row_id"]).drop("row_id")

    def security_rollup(self, overrides_df: DataFrame) -> DataFrame:
        """Roll up column security flags per object and mark objects that fail to declare them."""
        derived_df = (
            with_sensitivity(overrides_df)
            .groupBy("object_id")
            .agg(
                expr("count_if(masked) AS masked_columns"),
                expr("any(masked) AS masking_required"),
                expr("any(contains_pii) AS contains_pii"),
                expr("any(contains_bcsi) AS contains_bcsi"),
            )
        )
        flags = ["masking_required", "contains_pii", "contains_bcsi"]
        cells = col(_row(SECURITY))
        is_understated = greatest(
            *(col(name) & ~flag(cells[name], False) for name in flags)
        )
        declared_classification = fill_null(cell(cells["classification"]), "internal")
        return (
            self._picked(
                [*flags, "classification"], expr(f"any(sheet = '{OBJECTS}') AS listed")
            )
            .where("listed")
            .join(derived_df, "object_id", "left")
            .fillna({"masked_columns": 0} | dict.fromkeys(flags, False))
            .select(
                "object_id",
                "masked_columns",
                *flags,
                when(col("contains_bcsi"), "bcsi")
                .otherwise(declared_classification)
                .alias("classification"),
                is_understated.alias("understated"),
            )
        )

    def load_waves(self) -> DataFrame:
        """Return each object's known and unknown dependency counts and its load ``wave``."""
        nodes_df = (
            self._sheet(OBJECTS).selectExpr("object_id AS node").dropna().distinct()
        )
        dependency = explode(split_comma_list("depends_on")).alias("needs")
        edges_df = self._sheet(ORCHESTRATION).select(
            col("object_id").alias("node"), dependency
        )
        known_df = nodes_df.selectExpr("node AS needs", "true AS known")
        flagged_df = lookup_join(edges_df.distinct(), known_df, ["needs"])
        graph_df = checkpoint(
            union_by_name(
                [lookup_join(flagged_df, nodes_df, ["node"], "left_semi"), nodes_df]
            )
        )
        counts_df = graph_df.groupBy("node").agg(
            expr("int(count(known)) AS dependencies"),
            expr("int(count(needs) - count(known)) AS unknown_dependencies"),
        )
        waves_df = assign_dependency_waves(
            graph_df.where("needs IS NULL"), graph_df.where("known")
        )
        return counts_df.join(waves_df, "node").withColumnRenamed("node", "object_id")

    def _sheet(self, name: str) -> DataFrame:
        return self._rows.where(col("sheet") == name)

    def _enabled_objects(self) -> DataFrame:
        return self._sheet(OBJECTS).where("is_enabled")

    def _picked(
        self,
        settings: Collection[str],
        *extra_aggs: Column,
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Select each object id's effective row from each sheet in a single aggregation."""
        enabled_row_id = expr(f"if(sheet = '{OBJECTS}' AND is_enabled, row_id, NULL)")
        aggs = [
            min_by(self._cells_of(OBJECTS, settings), enabled_row_id).alias(
                _row(OBJECTS)
            )
        ]
        for sheet in (STRATEGIES, SECURITY):
            sheet_row_id = expr(f"if(sheet = '{sheet}', row_id, NULL)")
            aggs.append(
                max_by(self._cells_of(sheet, settings), sheet_row_id).alias(_row(sheet))
            )
        keyed_df = (self._rows if rows is None else rows).dropna(subset="object_id")
        return keyed_df.groupBy("object_id").agg(*aggs, *extra_aggs)

    def _with_system(
        self, objects_df: DataFrame, settings: Collection[str]
    ) -> DataFrame:
        """Join each object to the last row for its source system."""
        last_row = max_by(self._cells_of(SYSTEMS, settings), "row_id").alias(
            _row(SYSTEMS)
        )
        by_system = (
            self._sheet(SYSTEMS).dropna(subset="source_system").groupBy("source_system")
        )
        keyed_df = objects_df.withColumn(
            "source_system", col(f"{_row(OBJECTS)}.source_system")
        )
        return lookup_join(keyed_df, by_system.agg(last_row), ["source_system"])

    def _cells_of(self, sheet: str, settings: Collection[str]) -> Column:
        setting_cols = (
            n for n in settings if n in self._cells and sheet in SETTINGS[n].sheets
        )
        return expr(f"struct({', '.join(['row_id', 'source_system', *setting_cols])})")

    def _resolved(self, settings: Collection[str]) -> list[Column]:
        """Resolve each setting in sheet precedence order, falling back to its default."""
        resolved_cols = []
        for name in settings:
            sheets, default = SETTINGS[name]
            candidates = [
                cell(f"{_row(sheet)}.{name}") for sheet in sheets if name in self._cells
            ]
            resolved_cols.append(
                coalesce(*candidates, lit(default).cast("string")).alias(name)
            )
        return resolved_cols


def _row(sheet: str) -> str:
    """Return the name of the struct column that holds an object's row from ``sheet``."""
    return f"_{sheet.lower()}_row"


def _derive_read_settings() -> dict[str, Column]:
    return {
        "initial_value": nvl("initial_value", initial_value(lower("watermark_type"))),
        "fetch_size": count("fetch_size"),
        "partition_by": join_comma_list(
            split_comma_list("partition_by"), ",".join(DATE_PARTITION_COLUMNS)
        ),
    }
