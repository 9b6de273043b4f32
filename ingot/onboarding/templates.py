"""Requirement templates: one completed form per source.

All forms are stored in one table with ``row_id``, ``workbook``, ``section_name``,
``field_name``, ``filled_value``, ``field_path`` and ``notes``. Each row is a setting, a column
definition (section ``Schema``), or a table separator (``TABLE: name``) for the columns below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    expr,
    isnotnull,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from ingot.functions.names import slugify, stem
from ingot.functions.text import (
    extract_attribute,
    cell,
    flag,
    contains_pattern,
    fill_null,
    string_array_literal,
    trim,
)
from ingot.operators.keyed import with_column_computed_once, lookup_join
from ingot.operators.ordered import (
    LARGE_GROUP_THRESHOLD,
    with_running_aggregates,
    running_max,
)
from ingot.operators.unique_names import assign_unique_names
from ingot.plans.definition import SECURITY_FLAGS
from ingot.session import checkpoint

SECTIONS = ("source", "extraction", "target", "audit", "security")
POLICY_FLAGS = ("allow_schema_evolution", "include_unmodeled_columns", "infer_types")
TABLE_PLACEHOLDER = "<TABLE_NAME>"
# Matches the names of settings whose values may be secrets.
SECRET_NAME_PATTERN = "password|secret|token|credential|api[_ -]?key"


def _qualify_setting_names(**names: str) -> tuple[str, ...]:
    return tuple(
        f"{section}.{name}" for section in names for name in names[section].split()
    )


# The settings required in a database template, and the allowlist of settings an import reads.
# Anything else, such as a password entered by a user, is never written to a document.
REQUIRED_SETTINGS = _qualify_setting_names(
    source="object_id source_system source_type object_name load_strategy",
    extraction="db_type connection_name",
    target="storage_name zone format",
    security="classification access_group",
)
KNOWN_SETTINGS = REQUIRED_SETTINGS + _qualify_setting_names(
    source="enabled description",
    extraction="""
        database_name schema_name table_name query fetch_size incremental_column watermark_type
        file_type path delimiter header encoding quote_char escape_char expected_file_pattern
        base_url endpoint method auth_type pagination_type response_record_path
        incremental_parameter rate_limit_per_minute""",
    schema_policy=" ".join([*POLICY_FLAGS, "mode", "default_unmodeled_type"]),
    target="write_mode compression partition_by",
    audit="dq_checks primary_key",
    security=" ".join([*SECURITY_FLAGS, "raw_payload_retention_days"]),
)


def get_setting(name: str) -> Column:
    """One of a form's ``settings``, such as ``source.object_id``; null if it is absent."""
    return expr(f"settings[{KNOWN_SETTINGS.index(name)}]")


def object_id_from_filename(workbook: Column | str) -> Column:
    """An object id from a file name: ``Load (2)_template_revised.xlsx`` gives ``load``."""
    cleaned_stem = regexp_replace(lower(stem(workbook)), r"\([^)]*\)", "")
    return slugify(regexp_replace(cleaned_stem, "_?template(_?(revised|updated))?", ""))


class Templates:
    """Parses template rows into forms, columns and tables."""

    def __init__(self, template_rows: DataFrame) -> None:
        table_name = regexp_extract(
            "section_name", r"(?s)\A.*(?i:table:)(?U:\s*)([\w.$-]*)", 1
        )
        self._rows = template_rows.withColumns(
            {
                "section": lower(trim("section_name")),
                "field": cell("field_name"),
                "separator": when(col("section_name").rlike("(?i)table:"), table_name),
            }
        ).withColumn("is_column", expr("section <=> 'schema' AND field IS NOT NULL"))

    def forms(self) -> DataFrame:
        """Return one row per template with its ``settings`` (see ``get_setting``) and row counts.

        The last row for a setting takes precedence, even if it is blank. ``names_secret`` is true
        if the name of any populated setting suggests that it holds a secret.
        """
        name_expr = f"""CASE
            WHEN section IN {SECTIONS} THEN section || '.' || field
            WHEN section IN ('schema policy', 'schema_policy') THEN 'schema_policy.' || field
        END AS name"""
        is_known = f"name IN {KNOWN_SETTINGS} AND value IS NOT NULL"
        is_secret = isnotnull("value") & contains_pattern("name", SECRET_NAME_PATTERN)
        is_secret &= ~col("name").startswith("schema_policy.")
        forms_df = (
            self._rows.groupBy("workbook", expr(name_expr))
            .agg(
                cell(max_by("filled_value", "row_id")).alias("value"),
                expr("count_if(is_column) AS column_count"),
                expr("count(separator) AS separators"),
                expr("min(nullif(separator, '')) AS first_table"),
            )
            .withColumn("entry", expr(f"if({is_known}, struct(name, value), NULL)"))
            .groupBy("workbook")
            .agg(
                expr("map_from_entries(collect_list(entry)) AS given"),
                bool_or(is_secret).alias("names_secret"),
                expr("sum(column_count) AS column_count"),
                expr("sum(separators) AS separators"),
                expr("min(first_table) AS first_table"),
            )
        )
        ordered_settings = transform(
            string_array_literal(KNOWN_SETTINGS), lambda name: col("given")[name]
        )
        return with_column_computed_once(forms_df, "settings", ordered_settings).drop(
            "given"
        )

    def column_rows(self) -> DataFrame:
        """Return one row per column definition, with its parsed attributes."""
        return self._rows.where("is_column").select(
            "row_id", "workbook", *_column_attributes()
        )

    def columns(self) -> DataFrame:
        """Return ``column_rows`` with the ``table_name`` of the nearest preceding separator."""
        columns_df = self._in_tables().where("is_column")
        return columns_df.select(
            "row_id", "workbook", "table_name", *_column_attributes()
        )

    def objects(self, *column_aggs: Column) -> DataFrame:
        """Return one source object per table, with an id that is unique within its template.

        A template without separators yields one object with ``separated`` set to false.
        ``column_aggs`` are aggregates over a table's rows and their attributes. If any are given,
        the result also includes ``settings``.
        """
        tables_df = (
            self._in_tables()
            .select("*", *_column_attributes())
            .groupBy("workbook", col("table_name").alias("separator"))
            .agg(
                expr("min(row_id) AS row_id"),
                expr("count_if(is_column) AS n"),
                *column_aggs,
            )
        )
        extra_cols = [*tables_df.columns[4:], "settings"] if column_aggs else []
        forms_df = self.forms().select(
            "workbook",
            "separators",
            "settings",
            get_setting("source.object_id").alias("object_id"),
            get_setting("source.source_system").alias("source_system"),
            get_setting("extraction.database_name").alias("database_name"),
            get_setting("extraction.table_name").alias("table_name"),
            get_setting("extraction.query").alias("query"),
        )
        joined_df = lookup_join(tables_df, forms_df, ["workbook"], "inner")
        drafts_df = joined_df.where(
            "separator IS NOT NULL OR separators = 0"
        ).selectExpr(
            "workbook",
            "row_id",
            "separator IS NOT NULL AS separated",
            """if(separated,
                concat_ws('_', source_system, database_name, separator),
                nvl(object_id, concat_ws('_', source_system, table_name))) AS base""",
            "nvl(separator, table_name) AS table_name",
            f"if(separated, replace(query, '{TABLE_PLACEHOLDER}', separator), query) AS query_text",
            "n AS column_count",
            *extra_cols,
        )
        needs_suffix = contains_pattern(stem("workbook"), r"_archive\z") & ~slugify(
            "base"
        ).endswith("_archive")
        base_name = concat_ws("_", slugify("base"), when(needs_suffix, "archive"))
        base_names_df = checkpoint(drafts_df.withColumn("base", base_name))
        objects_df = assign_unique_names(
            base_names_df, ["workbook"], ["row_id"], "base", "object_id"
        )
        output_cols = [
            "table_name",
            "query_text",
            "column_count",
            "separated",
            *extra_cols,
        ]
        return objects_df.select("workbook", "object_id", *output_cols)

    def _in_tables(self) -> DataFrame:
        """Forward-fill ``table_name`` from separators, scanning long templates in row id blocks."""
        latest_separator = running_max(
            expr("nvl2(separator, struct(row_id, separator), NULL)")
        )
        return with_running_aggregates(
            self._rows,
            ["workbook"],
            ["row_id"],
            {"latest": latest_separator},
            block=expr(f"row_id DIV {LARGE_GROUP_THRESHOLD}"),
        ).withColumn("table_name", col("latest.separator"))


def summarize_columns(
    columns_df: DataFrame,
    group_keys: list[str],
    conditions: dict[str, str],
    *scope: Column,
) -> DataFrame:
    """Flag, per group, the conditions met by any column and duplicate names within a scope."""
    return (
        columns_df.groupBy(*group_keys, *scope, lower("column_name"))
        .agg(
            expr("count(*) > 1 AS duplicate_column"),
            *(
                expr(f"any({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                expr(f"any({name}) AS {name}")
                for name in ("duplicate_column", *conditions)
            )
        )
    )


def _column_attributes() -> list[Column]:
    is_primary_key = contains_pattern(
        "notes", r"primary key|(?<![\p{L}\p{N}_])pk(?![\p{L}\p{N}_])"
    )
    is_watermark = contains_pattern("notes", "watermark") | contains_pattern(
        "field_path", r"\.watermark\s*\z"
    )
    return [
        col("field").alias("column_name"),
        fill_null(extract_attribute("filled_value", "type"), "string").alias(
            "data_type"
        ),
        flag(extract_attribute("filled_value", "nullable"), True).alias("is_nullable"),
        fill_null(cell(extract_attribute("filled_value", "mask_policy")), "none").alias(
            "mask_policy"
        ),
        is_primary_key.alias("is_primary_key"),
        is_watermark.alias("is_watermark"),
    ]
