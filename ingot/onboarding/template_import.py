"""Import requirement templates as source definitions, either one per template or one per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    nvl,
    replace,
    split,
    struct,
    when,
)

from ingot.catalog.validation import definition_rules
from ingot.functions.source_types import normalize_db_type
from ingot.functions.text import (
    matching_labels,
    split_comma_list,
    count,
    flag,
    join_comma_list,
    contains_pattern,
    fill_null,
)
from ingot.functions.values import DECLARED_TYPES
from ingot.onboarding import output
from ingot.onboarding.templates import (
    KNOWN_SETTINGS,
    POLICY_FLAGS,
    TABLE_PLACEHOLDER,
    Templates,
    object_id_from_filename,
    get_setting,
)
from ingot.plans.definition import DEFAULT_RETENTION_DAYS, SECURITY_FLAGS
from ingot.quality.checks import ROW_COUNT

_DEFAULTS = {
    "target.storage_name": output.DEFAULT_STORAGE,
    "target.zone": "bronze",
    "target.format": "parquet",
    "target.write_mode": "append",
    "target.compression": "snappy",
    "security.classification": "internal",
    "security.access_group": output.DEFAULT_ACCESS_GROUP,
}
# Enum-like settings, normalized to lowercase because users enter them in any case.
_KEYWORD_SETTINGS = """
    source.source_type source.load_strategy extraction.file_type target.format target.write_mode
    target.compression schema_policy.mode schema_policy.default_unmodeled_type""".split()
# Optional settings that users fill in as N/A when they do not apply.
_OPTIONAL_EXTRACTION_SETTINGS = """
    database_name schema_name table_name query fetch_size incremental_column watermark_type
    incremental_parameter pagination_type rate_limit_per_minute""".split()
_IS_MASKED = "lower(mask_policy) != 'none'"
_COLUMN_EXPR = """struct(
    row_id AS order, lower(column_name) AS name,
    struct(
        lower(data_type) AS type, is_nullable AS nullable, lower(mask_policy) AS mask_policy,
        column_name AS source_column_name
    ) AS settings,
    is_primary_key AS is_key)"""


def import_templates(
    templates: Templates, folder: str | None, now: datetime
) -> DataFrame:
    """Write a definition with all columns for each valid template, and report on every template.

    Use ``import_tables`` for multi-table templates. Nothing is written if ``folder`` is None.
    """
    table = nvl("first_table", _extraction_setting("table_name"))
    query = replace(_extraction_setting("query"), lit(TABLE_PLACEHOLDER), table)
    overrides = {
        "extraction.table_name": table,
        "extraction.query": nvl(query, _extraction_setting("query")),
    }
    drafts = templates.forms().select(
        "workbook",
        "column_count",
        "separators",
        get_setting("source.load_strategy").alias("given_load_strategy"),
        _build_definition(overrides).alias("document"),
    )
    validated = _validate_drafts(drafts, several_tables="separators > 1")
    columns = templates.column_rows().selectExpr(
        "workbook", f"{_COLUMN_EXPR} AS column"
    )
    return _finalize_drafts(
        output.with_listed_columns(validated, columns, ["workbook"]), folder, now
    )


def import_tables(templates: Templates, folder: str | None, now: datetime) -> DataFrame:
    """Write a compact definition for each valid table in each template, and report on every table.

    Only primary key, watermark and masked columns are declared; the rest are left to schema
    discovery. Regardless of the template's source-level settings, a table with a masked column is
    flagged as containing PII and requiring masking, and a table without one does not require
    masking. Nothing is written if ``folder`` is None.
    """
    must_declare = f"is_column AND (is_primary_key OR is_watermark OR {_IS_MASKED})"
    tables = templates.objects(
        expr(
            f"sort_array(collect_list({_COLUMN_EXPR}) FILTER (WHERE {must_declare})) AS listed"
        ),
        expr(f"any(is_column AND {_IS_MASKED}) AS masked"),
        expr(
            "min_by(column_name, if(is_column AND is_watermark, row_id, NULL)) AS watermark"
        ),
    )
    separator_name = expr("if(separated, table_name, NULL)")
    is_masked = col("masked")
    overrides = {
        "source.object_id": col("object_id"),
        "source.object_name": coalesce(
            separator_name, get_setting("source.object_name"), "table_name"
        ),
        "extraction.table_name": col("table_name"),
        "extraction.query": _null_if_not_applicable(col("query_text")),
        "extraction.incremental_column": nvl(
            "watermark", _extraction_setting("incremental_column")
        ),
        "schema_policy.mode": expr("if(size(listed) > 0, 'hybrid', 'infer')"),
        "security.masking_required": is_masked,
        "security.contains_pii": is_masked
        | flag(get_setting("security.contains_pii"), False),
    }
    column_count = expr("bigint(size(listed)) AS column_count")
    drafts = tables.select(
        "workbook",
        "listed",
        column_count,
        _build_definition(overrides).alias("document"),
    )
    return _finalize_drafts(_validate_drafts(drafts), folder, now)


def _validate_drafts(drafts: DataFrame, **extra_rules: str) -> DataFrame:
    """Validate each draft's settings, adding ``object_id`` and the failed rules as ``problems``."""
    rules = definition_rules("extraction.incremental_column") | extra_rules
    del rules["unsupported_column_type"]
    rules["empty_object_id"] = "object_id = ''"
    rules["table_placeholder"] = f"contains(extraction.query, '{TABLE_PLACEHOLDER}')"
    problems = matching_labels(rules).alias("problems")
    validated = drafts.select("*", "document.*").select(
        *drafts.columns, "object_id", problems
    )
    return output.with_repeated_ids(validated)


def _finalize_drafts(drafts: DataFrame, folder: str | None, now: datetime) -> DataFrame:
    column_rules = {
        "unsupported_column_type": f"exists(listed, c -> c.settings.type NOT IN {DECLARED_TYPES})",
        "duplicate_column": "size(array_distinct(listed.name)) < size(listed)",
    }
    validated = drafts.withColumn(
        "problems", concat("problems", matching_labels(column_rules))
    )
    return output.conclude(validated, folder, now)


def _build_definition(overrides: dict[str, Column]) -> Column:
    """Build a definition struct, without columns, from template settings and ``overrides``.

    Values in ``overrides`` take precedence.
    """
    settings = (
        {name: get_setting(name) for name in KNOWN_SETTINGS}
        | _derived_settings()
        | overrides
    )
    sections: dict[str, list[Column]] = {}
    for path, value in settings.items():
        section, name = path.split(".")
        normalized = lower(value) if path in _KEYWORD_SETTINGS else value
        sections.setdefault(section, []).append(normalized.alias(name))
    root_fields = sections.pop("source")
    return struct(
        *root_fields,
        *(struct(*fields).alias(name) for name, fields in sections.items()),
    )


def _derived_settings() -> dict[str, Column]:
    dq_checks = join_comma_list(
        split_comma_list(get_setting("audit.dq_checks")), ROW_COUNT
    )
    primary_key = split_comma_list(
        _null_if_not_applicable(get_setting("audit.primary_key"))
    )
    retention_days = count(get_setting("security.raw_payload_retention_days"))
    return {
        **{
            name: fill_null(get_setting(name), default)
            for name, default in _DEFAULTS.items()
        },
        **{
            f"security.{name}": flag(get_setting(f"security.{name}"), False)
            for name in SECURITY_FLAGS
        },
        **{
            f"schema_policy.{n}": flag(get_setting(f"schema_policy.{n}"), None)
            for n in POLICY_FLAGS
        },
        **{
            f"extraction.{name}": _extraction_setting(name)
            for name in _OPTIONAL_EXTRACTION_SETTINGS
        },
        "source.object_id": nvl(
            get_setting("source.object_id"), object_id_from_filename("workbook")
        ),
        "source.enabled": flag(get_setting("source.enabled"), True),
        "extraction.db_type": normalize_db_type(get_setting("extraction.db_type")),
        "audit.dq_checks": split(dq_checks, ","),
        "audit.primary_key": nullif(primary_key, array()),
        "security.raw_payload_retention_days": fill_null(
            retention_days, DEFAULT_RETENTION_DAYS
        ),
    }


def _extraction_setting(name: str) -> Column:
    return _null_if_not_applicable(get_setting(f"extraction.{name}"))


def _null_if_not_applicable(value: Column) -> Column:
    return when(~contains_pattern(value, r"\A(?:na\z|n/a)"), value)
