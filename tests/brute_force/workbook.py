"""Reference implementations of the onboarding workbook and column override jobs."""

import re
from types import SimpleNamespace

from tests.brute_force.values import (
    TYPES,
    true_labels,
    cell,
    split_comma_list,
    count,
    flag,
    group_by,
    slugify,
)


class SheetRow(SimpleNamespace):
    """A row whose blank and missing cells are None."""

    def __getattr__(self, name):
        return None


def trim_rows(rows):
    for row in sorted(rows, key=lambda row: row.row_id):
        cells = {
            k: cell(v) for k, v in vars(row).items() if k not in ("row_id", "sheet")
        }
        yield SheetRow(row_id=row.row_id, filled=any(cells.values()), **cells)


def sheet(tables, name):
    return list(trim_rows(row for row in tables["sheet_rows"] if row.sheet == name))


def build_last_row_lookup(tables, name, key="object_id"):
    rows_by_key = {
        getattr(row, key): row for row in sheet(tables, name) if getattr(row, key)
    }
    return lambda row: rows_by_key.get(getattr(row, key), SheetRow())


def enabled(tables, name):
    return [row for row in sheet(tables, name) if flag(row.enabled, True)]


def group_by_object(rows):
    return group_by((row for row in rows if row.object_id), lambda row: row.object_id)


def first_row_per_object(tables):
    return [rows[0] for rows in group_by_object(enabled(tables, "Objects")).values()]


def get_column_overrides(tables):
    """Return each object's columns in ordinal order, with names resolved and defaults applied."""
    overrides = group_by_object(trim_rows(tables["sheet_columns"]))
    for columns in overrides.values():
        columns.sort(
            key=lambda column: (count(column.ordinal_position) or 0, column.row_id)
        )
        for column in columns:
            column.name = column.target_column_name or slugify(
                column.source_column_name
            )
            column.data_type = column.data_type or "string"
            column.mask_policy = column.mask_policy or "none"
            column.masked = column.mask_policy.lower() != "none"
            column.description = (column.description or "").lower()
    return overrides


def initial_value(kind):
    return {"integer": "0", "bigint": "0", "date": "1900-01-01"}.get(
        kind, "1900-01-01T00:00:00Z"
    )


def build_object_resolver(tables):
    """Return a function that resolves the source type and load strategy of an Objects row."""
    get_system = build_last_row_lookup(tables, "Source_System", "source_system")
    get_strategy = build_last_row_lookup(tables, "Load_Strategy")
    return lambda row: (
        row.source_type or get_system(row).source_type or "database",
        get_strategy(row).load_strategy
        or row.load_strategy
        or get_system(row).load_strategy
        or "full",
    )


def import_workbook_definitions(tables):
    get_system = build_last_row_lookup(tables, "Source_System", "source_system")
    resolve = build_object_resolver(tables)
    get_security = build_last_row_lookup(tables, "Object_Security")
    overrides = get_column_overrides(tables)
    audits = group_by_object(
        row for row in enabled(tables, "Object_Audit") if row.dq_check
    )
    for row in first_row_per_object(tables):
        (source_type, strategy), security = resolve(row), get_security(row)
        column_count = len(overrides[row.object_id])
        default_schema_mode = "hybrid" if column_count else "infer"
        yield (
            row.object_id,
            row.source_system,
            source_type,
            row.object_name or row.table_name,
            strategy,
            row.storage_name or get_system(row).storage_name or "local_bronze",
            security.classification or get_system(row).classification or "internal",
            flag(security.contains_pii, False),
            flag(security.contains_bcsi, False),
            flag(security.masking_required, False),
            count(security.retention_days) or 30,
            ",".join(audit.dq_check for audit in audits[row.object_id])
            or "row_count_gt_zero",
            column_count,
            (
                default_schema_mode
                if row.schema_mode in (None, "auto")
                else row.schema_mode
            ),
        )


def import_workbook_columns(tables):
    for object_id, columns in get_column_overrides(tables).items():
        pk_row_ids = [
            column.row_id for column in columns if flag(column.is_primary_key, False)
        ]
        for position, column in enumerate(columns, 1):
            attributes = column.name, column.data_type, column.mask_policy
            flags = flag(column.is_nullable, True), flag(column.is_watermark, False)
            pk_position = (
                pk_row_ids.index(column.row_id) + 1
                if column.row_id in pk_row_ids
                else None
            )
            yield column.row_id, object_id, position, *attributes, *flags, pk_position


def import_workbook_watermarks(tables):
    get_strategy = build_last_row_lookup(tables, "Load_Strategy")
    for row in first_row_per_object(tables):
        if column := get_strategy(row).watermark_column or row.watermark_column:
            watermark_type = (
                get_strategy(row).watermark_type or row.watermark_type or "timestamp"
            )
            initial_watermark = get_strategy(row).initial_value or initial_value(
                watermark_type.lower()
            )
            partition_columns = split_comma_list(row.partition_by) or [
                "ingest_year",
                "ingest_month",
                "ingest_day",
            ]
            load_options = (
                count(row.fetch_size),
                ",".join(partition_columns),
                ">",
                "0 minutes",
            )
            yield row.object_id, column, watermark_type, initial_watermark, *load_options


def import_workbook_errors(tables):
    resolve = build_object_resolver(tables)
    overrides = get_column_overrides(tables)
    seen_ids = set()
    schema_modes = (None, "auto", "infer", "hybrid", "explicit")
    for row in enabled(tables, "Objects"):
        if not row.object_id:
            yield from [(row.row_id, "missing_object_id", None)] if row.filled else ()
            continue
        source_type, strategy = resolve(row)
        names = [column.name for column in overrides[row.object_id]]
        rules = {
            "duplicate_object_id": row.object_id in seen_ids,
            "unsupported_load_strategy": strategy
            not in ("full", "incremental", "snapshot"),
            "unsupported_source_type": source_type not in ("database", "file", "api"),
            "unsupported_schema_mode": row.schema_mode not in schema_modes,
            "missing_connection": source_type == "database" and not row.connection_name,
            "missing_table": source_type == "database" and not row.table_name,
            "unnamed_column": "" in names,
            "duplicate_column": any(name and names.count(name) > 1 for name in names),
            "unsupported_type": any(
                c.data_type not in TYPES for c in overrides[row.object_id]
            ),
        }
        seen_ids.add(row.object_id)
        yield from ((row.row_id, rule, row.object_id) for rule in true_labels(rules))


def compact_column_overrides(tables):
    for column in (
        column
        for columns in get_column_overrides(tables).values()
        for column in columns
    ):
        source = (column.source_column_name or "").lower()
        target = (column.target_column_name or "").lower()
        reasons = {
            "primary_key": flag(column.is_primary_key, False),
            "watermark": flag(column.is_watermark, False),
            "masking": column.masked,
            "pii": column.masked or "pii" in column.description,
            "bcsi": "bcsi" in column.description,
            "rename": source
            and target
            and target not in (source, re.sub("[ -]", "_", source)),
            "type_or_semantic_note": re.search(
                "cast|format=|candidate", column.description
            ),
        }
        if matched_reasons := ",".join(true_labels(reasons)):
            sensitivity = column.mask_policy, reasons["pii"], reasons["bcsi"]
            yield column.row_id, column.object_id, matched_reasons, *sensitivity


def object_security_rollup(tables):
    get_security = build_last_row_lookup(tables, "Object_Security")
    overrides = get_column_overrides(tables)
    for object_id, (row, *_) in group_by_object(sheet(tables, "Objects")).items():
        columns, security = overrides[object_id], get_security(row)
        masked_count = sum(column.masked for column in columns)
        flags = {
            "masking_required": masked_count > 0,
            "contains_pii": masked_count > 0
            or any("pii" in column.description for column in columns),
            "contains_bcsi": any("bcsi" in column.description for column in columns),
        }
        classification = (
            "bcsi" if flags["contains_bcsi"] else security.classification or "internal"
        )
        has_undeclared_flags = any(
            not flag(getattr(security, name), False) for name in true_labels(flags)
        )
        yield object_id, masked_count, *flags.values(), classification, has_undeclared_flags


def layered(dependencies):
    """Return each node's topological level (wave), omitting nodes with unresolvable dependencies."""
    waves = {}
    while ready := [
        node
        for node in dependencies.keys() - waves.keys()
        if dependencies[node] <= waves.keys()
    ]:
        waves |= {
            node: 1 + max(map(waves.get, dependencies[node]), default=0)
            for node in ready
        }
    return waves


def load_dependency_waves(tables):
    object_ids = set(group_by_object(sheet(tables, "Objects")))
    rows = group_by_object(sheet(tables, "Orchestration"))
    dependencies = {
        o: {dep for row in rows[o] for dep in split_comma_list(row.depends_on)}
        for o in object_ids
    }
    waves = layered(
        {node: upstream_ids & object_ids for node, upstream_ids in dependencies.items()}
    )
    for node, upstream_ids in dependencies.items():
        yield node, len(upstream_ids & object_ids), len(
            upstream_ids - object_ids
        ), waves.get(node)
