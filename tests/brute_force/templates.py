"""Reference implementations of requirement template parsing and validation."""

import re
from types import SimpleNamespace

from tests.brute_force.values import (
    TYPES,
    true_labels,
    cell,
    split_comma_list,
    count,
    first_non_null,
    first_true_label,
    flag,
    group_by,
    deduplicate_names,
    slugify,
    trim,
)

REQUIRED_FIELDS = {
    "source": "object_id source_system source_type object_name load_strategy",
    "extraction": "db_type connection_name",
    "target": "storage_name zone format",
    "audit": "",
    "security": "classification access_group",
}


class Template:
    """A parsed template: settings by section, table names from separator rows, and columns."""

    def __init__(self, name, rows):
        self.name = name
        self.stem = name.rsplit(".", 1)[0]
        self.sections = {section: {} for section in REQUIRED_FIELDS}
        self.tables = []
        self.columns = []
        for row in sorted(rows, key=lambda row: row.row_id):
            section, field = trim(row.section_name).lower(), cell(row.field_name)
            if "table:" in section:
                table_text = re.split("(?i)table:", row.section_name)[-1]
                self.tables.append(re.match("[A-Za-z0-9_.$-]*", trim(table_text))[0])
            elif section == "schema" and field:
                self.columns.append(
                    parse_column(row, self.tables[-1] if self.tables else None)
                )
            elif section in self.sections and field:
                self.sections[section][field] = cell(row.filled_value)

    def __getitem__(self, setting):
        section, name = setting.split(".")
        return self.sections[section].get(name)


def parse_column(row, table):
    pairs = (
        part.split("=", 1)
        for part in (row.filled_value or "").split(";")
        if "=" in part
    )
    attributes = {trim(key): trim(value) for key, value in pairs}
    notes = (row.notes or "").lower()
    return SimpleNamespace(
        row_id=row.row_id,
        workbook=row.workbook,
        table=table,
        name=trim(row.field_name),
        type=attributes.get("type", "string"),
        nullable=flag(attributes.get("nullable"), True),
        mask=attributes.get("mask_policy") or "none",
        is_key="primary key" in notes or "pk" in re.findall(r"\w+", notes),
        is_watermark="watermark" in notes
        or trim(row.field_path).lower().endswith(".watermark"),
    )


def forms(tables):
    return [
        Template(*group)
        for group in group_by(tables["template_rows"], lambda r: r.workbook).items()
    ]


def split_template_columns(tables):
    return (
        tuple(vars(column).values())
        for template in forms(tables)
        for column in template.columns
    )


def split_template_objects(tables):
    for template in forms(tables):
        system, query = (
            template["source.source_system"] or "",
            template["extraction.query"],
        )
        objects = [
            (
                f"{system}_{template['extraction.database_name'] or ''}_{table}",
                table,
                query and query.replace("<TABLE_NAME>", table),
                sum(column.table == table for column in template.columns),
            )
            for table in dict.fromkeys(template.tables)
        ]
        if not objects:
            table = template["extraction.table_name"]
            base_id = template["source.object_id"] or f"{system}_{table or ''}"
            objects = [(base_id, table, query, len(template.columns))]
        base_ids = [slugify(base_id) for base_id, *_ in objects]
        if template.stem.lower().endswith("_archive"):
            base_ids = [
                base_id.removesuffix("_archive") + "_archive" for base_id in base_ids
            ]
        for object_id, (_, *fields) in zip(
            deduplicate_names(base_ids), objects, strict=True
        ):
            yield template.name, object_id, *fields


def import_requirement_templates(tables):
    for template in forms(tables):
        cleaned_stem = re.sub(r"\([^)]*\)", "", template.stem.lower())
        derived_id = slugify(
            re.sub("_?template(_?(revised|updated))?", "", cleaned_stem)
        )
        db_type = template["extraction.db_type"]
        incremental_column = template["extraction.incremental_column"]
        yield (
            template.name,
            template["source.object_id"] or derived_id,
            template["source.source_system"],
            template["source.object_name"],
            template["source.load_strategy"],
            flag(template["source.enabled"], True),
            db_type and db_type.lower().replace(" ", "_"),
            (
                None
                if re.match(r"(?i)na\Z|n/a", incremental_column or "")
                else incremental_column
            ),
            ",".join(split_comma_list(template["audit.dq_checks"]))
            or "row_count_gt_zero",
            template["security.classification"] or "internal",
            flag(template["security.masking_required"], False),
            first_non_null(count(template["security.raw_payload_retention_days"]), 30),
            len(template.columns),
        )


def check_errors(template):
    required = (
        f"{section}.{name}"
        for section, names in REQUIRED_FIELDS.items()
        for name in names.split()
    )
    all_unmasked = all(column.mask.lower() == "none" for column in template.columns)
    return {
        "missing_field": not all(template[setting] for setting in required),
        "no_table_or_query": not template["extraction.table_name"]
        and not template["extraction.query"],
        "no_columns": not template.columns,
        "unsupported_type": any(
            column.type.lower() not in TYPES for column in template.columns
        ),
        "wrong_source_type": (template["source.source_type"] or "database").lower()
        != "database",
        "mask_missing": flag(template["security.masking_required"], False)
        and all_unmasked,
    }


def check_warnings(template):
    populated_fields = [
        name for section in template.sections.values() for name in true_labels(section)
    ]
    secret_pattern = "(?i)password|secret|token|credential|api[_ -]?key"
    distinct_columns = {
        (c.table and c.table.lower(), c.name.lower()) for c in template.columns
    }
    is_incremental = (template["source.load_strategy"] or "").lower() == "incremental"
    count_match = re.search(
        r"(?i)([0-9][0-9,]*)\s+tables", template["source.description"] or ""
    )
    return {
        "no_primary_key": not any(column.is_key for column in template.columns),
        "no_watermark": is_incremental
        and not any(column.is_watermark for column in template.columns),
        "secret_field": any(
            re.search(secret_pattern, name) for name in populated_fields
        ),
        "duplicate_column": len(distinct_columns) < len(template.columns),
        "table_count": count_match
        and int(count_match[1].replace(",", "")) != len(template.tables),
    }


def validate_database_templates(tables):
    for template in forms(tables):
        errors = sorted(true_labels(check_errors(template)))
        warnings = sorted(true_labels(check_warnings(template)))
        status = first_true_label({"fail": errors, "warn": warnings}, "pass")
        yield template.name, status, ",".join(errors), ",".join(warnings)
