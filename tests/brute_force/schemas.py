"""Reference implementations of the jobs that process source database column metadata."""

from itertools import pairwise

from tests.brute_force.catalog import definitions
from tests.brute_force.values import (
    base_name,
    first_true_label,
    flag,
    group_by,
    deduplicate_names,
)
from tests.brute_force.workbook import get_column_overrides


def captures(tables):
    """Yield each object's schema snapshots, oldest first, with columns ordered by row ID."""
    rows = sorted(
        tables["source_columns"], key=lambda row: (row.captured_at, row.row_id)
    )
    for object_id, object_rows in group_by(rows, lambda row: row.object_id).items():
        yield object_id, list(
            group_by(object_rows, lambda row: row.captured_at).values()
        )


def normalize_column_names(tables):
    for snapshot in (
        snapshot for _, history in captures(tables) for snapshot in history
    ):
        snapshot.sort(key=lambda row: row.ordinal)
        bases = [base_name(row.column_name) for row in snapshot]
        for row, base, name in zip(
            snapshot, bases, deduplicate_names(bases), strict=True
        ):
            yield row.row_id, row.column_name, base, name


def runtime_schema_merge(tables, mapped_types):
    """Merge overrides into each latest schema. ``mapped_types`` maps row IDs to declared types."""
    overrides = get_column_overrides(tables)
    for object_id, history in captures(tables):
        discovered = {base_name(row.column_name): row for row in history[-1]}
        unmatched = dict(discovered)
        for name, column in {c.name: c for c in overrides[object_id] if c.name}.items():
            source_name = column.source_column_name
            matched = {name, source_name and base_name(source_name)} & discovered.keys()
            unmatched = {
                key: row for key, row in unmatched.items() if key not in matched
            }
            nullable = flag(column.is_nullable, True)
            origin = (
                ("overridden", False) if matched else ("declared_only", not nullable)
            )
            yield object_id, name, column.data_type, nullable, column.mask_policy, *origin
        for name, row in unmatched.items():
            data_type = mapped_types[row.row_id] or "string"
            yield object_id, name, data_type, row.is_nullable is not False, "none", "discovered", False


def classify_column_change(old, new):
    if not old or not new:
        return "added" if new else "removed"
    old_type, new_type = (row.type_name and row.type_name.lower() for row in (old, new))
    return first_true_label(
        {
            "retyped": old_type != new_type,
            "nullability": old.is_nullable != new.is_nullable,
        }
    )


def source_schema_drift(tables):
    setting = "schema_policy.allow_schema_evolution"
    fixed_schema_ids = {
        config["object_id"]
        for config in definitions(tables)
        if not config.flag(setting, True)
    }
    for object_id, history in captures(tables):
        for previous, current in pairwise(history):
            before, after = (
                {row.column_name: row for row in rows} for rows in (previous, current)
            )
            for name in before | after:
                old, new = before.get(name), after.get(name)
                if change := classify_column_change(old, new):
                    types = old and old.type_name, new and new.type_name
                    is_blocking = change == "added" and object_id in fixed_schema_ids
                    yield object_id, current[
                        0
                    ].captured_at, name, change, *types, is_blocking
