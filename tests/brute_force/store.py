"""Reference implementations of the jobs that read the bronze file listing."""

from datetime import date, timedelta

from tests.brute_force.catalog import definitions
from tests.brute_force.schemas import captures
from tests.brute_force.values import (
    NOW,
    get_nested,
    document,
    first_true_label,
    group_by,
    scalar,
)


class RunFolder:
    def __init__(self, path, files):
        self.path, self.files = path, files
        self.data = [file for file in files if file.file_path.endswith(".parquet")]
        manifest_files = (
            file for file in files if file.file_path.split("/")[-1] == "_manifest.json"
        )
        self.marker = next(manifest_files, None)
        self.manifest = self.marker and document(self.marker.manifest)
        self.committed = isinstance(self.manifest, dict)

    def field(self, name, kind="string"):
        return scalar(self.manifest.get(name), kind)

    def segment(self, key):
        parts = (part for part in self.path.split("/") if part.startswith(f"{key}="))
        return next((part.partition("=")[2] for part in parts), None)

    def ingest_date(self):
        try:
            return date(
                *(
                    int(self.segment(f"ingest_{part}"))
                    for part in ("year", "month", "day")
                )
            )
        except (TypeError, ValueError):
            return None


def list_run_folders(tables):
    files_by_folder = group_by(
        tables["bronze_files"], lambda file: file.file_path.rpartition("/")[0]
    )
    return [RunFolder(path, files_by_folder[path]) for path in sorted(files_by_folder)]


def committed(tables):
    return [folder for folder in list_run_folders(tables) if folder.committed]


def bronze_run_inventory(tables):
    for folder in list_run_folders(tables):
        target_files = get_nested(folder.manifest, "target_files")
        expected = set(
            map(scalar, target_files if isinstance(target_files, list) else ())
        ) - {None}
        missing = expected - {file.file_path for file in folder.files}
        statuses = {
            "no_manifest": not folder.marker,
            "bad_manifest": not folder.committed,
            "incomplete": missing,
        }
        partition_values = map(
            folder.segment, ("source_type", "source_system", "object", "run_id")
        )
        counts = (
            len(folder.data),
            sum(file.size_bytes for file in folder.data),
            len(missing),
        )
        yield folder.path, *partition_values, folder.ingest_date(), *counts, first_true_label(
            statuses, "complete"
        )


def dq_reconcile_row_counts(tables):
    events = sorted(
        tables["run_log"], key=lambda event: (event.event_at, event.event_id)
    )
    success_events = {
        event.run_id: event for event in events if event.event_type == "SUCCESS"
    }
    committed_runs = {folder.segment("run_id"): folder for folder in committed(tables)}
    for run_id in (success_events | committed_runs).keys() - {None}:
        event, folder = success_events.get(run_id), committed_runs.get(run_id)
        file_row_counts = [file.row_count for file in folder.data] if folder else [None]
        counts = (
            event and event.rows_extracted,
            event and event.rows_written,
            folder and folder.field("rows_written", "bigint"),
            None if None in file_row_counts else sum(file_row_counts),
        )
        statuses = {
            "not_committed": not folder,
            "not_in_ledger": not event,
            "unverified": None in counts,
            "mismatch": len(set(counts)) > 1,
        }
        yield run_id, *counts, first_true_label(statuses, "match")


def dq_all_tables_extracted(tables):
    runs_by_object = group_by(
        committed(tables), lambda folder: folder.field("object_id")
    )
    column_counts = {
        object_id: len(history[-1]) for object_id, history in captures(tables)
    }
    expected_ids = {
        definition["object_id"]
        for definition in definitions(tables, "database")
        if definition.enabled
    }
    for object_id in expected_ids - {None}:
        runs = runs_by_object[object_id]
        latest_run = max(
            runs, key=lambda f: (f.marker.modified_at, f.marker.file_path), default=None
        )
        counts = latest_run and latest_run.field(
            "runtime_schema_columns", "bigint"
        ), column_counts.get(object_id)
        statuses = {
            "never_extracted": not runs,
            "unverified": None in counts,
            "column_mismatch": counts[0] != counts[1],
        }
        committed_at = latest_run and latest_run.marker.modified_at
        yield object_id, len(runs), committed_at, *counts, first_true_label(
            statuses, "ok"
        )


def dq_security_attestation(tables):
    for folder in committed(tables):
        true_flags = {name for name in folder.manifest if folder.field(name, "boolean")}
        mode = folder.field("storage_encryption_mode")
        encryption_status = {None: "unverified", "none": "failed"}.get(mode, "verified")
        masking_status = (
            "verified" if "masking_policy_applied" in true_flags else "failed"
        )
        yield (
            folder.path,
            folder.field("object_id"),
            folder.field("classification"),
            (
                encryption_status
                if true_flags & {"encryption_required", "contains_bcsi"}
                else "not_required"
            ),
            mode == "sse_kms",
            masking_status if "masking_required" in true_flags else "not_required",
            "unverified",
        )


def retention_expired_folders(tables):
    definitions_by_id = group_by(
        definitions(tables), lambda definition: definition["object_id"]
    )
    for folder in committed(tables):
        object_id, created_at = folder.field("object_id"), folder.field(
            "created_at_utc", "timestamp"
        )
        periods = {
            d.number("security.raw_payload_retention_days")
            for d in definitions_by_id[object_id]
        }
        retention_days = max(periods - {None}, default=30)
        if (
            object_id is not None
            and created_at
            and (NOW.date() - created_at.date()).days > retention_days
        ):
            file_stats = len(folder.files), sum(
                file.size_bytes for file in folder.files
            )
            yield folder.path, object_id, retention_days, created_at.date() + timedelta(
                retention_days
            ), *file_stats


def bronze_cleanup_plan(tables):
    events = sorted(
        tables["run_log"], key=lambda event: (event.event_at, event.event_id)
    )
    latest_events = {
        e.run_id: e for e in events if e.event_type in ("RUNNING", "SUCCESS", "FAILED")
    }
    write_modes = [
        (d["object_id"], d["target.write_mode"]) for d in definitions(tables)
    ]
    runs = [f for f in committed(tables) if f.path.split("/")[-1].startswith("run_id=")]
    overwrites = [
        f for f in runs if (f.field("object_id") or "", "overwrite") in write_modes
    ]

    def commit_sort_key(folder):
        return folder.marker.modified_at, folder.marker.file_path

    for folder in list_run_folders(tables):
        partition_path, _, name = folder.path.rpartition("/")
        event = latest_events.get(name[7:]) if name.startswith("run_id=") else None
        status = event and event.event_type
        is_committed_run = folder.committed and name.startswith("run_id=")
        partition_overwrites = (
            run for run in overwrites if run.path.rpartition("/")[0] == partition_path
        )
        is_replaced = is_committed_run and any(
            commit_sort_key(run) > commit_sort_key(folder)
            for run in partition_overwrites
        )
        target_files = folder.manifest.get("target_files") if is_committed_run else None
        for file in folder.files:
            is_unlisted = (
                isinstance(target_files, list) and file.file_path not in target_files
            )
            reasons = {
                "side_output": {"staging", "reports"} & set(folder.path.split("/")),
                "uncommitted": name.startswith("run_id=") and not is_committed_run,
                "replaced": is_replaced,
                "stray": is_unlisted and file is not folder.marker,
            }
            if reason := first_true_label(reasons):
                is_active = status == "RUNNING" and event.event_at > NOW - timedelta(
                    hours=1
                )
                should_retain = is_active or (reason, status) == (
                    "uncommitted",
                    "SUCCESS",
                )
                yield file.file_path, reason, file.size_bytes, status, not should_retain
