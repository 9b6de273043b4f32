"""Identify unreferenced files in the bronze store and determine which are safe to delete.

This module is read-only; nothing is deleted or moved. See ``ingot.audit.inventory`` for the
listing schema.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    substr,
    transform,
    when,
)

from ingot.audit.runs import extract_run_facts
from ingot.functions.documents import (
    is_object,
    parse_document,
    extract_text,
    extract_value,
)
from ingot.functions.names import file_name, parent_folder
from ingot.functions.text import first_matching_label
from ingot.operators.keyed import with_column_computed_once, lookup_join
from ingot.session import checkpoint
from ingot.store.bronze import MANIFEST
from ingot.store.ledger import RUN_TIMEOUT
from ingot.streaming.landing import HANDLED_FILES

# Manifest file lists up to this size are checked with array_contains; longer ones are joined.
MAX_SHORT_LIST_SIZE = 100

_IS_SIDE_OUTPUT = "arrays_overlap(split(folder, '/'), array('staging', 'reports'))"


def build_cleanup_plan(
    listing: DataFrame,
    definitions: DataFrame,
    events: DataFrame,
    now: datetime,
    timeout: timedelta = RUN_TIMEOUT,
) -> DataFrame:
    """Return each unreferenced file with its ``reason``, ``ledger_status`` and ``removable`` flag.

    The reasons are ``side_output`` (staged rows and reports), ``uncommitted``, ``replaced`` (by a
    later run on the same day) and ``stray`` (not in its manifest). A file is not removable if its
    run may still be active, or if the run is uncommitted but the ledger records it as successful,
    which indicates a lost manifest.
    """
    files = (
        listing.withColumn("folder", parent_folder("file_path")).withColumn(
            "name", _strip_folder_prefix("folder", "file_path")
        )
        # Exclude the reports that file streams read to track which files they have ingested.
        .where(~col("file_path").startswith(f"reports/{HANDLED_FILES}/"))
    )
    # Spark greatly underestimates the size of the parsed manifests. Without the merge hints it
    # would broadcast them, and every task would hold all of the store's paths in memory.
    commits = checkpoint(_parse_commits(files)).hint("merge")
    folder_states = checkpoint(_resolve_replaced_commits(commits, definitions)).hint(
        "merge"
    )
    reasons = {
        "side_output": _IS_SIDE_OUTPUT,
        "uncommitted": "run_id IS NOT NULL AND replaced IS NULL",
        "replaced": "replaced",
        "stray": "has_list AND listed IS NULL",
    }
    candidates = _candidates(files, folder_states).withColumn(
        "run_id", _extract_run_id("folder")
    )
    unreferenced = candidates.withColumn(
        "reason", first_matching_label(reasons)
    ).dropna(subset="reason")
    last_event = struct("last.event_at", "last.event_id", "last.status")
    status_events = extract_run_facts(events).where(
        "run_id IS NOT NULL AND last IS NOT NULL"
    )
    runs = status_events.groupBy("run_id").agg(F.max(last_event).alias("last"))
    is_active = expr("last.status <=> 'RUNNING'") & (
        col("last.event_at") > now - timeout
    )
    is_manifest_lost = expr("reason = 'uncommitted' AND last.status <=> 'SUCCESS'")
    return lookup_join(unreferenced, runs, ["run_id"]).select(
        concat("folder", "name").alias("file_path"),
        "reason",
        "size_bytes",
        expr("last.status AS ledger_status"),
        (~(is_active | is_manifest_lost)).alias("removable"),
    )


def _candidates(files: DataFrame, folder_states: DataFrame) -> DataFrame:
    """Return potentially unreferenced files with their folder's state and a ``listed`` flag.

    Most files belong to a committed, unreplaced run with a short file list. These lists are joined
    by folder, so such files are filtered out after one shuffle. The rest are also joined by name.
    """
    use_array_lookup = f"size(names) <= {MAX_SHORT_LIST_SIZE} AND NOT replaced AND NOT {_IS_SIDE_OUTPUT}"
    folders = folder_states.selectExpr(
        "folder",
        "replaced",
        "names IS NOT NULL AS has_list",
        f"if({use_array_lookup}, names, NULL) AS seen",
    )
    listed_files = folder_states.where(f"NOT ({use_array_lookup})").selectExpr(
        "folder", "explode(names) AS name", "true AS listed"
    )
    files_with_state = lookup_join(
        files.select("folder", "name", "size_bytes"), folders, ["folder"]
    )
    remaining_files = files_with_state.where(
        "array_contains(seen, name) IS NOT TRUE"
    ).drop("seen")
    return lookup_join(remaining_files, listed_files, ["folder", "name"])


def _parse_commits(files: DataFrame) -> DataFrame:
    """Parse the manifest of each committed run folder.

    ``names`` holds the listed files under that folder plus the manifest itself, or null if the
    manifest has no file list.
    """
    files_with_run_id = files.withColumn("run_id", _extract_run_id("folder"))
    manifests = files_with_run_id.where(
        isnotnull("run_id") & (file_name("file_path") == MANIFEST)
    )
    parsed = with_column_computed_once(
        manifests, "document", parse_document("manifest", ["object_id"])
    )
    target_files = extract_value("document", "target_files", "array<string>")
    paths_in_folder = F.filter(
        target_files, lambda path: path.startswith(concat("folder", lit("/")))
    )
    file_names = transform(
        paths_in_folder, lambda path: _strip_folder_prefix("folder", path)
    )
    return parsed.where(is_object("document")).select(
        "run_id",
        parent_folder("folder").alias("day"),
        struct("modified_at", "file_path").alias("order"),
        extract_text("document", "object_id").alias("object_id"),
        array_union(file_names, array("name")).alias("names"),
        extract_value("document", "replaces", "array<string>").alias("replaces"),
    )


def _resolve_replaced_commits(commits: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each committed folder with its listed file ``names`` and a ``replaced`` flag.

    A manifest's ``replaces`` list is authoritative. Without one, a run replaces all earlier runs
    on the same day if its object's write mode is ``overwrite``.
    """
    overwrite_objects = definitions.where("target.write_mode = 'overwrite'").select(
        "object_id"
    )
    last_overwrites = (
        commits.where("replaces IS NULL")
        .join(overwrite_objects, "object_id", "semi")
        .groupBy("day")
        .agg(F.max("order").alias("last_overwrite"))
    )
    join_keys = ["day", "object_id", "run_id"]
    replaced_runs = commits.selectExpr(
        *join_keys[:2], "explode(replaces) AS run_id", "true AS named"
    ).distinct()
    return lookup_join(
        lookup_join(commits, last_overwrites, ["day"]), replaced_runs, join_keys
    ).select(
        parent_folder("order.file_path").alias("folder"),
        "names",
        expr("(named OR order < last_overwrite) IS TRUE AS replaced"),
    )


def _strip_folder_prefix(folder: str, path: Column | str) -> Column:
    """Strip ``folder`` from a path that starts with it, keeping the leading slash."""
    return substr(path, length(folder) + 1)


def _extract_run_id(folder: str) -> Column:
    """Return the ID from a folder's trailing ``run_id=ID`` segment, or null if there is none."""
    segment = file_name(folder)
    return when(segment.startswith("run_id="), substr(segment, lit(8)))
