"""Load sources into bronze, import their definitions, and run the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ingot import jobs
from ingot.audit.runs import get_object_states, aggregate_runs
from ingot.catalog import documents
from ingot.catalog.registry import Catalog
from ingot.errors import DefinitionError, IngestionError
from ingot.functions.redaction import sanitize_error_message
from ingot.onboarding import spreadsheets
from ingot.onboarding.api_templates import grade_api_workbooks, import_api_workbooks
from ingot.onboarding.output import export_definitions, written_definitions
from ingot.onboarding.overrides import column_overrides
from ingot.onboarding.template_grades import grades
from ingot.onboarding.template_import import import_tables, import_templates
from ingot.onboarding.templates import Templates
from ingot.onboarding.workbook import Workbook
from ingot.onboarding.workbook_import import import_workbook
from ingot.plans import secrets
from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import Resources
from ingot.plans.storage import load_storages
from ingot.session import build_session, checkpoint
from ingot.sources import jdbc
from ingot.sources.api import auth
from ingot.sources.database import SparkTables
from ingot.sources.folders import FileFolder
from ingot.sources.tables import ParquetTables
from ingot.store.files import Files
from ingot.store.ledger import RUN_TIMEOUT, Ledger

_SOURCE_SECRETS = {"database": jdbc.secret_locations, "api": auth.secret_locations}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if any part of it failed."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except (IngestionError, FileNotFoundError) as error:
        print(f"ingot: {sanitize_error_message(error)}", file=sys.stderr)
        return 1


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``ingot.jobs`` that accept ``data_dir``, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(jobs.__path__) if info.name != "site"
    )
    return {
        name: job
        for module in (
            import_module(f"{jobs.__name__}.{name}") for name in module_names
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if "data_dir" in inspect.signature(job).parameters
    }


def _run(options: argparse.Namespace) -> int:
    """Run source definitions, and print one line of JSON for each."""
    storages = load_storages(options.storage)
    spark = build_session(options.master)
    sources = {
        name: SparkTables(ParquetTables(spark, folder))
        for name, folder in options.tables
    }
    resources = Resources(
        token_key=options.token_key and secrets.from_environment(options.token_key),
        parents=ParquetTables(spark, options.parents) if options.parents else {},
    )
    ledger = Ledger(spark, options.ledger, timedelta(minutes=options.timeout_minutes))
    loader = Loader(spark, storages, ledger, sources, resources)
    results = loader.run_many(
        _find_definition_files(options.config), options.parallelism
    )
    for result in results:
        print(json.dumps(result.summary()))
    return int(any(result.status in ("FAILED", "REJECTED") for result in results))


def _check_secrets(options: argparse.Namespace) -> int:
    """Resolve every secret that the definitions need, without showing any value."""
    storages = load_storages(options.storage)
    missing_count = 0
    for definition in map(Definition.load, _find_definition_files(options.config)):
        if (storage := storages.get(definition.target.storage_name)) is None:
            raise DefinitionError(f"Unknown storage: {definition.target.storage_name}")
        get_secret_locations = _SOURCE_SECRETS.get(definition.source_type, lambda _: {})
        for name, location in (
            get_secret_locations(definition.extraction) | storage.secret_locations
        ).items():
            is_set = secrets.is_in_environment(location)
            missing_count += not is_set
            print(
                "ok   " if is_set else "unset",
                definition.object_id,
                name,
                secrets.hint(location),
            )
    return int(missing_count > 0)


def _status(options: argparse.Namespace) -> int:
    """Print each object's run counts, last status and watermark, as one line of JSON."""
    events = Ledger(build_session(options.master), options.ledger).events()
    for line in (
        get_object_states(aggregate_runs(events))
        .orderBy("object_id")
        .toJSON()
        .toLocalIterator()
    ):
        print(line)
    return 0


def _set_watermark(options: argparse.Namespace) -> int:
    """Store an object's watermark, to adopt it from another loader or to load it again."""
    ledger = Ledger(build_session(options.master), options.ledger)
    ledger.set_watermark(Definition.load(options.config), options.value)
    return 0


def _import_workbooks(options: argparse.Namespace) -> int:
    """Turn Excel workbooks into source definitions, and print the objects that have failed."""
    if not (options.output_dir or options.dry_run):
        raise DefinitionError("An import needs --output-dir, unless it is a --dry-run")
    spark = build_session(options.master)
    now = datetime.now(UTC)
    sheets = _read_sheets(spark, options.path)
    output_dir = None if options.dry_run else options.output_dir
    if options.layout == "objects":
        rows, columns = spreadsheets.extract_workbook_tables(sheets)
        report = import_workbook(
            Workbook(rows), column_overrides(columns), output_dir, now
        )
    elif options.layout == "api":
        report = import_api_workbooks(sheets, output_dir, now)
    else:
        importer = import_tables if options.layout == "tables" else import_templates
        report = importer(
            Templates(spreadsheets.template_rows(sheets)), output_dir, now
        )
    if output_dir and options.yaml_dir:
        export_definitions(written_definitions(spark, output_dir), options.yaml_dir)
    if output_dir and options.catalog:
        definitions = documents.definitions(written_definitions(spark, output_dir))
        Catalog(spark, options.catalog).register_files(definitions)
    return _print_rows(
        report.where("status = 'failed'").select("object_id", "problems")
    )


def _grade_workbooks(options: argparse.Namespace) -> int:
    """Grade Excel templates before their import, and print those that do not pass."""
    spark = build_session(options.master)
    sheets = _read_sheets(spark, options.path)
    if options.layout == "api":
        extraction = {
            "path": options.parameter_dir or options.path,
            "expected_file_pattern": "*.csv",
        }
        root = Files(spark, extraction["path"]).address(extraction["path"])
        files = FileFolder().whole_files(spark, extraction)
        parameter_files = files.selectExpr(
            f"substring(file_path, {len(root) + 2}) AS file_path"
        )
        results = grade_api_workbooks(sheets, parameter_files)
    else:
        results = grades(Templates(spreadsheets.template_rows(sheets)))
    _print_rows((results := checkpoint(results)).where("status = 'warn'"))
    return _print_rows(results.where("status = 'fail'"))


def _read_sheets(spark: SparkSession, path: str) -> DataFrame:
    # Skip the ~$... lock files that Excel creates next to open workbooks.
    extraction = {"path": path, "expected_file_pattern": "[^~]*.xlsx"}
    return spreadsheets.read_sheets(FileFolder().whole_files(spark, extraction))


def _print_rows(df: DataFrame) -> int:
    """Print each row as a line of JSON. Return 1 if any rows were printed, otherwise 0."""
    exit_code = 0
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict()))
        exit_code = 1
    return exit_code


def _job(options: argparse.Namespace) -> int:
    """Run a ready-made job over a folder of tables, and show or write its result."""
    if (job := discover_jobs().get(options.name)) is None:
        raise DefinitionError(
            f"Unknown job: {options.name}. The command jobs lists them all"
        )
    optional_args = {"output_dir": options.output_dir, "now": options.now}
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    parameters = inspect.signature(job).parameters
    if unsupported := job_kwargs.keys() - parameters.keys():
        raise DefinitionError(
            f"The job {options.name} takes no {', '.join(sorted(unsupported))}"
        )
    if "now" in parameters:
        job_kwargs.setdefault("now", datetime.now(UTC))
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=40)
    return 0


def _jobs(_: argparse.Namespace) -> int:
    """List the ready-made jobs."""
    summaries = {
        name: job.__doc__.splitlines()[0] for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:30} {summaries[name]}\n" for name in sorted(summaries))
    )
    return 0


def _find_definition_files(paths: Sequence[Path]) -> Iterator[Path]:
    for path in paths:
        files = (
            [*path.rglob("*.yaml"), *path.rglob("*.yml")] if path.is_dir() else [path]
        )
        if not files:
            raise DefinitionError(f"There is no YAML file below {path}")
        yield from sorted(files)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ingot", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    _add_load_commands(add_command)
    add_arg = add_command("import-workbooks", _import_workbooks)
    add_arg("layout", choices=("objects", "templates", "tables", "api"))
    add_arg("path", help="an .xlsx file, or a folder of them")
    add_arg("--output-dir", help="a new folder for the definitions and the report")
    add_arg(
        "--dry-run",
        action="store_true",
        help="only print the failures, and write nothing",
    )
    add_arg(
        "--yaml-dir",
        type=Path,
        help="also write the definitions as YAML below this local folder",
    )
    add_arg(
        "--catalog", help="also upsert the definitions into the catalog in this folder"
    )

    add_arg = add_command("grade-workbooks", _grade_workbooks)
    add_arg("layout", choices=("templates", "api"))
    add_arg("path", help="an .xlsx file, or a folder of them")
    add_arg(
        "--parameter-dir", help="the folder at which the paths of parameter sets start"
    )

    add_arg = add_command("job", _job)
    add_arg("name")
    add_arg("--data-dir", required=True, help="the folder of the input tables")
    add_arg(
        "--output-dir", help="where the job keeps its tables, ledger and checkpoints"
    )
    add_arg(
        "--now", type=_instant, help="run as of this time, in UTC unless it has a zone"
    )
    add_arg(
        "--result",
        help="write the result to this new folder instead of showing its first rows",
    )

    add_command("jobs", _jobs)
    return parser


def _add_load_commands(command: Callable) -> None:
    add_run_arg = command("run", _run)
    add_check_arg = command("check-secrets", _check_secrets)
    add_status_arg = command("status", _status)
    add_watermark_arg = command("set-watermark", _set_watermark)
    for add_arg in (add_run_arg, add_check_arg):
        add_arg(
            "--config",
            nargs="+",
            type=Path,
            required=True,
            help="YAML files, or folders of them",
        )
        add_arg("--storage", required=True, help="the YAML file of the storages")
    for add_arg in (add_run_arg, add_status_arg, add_watermark_arg):
        add_arg("--ledger", required=True, help="the folder of the run ledger")
    add_watermark_arg("--config", required=True, help="the YAML file of the object")
    add_watermark_arg("value", help="the value beyond which the next run starts")
    add_run_arg(
        "--parallelism", type=int, default=8, help="how many objects load at once"
    )
    add_run_arg(
        "--tables",
        nargs=2,
        action="append",
        default=[],
        metavar=("CONNECTION", "FOLDER"),
        help="serve a database connection from a folder of Parquet tables",
    )
    add_run_arg(
        "--parents",
        help="a folder of the Parquet tables that foreign-key checks refer to",
    )
    add_run_arg(
        "--token-key",
        metavar="LOCATION",
        help="the secret that keys the tokenize policy",
    )
    add_run_arg(
        "--timeout-minutes",
        type=int,
        default=RUN_TIMEOUT // timedelta(minutes=1),
        help="after how long a silent run counts as dead; 0 takes it over at once",
    )
