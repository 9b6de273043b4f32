"""API sources for the loader: previously stored responses or a live HTTP API."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array_append, col, desc, expr, lit, struct

from ingot.errors import DefinitionError, SourceError
from ingot.operators.keyed import union_by_name
from ingot.plans.definition import Definition
from ingot.plans.run import Run
from ingot.plans.settings import build_dataclass, require, require_one_of
from ingot.sources import contents
from ingot.sources.api.auth import build_auth_headers
from ingot.sources.api.fetch import (
    COUNTER_PLACEHOLDER,
    CallPolicy,
    Fetcher,
    Transport,
    send,
)
from ingot.sources.api.paging import Pagination, get_visited_pages
from ingot.sources.api.requests import (
    parse_parameter_files,
    plan_requests,
    request_settings,
    parse_parameter_table,
)
from ingot.sources.api.rows import extract_page_rows, record_path
from ingot.sources.api.undeclared import discover_undeclared_fields
from ingot.sources.files import FileSource
from ingot.sources.folders import FileFolder

_PARAMETER_SET_COLUMNS = ("parameter_set", "parameter_set_path")


@dataclass(frozen=True)
class ResponseLog:
    """Source for responses stored by an extractor, optionally filtered by ``extraction.feed``.

    The run's ``paging`` report records each request's stop reason and whether it completed.
    The manifest records the number of ``incomplete_requests``.
    """

    responses: DataFrame

    def extract(self, run: Run) -> DataFrame:
        feed = run.definition.extraction.get("feed")
        responses = (
            self.responses.where(col("feed") == feed) if feed else self.responses
        )
        return _rows(run, responses, _build_paging_report(run, responses))


@dataclass(frozen=True)
class HttpApi:
    """Live API source. Makes one request per parameter set row, or one if no sets are configured.

    Attempts are persisted once to the run's ``responses`` report and read back from it. An
    incomplete request fails the run. With ``fail_fast`` disabled it is only reported, unless it
    was truncated at ``max_pages`` or the load is incremental, where the watermark would advance
    past the missing rows. Each parameter set specifies either a ``path`` to CSV files or the
    name of a table in ``parameter_tables``.
    """

    parameter_files: FileSource = FileFolder()
    transport: Transport = send
    sleep: Callable[[float], None] = time.sleep
    parameter_tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def extract(self, run: Run) -> DataFrame:
        extraction = run.definition.extraction
        if not str(extraction["base_url"]).lower().startswith(("http://", "https://")):
            raise DefinitionError("base_url must be an http or https URL")
        policy = _call_policy(run.definition)
        headers = build_auth_headers(extraction, run.resources.secrets, self.transport)
        pagination = Pagination.declared_in(extraction)
        fetcher = Fetcher(
            policy,
            pagination,
            record_path(run.definition),
            headers,
            self.transport,
            self.sleep,
        )

        requests = run.report("requests", self._requests(run))
        if policy.fail_fast and (
            invalid_request := requests.where("problem IS NOT NULL").first()
        ):
            raise SourceError(
                f"A request lacks a required value: {invalid_request.problem}"
            )
        valid_requests = requests.where("problem IS NULL").drop("problem")
        responses = run.report("responses", fetcher.responses(valid_requests))
        paging_report = _build_paging_report(run, responses)
        if run.notes["incomplete_requests"]:
            failure_condition = (
                "NOT complete" if policy.fail_fast else "stop_reason = 'max_pages'"
            )
            _raise_on_failed_requests(paging_report.where(failure_condition), responses)
        return _rows(run, responses, paging_report)

    def _requests(self, run: Run) -> DataFrame:
        extraction = run.definition.extraction
        contexts = [
            self._contexts(run, parameter_set)
            for parameter_set in extraction.get("parameter_sets", ())
        ]
        null_exprs = (
            f"string(NULL) AS {name}" for name in (*_PARAMETER_SET_COLUMNS, "problem")
        )
        default_df = run.spark.range(1, numPartitions=1).selectExpr(*null_exprs)
        df = union_by_name(contexts or [default_df]).withColumn(
            "extraction", request_settings(extraction)
        )
        parameters = col("parameters")
        if run.definition.watermark and (
            name := extraction.get("incremental_parameter")
        ):
            lower_bound = str(run.lower_bound).replace(" ", "T")
            incremental_param = struct(
                lit(name).alias("name"), lit(lower_bound).alias("value")
            )
            parameters = array_append(
                parameters, incremental_param.withField("required", lit(True))
            )
        return plan_requests(df, run.now, COUNTER_PLACEHOLDER).select(
            *_PARAMETER_SET_COLUMNS,
            "url",
            parameters.alias("parameters"),
            expr(
                "coalesce(problem, if(missing_required, 'a query parameter', NULL)) AS problem"
            ),
        )

    def _contexts(self, run: Run, parameter_set: dict) -> DataFrame:
        mappings = parameter_set.get("columns") or ()
        if table_name := parameter_set.get("table_name"):
            require_one_of(
                table_name, self.parameter_tables, "table of a parameter set"
            )
            df = parse_parameter_table(self.parameter_tables[table_name], mappings)
            source_path = lit(table_name)
        else:
            require(parameter_set, ["path"], "A parameter set")
            require_one_of(
                parameter_set.get("file_type", "csv"), ["csv"], "type of parameter set"
            )
            files = self.parameter_files.whole_files(run.spark, parameter_set)
            df = parse_parameter_files(contents.texts(files), mappings)
            source_path = df.source_file_path
        set_name = lit(parameter_set.get("set_name")).cast("string")
        return df.withColumns(
            dict(zip(_PARAMETER_SET_COLUMNS, (set_name, source_path), strict=True))
        )


def _build_paging_report(run: Run, responses: DataFrame) -> DataFrame:
    """Write and return the ``paging`` report, recording the number of incomplete requests."""
    pagination = Pagination.declared_in(run.definition.extraction)
    observation = Observation()
    paging_df = pagination.walks(responses, record_path(run.definition))
    paging_report = run.report(
        "paging",
        paging_df.observe(observation, expr("count_if(NOT complete) AS broken")),
    )
    run.notes["incomplete_requests"] = observation.get["broken"]
    return paging_report


def _rows(run: Run, responses: DataFrame, paging_report: DataFrame) -> DataFrame:
    """Extract rows from the visited pages, keeping each field's column name stable across runs."""
    pages, undeclared_fields = get_visited_pages(responses, paging_report), []
    if run.definition.schema_policy.include_unmodeled_columns:
        known_paths = next(run.bronze.runs(), {}).get("field_paths", {})
        undeclared_fields = discover_undeclared_fields(
            pages, run.definition, known_paths
        )
        run.notes["field_paths"] = known_paths | {
            f.name: f.place for f in undeclared_fields
        }
    return extract_page_rows(pages, run.definition, undeclared_fields)


def _call_policy(definition: Definition) -> CallPolicy:
    """Build the call policy, using the strictest concurrency and fail-fast parameter set values."""
    extraction = dict(definition.extraction)
    parameter_sets = extraction.get("parameter_sets") or [{}]
    policies = [
        build_dataclass(CallPolicy, extraction | overrides, "extraction")
        for overrides in parameter_sets
    ]
    require_one_of(policies[0].method.upper(), ("GET", "POST"), "method")
    return replace(
        policies[0],
        max_concurrency=max(min(policy.max_concurrency for policy in policies), 1),
        fail_fast=bool(definition.watermark)
        or any(policy.fail_fast for policy in policies),
    )


def _raise_on_failed_requests(failed_requests: DataFrame, responses: DataFrame) -> None:
    # Drop each request's page list before the join so it is not duplicated for every page.
    stop_reasons = failed_requests.select("request_id", "stop_reason")
    attempts = responses.drop("body").join(stop_reasons, "request_id")
    if last_attempt := attempts.orderBy(desc("response_id")).first():
        raise SourceError(
            f"{last_attempt.stop_reason} at {last_attempt.request_url.partition('?')[0]}, "
            f"after an answer with status {last_attempt.status_code}"
        )
