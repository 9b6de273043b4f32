"""Call all APIs in a catalog in a single job, each with the settings from its own definition."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exists,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    struct,
    substr,
    transform,
)

from ingot.errors import IngestionError, SourceError
from ingot.functions.documents import split_json_path
from ingot.functions.names import base_name
from ingot.functions.redaction import sanitize_error_message
from ingot.functions.text import cell, first_matching_label
from ingot.operators.expand import flat_map_column
from ingot.operators.keyed import lookup_join
from ingot.plans.run import Run
from ingot.plans.settings import build_dataclass, section
from ingot.sources import contents, delimited
from ingot.sources.api.auth import build_auth_headers
from ingot.sources.api.fetch import (
    COUNTER_PLACEHOLDER,
    CallPolicy,
    Fetcher,
    Transport,
    parse_page,
    send,
)
from ingot.sources.api.fields import extract_records
from ingot.sources.api.paging import Pagination
from ingot.sources.api.requests import REQUEST_SETTINGS, plan_requests

_AUTH_SETTINGS = """
    auth_type connection_name api_key_header_name api_key_secret_ref token_secret_ref token_url
    username_secret_ref password_secret_ref client_id_secret_ref client_secret_secret_ref""".split()
_EXTRACTION_FIELDS = REQUEST_SETTINGS | {
    **dict.fromkeys(
        [*_AUTH_SETTINGS, "method", "response_record_path", "array_parent_path"],
        "string",
    ),
    **dict.fromkeys(["rate_limit_per_minute", "retry_count", "max_concurrency"], "int"),
    "timeout_seconds": "int",
    "pagination": """struct<
        type string, start bigint, increment bigint, max_pages int,
        param string, offset_param string, limit_param string, next_path string>""",
    "parameter_sets": """array<struct<
        path string,
        columns array<struct<column_name string, maps_to string, required boolean>>>>""",
}
# Schema of the definition fields that ``ApiFleet`` reads.
FLEET_SCHEMA = f"""
    object_id string, source_type string, enabled boolean,
    extraction struct<{", ".join(f"{name} {dtype}" for name, dtype in _EXTRACTION_FIELDS.items())}>"""
_PAGE_SCHEMA = "request_url string, page_no int, attempts int, records int, body string, problem string"


@dataclass(frozen=True)
class ApiFleet:
    """A source that fetches raw response pages from every enabled API in ``definitions``.

    Each definition makes one request per record in its parameter sets, which are read from the
    landed ``files``, or a single request if it has no parameter sets. Its requests run in at most
    ``max_concurrency`` tasks and share its rate limit. A request that cannot be sent or fails
    partway through is recorded with the reason in ``problem``.
    """

    definitions: DataFrame
    files: DataFrame
    transport: Transport = send
    sleep: Callable[[float], None] = time.sleep

    def extract(self, run: Run) -> DataFrame:
        planned_df = plan_requests(self._contexts(), run.now, COUNTER_PLACEHOLDER)
        problem_conditions = {
            "no_http_url": "nvl(url, '') NOT RLIKE '(?i)^https?://'",
            "no_record_path": "nvl(extraction.response_record_path, extraction.array_parent_path) "
            "IS NULL",
            "no_parameter_rows": "set IS NOT NULL AND cells IS NULL",
            "missing_parameter": "missing_required OR missing_in_set",
        }
        num_buckets = expr("greatest(extraction.max_concurrency, 1)")
        bucket = pmod(F.hash("url", "parameters"), num_buckets).alias("lane")
        problem = first_matching_label(problem_conditions).alias("problem")
        request = struct("file_path", "extraction", "url", "parameters", problem).alias(
            "request"
        )
        requests_df = run.report(
            "requests", planned_df.select("file_path", "object_id", bucket, request)
        )

        # Secrets are resolved on the driver, once per distinct auth config, and never persisted.
        auth_configs = (
            requests_df.select("request.extraction.*")
            .select(*_AUTH_SETTINGS)
            .distinct()
            .collect()
        )
        headers = {tuple(row): self._sign_in(row.asDict(), run) for row in auth_configs}
        executor = _RequestExecutor(headers, self.transport, self.sleep)
        num_partitions = run.spark.sparkContext.defaultParallelism
        sorted_df = requests_df.repartition(
            num_partitions, "file_path", "lane"
        ).sortWithinPartitions("file_path")
        return flat_map_column(
            sorted_df.drop("lane"), "request", executor.pages, _PAGE_SCHEMA
        )

    def _contexts(self) -> DataFrame:
        """Return one row per request, with a ``context`` built from its parameter set record."""
        sets_df = self.definitions.where("enabled").selectExpr(
            "*", "explode_outer(extraction.parameter_sets) AS set"
        )
        dialect = delimited.Dialect()
        texts_df = contents.texts(self.files)
        records_df = delimited.records(
            delimited.with_header(texts_df, dialect), dialect
        ).selectExpr(
            "source_file_path AS path",
            "map_from_arrays(_header, transform(_header, (_, at) -> get(_values, at))) AS cells",
        )

        def get_value(column: Column) -> Column:
            return cell(col("cells")[base_name(column.column_name)])

        def is_mapped(column: Column, index: Column) -> Column:
            is_first = (
                array_position("set.columns.maps_to", column.maps_to) == index + 1
            )
            return column.maps_to.startswith("runtime.") & is_first

        mapped_cols = F.filter("set.columns", is_mapped)
        context_keys = transform(
            mapped_cols, lambda c: substr(c.maps_to, lit(len("runtime.") + 1))
        )
        return lookup_join(
            sets_df.withColumn("path", col("set.path")), records_df, ["path"]
        ).withColumns(
            {
                "context": map_from_arrays(
                    context_keys, transform(mapped_cols, get_value)
                ),
                "missing_in_set": exists(
                    mapped_cols, lambda c: c.required & isnull(get_value(c))
                ),
            }
        )

    def _sign_in(self, auth_config: dict, run: Run) -> dict[str, str] | str:
        """Return the headers for an auth config, or a sanitized error message on failure."""
        extraction = section(auth_config, "extraction")
        try:
            return build_auth_headers(extraction, run.resources.secrets, self.transport)
        except IngestionError as error:
            return sanitize_error_message(error)


@dataclass
class _RequestExecutor:
    """Executes a task's requests, presorted by definition, using one fetcher per definition."""

    headers: dict[tuple, dict[str, str] | str]
    transport: Transport
    sleep: Callable[[float], None]
    _current: tuple[str, Fetcher] | None = None

    def pages(self, request: dict) -> Iterator[tuple]:
        """Yield a ``_PAGE_SCHEMA`` row for the last attempt at each page of a request."""
        try:
            fetcher = self._fetcher(request)
        except IngestionError as error:
            yield request["url"], None, 0, None, None, sanitize_error_message(error)
            return
        attempt_count, row = 0, None
        try:
            for url, page_no, _, status, _, body in fetcher.attempts(request):
                if row and row[1] != page_no:
                    yield row
                    attempt_count = 0
                attempt_count, page = attempt_count + 1, parse_page(body)
                record_count = len(
                    extract_records(page, split_json_path(fetcher.record_path))
                )
                problem = "invalid_json" if status == 200 else f"status_{status}"
                if page is not None:
                    is_truncated = (
                        record_count and page_no == fetcher.pagination.max_pages
                    )
                    problem = "max_pages" if is_truncated else None
                row = url, page_no, attempt_count, record_count, body, problem
        except SourceError:
            # An API that paginates endlessly must not abort the calls to other APIs.
            row = *row[:-1], "repeated_page"
        if row:
            yield row

    def _fetcher(self, request: dict) -> Fetcher:
        extraction = request["extraction"]
        if request["problem"]:
            raise IngestionError(request["problem"])
        if isinstance(
            headers := self.headers[tuple(map(extraction.get, _AUTH_SETTINGS))], str
        ):
            raise IngestionError(headers)
        if not self._current or self._current[0] != request["file_path"]:
            policy = build_dataclass(
                CallPolicy, extraction, "extraction", fail_fast=False
            )
            record_path = (
                extraction["response_record_path"] or extraction["array_parent_path"]
            )
            paging = Pagination.declared_in(extraction)
            fetcher = Fetcher(
                policy, paging, record_path, headers, self.transport, self.sleep
            )
            self._current = request["file_path"], fetcher
        return self._current[1]
