"""Call an API from Spark tasks with rate limiting, logging every attempt as a row."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from string import punctuation
from urllib.parse import quote, urlencode, urljoin, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ingot.errors import SourceError
from ingot.functions.documents import split_json_path
from ingot.operators.expand import flat_map_column
from ingot.sources.api.fields import extract_records, get_nested_value
from ingot.sources.api.paging import NO_PAGE_LIMIT, Pagination

RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, feed string, parameter_set string, request_url string, "
    "page_no int, page_size int, status_code int, fetched_at timestamp, body string"
)
# Client errors that a retry would not resolve.
NON_RETRYABLE_STATUSES = (400, 401, 403, 404)
MAX_BACKOFF_SECONDS = 30
# This many consecutive pages with identical records means the API ignores the page counter.
MAX_IDENTICAL_PAGES = 20
# Placeholder for the page number or offset in a planned request.
COUNTER_PLACEHOLDER = "{#counter}"
# Page rows are large. Spark stores one batch while the next is being fetched.
_PAGES_PER_BATCH = 256

# Takes the method, URL, headers, body and timeout. Returns the status code (None if there was no
# response) and the response text.
Transport = Callable[
    [str, str, Mapping[str, str], bytes | None, float], tuple[int | None, str]
]


def backoff_seconds(failed_attempts: int) -> int:
    """Return the capped exponential backoff before the next attempt: 1, 2, 4, ... seconds."""
    return min(2 ** (failed_attempts - 1), MAX_BACKOFF_SECONDS)


def send(
    method: str,
    url: str,
    headers: Mapping[str, str],
    body: bytes | None,
    timeout: float,
) -> tuple[int | None, str]:
    """Send an HTTP request (the default transport). Headers are not forwarded on redirects."""
    request = urllib.request.Request(quote(url, safe=punctuation), body, method=method)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except urllib.error.HTTPError as error:
        return error.code, ""
    except (OSError, HTTPException):
        return None, ""


@dataclass(frozen=True)
class CallPolicy:
    """HTTP call settings.

    Up to ``max_concurrency`` tasks share ``rate_limit_per_minute``. Retries count toward the limit.
    """

    method: str = "GET"
    timeout_seconds: float = 30.0
    retry_count: int = 0
    rate_limit_per_minute: int | None = None
    max_concurrency: int = 1
    fail_fast: bool = True


@dataclass
class Fetcher:
    """Fetches the pages of planned requests. A retried Spark task repeats its API calls."""

    policy: CallPolicy
    pagination: Pagination
    record_path: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = send
    sleep: Callable[[float], None] = time.sleep
    _next_call: float = field(default=0.0, init=False)
    _given_up: bool = field(default=False, init=False)
    _encoded: dict[tuple[str, str], str] = field(
        default_factory=dict, init=False, repr=False
    )

    def responses(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per HTTP attempt for requests with ``url`` and ``parameters`` columns.

        Other columns pass through. Every action on the result calls the API again, so materialize
        it before use. Each task sorts its requests so that adjacent keys are fetched consecutively.
        """
        # Python deserializes nested values many times faster from JSON than from Arrow.
        request_expr = "to_json(struct(url, parameters), map('ignoreNullFields', 'false')) AS request"
        planned_df = (
            requests_df.selectExpr("* EXCEPT (url, parameters)", request_expr)
            .repartition(self.policy.max_concurrency)
            .sortWithinPartitions("request")
            .withColumn("request_id", monotonically_increasing_id())
        )
        attempt_schema = RESPONSE_SCHEMA[RESPONSE_SCHEMA.index("request_url") :]
        attempts_df = flat_map_column(
            planned_df,
            "request",
            lambda request_json: self.attempts(json.loads(request_json)),
            attempt_schema,
            _PAGES_PER_BATCH,
        )
        return attempts_df.withColumn("response_id", monotonically_increasing_id())

    def attempts(self, request: dict) -> Iterator[tuple]:
        """Yield one row per HTTP attempt across all pages of a request.

        Raises ``SourceError`` if the API keeps returning the same page and ``max_pages`` is unset.
        """
        if self._given_up:
            return
        paging = self.pagination
        parameters = {param["name"]: param["value"] for param in request["parameters"]}
        if counter_param := paging.offset_param or paging.param:
            parameters.setdefault(counter_param, COUNTER_PLACEHOLDER)
        page_size = None
        if paging.type == "offset_limit":
            page_size = int(parameters.get(paging.limit_param) or paging.increment)

        # Log each page under its raw, unresolved link, since paging matches pages on that value.
        link = self._page_url(request["url"], parameters, 1)
        url = request["url"]
        visited = set()
        previous = None
        repeat_count = 0
        record_keys = split_json_path(self.record_path)
        for page_no in range(1, paging.max_pages + 1):
            # Credentials are sent with every call, so never follow a cross-origin link.
            url = _resolve_same_origin_url(request["url"], url, link)
            if self._given_up or link in visited or url is None:
                return
            visited.add(link)
            for status, body in self._call_with_retries(url):
                yield link, page_no, page_size, status, datetime.now(UTC), body
            self._given_up = self.policy.fail_fast and status != 200
            page = parse_page(body)
            records = extract_records(page, record_keys)
            previous, repeat_count = records, (
                repeat_count + 1 if records and records == previous else 1
            )
            if (
                repeat_count == MAX_IDENTICAL_PAGES
                and paging.max_pages == NO_PAGE_LIMIT
            ):
                raise SourceError(
                    f"{url.partition('?')[0]} sent the same page {repeat_count} times"
                )
            if paging.type == "next_link":
                link = get_nested_value(page, split_json_path(paging.next_path))
            elif paging.type != "none" and len(records) >= (page_size or 1):
                link = self._page_url(request["url"], parameters, page_no + 1)
            else:
                link = None
            if not isinstance(link, str) or not link:
                return

    def _call_with_retries(self, url: str) -> Iterator[tuple[int | None, str | None]]:
        for failed_attempts in range(self.policy.retry_count + 1):
            if failed_attempts:
                self.sleep(backoff_seconds(failed_attempts))
            self._wait_for_turn()
            status, text = self._call(url)
            yield status, text if status == 200 else None
            if status is not None and (
                200 <= status < 400 or status in NON_RETRYABLE_STATUSES
            ):
                return

    def _call(self, url: str) -> tuple[int | None, str]:
        method = self.policy.method.upper()
        headers = self.headers
        form = None
        if method == "POST":
            url, _, query = url.partition("?")
            form = query.encode()
            headers = {**headers, "Content-Type": "application/x-www-form-urlencoded"}
        return self.transport(method, url, headers, form, self.policy.timeout_seconds)

    def _wait_for_turn(self) -> None:
        if not self.policy.rate_limit_per_minute:
            return
        if (delay := self._next_call - time.monotonic()) > 0:
            self.sleep(delay)
        interval = 60 * self.policy.max_concurrency / self.policy.rate_limit_per_minute
        self._next_call = time.monotonic() + interval

    def _page_url(self, url: str, parameters: Mapping[str, str], page_no: int) -> str:
        paging = self.pagination
        counter = str(paging.start + (page_no - 1) * (paging.increment or 1))
        pairs = [
            (name, value.replace(COUNTER_PLACEHOLDER, counter))
            for name, value in parameters.items()
        ]
        # Most parameters are unchanged from the previous call, so reuse their URL encoding.
        self._encoded = {
            pair: self._encoded.get(pair) or urlencode([pair]) for pair in pairs
        }
        query = "&".join(self._encoded.values())
        separator = "&" if "?" in url else "?"
        return url.replace(COUNTER_PLACEHOLDER, counter) + (
            separator + query if query else ""
        )


def _resolve_same_origin_url(endpoint: str, page_url: str, link: str) -> str | None:
    """Resolve a page's link, or return None if its scheme or host differs from the endpoint's."""
    if link.startswith(f"{endpoint}?") and link.isprintable():
        return link
    url = urljoin(page_url, link)
    return url if urlsplit(url)[:2] == urlsplit(endpoint)[:2] else None


def parse_page(body: str | None) -> object:
    """Parse a response body as JSON, returning None if it is missing or invalid."""
    try:
        return json.loads(body or "")
    except ValueError:
        return None
