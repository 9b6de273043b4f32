"""Determine from landed responses which pages belong to each extraction.

Each ``paginate_*`` function returns one row per ``request_id`` with its ``stop_reason``, a
``complete`` flag, and the selected response IDs in page order (``taken``). If a page has several
successful responses, the first is used. Bodies are summarized map-side and never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    element_at,
    expr,
    isnotnull,
    schema_of_variant,
    when,
)

from ingot.functions.documents import Path, parse_document, parse_records, extract_value
from ingot.operators.links import follow_links
from ingot.plans.settings import build_dataclass, require_one_of, section

NO_PAGE_LIMIT = 2**31 - 1
SUCCESS_CONDITION = "status_code = 200"


@dataclass(frozen=True)
class Pagination:
    """API pagination settings. ``next_path`` is the JSON path to the next page's URL.

    ``max_pages`` guards against endless pagination: a live request that reaches it fails.
    """

    type: str = "none"
    start: int = 1
    increment: int = 1
    max_pages: int = NO_PAGE_LIMIT
    param: str | None = None
    offset_param: str | None = None
    limit_param: str | None = None
    next_path: str = "$.next"

    def __post_init__(self) -> None:
        supported_types = ("none", "page_number", "offset_limit", "next_link")
        require_one_of(self.type, supported_types, "pagination type")

    @classmethod
    def declared_in(cls, extraction: Mapping[str, Any]) -> Pagination:
        """Parse the ``pagination`` section, falling back to ``pagination_type`` for the type."""
        settings = section(extraction.get("pagination"), "pagination")
        return build_dataclass(
            cls, {"type": extraction.get("pagination_type")} | settings, "pagination"
        )

    def walks(self, responses_df: DataFrame, record_path: Path) -> DataFrame:
        """Apply this pagination type's stop conditions and return one row per request."""
        if self.type == "none":
            return paginate_single_page(responses_df)
        if self.type == "next_link":
            return paginate_by_next_link(responses_df, self.next_path, self.max_pages)
        return paginate_by_page_number(
            responses_df, record_path, self.type == "offset_limit", self.max_pages
        )


def paginate_single_page(responses_df: DataFrame) -> DataFrame:
    """Select the first successful response for each unpaginated request."""
    first_success = expr(
        f"min(response_id) FILTER (WHERE {SUCCESS_CONDITION}) AS answer"
    )
    return (
        responses_df.groupBy("request_id")
        .agg(first_success)
        .selectExpr(
            "request_id",
            "if(answer IS NULL, 'missing_page', 'last_page') AS stop_reason",
            "answer IS NOT NULL AS complete",
            "array_compact(array(answer)) AS taken",
        )
    )


def paginate_by_page_number(
    responses_df: DataFrame, record_path: Path, stop_on_short_page: bool, max_pages: int
) -> DataFrame:
    """Select pages 1, 2, ... of each request until one is missing, invalid, empty or short.

    Also returns ``stop_page`` and the ``pages_taken``, ``records_taken`` and ``pages_ignored``
    counts. At most ``max_pages`` page summaries are collected per request.
    """
    record_count = array_size(
        parse_records(expr(f"if({SUCCESS_CONDITION}, body, NULL)"), record_path, {})
    )
    stop_reasons_expr = f"""
        array_append(
            transform(pages, (page, at) -> CASE
                WHEN page.page_no != at + 1 THEN 'missing_page'
                WHEN page.records IS NULL THEN 'invalid_json'
                WHEN page.records = 0 THEN 'empty_page'
                WHEN {stop_on_short_page} AND page.records < page.page_size THEN 'short_page'
                WHEN page.page_no = {max_pages} THEN 'max_pages'
            END),
            'missing_page')"""
    return (
        responses_df.withColumn("records", record_count)
        .withColumn("page_no", expr(f"if({SUCCESS_CONDITION}, page_no, NULL)"))
        .groupBy("request_id", "page_no")
        .agg(
            expr("min(response_id) AS response_id"),
            expr("min_by(records, response_id) AS records"),
            expr("min_by(page_size, response_id) AS page_size"),
        )
        .groupBy("request_id")
        .agg(
            expr("count(page_no) AS answered"),
            expr(
                "sort_array(collect_list(struct(page_no, response_id, records, page_size)) "
                f"FILTER (WHERE page_no BETWEEN 1 AND {max_pages})) AS pages"
            ),
        )
        .selectExpr("*", f"{stop_reasons_expr} AS reasons")
        .selectExpr(
            "request_id",
            "array_compact(reasons)[0] AS stop_reason",
            "int(array_position(reasons, stop_reason)) AS stop_page",
            "stop_page - int(stop_reason = 'missing_page') AS pages_taken",
            "aggregate(slice(pages.records, 1, pages_taken), 0L, "
            "(total, records) -> total + coalesce(records, 0)) AS records_taken",
            "int(answered - pages_taken) AS pages_ignored",
            "stop_reason IN ('empty_page', 'short_page') AS complete",
            "slice(pages.response_id, 1, pages_taken) AS taken",
        )
    )


def paginate_by_next_link(
    responses_df: DataFrame, next_path: Path, max_pages: int
) -> DataFrame:
    """Select each request's pages by following next-page links from its first URL."""
    link = extract_value("document", next_path)
    next_url = when(schema_of_variant(link) == "STRING", link.cast("string"))
    links_df = (
        responses_df.withColumn(
            "document", parse_document(expr(f"if({SUCCESS_CONDITION}, body, NULL)"))
        )
        .withColumns({"next": next_url, "valid": isnotnull("document")})
        .groupBy(col("request_id").alias("chain"), col("request_url").alias("node"))
        .agg(
            expr("min(response_id) AS rank"),
            expr(
                f"min(struct(response_id, next, valid)) FILTER (WHERE {SUCCESS_CONDITION}) AS answer"
            ),
        )
        .select("chain", "node", "rank", "answer.*")
    )
    stop_reason_expr = f"""
        CASE
            WHEN last.response_id IS NULL THEN 'missing_page'
            WHEN NOT last.valid THEN 'invalid_json'
            WHEN last.next IS NULL THEN 'last_page'
            WHEN array_contains(path.node, last.next) THEN 'repeated_link'
            WHEN size(path) = {max_pages} THEN 'max_pages'
            ELSE 'missing_page'
        END"""
    return (
        follow_links(links_df, max_pages)
        .withColumn("last", element_at("path", -1))
        .selectExpr(
            "chain AS request_id",
            f"{stop_reason_expr} AS stop_reason",
            "stop_reason = 'last_page' AS complete",
            "array_compact(path.response_id) AS taken",
        )
    )


def get_visited_pages(responses_df: DataFrame, pagination_df: DataFrame) -> DataFrame:
    """Return the responses selected by pagination, with ``page_no`` renumbered in visit order."""
    visited_df = pagination_df.selectExpr("posexplode(taken) AS (at, response_id)")
    return responses_df.drop("page_no").join(
        visited_df.selectExpr("response_id", "at + 1 AS page_no"), "response_id"
    )
