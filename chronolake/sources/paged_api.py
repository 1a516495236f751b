"""Validate and read paginated API extracts from recorded responses.

An extract is a sequence of pages that begins at a ``start_url`` and follows each body's ``next`` link. Bodies are
parsed one at a time within their input partitions. Only their links are shuffled to traverse the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.functions.records import first_matching_name
from chronolake.operators.graph import follow_links
from chronolake.scratch import materialize
from chronolake.sources import exact_json
from chronolake.sources.crawler import ATTEMPTS, MAX_PAGES, ORIGIN, RETRY_STATUSES
from chronolake.sources.json_files import decode_json, records_schema


@dataclass(frozen=True)
class Extracts:
    """The ``records`` from successful extracts, and the ``outcome`` of each failed extract in ``failures``."""

    records: DataFrame
    failures: DataFrame


def audit_extracts(
    responses: DataFrame, scope: Sequence[str] = (), max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return each extract's ``outcome`` (``ok`` or its first failure) and its page and record counts up to that point.

    ``responses`` has ``response_id``, ``start_url``, ``url``, ``http_status`` and ``body``, plus any ``scope`` columns
    that distinguish extracts with the same start URL.
    """
    extract_key = [*scope, "start_url"]
    extracts = _follow_pagination(
        _parse_responses(responses, extract_key, [], "next string, elements bigint"),
        extract_key,
        max_pages,
    )
    record_count = F.aggregate(
        "pages.elements", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return extracts.select(
        *extract_key,
        "outcome",
        F.size("pages").alias("pages"),
        record_count.alias("records"),
    )


def read_extracts(
    responses: DataFrame,
    contract: Contract,
    scope: Sequence[str] = (),
    max_pages: int = MAX_PAGES,
) -> Extracts:
    """Read records with their ``page_no`` and ``position``. A failed extract contributes no records.

    In addition to the ``audit_extracts`` checks, an extract fails as ``bad_record`` if any element is not a full record.
    """
    extract_key = [*scope, "start_url"]
    parsed = _parse_responses(
        responses,
        extract_key,
        contract.field_names,
        f"next string, elements bigint, {records_schema(contract)}",
    )
    has_bad_record = (F.col("outcome") == "ok") & F.array_contains(
        "pages.complete", False
    )
    outcome = F.when(has_bad_record, "bad_record").otherwise(F.col("outcome"))
    extracts = materialize(
        _follow_pagination(parsed, extract_key, max_pages).withColumn(
            "outcome", outcome
        ),
        "page-walks",
    )
    records = (
        extracts.filter("outcome = 'ok'")
        .select(*extract_key, F.inline("pages"))
        .join(
            parsed.select(*extract_key, "response_id", "records"),
            [*extract_key, "response_id"],
        )
        .select(
            *extract_key,
            (F.col("step") + 1).alias("page_no"),
            F.posexplode("records").alias("position", "record"),
        )
        .select(*extract_key, "page_no", "position", "record.*")
    )
    return Extracts(
        records, extracts.filter("outcome != 'ok'").select(*extract_key, "outcome")
    )


def _parse_responses(
    responses: DataFrame, extract_key: Sequence[str], fields: Sequence[str], schema: str
) -> DataFrame:
    metadata_cols = [*extract_key, "response_id", "url", "http_status"]
    schema += ", not_object boolean, missing_field array<string>"
    parsed = (
        responses.select(
            *metadata_cols, decode_json("body", exact_json.read_page, fields, schema)
        )
        .select(*metadata_cols, "document.*")
        .withColumn("complete", F.expr("not not_object and size(missing_field) = 0"))
    )
    return materialize(parsed.drop("not_object", "missing_field"), "pages")


def _follow_pagination(
    parsed: DataFrame, extract_key: Sequence[str], max_pages: int
) -> DataFrame:
    """Return each extract's ``outcome`` and the ``pages`` read, up to ``max_pages``."""
    final_responses = _select_final_responses(parsed, extract_key)
    start_nodes = (
        parsed.select(*extract_key).distinct().withColumn("node", F.col("start_url"))
    )
    links = final_responses.filter("http_status < 300 and next is not null")
    visited_pages = follow_links(start_nodes, links, extract_key, max_pages).join(
        final_responses, [*extract_key, "node"], "left"
    )
    failure_reason = first_matching_name(
        {
            "insecure": ~F.col("start_url").startswith("https://"),
            "page_limit": F.col("step") == max_pages,
            "cycle": F.col("step")
            > F.min("step").over(Window.partitionBy(*extract_key, "node")),
            "cross_origin": _origin("node") != _origin("start_url"),
            "unavailable": F.isnull("http_status"),
            "redirect": F.col("http_status").between(300, 399),
            "http_error": F.col("http_status") >= 400,
            "bad_body": F.isnull("elements"),
        }
    )
    return (
        visited_pages.withColumn("failure", failure_reason)
        .groupBy(*extract_key)
        .agg(
            F.expr("min(if(failure is null, null, struct(step, failure))) as first"),
            F.expr(
                "collect_list(struct(step, response_id, elements, complete)) as visits"
            ),
        )
        .selectExpr(
            *extract_key,
            "coalesce(first.failure, 'ok') as outcome",
            "filter(visits, visit -> first is null or visit.step < first.step) as pages",
        )
    )


def _select_final_responses(parsed: DataFrame, extract_key: Sequence[str]) -> DataFrame:
    """Select each URL's first non-retryable response within the attempt limit."""
    attempt = F.row_number().over(
        Window.partitionBy(*extract_key, "url").orderBy("response_id")
    )
    return (
        parsed.withColumn("attempt", attempt)
        .filter(F.col("attempt") <= ATTEMPTS)
        .filter(~F.col("http_status").isin(*RETRY_STATUSES))
        .groupBy(*extract_key, F.col("url").alias("node"))
        .agg(
            F.min(
                F.struct("response_id", "http_status", "next", "elements", "complete")
            ).alias("answer")
        )
        .select(*extract_key, "node", "answer.*")
    )


def _origin(url_col: str) -> Column:
    return F.regexp_extract(url_col, ORIGIN, 0)
