"""Operate a lake. Results are printed as JSON, and the exit code is 1 after a refusal or a failed test."""

from __future__ import annotations

import argparse
import json
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from chronolake.entities import ENTITIES
from chronolake.errors import LakeError
from chronolake.lake import catalog, ingest, resubmission, runs
from chronolake.lake.bronze import Manifest
from chronolake.lake.erasure import erase_customers
from chronolake.lake.layout import Lake
from chronolake.lake.ledger import Stage, sort_batch_ids
from chronolake.lake.resolution import resolve_and_retry
from chronolake.operators.frames import create_report_frame
from chronolake.scratch import scratch
from chronolake.session import get_session
from chronolake.sources.database import Database
from chronolake.sources.feeds import SCHEMAS
from chronolake.sources.live_api import fetch_responses


class Outcome(NamedTuple):
    """What a command prints, and whether it succeeded."""

    report: Any
    ok: bool = True


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    spark = get_session()
    try:
        with scratch(spark):
            outcome = options.command(
                Lake(spark, options.root, gzip_bronze=True), options
            )
    except LakeError as refusal:
        print(f"{type(refusal).__name__}: {refusal}", file=sys.stderr)
        return 1
    print(json.dumps(outcome.report, indent=2, default=str))
    return 0 if outcome.ok else 1


def ingest_files(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Land a batch from CSV files of customers and products and JSON files of orders."""
    files = {contract: getattr(options, contract.name) for contract in ENTITIES}
    return Outcome(asdict(ingest.ingest_files(lake, options.batch, files)))


def ingest_live(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Land a batch from CSV files of customers, the paged order service and the product database."""
    return Outcome(
        asdict(
            ingest.ingest_batch(lake, options.batch, *_read_live_sources(lake, options))
        )
    )


def run_live(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Take one batch from the live sources to tested Gold."""
    summary = runs.run_from_sources(
        lake, options.batch, *_read_live_sources(lake, options)
    )
    return Outcome(summary, summary["status"] == "passed")


def verify(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Check landed batches against their manifests."""
    results = lake.bronze.verify(_resolve_batch_ids(lake, options))
    report = {
        batch: "ok" if isinstance(result, Manifest) else str(result)
        for batch, result in results.items()
    }
    return Outcome(report, set(report.values()) <= {"ok"})


def run(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Take landed batches through Silver, the snapshot and Gold. One that is named runs again if refused or undone."""
    batch_ids = _resolve_batch_ids(lake, options)
    ledger = runs.run_batches(
        lake, batch_ids, silver_only=options.silver_only, retry=bool(options.batches)
    )
    report = runs.summaries(ledger, batch_ids)
    return Outcome(
        report,
        all(
            row["status"] in ("applied", "passed", "resubmitted") for row in report[-1:]
        ),
    )


def resolve(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Run a refused batch again without its ambiguous and stale rows, which are kept for review."""
    summary = resolve_and_retry(lake, options.batch)
    return Outcome(summary, summary["status"] == "passed")


def resubmit(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Load a Parquet table of corrected copies of quarantined rows, and count the rejects by outcome."""
    result = resubmission.resubmit(
        lake, lake.spark.read.schema(SCHEMAS["resubmissions"]).parquet(options.path)
    )
    outcomes = dict(result.outcomes.groupBy("outcome").count().collect())
    return Outcome(
        {"rejects": outcomes, "unmatched_resubmissions": result.unmatched.count()}
    )


def erase(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Blank the names and emails of the customers in a Parquet table of requests, and tell where they still lie."""
    requests = lake.spark.read.schema(SCHEMAS["erasure_requests"]).parquet(options.path)
    return Outcome(asdict(erase_customers(lake, requests)))


def publish(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Give the lake's tables lasting names in the catalog, which every later job keeps current."""
    return Outcome(
        catalog.publish_tables(lake, options.silver, options.gold, options.marts)
    )


def status(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Show how far each landed batch has come, and what it did to Silver."""
    ledger = lake.ledger()
    batch_ids = _resolve_batch_ids(lake, options)
    counts = [row for row in runs.silver_counts(ledger) if row["batch_id"] in batch_ids]
    return Outcome({"batches": runs.summaries(ledger, batch_ids), "silver": counts})


def rerun_gold(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Rebuild and test Gold from Silver and the history as they are."""
    with lake.lock():
        snapshot = lake.ledger().last(Stage.SNAPSHOT) or {}
        verdict = runs.rerun_gold(lake, batch_no=snapshot.get("batch_no")).verdict
    return Outcome(verdict.results, verdict.passed)


def restore(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Put a Silver table back as a batch left it."""
    contract = next(
        contract for contract in ENTITIES if contract.name == options.entity
    )
    return Outcome({"silver_rows": runs.restore_silver(lake, contract, options.batch)})


def sql(lake: Lake, options: argparse.Namespace) -> Outcome:
    """Query the lake's tables by name. A result that is too long to print in full is an error; write it to a path."""
    lake.register_views()
    catalog.refresh_catalog(lake)
    result = lake.spark.sql(options.query)
    if options.output:
        result.write.parquet(options.output)
        return Outcome(
            {
                "output": options.output,
                "rows": lake.spark.read.parquet(options.output).count(),
            }
        )
    rows = [row.asDict() for row in result.take(options.rows + 1)]
    if is_cut := len(rows) > options.rows:
        print(
            f"only the first {options.rows} rows are shown; raise --rows or use --output",
            file=sys.stderr,
        )
    return Outcome(rows[: options.rows], not is_cut)


def _read_live_sources(
    lake: Lake, options: argparse.Namespace
) -> tuple[list[str], DataFrame, DataFrame]:
    url = os.environ[options.jdbc_url_variable]
    database = Database(
        url,
        options.products_table,
        slices=options.slice,
        pin_snapshot=options.pin_snapshot,
    )
    starts = create_report_frame(
        lake.spark,
        ({"start_url": url} for url in options.orders_url),
        "start_url string",
    )
    responses = fetch_responses(
        starts, os.environ[options.token_variable] if options.token_variable else None
    )
    return options.customers, responses, database.read(lake.spark)


def _resolve_batch_ids(lake: Lake, options: argparse.Namespace) -> list[str]:
    return options.batches or sort_batch_ids(lake.bronze.committed())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chronolake", description=__doc__)
    parser.add_argument(
        "--root",
        required=True,
        help="the lake's folder, on storage that every executor can reach",
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    files = add(ingest_files)
    files.add_argument("batch")
    for contract in ENTITIES:
        files.add_argument(
            f"--{contract.name}", nargs="+", required=True, metavar="PATH"
        )

    for live in map(add, (ingest_live, run_live)):
        live.add_argument("batch")
        live.add_argument("--customers", nargs="+", required=True, metavar="PATH")
        live.add_argument(
            "--orders-url",
            nargs="+",
            required=True,
            metavar="URL",
            help="where a chain of pages starts",
        )
        live.add_argument(
            "--token-variable",
            help="the environment variable that holds the service's bearer token",
        )
        live.add_argument(
            "--jdbc-url-variable",
            required=True,
            help="the one that holds the database's JDBC address",
        )
        live.add_argument("--products-table", default="products")
        live.add_argument(
            "--slice",
            action="append",
            default=[],
            help="a condition for the rows that one task reads",
        )
        live.add_argument(
            "--pin-snapshot",
            help="the statement that puts all slices on one state of the table",
        )

    queue = {command: add(command) for command in (verify, run, status)}
    for added in queue.values():
        added.add_argument("batches", nargs="*", help="by default all that have landed")
    queue[run].add_argument("--silver-only", action="store_true")

    add(rerun_gold)
    add(resolve).add_argument("batch")
    add(resubmit).add_argument("path")
    add(erase).add_argument("path")

    names = add(publish)
    for layer in ("silver", "gold", "marts"):
        names.add_argument(f"--{layer}", default=layer, metavar="SCHEMA")

    undo = add(restore)
    undo.add_argument("entity", choices=[contract.name for contract in ENTITIES])
    undo.add_argument("batch")

    query = add(sql)
    query.add_argument("query")
    query.add_argument("--rows", type=int, default=100, help="the most rows to print")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the whole result, as Parquet"
    )
    return parser
