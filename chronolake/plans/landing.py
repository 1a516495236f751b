"""Ingestion jobs that write batches to the Bronze layer."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from chronolake.errors import ExtractFailed
from chronolake.lake import ingest
from chronolake.lake.bronze import Manifest
from chronolake.lake.layout import Lake
from chronolake.operators.frames import create_report_frame
from chronolake.plans.outputs import open_lake
from chronolake.plans.replay import Replay, with_batch_id
from chronolake.scratch import scratch
from chronolake.sources.feeds import Feeds

_ROW_COUNT_COLUMNS = {
    "customers": "customer_rows",
    "orders": "order_rows",
    "products": "product_rows",
}


def bronze_land(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the raw batches to Bronze as JSON Lines and return their manifest entries."""
    feeds = Replay(spark, data_dir)
    entries = (
        {"batch_no": int(manifest.batch_id), "entity": entity, **asdict(entry)}
        for manifest in open_lake(spark, root).bronze.land_all(
            feeds.batch_ids, feeds.extracts()
        )
        for entity, entry in manifest.entities.items()
    )
    return create_report_frame(
        spark,
        entries,
        "batch_no bigint, entity string, row_count bigint, path string, digest string",
    )


def ingest_live_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest complete batches from the web shop's three sources and report each batch's status and row counts."""

    def build_report_row(batch_id: str, result: Manifest | ExtractFailed) -> dict:
        if isinstance(result, ExtractFailed):
            return {"batch_no": int(batch_id), "status": "failed"}
        row_counts = {
            _ROW_COUNT_COLUMNS[entity]: entry.row_count
            for entity, entry in result.entities.items()
        }
        return {"batch_no": int(batch_id), "status": "committed", **row_counts}

    results = land_web_shop(open_lake(spark, root), Feeds(spark, data_dir))
    schema = "batch_no bigint, status string, customer_rows bigint, order_rows bigint, product_rows bigint"
    return create_report_frame(
        spark, map(build_report_row, results, results.values()), schema
    )


def ingest_file_drops(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest each file-drop batch exactly once and return the status of every delivery."""
    return ingest.ingest_drops(
        open_lake(spark, root), Feeds(spark, data_dir).spread("drop_files")
    )


def land_web_shop(lake: Lake, feeds: Feeds) -> dict[str, Manifest | ExtractFailed]:
    """Ingest all batches from the CSV exports, the order API and the product table, in batch order."""
    table_names = ("crm_exports", "api_responses")
    batch_ids = list(map(str, feeds.batch_numbers(*table_names)))
    exports, responses = (with_batch_id(feeds.spread(name)) for name in table_names)
    with scratch(lake.spark):
        return ingest.ingest_batches(
            lake, batch_ids, exports, responses, feeds.table("catalog_products")
        )
