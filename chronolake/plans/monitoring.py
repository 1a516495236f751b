"""Data quality and freshness monitoring for the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.marts import monitoring, sketches
from chronolake.operators.frames import union_entities, create_report_frame
from chronolake.plans.replay import Replay


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's input, rejected, accepted and superseded rows per entity, without loading the batch."""
    feeds = Replay(spark, data_dir)
    return union_entities(
        ENTITIES,
        lambda contract: monitoring.reconcile_row_counts(
            feeds.judged(contract), contract
        ),
    )


def batch_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backlog and report which batches the Silver load would apply or reject."""
    statuses = Replay(spark, data_dir).forecast_statuses()
    rows = (
        {"batch_no": batch_no, "status": status}
        for batch_no, status in statuses.items()
    )
    return create_report_frame(spark, rows, "batch_no bigint, status string")


def rejects_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by failed field, and how many would be recovered by fixing that field alone."""
    return monitoring.count_errors_by_field(Replay(spark, data_dir).rejects())


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify batches in which a source's data is missing, stale or timestamped after the cutoff."""
    feeds = Replay(spark, data_dir)
    calendar = feeds.table("batch_calendar")
    return union_entities(
        ENTITIES,
        lambda contract: monitoring.compute_freshness(
            feeds.cleaned(contract), calendar
        ),
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined keys later received a valid record and which still need a fix at the source."""
    feeds = Replay(spark, data_dir)
    return union_entities(
        ENTITIES,
        lambda contract: monitoring.compute_reject_recovery(
            feeds.judged(contract), contract
        ),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per batch to detect data drift."""
    feeds = Replay(spark, data_dir)
    return union_entities(
        ENTITIES,
        lambda contract: monitoring.profile_columns(feeds.raw(contract), contract),
    )


def absent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active customers and products missing from the latest extract. A missing key is never treated as a delete."""
    feeds = Replay(spark, data_dir)
    active_records = {
        CUSTOMERS: feeds.silver(CUSTOMERS).filter("not is_deleted"),
        PRODUCTS: feeds.silver(PRODUCTS),
    }
    return union_entities(
        active_records,
        lambda entity: monitoring.find_keys_missing_from_extract(
            active_records[entity], feeds.raw(entity), entity
        ),
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the orders and revenue that arrive later than the batch whose cutoff covers them."""
    feeds = Replay(spark, data_dir)
    return monitoring.summarize_late_orders(
        feeds.silver(ORDERS), feeds.table("batch_calendar")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose price is an outlier for the product, to catch unit errors that pass validation."""
    feeds = Replay(spark, data_dir)
    return monitoring.find_price_outliers(feeds.silver(ORDERS), feeds.hot["product_id"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer and product IDs (heavy hitters) in the order feed."""
    return sketches.find_heavy_hitters(
        Replay(spark, data_dir).cleaned(ORDERS), ["customer_id", "product_id"]
    )
