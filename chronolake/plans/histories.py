"""Jobs that maintain, correct and repair SCD Type 2 customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.lake.dataset import Dataset
from chronolake.lake.gold import DIMENSION_TABLE
from chronolake.lake.history import HistoryTable
from chronolake.lake.layout import Lake
from chronolake.marts.customers import ATTRIBUTION_COLUMNS
from chronolake.marts.quality import build_silver_suite
from chronolake.marts.star import VERSION_COLUMNS, build_customer_dimension
from chronolake.operators.cleaning import clean
from chronolake.operators.frames import union_all
from chronolake.operators.history import (
    event_history,
    merge_unchanged_versions,
    find_history_gaps,
)
from chronolake.operators.intervals import join_history
from chronolake.operators.skew import find_hot_keys
from chronolake.operators.versions import get_latest_per_batch, get_current_state
from chronolake.parallel import run_concurrently, run_pipelined
from chronolake.plans.outputs import job_folder, lake_job, open_lake, publish
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize

_KEYED_VERSION_COLUMNS = ["version_key as customer_version_key", *VERSION_COLUMNS]


@lake_job
def scd2_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert, validate and snapshot each customer batch, then publish the history as the customer dimension."""
    history = snapshot_batches(open_lake(spark, root), Replay(spark, data_dir))
    return publish(DIMENSION_TABLE, build_customer_dimension(history.read()), root)


def snapshot_batches(lake: Lake, feeds: Replay) -> HistoryTable:
    """Upsert each customer batch into Silver, validate and snapshot the result, and return the history table."""
    silver = lake.silver(CUSTOMERS)
    history = lake.history()
    latest_per_batch = materialize(feeds.winners(CUSTOMERS), "winners", "batch_no")

    def upsert(batch_no: int) -> int:
        silver.upsert(latest_per_batch.filter(F.col("batch_no") == batch_no))
        return silver.version

    def validate(version: int) -> tuple[DataFrame, int]:
        customers = lake.silver(CUSTOMERS, version).read()
        build_silver_suite({CUSTOMERS: customers}).run().require()
        return customers, version

    stages = (upsert, validate, lambda validated: history.snapshot(*validated))
    # Catch up on missing snapshots: an interrupted run may have left one Silver version in flight per stage.
    for version in range(1, silver.version + 1)[-len(stages) :]:
        history.snapshot(*validate(version))
    run_pipelined(lake.spark, feeds.batch_numbers("raw_customers"), *stages)
    return history


def product_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of product names and categories, which the current-state table does not retain."""
    versions = (
        Replay(spark, data_dir)
        .history(PRODUCTS)
        .drop("version_key", "opened_by", "closed_by")
    )
    return publish(
        "dim_product_scd2",
        versions.withColumn("is_current", F.isnull("valid_to")),
        root,
    )


@lake_job
def snapshot_resume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply a Silver snapshot to the preserved history, simulate a retry, and report the action taken on each row."""
    feeds = Replay(spark, data_dir)
    history, customers = run_concurrently(
        spark,
        lambda: _get_or_create_history(feeds.preserved_history(), root),
        lambda: materialize(feeds.silver(CUSTOMERS), "customers"),
    )
    history.snapshot(customers)
    history.snapshot(customers)
    action_sql = "case when opened_by is not null then 'added' when closed_by is not null then 'closed' else 'kept' end"
    return history.read().selectExpr(*_KEYED_VERSION_COLUMNS, f"{action_sql} as action")


@lake_job
def customer_event_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a history of every source version, including those missed by snapshots, and quarantine ambiguous rows."""
    events, ambiguous = event_history(
        Replay(spark, data_dir).cleaned(CUSTOMERS), CUSTOMERS
    )
    dataset = Dataset(job_folder(spark, "event_history", root))
    run_concurrently(
        spark,
        lambda: dataset.replace("events", events),
        lambda: dataset.replace("ambiguous", ambiguous),
    )
    return dataset.commit().read("events").select(VERSION_COLUMNS)


@lake_job
def history_correction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the approved, backdated corrections to the history by splitting or replacing versions."""
    feeds = Replay(spark, data_dir)
    history = _get_or_create_history(feeds.history(), root).correct(
        feeds.table("customer_corrections")
    )
    return history.read().select(*VERSION_COLUMNS, "correction_id")


@lake_job
def history_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the preserved history's validity intervals so that each customer has one contiguous timeline."""
    history = _get_or_create_history(
        Replay(spark, data_dir).preserved_history(), root
    ).repair()
    return history.read().selectExpr(*_KEYED_VERSION_COLUMNS, "repaired")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dimension by merging consecutive versions with identical attribution columns."""
    return merge_unchanged_versions(
        Replay(spark, data_dir).history(), CUSTOMERS.key, ATTRIBUTION_COLUMNS
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in the preserved history and any orders placed during them. The interval checks do not flag gaps."""
    feeds = Replay(spark, data_dir)
    key = CUSTOMERS.key
    raw_orders = feeds.spread("raw_orders").unionByName(feeds.table("backfill_orders"))
    orders = get_current_state(
        get_latest_per_batch(clean(raw_orders, ORDERS), ORDERS), ORDERS
    )
    orders, gaps = run_concurrently(
        spark,
        lambda: materialize(
            orders.select(key, "order_id", "ordered_at", "order_amount"), "orders"
        ),
        lambda: materialize(
            find_history_gaps(feeds.table("stored_history"), key), "gaps"
        ),
    )
    joined_df = join_history(
        orders, gaps, key, "ordered_at", find_hot_keys(orders, key)[key]
    )
    orders_in_gaps = materialize(
        joined_df.filter("valid_from is not null"), "orders-in-gaps"
    )
    report_df = union_all(
        [
            gaps.join(
                orders_in_gaps.select(key, "valid_from").distinct(),
                [key, "valid_from"],
                "left_anti",
            ),
            orders_in_gaps,
        ]
    )
    return report_df.selectExpr(
        key, "valid_from as gap_from", "valid_to as gap_to", *orders.drop(key).columns
    )


def _get_or_create_history(
    initial_versions: DataFrame, root: str | None
) -> HistoryTable:
    """Open the lake's history table, initializing it from ``initial_versions`` if it does not exist."""
    history = open_lake(initial_versions.sparkSession, root).history()
    return history if history.version else history.adopt(initial_versions)
