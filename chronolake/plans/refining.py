"""Silver-layer jobs that clean, deduplicate and upsert raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.functions.records import fingerprint
from chronolake.lake.dataset import Dataset
from chronolake.lake.silver import SilverTable
from chronolake.marts.restatements import order_changes
from chronolake.operators import versions
from chronolake.operators.frames import union_entities
from chronolake.parallel import run_concurrently
from chronolake.plans.outputs import job_folder, lake_job, open_lake
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, normalise, cast and validate the raw customer rows."""
    return Replay(spark, data_dir).cleaned(CUSTOMERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and validate the raw order rows, and compute their exact amounts."""
    return Replay(spark, data_dir).cleaned(ORDERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, cast and validate the raw product rows."""
    return Replay(spark, data_dir).cleaned(PRODUCTS)


def quarantine_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine the invalid rows of all entities, along with their failed fields and raw records."""
    feeds = Replay(spark, data_dir)
    quarantine = open_lake(spark, root).quarantine
    # In an existing lake, overwrite every batch: one with no rejects now may have some from an earlier run.
    quarantine.replace(
        feeds.rejects(),
        feeds.batch_numbers() if root else (),
        [entity.name for entity in ENTITIES],
    )
    return quarantine.read()


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows within a batch that have the same key and timestamp but different values."""
    feeds = Replay(spark, data_dir)
    return union_entities(
        ENTITIES,
        lambda contract: versions.find_conflicting_versions(
            feeds.cleaned(contract), contract
        ),
    )


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch to the latest valid version per key, with a fingerprint of its attributes."""
    feeds = Replay(spark, data_dir)

    def get_latest_versions(contract: Contract) -> DataFrame:
        fingerprint_col = fingerprint(*contract.attributes).alias("fingerprint")
        return feeds.winners(contract).select(
            "batch_no", contract.key, "updated_at", "valid_rows", fingerprint_col
        )

    return union_entities(ENTITIES, get_latest_versions)


def stale_update_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch's versions as new, newer, replay, conflict or stale against the state from earlier batches."""
    feeds = Replay(spark, data_dir)

    def classify_versions(contract: Contract) -> DataFrame:
        comparison_df = versions.compare_with_earlier_batches(
            feeds.winners(contract), contract
        )
        stored_updated_at = F.col("stored.updated_at").alias("stored_updated_at")
        return comparison_df.select(
            "batch_no", contract.key, "updated_at", stored_updated_at, "verdict"
        )

    return union_entities(ENTITIES, classify_versions)


@lake_job
def silver_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the customer batches into a table with one row per customer."""
    return _load_silver_table(Replay(spark, data_dir), CUSTOMERS, root)


@lake_job
def silver_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the order batches, including updates and redeliveries, into a table with one row per order."""
    return _load_silver_table(Replay(spark, data_dir), ORDERS, root)


@lake_job
def silver_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the catalogue extracts into a table with one row per product."""
    return _load_silver_table(Replay(spark, data_dir), PRODUCTS, root)


@lake_job
def silver_restore(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all order batches, then roll back the latest one by restoring the table version that preceded it."""
    table = open_lake(spark, root).silver(ORDERS)
    if batch_numbers := upsert_pending_batches(table, Replay(spark, data_dir)):
        table.undo(batch_numbers[-1])
    return table.read()


@lake_job
def silver_change_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each batch's inserts and updates to Silver orders as a change feed. A rerun overwrites the batch's changes."""
    feeds = Replay(spark, data_dir)
    changes = order_changes(versions.written_versions(feeds.winners(ORDERS), ORDERS))
    change_feed = Dataset(job_folder(spark, "change_feed", root))
    change_feed.replace_parts(
        "order_changes",
        changes,
        F.col("batch_no"),
        emptied=feeds.batch_numbers("raw_orders"),
    )
    return change_feed.commit().read("order_changes")


def upsert_pending_batches(table: SilverTable, feeds: Replay) -> list[int]:
    """Upsert an entity's batches sequentially and return their numbers. Each change creates a new table version."""
    contract = table.contract
    latest_versions, batch_numbers = run_concurrently(
        feeds.spark,
        lambda: materialize(feeds.winners(contract), "winners", "batch_no"),
        lambda: feeds.batch_numbers(f"raw_{contract.name}"),
    )
    for batch_no in batch_numbers:
        table.upsert(latest_versions.filter(F.col("batch_no") == batch_no))
    return batch_numbers


def _load_silver_table(
    feeds: Replay, contract: Contract, root: str | None
) -> DataFrame:
    table = open_lake(feeds.spark, root).silver(contract)
    upsert_pending_batches(table, feeds)
    return table.read()
