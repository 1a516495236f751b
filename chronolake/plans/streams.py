"""Plans that run the streaming jobs over all available feed data and return their output tables.

When rerun with the same ``root``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.entities import ENTITIES, ORDERS
from chronolake.lake.dataset import Dataset
from chronolake.marts.star import build_customer_dimension
from chronolake.plans.outputs import job_folder, lake_job
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize
from chronolake.sources.feeds import Feeds
from chronolake.streaming import commits, customers, orders, pending
from chronolake.streaming.increments import run_available_now


@lake_job
def stream_validate_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Route each incoming order row to the clean table or quarantine, and maintain counts per batch."""
    folder = job_folder(spark, "validated_orders", root)
    run_available_now(
        orders.validate_orders(Feeds(spark, data_dir).stream("raw_orders"), folder)
    )
    return orders.read(Dataset(folder), "batch_counts")


@lake_job
def stream_silver_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert order versions, which may arrive out of order, into a current-state table."""
    folder = job_folder(spark, "current_orders", root)
    run_available_now(
        orders.upsert_orders(Feeds(spark, data_dir).stream("raw_orders"), folder)
    )
    return orders.read(Dataset(folder), "orders").select(*ORDERS.columns, "ambiguous")


@lake_job
def stream_customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain customer history from a change stream, splitting validity intervals for late-arriving versions."""
    folder = job_folder(spark, "streamed_history", root)
    run_available_now(
        customers.maintain_history(
            Feeds(spark, data_dir).stream("raw_customers"), folder
        )
    )
    return build_customer_dimension(customers.read_history(Dataset(folder))).drop(
        "customer_version_key"
    )


@lake_job
def stream_revenue_by_city(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update daily revenue by city, retracting the previous amounts of revised orders."""
    feeds = Replay(spark, data_dir)
    folder = job_folder(spark, "daily_revenue", root)
    history = materialize(feeds.history().drop("name", "email"), "history")
    run_available_now(orders.track_revenue(feeds.stream("raw_orders"), history, folder))
    return orders.read(Dataset(folder), "daily_revenue")


@lake_job
def stream_order_activity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count order versions by hour of update, deduplicating redeliveries."""
    folder = job_folder(spark, "order_activity", root)
    run_available_now(
        orders.track_activity(Feeds(spark, data_dir).stream("raw_orders"), folder)
    )
    return orders.read(Dataset(folder), "hourly_activity")


@lake_job
def stream_batch_commits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track incoming archive objects and release each batch once it is complete and passes integrity checks."""
    folder = job_folder(spark, "released_batches", root)
    run_available_now(
        commits.release_batches(Feeds(spark, data_dir).stream("bronze_objects"), folder)
    )
    return commits.read_queue(Dataset(folder))


@lake_job
def stream_pending_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match the three raw streams and list the orders that arrived before their customer or product."""
    feeds = Feeds(spark, data_dir)
    folder = job_folder(spark, "waiting_orders", root)
    run_available_now(
        pending.hold_early_orders(
            {entity: feeds.stream(f"raw_{entity.name}") for entity in ENTITIES}, folder
        )
    )
    return pending.read_waiting(Dataset(folder))
