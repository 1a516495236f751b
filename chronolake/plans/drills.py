"""Failure recovery drills. Each interrupts a job, restarts it from persisted state only, and returns the result."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from chronolake.entities import CUSTOMERS, ENTITIES
from chronolake.lake.layout import Lake
from chronolake.lake.ledger import Stage, sort_batch_ids
from chronolake.lake.runs import run_batches
from chronolake.operators.frames import union_entities
from chronolake.parallel import run_concurrently
from chronolake.plans.outputs import open_lake
from chronolake.plans.replay import Replay


class InjectedFailure(Exception):
    """Raised to simulate a failure at a chosen point in a run."""


def landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt ingestion after the last batch's customers, re-ingest all batches, and return the Bronze customers."""
    feeds = Replay(spark, data_dir)
    lake = open_lake(spark)
    extracts = feeds.extracts()
    lake.bronze.land_all(feeds.batch_ids[:-1], extracts)
    lake.bronze.write_entities(
        feeds.batch_ids[-1:], {CUSTOMERS.name: extracts[CUSTOMERS.name]}
    )

    restarted_bronze = Lake(spark, lake.root.path).bronze
    restarted_bronze.land_all(feeds.batch_ids, extracts)
    return restarted_bronze.read(CUSTOMERS).selectExpr(
        "bigint(batch_id) as batch_no", *CUSTOMERS.field_names
    )


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the last applied batch between Silver table writes, rerun the queue, and return the final versions."""
    lake, applicable_batch_ids = _land_and_find_applicable_batches(
        Replay(spark, data_dir)
    )
    for batch_id in applicable_batch_ids[-1:]:
        run_until(lake, batch_id, CUSTOMERS.name, silver_only=True)
    run_batches(lake, silver_only=True)
    silver_df = union_entities(ENTITIES, lambda contract: lake.silver(contract).read())
    return silver_df.select("entity", "business_key", "updated_at", "batch_no")


def batch_queue_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the queue before its first snapshot and its last Gold refresh, resume it, and return the history."""
    lake, applicable_batch_ids = _land_and_find_applicable_batches(
        Replay(spark, data_dir)
    )
    if applicable_batch_ids:
        run_until(lake, applicable_batch_ids[0], Stage.SILVER)
        run_until(lake, applicable_batch_ids[-1], Stage.SNAPSHOT)
    run_batches(lake)
    history = lake.history().read().withColumnRenamed("opened_by", "batch_no")
    return history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        "city",
        "tier",
        "is_deleted",
        "batch_no",
    )


def run_until(
    lake: Lake, batch_id: str, step: str, *, silver_only: bool = False
) -> None:
    """Run the queue and inject a failure once ``batch_id`` has persisted ``step``. Later batches remain pending."""
    queue = sort_batch_ids(lake.bronze.committed())

    def fail_at_target_step(*completed_step: str) -> None:
        if completed_step == (batch_id, step):
            raise InjectedFailure

    with suppress(InjectedFailure):
        run_batches(
            lake,
            queue[: queue.index(batch_id) + 1],
            silver_only=silver_only,
            progress=fail_at_target_step,
        )


def _land_and_find_applicable_batches(feeds: Replay) -> tuple[Lake, list[str]]:
    """Ingest the raw batches and return the lake with the IDs of the batches that will be applied to Silver."""
    lake, statuses = run_concurrently(
        feeds.spark, feeds.landed, feeds.forecast_statuses
    )
    return lake, [
        str(batch_no) for batch_no, status in statuses.items() if status == "applied"
    ]
