"""Jobs that build the Gold tables and run data quality checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.functions.times import utc_month
from chronolake.lake.buckets import BucketedBatches, choose_bucket_count
from chronolake.lake.dataset import Dataset
from chronolake.lake.facts import IncrementalFacts
from chronolake.lake.gold import DIMENSION_TABLE, FACT_TABLE, REVENUE_TABLE
from chronolake.marts import placeholders, quality, star
from chronolake.operators import checks
from chronolake.operators.frames import create_report_frame
from chronolake.operators.history import get_history_as_of_batch, snapshot_history
from chronolake.operators.skew import find_hot_keys
from chronolake.operators.versions import batch_winners, written_versions
from chronolake.parallel import run_concurrently
from chronolake.plans.outputs import job_folder, lake_job, open_lake, publish
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize, materialize_all, scratch


@lake_job
def fact_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the order fact table with current product attributes and the customer's city and tier at order time.

    Silver and history tables are read from the lake at ``root``. Missing tables are computed from the feeds.
    """
    orders, products, history, hot, is_short_history = _load_star_inputs(
        Replay(spark, data_dir), root
    )
    return publish(
        FACT_TABLE,
        star.build_order_facts(orders, products, history, hot, short=is_short_history),
        root,
    )


@lake_job
def inferred_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the star schema with inferred members for late-arriving customers and products, and list those members.

    The resulting tables are validated and stored separately from Silver and the history, along with orders that remain
    unmatched because they were placed while the customer was deleted. Each rebuild includes only the inferred members
    that are still needed.
    """
    orders, products, history, hot, is_short_history = _load_star_inputs(
        Replay(spark, data_dir), root
    )
    orders, products = orders.select(star.ORDER_COLUMNS), products.select(
        PRODUCTS.columns
    )
    orders, products, history = materialize_all(orders, products, history)
    dataset = Dataset(job_folder(spark, "inferred", root))
    versions = placeholders.add_inferred_customers(history, orders)
    dimension, products = run_concurrently(
        spark,
        lambda: dataset.replace(
            DIMENSION_TABLE, star.build_customer_dimension(versions, "is_inferred")
        ),
        lambda: dataset.replace(
            "dim_product", placeholders.add_inferred_products(products, orders)
        ),
    )
    versions = dimension.withColumnRenamed("customer_version_key", "version_key")
    facts = dataset.replace(
        FACT_TABLE,
        star.build_order_facts(orders, products, versions, hot, short=is_short_history),
    )
    run_concurrently(
        spark,
        lambda: (
            quality.build_dimension_suite(dimension)
            + quality.build_reconciliation_suite(facts, orders)
        )
        .run()
        .require(),
        lambda: dataset.replace(
            "orders_without_customer", facts.filter("customer_version_key is null")
        ),
    )
    dataset.commit()
    return placeholders.summarize_inferred_member_usage(facts, dimension, products)


def revenue_by_city(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the table of orders and revenue aggregated by the customer's city at order time."""
    orders = (
        Replay(spark, data_dir)
        .attributed_orders()
        .withColumnRenamed("city", "customer_city_at_order")
    )
    return publish(REVENUE_TABLE, star.aggregate_revenue_by_city(orders), root)


@lake_job
def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the fact table and return the inserted and restated row counts for each batch."""
    counts = refresh_facts(
        IncrementalFacts(job_folder(spark, "facts", root)), Replay(spark, data_dir)
    )
    schema = "batch_no bigint, inserted bigint, restated bigint, unchanged bigint, revenue decimal(30,2)"
    return create_report_frame(spark, counts, schema)


def refresh_facts(facts: IncrementalFacts, feeds: Replay) -> list[dict]:
    """Merge each pending batch using the dimension state as of that batch, and return the counts for all batches."""
    hot = feeds.hot
    num_buckets = choose_bucket_count(feeds.spark, feeds.raw(ORDERS).count())
    order_upserts = feeds.reduced(
        ORDERS, batch_winners, written_versions, partitions=num_buckets
    ).drop("updated_at")

    def materialize_history(contract: Contract, *drop_cols: str) -> DataFrame:
        versions = feeds.reduced(contract, batch_winners, snapshot_history)
        return materialize(versions.drop(*drop_cols), contract.name, compact=True)

    orders, products, history, batch_nos = run_concurrently(
        feeds.spark,
        lambda: BucketedBatches(order_upserts, "orders", ORDERS.key, num_buckets),
        lambda: materialize_history(PRODUCTS, "version_key"),
        lambda: materialize_history(CUSTOMERS, "name", "email"),
        feeds.batch_numbers,
    )

    def merge_batch(batch_no: int) -> dict:
        current_products = (
            get_history_as_of_batch(products, batch_no)
            .filter("valid_to is null")
            .withColumnRenamed("opened_by", "batch_no")
        )
        return facts.refresh(
            batch_no,
            orders.read(batch_no),
            current_products,
            get_history_as_of_batch(history, batch_no),
            hot,
            num_buckets,
        )

    for batch_no in batch_nos:
        if not facts.is_past(batch_no):
            merge_batch(batch_no)
    return facts.counts()


@lake_job
def gold_rerun(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild and validate Gold from Silver and the preserved history, log the quality report, and return the facts."""
    feeds = Replay(spark, data_dir)
    gold = open_lake(spark, root).gold
    orders, products = materialize_all(
        feeds.silver(ORDERS).select(star.ORDER_COLUMNS), feeds.silver(PRODUCTS)
    )
    _log_quality_report(
        gold.refresh(orders, products, feeds.preserved_history(), short=False).verdict
    )
    return gold.latest().read(FACT_TABLE)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all 17 data quality checks. Use ``run_quality_gate`` for an overall pass/fail report."""
    with scratch(spark):
        report = run_quality_gate(Replay(spark, data_dir))
    _log_quality_report(report)
    return create_report_frame(spark, report.results, quality.RESULT_SCHEMA)


def run_quality_gate(
    feeds: Replay, *, silver_only: bool = False
) -> quality.QualityReport:
    """Validate Silver and, unless ``silver_only`` is set, the preserved dimension and the facts rebuilt from it."""
    silver = dict(zip(ENTITIES, materialize_all(*map(feeds.silver, ENTITIES))))
    suite = quality.build_silver_suite(silver)
    if not silver_only:
        facts = star.build_order_facts(
            silver[ORDERS],
            silver[PRODUCTS],
            feeds.preserved_history(),
            feeds.hot,
            short=False,
        )
        facts_to_check = materialize(
            facts.select(
                "order_id", "order_amount", "customer_version_key", "product_name"
            ),
            "facts",
        )
        suite += quality.build_dimension_suite(
            feeds.table("stored_history")
        ) + quality.build_fact_suite(facts_to_check, silver[ORDERS])
    return suite.run()


def check_unique_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in the preserved dimension."""
    dimension = Replay(spark, data_dir).table("stored_history")
    return checks.find_duplicates_and_nulls(
        checks.project_key_check_cells(
            dimension, "customer_version_key", ["customer_id"]
        )
    )


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose preserved history does not have exactly one current version."""
    return checks.find_current_version_violations(
        Replay(spark, data_dir).table("stored_history"), "customer_id"
    )


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find empty, inverted and overlapping validity intervals in the preserved history."""
    dimension = Replay(spark, data_dir).table("stored_history")
    return checks.find_invalid_intervals(
        dimension, "customer_id", "customer_version_key"
    )


def check_history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose Silver state does not match the preserved history, before that history is imported."""
    feeds = Replay(spark, data_dir)
    return checks.find_history_state_mismatches(
        feeds.preserved_history(), feeds.silver(CUSTOMERS), CUSTOMERS
    )


def check_missing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no matching customer version or product, and report the cause."""
    feeds = Replay(spark, data_dir)
    return quality.find_unmatched_orders(
        feeds.silver(ORDERS), feeds.silver(PRODUCTS), feeds.history(), feeds.hot
    )


def check_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Silver orders against facts built from the preserved history, in total and by month."""
    feeds = Replay(spark, data_dir)
    orders = materialize(
        feeds.silver(ORDERS).select("customer_id", "ordered_at", "order_amount"),
        "orders",
    )
    facts = star.with_customer_at_order(
        orders, feeds.preserved_history(), feeds.hot, short=False
    )
    return checks.reconcile(
        orders, facts, "order_amount", utc_month("ordered_at")
    ).withColumnRenamed("period", "month")


def _load_star_inputs(
    feeds: Replay, root: str | None
) -> tuple[DataFrame, DataFrame, DataFrame, star.HotKeys, bool]:
    """Return orders, products, history, hot keys and the short-history flag, preferring lake tables over the feeds."""
    lake = open_lake(feeds.spark, root)
    silver_tables = [lake.silver(contract) for contract in (ORDERS, PRODUCTS)]
    history = lake.history()
    orders, products = (
        table.read() if table.version else feeds.silver(table.contract)
        for table in silver_tables
    )
    hot = (
        find_hot_keys(orders, "customer_id", "product_id")
        if silver_tables[0].version
        else feeds.hot
    )
    return (
        orders,
        products,
        history.read() if history.version else feeds.history(),
        hot,
        history.is_short,
    )


def _log_quality_report(report: quality.QualityReport) -> None:
    logger = logging.getLogger(__name__)
    if report.passed:
        logger.info("all %d data tests passed", len(report.results))
    else:
        logger.warning("data tests with violations: %s", ", ".join(report.failures))
