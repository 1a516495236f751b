"""Revenue and customer reports with point-in-time attribution as of order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.entities import ORDERS, PRODUCTS
from chronolake.marts import customers, revenue, sketches
from chronolake.plans.outputs import publish
from chronolake.plans.replay import Replay


def revenue_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the revenue mart by month, tier and category, with subtotals."""
    return publish(
        "revenue_rollup", revenue.rollup(Replay(spark, data_dir).facts()), root
    )


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five products by revenue in each city."""
    feeds = Replay(spark, data_dir)
    return revenue.rank_top_products(feeds.attributed_orders(), feeds.silver(PRODUCTS))


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative revenue per city."""
    return revenue.compute_rolling_revenue(Replay(spark, data_dir).attributed_orders())


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much revenue would be misattributed by using each customer's current city."""
    feeds = Replay(spark, data_dir)
    return revenue.compute_attribution_drift(
        feeds.silver(ORDERS), feeds.history(), feeds.hot
    )


def approx_buyers_by_city(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish buyer sketches per city and month, and estimate distinct buyers from the sketches alone."""
    buyer_sketches = publish(
        "buyer_sketches",
        sketches.buyer_sketches(Replay(spark, data_dir).attributed_orders()),
        root,
    )
    return sketches.estimate_distinct_buyers(buyer_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts by tier and category."""
    facts = (
        Replay(spark, data_dir)
        .facts()
        .withColumnRenamed("customer_tier_at_order", "tier")
    )
    return sketches.estimate_amount_quantiles(facts, ["tier", "category"])


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by city and tier as of each batch cutoff."""
    feeds = Replay(spark, data_dir)
    return customers.count_customers_at_cutoffs(
        feeds.history(), feeds.table("batch_calendar")
    )


def customer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city changes, tier changes, deletions and reactivations in the customer history."""
    return customers.transitions(Replay(spark, data_dir).history())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for cohorts defined by first-order month and the customer's tier at that time."""
    feeds = Replay(spark, data_dir)
    return customers.compute_cohort_retention(feeds.silver(ORDERS), feeds.history())


def customer_version_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the orders of each customer version, to compare spending before and after a change."""
    feeds = Replay(spark, data_dir)
    return customers.summarise_version_activity(
        feeds.silver(ORDERS), feeds.history(), feeds.hot
    )
