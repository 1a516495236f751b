"""Reports on how late-arriving data and corrections restate previously reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.functions.records import is_distinct_from
from chronolake.marts import restatements
from chronolake.operators.history import apply_corrections, event_history
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize


def event_time_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose attributed city or tier differs between the snapshot history and the full event history."""
    feeds = Replay(spark, data_dir)
    event_history_df = materialize(
        event_history(feeds.cleaned(CUSTOMERS), CUSTOMERS)[0], "events"
    )
    comparison_df = restatements.attribute_to_both_histories(
        feeds.silver(ORDERS), feeds.history(), event_history_df, feeds.hot
    )
    return comparison_df.filter(
        is_distinct_from("old_city", "new_city")
        | is_distinct_from("old_tier", "new_tier")
    ).selectExpr(
        "order_id",
        "customer_id",
        "order_amount",
        "old_city as snapshot_city",
        "old_tier as snapshot_tier",
        "new_city as event_city",
        "new_tier as event_tier",
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how backdated corrections would reattribute orders and revenue between cities."""
    feeds = Replay(spark, data_dir)
    history = materialize(feeds.history(), "history")
    corrected_history = materialize(
        apply_corrections(history, feeds.table("customer_corrections"), CUSTOMERS),
        "corrected",
    )
    comparison_df = restatements.attribute_to_both_histories(
        feeds.silver(ORDERS), history, corrected_history, feeds.hot
    )
    return restatements.summarize_city_changes(comparison_df)


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue reattributed by using current product categories instead of those at order time."""
    feeds = Replay(spark, data_dir)
    return restatements.summarize_category_changes(
        feeds.silver(ORDERS), feeds.history(PRODUCTS), feeds.hot
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each batch restated previously reported monthly revenue by city."""
    feeds = Replay(spark, data_dir)
    return restatements.compute_revenue_restatements(
        feeds.history(ORDERS), feeds.history(), feeds.hot
    )
