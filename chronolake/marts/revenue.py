"""Revenue reports. ``attributed_orders`` include the customer's ``city`` and ``tier`` as of order time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.money import cast_to_total, total
from chronolake.functions.records import is_distinct_from, explode_rows
from chronolake.functions.times import utc_date, utc_month
from chronolake.marts.star import HotKeys
from chronolake.operators.history import with_latest_value
from chronolake.operators.intervals import join_nearest_version


def rollup(facts: DataFrame) -> DataFrame:
    """Roll up orders, units, buyers and revenue by month, tier and category. ``level`` counts the grouping columns."""
    dimensions = {
        "month": utc_month("ordered_at"),
        "tier": F.col("customer_tier_at_order"),
        "category": F.col("category"),
    }
    return (
        facts.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.count_distinct("customer_id").alias("buyers"),
            total().alias("revenue"),
        )
        .select("level", *dimensions, "order_count", "units", "buyers", "revenue")
    )


def rank_top_products(
    attributed_orders: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each city's ``top_n`` products by revenue. Each task applies the limit locally before the final ranking."""
    ranking_window = Window.partitionBy("city").orderBy(F.desc("revenue"), "product_id")
    return (
        attributed_orders.groupBy("city", "product_id")
        .agg(F.sum("quantity").alias("units"), total().alias("revenue"))
        .withColumn("place", F.row_number().over(ranking_window))
        .filter(F.col("place") <= top_n)
        .join(products, "product_id", "left")
        .select("city", "place", "product_id", "product_name", "units", "revenue")
    )


def compute_rolling_revenue(attributed_orders: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative revenue per city. The windows run over one row per day."""
    city_window = Window.partitionBy("city").orderBy(F.unix_date("order_date"))
    windows = {
        "revenue_7d": city_window.rangeBetween(-6, 0),
        "revenue_to_date": city_window,
    }
    return (
        attributed_orders.groupBy("city", utc_date("ordered_at").alias("order_date"))
        .agg(total().alias("revenue"))
        .withColumns(
            {
                name: cast_to_total(F.sum("revenue").over(window))
                for name, window in windows.items()
            }
        )
    )


def compute_attribution_drift(
    orders: DataFrame, history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compare revenue by the customer's city at order time with revenue by their current city."""
    versions = with_latest_value(history, "customer_id", "city", "current_city")
    historical_city = F.when(F.col("in_force") & ~F.col("is_deleted"), F.col("city"))
    city_pair_totals = (
        join_nearest_version(
            orders, versions, "customer_id", "ordered_at", hot["customer_id"]
        )
        .groupBy(historical_city.alias("historical_city"), "current_city")
        .agg(
            total().alias("revenue"),
            F.count_if(is_distinct_from(historical_city, "current_city")).alias(
                "moved"
            ),
        )
    )
    attribution_rows = explode_rows(
        {"city": F.col("historical_city"), "is_now": F.lit(False)},
        {"city": F.col("current_city"), "is_now": F.lit(True)},
    )
    return (
        city_pair_totals.select("revenue", "moved", attribution_rows)
        .groupBy("city")
        .agg(
            total(F.expr("if(is_now, 0, revenue)")).alias("historical_revenue"),
            total(F.expr("if(is_now, revenue, 0)")).alias("current_revenue"),
            F.expr("sum(if(is_now, 0, moved))").alias("moved_out_orders"),
            F.expr("sum(if(is_now, moved, 0))").alias("moved_in_orders"),
        )
    )
