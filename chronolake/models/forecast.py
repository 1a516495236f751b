"""Forecast daily orders per category as an exponentially smoothed weekly level times a day-of-week profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exponential decay factors: the fraction of its weight that an observation retains per week of age.
_LEVEL_DECAY = 0.6
_PROFILE_DECAY = 0.95
# Prior strength: a category's own day-of-week profile outweighs the global profile above this many orders.
_PROFILE_PRIOR_ORDERS = 2_000


def forecast_daily_orders(
    daily_orders: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` from ``start_date``, given materialised ``orders`` per ``category`` and ``order_date``.

    Only days before ``start_date`` are used for training. Later rows are returned with the forecast as ``actual_orders``.
    """
    with_offsets = daily_orders.withColumn("first_day", start_date).withColumn(
        "day", F.datediff("order_date", "first_day")
    )
    day_offset, orders = F.col("day"), F.col("orders")
    weeks_ago = F.when(day_offset < 0, F.floor((-1 - day_offset) / 7))

    def sum_with_decay(decay: float, condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, orders * F.pow(F.lit(decay), weeks_ago))),
            F.lit(0.0),
        )

    profile = F.array(
        *(
            sum_with_decay(_PROFILE_DECAY, F.pmod(day_offset, 7) == weekday)
            for weekday in range(7)
        )
    )
    total_weight = (1 - F.pow(F.lit(_LEVEL_DECAY), F.max(weeks_ago) + 1)) / (
        1 - _LEVEL_DECAY
    )
    category_stats = with_offsets.groupBy("category", "first_day").agg(
        (sum_with_decay(_LEVEL_DECAY, F.lit(True)) / total_weight).alias(
            "weekly_level"
        ),
        profile.alias("profile"),
        F.array(
            *(
                F.sum(F.when(day_offset == days_ahead, orders).otherwise(0))
                for days_ahead in range(horizon_days)
            )
        ).alias("actuals"),
    )

    global_share = (F.col("shop")[day_offset % 7] + 1) / (_array_sum("shop") + 7)
    weekday_share = (
        F.col("profile")[day_offset % 7] + _PROFILE_PRIOR_ORDERS * global_share
    ) / (_array_sum("profile") + _PROFILE_PRIOR_ORDERS)
    return (
        category_stats.filter("weekly_level is not null")
        .withColumn("shop", with_offsets.agg(profile).scalar())
        .select("*", F.posexplode("actuals").alias("day", "actual_orders"))
        .withColumns(
            {
                "order_date": F.date_add("first_day", day_offset),
                "forecast_orders": F.col("weekly_level") * weekday_share,
            }
        )
        .select("category", "order_date", "actual_orders", "forecast_orders")
    )


def _array_sum(column_name: str) -> Column:
    return F.aggregate(column_name, F.lit(0.0), lambda acc, x: acc + x)
