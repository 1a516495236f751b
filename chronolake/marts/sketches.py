"""Approximate aggregates using fixed-size sketches, which are built per partition and can be merged in any order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.functions.money import AMOUNT_TYPE
from chronolake.functions.times import utc_month
from chronolake.scratch import materialize, observe_metrics
from chronolake.session import shuffle_partitions

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# Amounts below this limit keep cent precision as doubles.
_DOUBLE_PRECISION_LIMIT = 10**13
# Keeps the frequency error below 0.1 percent of the row count.
_MAX_TRACKED_VALUES = 4_096


def buyer_sketches(attributed_orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the buyers in each city and month."""
    return attributed_orders.groupBy(
        "city", utc_month("ordered_at").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per city and month. Rows with a null month cover all input months for that city."""
    return sketches.groupingSets([("city", "month"), ("city",)], "city", "month").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    group_columns: Sequence[str],
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles of ``order_amount`` per group. Each estimate is an amount that occurs in its group.

    Spark's quantile sketch stores doubles. If any estimate is too large to keep cent precision, a second pass replaces
    every estimate with the nearest actual amount.
    """
    approx_quantiles = F.percentile_approx(
        "order_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    amounts = orders.select(F.struct(*group_columns).alias("group"), "order_amount")
    estimates, observation = observe_metrics(
        amounts.withColumn("order_amount", F.col("order_amount").cast("double"))
        .groupBy("group")
        .agg(F.count("*").alias("order_count"), approx_quantiles.alias("estimates")),
        largest=F.max(F.array_max("estimates")),
    )
    estimates = materialize(estimates, "quantiles")
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    if (observation.get["largest"] or 0) < _DOUBLE_PRECISION_LIMIT:
        decimal_quantiles = estimates.withColumns(
            {
                name: estimate.cast(AMOUNT_TYPE)
                for name, estimate in quantile_columns.items()
            }
        )
    else:
        nearest_amounts = (
            F.min(F.struct(F.abs(F.col("order_amount") - estimate), "order_amount"))[
                "order_amount"
            ].alias(name)
            for name, estimate in quantile_columns.items()
        )
        decimal_quantiles = (
            amounts.distinct()
            .join(estimates, "group")
            .groupBy("group", "order_count")
            .agg(*nearest_amounts)
        )
    return decimal_quantiles.select("group.*", "order_count", *quantiles)


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_fraction: float = 0.0075
) -> DataFrame:
    """Find values that occur in roughly ``min_fraction`` of the rows or more, in one pass that shuffles only sketches.

    The sketches are merged in two stages, so that no single task receives one from every partition.
    """
    sketches = (
        F.expr(f"approx_top_k_accumulate({name}, {_MAX_TRACKED_VALUES}) as {name}")
        for name in fields
    )
    top_k_estimates = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {_MAX_TRACKED_VALUES}), {int(2 / min_fraction)}) as {name}"
        )
        for name in fields
    )
    return (
        df.withColumn(
            "merger",
            F.pmod(F.spark_partition_id(), shuffle_partitions(df.sparkSession)),
        )
        .groupBy("merger")
        .agg(F.count("*").alias("total_rows"), *sketches)
        .groupBy(F.lit("all").alias("whole"))
        .agg(F.sum("total_rows").alias("total_rows"), *top_k_estimates)
        .unpivot("total_rows", list(fields), "field", "top")
        .select("field", "total_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("total_rows") * min_fraction)
        .selectExpr(
            "field", "item as business_key", "count as estimated_rows", "total_rows"
        )
    )
