"""Reports on the customer base and its history. A snapshot history has at most one version per customer and batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.money import cast_to_total, order_count_and_revenue, total
from chronolake.functions.records import is_distinct_from, explode_rows
from chronolake.functions.times import utc_month
from chronolake.marts.star import HotKeys, with_customer_at_order
from chronolake.operators.calendar import Cutoffs
from chronolake.operators.intervals import join_short_history
from chronolake.operators.skew import NONE_HOT

# The columns of a customer version that are used for order attribution.
ATTRIBUTION_COLUMNS = ("city", "tier", "is_deleted")


def count_customers_at_cutoffs(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count active and deleted customers by city and tier at each batch's cutoff.

    Versions are pre-aggregated by the range of cutoffs they span, so only the counts are exploded per cutoff.
    """
    cutoffs = Cutoffs(calendar)
    numbered_cutoffs = cutoffs.with_passed(calendar, "cutoff_at", "cutoff_no")
    shifted_bounds = {
        bound: F.col(bound) - F.expr("interval 1 microsecond")
        for bound in ("valid_from", "valid_to")
    }
    spans = cutoffs.with_passed(
        history.withColumns(shifted_bounds), "valid_from", "missed"
    )
    last_cutoff = numbered_cutoffs.agg(F.max("cutoff_no")).scalar()
    return (
        cutoffs.with_passed(spans, "valid_to", "last")
        .groupBy(*ATTRIBUTION_COLUMNS, "missed", "last")
        .count()
        .withColumn("last", F.coalesce("last", last_cutoff))
        .filter("missed < last")
        .withColumn("cutoff_no", F.explode(F.expr("sequence(missed + 1, last)")))
        .join(numbered_cutoffs, "cutoff_no")
        .groupBy("batch_no", "city", "tier")
        .agg(
            F.expr("sum(if(is_deleted, 0, count))").alias("active_customers"),
            F.expr("sum(if(is_deleted, count, 0))").alias("deleted_customers"),
        )
    )


def transitions(history: DataFrame) -> DataFrame:
    """Count city changes, tier changes, deletions and undeletions."""
    previous = F.lag(F.struct(*ATTRIBUTION_COLUMNS)).over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    changes = (
        {
            "attribute": F.lit(name),
            "from_value": F.col("previous")[name].cast("string"),
            "to_value": F.col(name).cast("string"),
        }
        for name in ATTRIBUTION_COLUMNS
    )
    return (
        history.withColumn("previous", previous)
        .filter("previous is not null")
        .select("customer_id", "valid_from", explode_rows(*changes))
        .filter(is_distinct_from("from_value", "to_value"))
        .groupBy("attribute", "from_value", "to_value")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.max("valid_from").alias("last_at"),
        )
    )


def compute_cohort_retention(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by a customer's first order month and their tier at that order.

    Orders are pre-aggregated to one row per customer and month, which removes skew from hot customer keys.
    """
    customer_months = (
        orders.groupBy("customer_id", utc_month("ordered_at").alias("month"))
        .agg(F.min("ordered_at").alias("ordered_at"), total().alias("revenue"))
        .withColumn(
            "ordered_at", F.min("ordered_at").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        with_customer_at_order(customer_months, history, {"customer_id": NONE_HOT})
        .withColumns(
            {"cohort_month": utc_month("ordered_at"), "first_tier": F.col("tier")}
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "first_tier", "months_since")
        .agg(F.count("*").alias("buyers"), total("revenue").alias("revenue"))
        # Every member of a cohort buys in its first month, so the maximum buyer count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("buyers").over(Window.partitionBy("cohort_month", "first_tier")),
        )
        .select(
            "cohort_month",
            "first_tier",
            "months_since",
            "buyers",
            "cohort_size",
            "revenue",
        )
    )


def summarise_version_activity(
    orders: DataFrame, history: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Summarise the orders placed during each non-deleted version, with the customer's cumulative revenue."""
    versions = history.filter("not is_deleted").select(
        "customer_id", "valid_from", "valid_to", "city", "tier"
    )
    activity = (
        join_short_history(
            orders, versions, "customer_id", "ordered_at", hot_keys["customer_id"]
        )
        .groupBy("customer_id", "valid_from")
        .agg(*order_count_and_revenue(), F.max("ordered_at").alias("last_ordered_at"))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return (
        versions.join(activity, ["customer_id", "valid_from"], "left")
        .withColumns(
            {
                "order_count": F.coalesce("order_count", F.lit(0)),
                "revenue": cast_to_total("revenue"),
            }
        )
        .withColumn(
            "lifetime_revenue", cast_to_total(F.sum("revenue").over(cumulative_window))
        )
    )
