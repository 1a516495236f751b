"""Restatements: changes to reported figures caused by order revisions or more complete dimension history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.entities import ORDERS
from chronolake.functions.money import cast_to_total, order_count_and_revenue, total
from chronolake.functions.records import (
    is_distinct_from,
    concat_matching_names,
    explode_rows,
)
from chronolake.functions.times import utc_month
from chronolake.marts.star import HotKeys, with_customer_at_order
from chronolake.operators.history import with_latest_value
from chronolake.operators.intervals import join_nearest_version
from chronolake.operators.skew import lookup
from chronolake.scratch import materialize


def attribute_to_both_histories(
    orders: DataFrame, snapshot_history: DataFrame, new_history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add ``old_city``/``old_tier`` from snapshots and ``new_city``/``new_tier`` from any materialised history."""
    with_old_attributes = with_customer_at_order(
        orders, snapshot_history, hot
    ).selectExpr(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_amount",
        "city as old_city",
        "tier as old_tier",
    )
    attributed_orders = with_customer_at_order(
        materialize(with_old_attributes, "attributed"), new_history, hot, short=False
    )
    return attributed_orders.withColumnsRenamed(
        {"city": "new_city", "tier": "new_tier"}
    )


def summarize_city_changes(attributed_orders: DataFrame) -> DataFrame:
    """Aggregate the orders from ``attribute_to_both_histories`` whose city differs between the two histories."""
    return (
        attributed_orders.filter(is_distinct_from("old_city", "new_city"))
        .groupBy("old_city", "new_city")
        .agg(
            *order_count_and_revenue(),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .select("old_city", "new_city", "order_count", "customer_count", "revenue")
    )


def summarize_category_changes(
    orders: DataFrame, product_history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Aggregate orders by their product's category at order time and its current category."""
    versions = with_latest_value(
        product_history, "product_id", "category", "current_category"
    )
    return (
        join_nearest_version(
            orders, versions, "product_id", "ordered_at", hot["product_id"]
        )
        .groupBy(
            F.when(F.col("in_force"), F.col("category")).alias("category_at_order"),
            "current_category",
        )
        .agg(*order_count_and_revenue())
    )


def order_changes(order_versions: DataFrame) -> DataFrame:
    """Build a change log that classifies each written order version as an insert or an update of the previous one."""
    fields = sorted(set(ORDERS.attributes) & set(ORDERS.field_names))
    previous_version = F.lag(F.struct(*ORDERS.attributes)).over(
        Window.partitionBy("order_id").orderBy("batch_no")
    )
    changed_fields = concat_matching_names(
        {name: is_distinct_from(name, f"old.{name}") for name in fields}
    )
    return order_versions.withColumn("old", previous_version).select(
        "batch_no",
        "order_id",
        F.when(F.isnull("old"), "insert").otherwise("update").alias("operation"),
        "updated_at",
        F.col("old.order_amount").alias("old_amount"),
        F.col("order_amount").alias("new_amount"),
        F.when(F.isnotnull("old"), changed_fields).alias("changed_fields"),
    )


def compute_revenue_restatements(
    order_history: DataFrame, customer_history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute how each batch changed order count and revenue by month and city, given both snapshot histories.

    The report is not rebuilt per batch. Each order gets a positive ledger entry in the batch that attributes it to a
    city and a reversal in the batch that moves it. Running sums of the entries give the totals as of each batch.
    """
    batch_deltas = (
        _build_ledger_entries(order_history, customer_history, hot)
        .groupBy("batch_no", "month", "city")
        .agg(
            F.sum("sign").alias("orders"),
            total(F.expr("if(sign > 0, order_amount, -order_amount)")).alias("revenue"),
        )
        .filter("orders != 0 or revenue != 0")
    )
    cumulative_window = Window.partitionBy("month", "city").orderBy("batch_no")
    orders_after, revenue_after = (
        F.sum(name).over(cumulative_window) for name in ("orders", "revenue")
    )
    return batch_deltas.select(
        "batch_no",
        "month",
        "city",
        (orders_after - F.col("orders")).alias("orders_before"),
        orders_after.alias("orders_after"),
        cast_to_total(revenue_after - F.col("revenue")).alias("revenue_before"),
        cast_to_total(revenue_after).alias("revenue_after"),
    )


def _build_ledger_entries(
    order_history: DataFrame, customer_history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Post each order version to the null city for its lifetime, transferring it while a customer version matches.

    An open customer version matches every order from ``valid_from`` on; once closed, only those before ``valid_to``.
    """
    lifetime_columns = ("opened_by as born", "closed_by as revised")
    orders = order_history.selectExpr(
        "customer_id", "ordered_at", "order_amount", *lifetime_columns
    )
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("opened_by")) == 1
    )
    version_started = F.expr("valid_from <= ordered_at")
    versions = customer_history.withColumn("is_first", is_first)
    joined = lookup(
        orders,
        versions,
        "customer_id",
        hot=hot["customer_id"],
        condition=F.col("is_first") | version_started,
    )
    match_start = F.greatest("born", "opened_by")
    match_end = F.least(
        "revised", F.when(F.expr("valid_to <= ordered_at"), F.col("closed_by"))
    )
    is_match = (
        version_started
        & ~F.col("is_deleted")
        & (match_end.isNull() | (match_start < match_end))
    )
    once_per_order_version = F.coalesce("is_first", F.lit(True))
    null_city = F.lit(None).cast("string")

    def build_entry_and_reversal(
        condition: Column,
        city: Column,
        sign: int,
        start_batch: Column,
        end_batch: Column,
    ) -> list[dict[str, Column]]:
        postings = ((start_batch, sign), (end_batch, -sign))
        return [
            {
                "batch_no": F.when(condition, batch),
                "city": city,
                "sign": F.lit(entry_sign),
            }
            for batch, entry_sign in postings
        ]

    entries = explode_rows(
        *build_entry_and_reversal(
            once_per_order_version, null_city, 1, F.col("born"), F.col("revised")
        ),
        *build_entry_and_reversal(is_match, null_city, -1, match_start, match_end),
        *build_entry_and_reversal(is_match, F.col("city"), 1, match_start, match_end),
    )
    with_month = joined.withColumn("month", utc_month("ordered_at"))
    return with_month.select("month", "order_amount", entries).filter(
        "batch_no is not null"
    )
