"""The Gold star schema: an SCD Type 2 customer dimension, order facts attributed at order time, and revenue by city."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS
from chronolake.functions.money import order_count_and_revenue
from chronolake.operators.frames import union_all
from chronolake.operators.intervals import join_history, join_short_history
from chronolake.operators.skew import Hot, lookup
from chronolake.scratch import materialize

# The hot (skewed) values of the orders' ``customer_id`` and ``product_id`` join keys.
HotKeys = Mapping[str, Hot]

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "ordered_at",
    "quantity",
    "unit_price",
    "order_amount",
]
CUSTOMER_AT_ORDER = [
    "customer_version_key",
    "customer_city_at_order",
    "customer_tier_at_order",
]
PRODUCT_DETAILS = ["product_name", "category"]
LOOKED_UP = [*PRODUCT_DETAILS, *CUSTOMER_AT_ORDER]
FACT_COLUMNS = [*ORDER_COLUMNS, *LOOKED_UP]
VERSION_COLUMNS = ["customer_id", *CUSTOMERS.attributes, "valid_from", "valid_to"]

BROADCAST_BYTES = 32 * 2**20
_BYTES_BESIDE_TEXT = 56
_PROBE_FRACTION = 0.05


class Bestsellers(NamedTuple):
    """The most ordered ``products`` that fit in a broadcast. ``whole`` is true if they are the entire catalogue."""

    products: DataFrame
    whole: bool


def find_bestsellers(orders: DataFrame, products: DataFrame) -> Bestsellers:
    """Select about ``BROADCAST_BYTES`` of products from materialised inputs. This affects query plans, not results."""
    catalogue = products.select("product_id", *PRODUCT_DETAILS)
    row_bytes = F.octet_length(F.concat_ws("", *catalogue.columns)) + _BYTES_BESIDE_TEXT
    product_count, total_bytes = catalogue.agg(
        F.count("*"), F.sum(row_bytes)
    ).collect()[0]
    if not product_count or total_bytes <= BROADCAST_BYTES:
        return Bestsellers(catalogue, whole=True)
    sampled_counts = (
        orders.select("product_id")
        .sample(_PROBE_FRACTION, seed=1)
        .groupBy("product_id")
        .count()
    )
    top_product_ids = sampled_counts.orderBy(F.desc("count")).limit(
        product_count * BROADCAST_BYTES // total_bytes
    )
    top_products = catalogue.join(
        F.broadcast(top_product_ids), "product_id", "left_semi"
    )
    return Bestsellers(
        materialize(top_products, "bestsellers", compact=True), whole=False
    )


def build_customer_dimension(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the analyst-facing customer dimension. The latest version is current even if it records a deletion."""
    surrogate_key = F.col("version_key").alias("customer_version_key")
    is_current = F.isnull("valid_to").alias("is_current")
    return history.select(surrogate_key, *VERSION_COLUMNS, is_current, *extra_columns)


def with_customer_at_order(
    orders: DataFrame, history: DataFrame, hot: HotKeys, *, short: bool = True
) -> DataFrame:
    """Add the customer's ``version_key``, ``city`` and ``tier`` as of order time, using a point-in-time join.

    They are null for an unknown customer, before the first version and while the customer is deleted. ``short`` assumes
    a history built from a few dozen batch snapshots; otherwise pass ``short=False`` and materialised DataFrames.
    """
    non_deleted = history.filter("not is_deleted")
    versions = non_deleted.select(
        "customer_id", "version_key", "city", "tier", "valid_from", "valid_to"
    )
    join_fn = join_short_history if short else join_history
    return join_fn(
        orders, versions, "customer_id", "ordered_at", hot["customer_id"]
    ).drop("valid_from", "valid_to")


def with_product(orders: DataFrame, products: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the current ``product_name`` and ``category`` (SCD Type 1), so renaming a product restates past orders."""
    catalogue = products.select("product_id", *PRODUCT_DETAILS)
    return lookup(orders, catalogue, "product_id", hot=hot["product_id"])


def build_order_facts(
    orders: DataFrame,
    products: DataFrame,
    history: DataFrame,
    hot: HotKeys,
    *extra_columns: str,
    short: bool = True,
    bestsellers: Bestsellers | None = None,
) -> DataFrame:
    """Join orders to their product and customer version, passing through any ``extra_columns``.

    No order is dropped, and only overlapping versions can duplicate one. Orders for ``bestsellers`` are shuffled only
    by customer and then broadcast-joined to their product. All other orders are also shuffled by product.
    """
    if bestsellers is None:
        facts = with_customer_at_order(
            with_product(orders, products, hot), history, hot, short=short
        )
    else:
        broadcast_products = F.broadcast(
            bestsellers.products.select(
                "product_id", F.struct(*PRODUCT_DETAILS).alias("_product")
            )
        )
        product_columns = {name: F.col("_product")[name] for name in PRODUCT_DETAILS}
        if not bestsellers.whole:
            long_tail_orders = with_product(
                orders.join(broadcast_products, "product_id", "left_anti"),
                products,
                hot,
            )
            orders = union_all(
                [
                    orders.join(broadcast_products, "product_id", "left_semi"),
                    long_tail_orders,
                ]
            )
            product_columns = {
                name: F.coalesce(column, name)
                for name, column in product_columns.items()
            }
        attributed_orders = with_customer_at_order(orders, history, hot, short=short)
        facts = attributed_orders.join(
            broadcast_products, "product_id", "left"
        ).withColumns(product_columns)
    column_renames = dict(zip(("version_key", "city", "tier"), CUSTOMER_AT_ORDER))
    return facts.withColumnsRenamed(column_renames).select(
        *FACT_COLUMNS, *extra_columns
    )


def aggregate_revenue_by_city(facts: DataFrame) -> DataFrame:
    """Count orders and sum revenue by the city at order time. Orders without a city are grouped under null."""
    return facts.groupBy("customer_city_at_order").agg(*order_count_and_revenue())
