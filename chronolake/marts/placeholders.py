"""Inferred members: placeholder rows for late-arriving customers and products that orders already reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, PRODUCTS
from chronolake.functions.money import order_count_and_revenue
from chronolake.operators.frames import union_entities, union_all
from chronolake.operators.history import version_key


def add_inferred_customers(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an ``is_inferred`` version to cover orders whose customer is unknown or whose first version starts later."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("ordered_at").alias("valid_from")
    )
    first_versions = history.groupBy("customer_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    inferred_versions = first_orders.join(first_versions, "customer_id", "left").filter(
        "valid_to is null or valid_from < valid_to"
    )
    version_metadata = {
        "version_key": version_key("customer_id", reissue=F.lit(-1)),
        "is_deleted": F.lit(False),
    }
    return _union_with_inferred_flag(
        history, inferred_versions.withColumns(version_metadata)
    )


def add_inferred_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Add an id-only ``is_inferred`` row for each ordered product that is missing from ``products``."""
    return _union_with_inferred_flag(
        products,
        orders.select("product_id")
        .distinct()
        .join(products, "product_id", "left_anti"),
    )


def summarize_inferred_member_usage(
    facts: DataFrame, customer_dimension: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the order count and revenue of each inferred member in the customer and product dimensions."""
    dimensions = {
        CUSTOMERS: (customer_dimension, "customer_version_key"),
        PRODUCTS: (products, "product_id"),
    }

    def aggregate_usage(dimension: DataFrame, join_key: str) -> DataFrame:
        return dimension.filter("is_inferred").join(
            facts.groupBy(join_key).agg(*order_count_and_revenue()), join_key
        )

    usage = union_entities(
        dimensions, lambda contract: aggregate_usage(*dimensions[contract])
    )
    return usage.select(
        "entity", "business_key", "valid_from", "valid_to", "order_count", "revenue"
    )


def _union_with_inferred_flag(existing: DataFrame, inferred: DataFrame) -> DataFrame:
    return union_all(
        [
            existing.withColumn("is_inferred", F.lit(False)),
            inferred.withColumn("is_inferred", F.lit(True)),
        ]
    )
