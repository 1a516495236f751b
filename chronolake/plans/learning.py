"""Machine learning and entity resolution jobs. Predictive models hold out the most recent data for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.functions.times import MICROS_PER_DAY, utc_date
from chronolake.marts import identity
from chronolake.marts.star import with_product
from chronolake.models import repurchase
from chronolake.models.categories import predict_categories
from chronolake.models.forecast import forecast_daily_orders
from chronolake.models.recommendations import recommend_products
from chronolake.models.segments import segment_customers
from chronolake.operators.frames import union_all
from chronolake.plans.outputs import publish
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize, observe_metrics, work_dir

_FORECAST_DAYS = 14
_RECOMMENDER_HOLDOUT_MICROS = 30 * MICROS_PER_DAY


def customer_identity_groups(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a table that maps customer IDs linked by shared email addresses to a single identity."""
    return publish(
        "customer_identities",
        identity.resolve_identity_groups(Replay(spark, data_dir).cleaned(CUSTOMERS)),
        root,
    )


def fuzzy_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate accounts across the feeds and the legacy customer history."""
    feeds = Replay(spark, data_dir)
    return identity.find_probable_duplicates(
        union_all([feeds.cleaned(CUSTOMERS), feeds.preserved_history()])
    )


def repurchase_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score repurchases in the last 30 days with a model trained on the preceding 30 days, and save the model."""
    feeds = Replay(spark, data_dir)
    orders, end_micros = _materialize_with_max_time(
        feeds.silver(ORDERS).select("customer_id", "ordered_at", "order_amount")
    )
    cutoff = end_micros - repurchase.HORIZON_MICROS
    cutoffs = [cutoff - repurchase.HORIZON_MICROS, cutoff]
    examples = materialize(
        repurchase.examples(orders, feeds.history(), cutoffs), "examples"
    )
    model_path = model_path or work_dir(spark, "repurchase-model")
    repurchase.train(examples.filter(F.col("cutoff") < cutoff), model_path)
    return repurchase.score(
        examples.filter(F.col("cutoff") == cutoff), model_path
    ).drop("cutoff")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Replay(spark, data_dir).silver(ORDERS))


def category_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily order forecast per category on the last two weeks, returning forecasts and actuals."""
    orders = _load_orders_with_category(Replay(spark, data_dir))
    grouped_orders = orders.groupBy(
        "category", utc_date("ordered_at").alias("order_date")
    )
    daily_counts = materialize(
        grouped_orders.agg(F.count("*").alias("orders")), "daily-orders"
    )
    return forecast_daily_orders(
        daily_counts,
        daily_counts.agg(F.max("order_date") - (_FORECAST_DAYS - 1)).scalar(),
        _FORECAST_DAYS,
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from names to detect miscategorised products and label those quarantined only for a missing category."""
    feeds = Replay(spark, data_dir)
    silver_products = feeds.silver(PRODUCTS)
    uncategorised_products = (
        feeds.judged(PRODUCTS)
        .filter("failed_fields = 'category'")
        .groupBy("product_id")
        .agg(
            F.max(F.struct("updated_at", "product_name"))["product_name"].alias(
                "product_name"
            )
        )
        .join(silver_products, "product_id", "left_anti")
    )
    return predict_categories(union_all([silver_products, uncategorised_products]))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not bought, holding out the last 30 days from training."""
    orders = _load_orders_with_category(Replay(spark, data_dir)).filter(
        "category is not null"
    )
    orders, end_micros = _materialize_with_max_time(
        orders.select("customer_id", "product_id", "category", "ordered_at")
    )
    return recommend_products(
        orders.filter(
            F.unix_micros("ordered_at") <= end_micros - _RECOMMENDER_HOLDOUT_MICROS
        )
    )


def _load_orders_with_category(feeds: Replay) -> DataFrame:
    return with_product(feeds.silver(ORDERS), feeds.silver(PRODUCTS), feeds.hot)


def _materialize_with_max_time(orders: DataFrame) -> tuple[DataFrame, int]:
    """Materialize orders and return them with the latest order timestamp in epoch microseconds (0 if empty)."""
    orders, observation = observe_metrics(
        orders, end=F.max(F.unix_micros("ordered_at"))
    )
    return materialize(orders, "orders"), observation.get["end"] or 0
