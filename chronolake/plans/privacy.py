"""Processing of customer requests to erase personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS
from chronolake.functions.money import cast_to_total, order_count_and_revenue
from chronolake.lake.erasure import erase_customers
from chronolake.lake.layout import Lake
from chronolake.marts.star import with_customer_at_order
from chronolake.operators.cleaning import rejected
from chronolake.operators.frames import union_all
from chronolake.parallel import run_concurrently
from chronolake.plans.histories import scd2_snapshot
from chronolake.plans.outputs import lake_job, open_lake, publish
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize

_CUSTOMER_DETAIL_COLUMNS = ("name", "email", "city", "tier")


@lake_job
def customer_erasure(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load customers, erase names and emails as requested, and return the Silver, history and quarantine records.

    Each history version includes its order count and revenue, which are unaffected by the erasure.
    """
    lake = open_lake(spark, root)
    feeds = Replay(spark, data_dir)
    rejects = rejected(feeds.judged(CUSTOMERS), CUSTOMERS)
    orders, *_ = run_concurrently(
        spark,
        lambda: materialize(
            feeds.silver(ORDERS).select(CUSTOMERS.key, "ordered_at", "order_amount"),
            "orders",
        ),
        lambda: scd2_snapshot(spark, data_dir, lake.root.path),
        lambda: lake.quarantine.replace(
            rejects, feeds.batch_numbers("raw_customers"), [CUSTOMERS.name]
        ),
    )
    erase_customers(lake, feeds.table("erasure_requests"))
    history = lake.history()
    attributed_orders = with_customer_at_order(
        orders, history.read(), feeds.hot, short=history.is_short
    )
    version_totals = attributed_orders.groupBy("version_key").agg(
        *order_count_and_revenue()
    )
    return _summarize_stores(
        lake, publish("revenue_by_version", version_totals, lake.root.path)
    )


def _summarize_stores(lake: Lake, version_totals: DataFrame) -> DataFrame:
    versions = lake.history().read().join(version_totals, "version_key", "left")
    versions = versions.fillna({"order_count": 0}).withColumn(
        "revenue", cast_to_total("revenue")
    )
    rejects = lake.quarantine.read().filter(F.col("entity") == CUSTOMERS.name)
    rejects = rejects.select(
        "business_key", F.from_json("raw_record", CUSTOMERS.text_schema).alias("raw")
    )
    stores = {
        "silver": lake.silver(CUSTOMERS)
        .read()
        .selectExpr(
            "customer_id", "updated_at as version_at", *_CUSTOMER_DETAIL_COLUMNS
        ),
        "history": versions.selectExpr(
            "customer_id",
            "valid_from as version_at",
            *_CUSTOMER_DETAIL_COLUMNS,
            "order_count",
            "revenue",
        ),
        "quarantine": rejects.selectExpr(
            "business_key as customer_id",
            *(f"raw.{name}" for name in _CUSTOMER_DETAIL_COLUMNS),
        ),
    }
    return union_all(
        df.select(F.lit(store).alias("store"), "*") for store, df in stores.items()
    )
