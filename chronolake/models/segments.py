"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.functions.money import order_count_and_revenue
from chronolake.functions.times import utc_date
from chronolake.parallel import map_concurrently
from chronolake.scratch import materialize, observe_metrics

_FEATURE_COLUMNS = ("recency_days", "order_count", "revenue")
_SEEDS = (1, 2)


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers on standardised log RFM features, using the lower-cost of two k-means runs."""
    last_day = F.unix_date(utc_date(F.max("ordered_at"))).alias("last_day")
    per_customer, observation = observe_metrics(
        orders.groupBy("customer_id").agg(last_day, *order_count_and_revenue()),
        today=F.max("last_day"),
    )
    per_customer = materialize(per_customer, "customer-measures")
    reference_day = observation.get["today"]
    recency = F.lit(reference_day) - F.col("last_day")
    rfm = per_customer.withColumn("recency_days", recency).select(
        "customer_id", *_FEATURE_COLUMNS
    )
    if reference_day is None:
        return rfm.withColumn("segment", F.lit(0))

    features = rfm.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )
    features = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features)
        .transform(features)
    )
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = partial(
        KMeans, k=num_segments, tol=0.02, solver="row", predictionCol="segment"
    )
    models = map_concurrently(
        orders.sparkSession, _SEEDS, lambda seed: kmeans(seed=seed).fit(features)
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*rfm.columns, "segment")
