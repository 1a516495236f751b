"""Repurchase prediction using logistic regression on point-in-time customer features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.entities import TIERS
from chronolake.functions.times import MICROS_PER_DAY
from chronolake.operators.intervals import join_short_history

HORIZON_MICROS = 30 * MICROS_PER_DAY

_FEATURE_COLUMNS = (
    "past_orders",
    "orders_in_30_days",
    "orders_in_90_days",
    "days_since_last",
    "days_since_first",
    "spend",
)


def examples(
    orders: DataFrame, history: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Build a labelled example for every customer who had ordered by each ``cutoff`` (in epoch microseconds).

    ``features`` use only orders and versions up to the cutoff. The ``ordered_again`` label covers the next 30 days.
    """
    age_micros = F.col("cutoff") - F.unix_micros("ordered_at")
    days_ago = F.when(age_micros >= 0, age_micros / MICROS_PER_DAY)
    customers = (
        orders.withColumn(
            "cutoff", F.explode(F.lit(list(cutoffs)).cast("array<bigint>"))
        )
        .groupBy("customer_id", "cutoff")
        .agg(
            F.count(days_ago).alias("past_orders"),
            F.count_if(days_ago < 30).alias("orders_in_30_days"),
            F.count_if(days_ago < 90).alias("orders_in_90_days"),
            F.min(days_ago).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            F.sum(F.when(age_micros >= 0, F.col("order_amount"))).alias("spend"),
            F.bool_or(age_micros.between(-HORIZON_MICROS, -1)).alias("ordered_again"),
        )
        .filter("past_orders > 0")
        .withColumn("cutoff_at", F.timestamp_micros("cutoff"))
    )
    versions = history.filter("not is_deleted").select(
        "customer_id", "tier", "valid_from", "valid_to"
    )
    features = F.array(
        *map(F.log1p, _FEATURE_COLUMNS),
        *(F.col("tier").eqNullSafe(tier).cast("double") for tier in TIERS),
    )
    return (
        join_short_history(customers, versions, "customer_id", "cutoff_at")
        .withColumns({"tier_at_cutoff": F.col("tier"), "features": features})
        .select(
            "customer_id",
            "cutoff",
            "past_orders",
            "tier_at_cutoff",
            "ordered_again",
            "features",
        )
    )


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit the model on examples whose 30-day label window has ended, and save it to a new path.

    One all-zero example per class is added as a prior, so training succeeds even without historical data.
    """
    zero_features = F.array_repeat(F.lit(0.0), len(_FEATURE_COLUMNS) + len(TIERS))
    prior = training_df.sparkSession.range(2, numPartitions=1).select(
        zero_features, F.col("id") == 1
    )
    with_prior = training_df.select("features", "ordered_again").union(prior)
    vectors = with_prior.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.expr("int(ordered_again)"),
        }
    )
    LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4).fit(vectors).save(
        model_path
    )


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of another order within 30 days."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        features_df.withColumn("features", array_to_vector(F.col("features")))
    )
    return scored.select(
        *features_df.drop("features").columns,
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
