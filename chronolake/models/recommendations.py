"""Product recommendations based on popularity and customer category affinity.

A product's score is the customer's smoothed share of purchases in its category times the product's share of that
category's buyers. Within a category, and across all categories a customer never bought from, the score increases with
popularity. A customer's top products are therefore always among the top unpurchased entries of a few popularity
rankings (identified by ``shelf``): one per purchased category, plus a global one. This avoids a cross join between
customers and the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.operators.ordered import with_running_total
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.scratch import materialize

# Sentinel for the global ranking; category names are never empty.
_WHOLE_SHOP = ""
# Smoothing prior: pseudo-purchases added to each customer, following the global purchase distribution.
_PRIOR_PURCHASES = 4
_RANKS_PER_ROW = 4_096


def recommend_products(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's top products among those only others ordered. ``orders`` must include ``category``."""
    purchases = materialize(
        orders.select("customer_id", "product_id", "category").distinct(), "purchases"
    )
    rankings = materialize(_rank_by_popularity(purchases), "shelves")
    ranks = rankings.select("product_id", "shelf", "rank")
    purchased_ranks = lookup(
        purchases,
        ranks,
        "product_id",
        hot=find_hot_keys(purchases, "product_id")["product_id"],
    )

    join_key = F.concat_ws(":", "rank", "shelf")
    candidates = _get_top_unpurchased_ranks(purchased_ranks, top_n).select(
        "customer_id", "owned", "basket", join_key.alias("slot")
    )
    candidates = materialize(candidates, "offers")
    joined = lookup(
        candidates,
        rankings.withColumn("slot", join_key),
        "slot",
        hot=find_hot_keys(candidates, "slot")["slot"],
    )
    affinity = F.when(
        F.col("shelf") != _WHOLE_SHOP, F.col("owned") / F.col("shelf_buyers")
    ).otherwise(0)
    prior = _PRIOR_PURCHASES / F.col("shop_buyers")
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        joined.filter("product_id is not null")
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(
                F.col("buyers")
                * (affinity + prior)
                / (F.col("basket") + _PRIOR_PURCHASES)
            ).alias("score")
        )
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= top_n)
        .select("customer_id", "place", "product_id", "score")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within their category and globally."""
    popularity = materialize(
        purchases.groupBy("product_id", "category")
        .agg(F.count("*").alias("buyers"))
        .select(
            "product_id",
            "buyers",
            F.explode(F.array("category", F.lit(_WHOLE_SHOP))).alias("shelf"),
        ),
        "popularity",
    )
    with_sort_key = popularity.selectExpr(
        "*", "struct(-buyers as rarity, product_id) as standing", "1 as one"
    )
    buyer_totals = popularity.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    numbered = with_running_total(with_sort_key, "shelf", "standing", "one")
    ranked = numbered.selectExpr(*popularity.columns, "running_total as rank")
    return lookup(
        ranked, buyer_totals, "shelf", hot=find_hot_keys(popularity, "shelf")["shelf"]
    ).withColumn("shop_buyers", purchases.agg(F.count("*")).scalar())


def _get_top_unpurchased_ranks(purchased_ranks: DataFrame, top_n: int) -> DataFrame:
    """Return the top unpurchased ranks per customer and ranking. No rank exceeds ``owned`` + ``top_n``."""
    last_rank = F.col("owned") + top_n
    first_rank = F.explode(F.sequence(F.lit(1), last_rank, F.lit(_RANKS_PER_ROW)))
    rank = F.explode(
        F.sequence(
            "first_rank", F.least(F.col("first_rank") + _RANKS_PER_ROW - 1, last_rank)
        )
    )
    return (
        purchased_ranks.groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("basket", F.max("owned").over(Window.partitionBy("customer_id")))
        .withColumn("first_rank", first_rank)
        .repartition("customer_id", "shelf", "first_rank")
        .withColumn("rank", rank)
        .join(purchased_ranks, ["customer_id", "shelf", "rank"], "left_anti")
        .withColumn(
            "free",
            F.row_number().over(
                Window.partitionBy("customer_id", "shelf").orderBy("rank")
            ),
        )
        .filter(F.col("free") <= top_n)
    )
