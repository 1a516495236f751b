"""Predict a product's category from its name, using a decision list over word tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.scratch import materialize

# Pseudocount for a word's confidence, as if this many extra products in other categories contained the word.
_SMOOTHING = 2


def predict_categories(products: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` to each product, training on the products that have a ``category``.

    Each word votes for its most frequent category, and the highest-confidence word in a name sets the prediction. A
    product's own label is subtracted from the counts first, which gives exact leave-one-out predictions. Every name
    also includes an empty token, which votes for the largest category as a fallback.
    """
    words = F.array_union(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0),
        F.lit([""]),
    )
    products = materialize(
        products.select("product_id", "product_name", "category"), "products"
    )
    product_words = products.select(
        "product_id", "category", F.explode(words).alias("word")
    )

    own_label_count = F.isnotnull("category").cast("int")
    leave_one_out_expr = "struct(leader.uses - int(leader.label <=> category) as uses, leader.label as label)"
    vote = F.array_max(F.expr(f"transform(leaders, leader -> {leave_one_out_expr})"))
    predictions = (
        lookup(
            product_words,
            _count_top_categories(product_words),
            "word",
            hot=find_hot_keys(product_words, "word")["word"],
        )
        .withColumn("vote", vote)
        .filter("vote.uses > 0")
        .groupBy("product_id")
        .agg(
            F.max(
                F.struct(
                    F.col("vote.uses")
                    / (F.col("all_uses") - own_label_count + _SMOOTHING),
                    "vote.label",
                )
            ).alias("best")
        )
        .select("product_id", F.col("best.label").alias("predicted_category"))
    )
    return products.join(predictions, "product_id", "left")


def _count_top_categories(product_words: DataFrame) -> DataFrame:
    """Count each word's labelled occurrences, overall and in its top two categories. Leave-one-out needs only two."""
    labelled = product_words.filter("category is not null").withColumnRenamed(
        "category", "label"
    )
    counts = labelled.groupBy("word", "label").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(
        Window.partitionBy("word").orderBy(F.desc("uses"), F.desc("label"))
    )
    return (
        counts.withColumn("place", rank)
        .groupBy("word")
        .agg(
            F.expr("sum(uses) as all_uses"),
            F.expr(
                "collect_list(if(place <= 2, struct(uses, label), null)) as leaders"
            ),
        )
    )
