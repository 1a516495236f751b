"""Quality filter that drops documents with unusually high perplexity for their language under a model of trusted text.

The threshold is a multiple of a per-language perplexity quantile. Using the quantile itself would always drop a fixed
fraction of documents, even from a clean corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.llm.corpus import is_held_out, select_texts_with_ids, text_or_empty
from chronolake.llm.exact_dedup import remove_whitespace
from chronolake.llm.joins import prefilter_by_ids, filter_kept_documents, salted_join
from chronolake.llm.kneser_ney import ORDER, train_language_model
from chronolake.llm.perplexity import perplexities
from chronolake.llm.staging import staged
from chronolake.scratch import materialize

QUANTILE = 0.5
TOLERANCE = 3.0
# A few rare words can inflate a short text's perplexity, so smooth it with this many tokens typical of its language.
PRIOR_TOKENS = 32
_STEPS_PER_NAT = 1000


@staged
def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    order: int = ORDER,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``smoothed``, ``limit``, ``kept``.

    The model is trained on documents whose ``quality`` in ``labels`` is 1, excluding a 20% holdout; ``trained_on``
    flags the training documents. Each language's limit is ``tolerance`` times the perplexity ``quantile`` of its
    distinct texts, ignoring whitespace. Texts with a copy in the training set are excluded because their perplexity is
    biased low. ``smoothed`` is the perplexity after adding ``PRIOR_TOKENS`` pseudo-tokens at that quantile.

    A document is kept if ``smoothed`` is at most the limit or its language has no limit. Text that is null or has no
    tokens gets a null perplexity and is rejected. A null language forms its own group, and a null label counts as
    unlabeled. With no training text, all documents with tokens are kept. Duplicate rows each get the same result. Rows
    with a null id are dropped, other columns are ignored, and empty input yields an empty result. Text is scored in
    full regardless of length.
    """
    train_ids = (
        labels.filter((F.col("quality") == 1) & ~is_held_out())
        .select(F.col("doc_id").cast("bigint"))
        .distinct()
    )
    texts = select_texts_with_ids(docs)
    model = train_language_model(
        prefilter_by_ids(texts, train_ids).join(train_ids, "doc_id", "left_semi"), order
    )
    digest = F.unhex(F.sha2(remove_whitespace(text_or_empty()), 256)).alias("digest")
    scored = (
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), digest
        )
        .join(perplexities(texts, model), "doc_id")
        .join(train_ids.withColumn("trained_on", F.lit(True)), "doc_id", "left")
        .fillna({"trained_on": False})
        .withColumn("language", F.array("lang"))
    )
    scored = materialize(scored, "perplexities")
    quantiles = materialize(
        _compute_quantiles(_select_unseen_texts(scored), quantile), "quantiles"
    )
    joined = salted_join(
        scored, quantiles, "language", "doc_id", "left", sizes=quantiles
    )
    doc_weight = F.col("n_tokens") / (F.col("n_tokens") + PRIOR_TOKENS)
    smoothed = F.col("quantile") * F.pow(
        F.col("perplexity") / F.col("quantile"), doc_weight
    )
    joined = joined.withColumns(
        {"smoothed": smoothed, "limit": tolerance * F.col("quantile")}
    )
    is_kept = F.coalesce(
        F.col("smoothed") <= F.col("limit"), F.isnotnull("perplexity")
    ).alias("kept")
    return joined.select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "smoothed",
        "trained_on",
        "limit",
        is_kept,
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per document that passes ``classify_quality``, preserving all columns."""
    return filter_kept_documents(docs, classify_quality(docs, labels))


def _select_unseen_texts(scored: DataFrame) -> DataFrame:
    """Deduplicate texts per language, dropping null perplexities and texts seen in training under any language."""
    texts = scored.filter("perplexity is not null").groupBy("digest", "language")
    texts = texts.agg(
        F.min("perplexity").alias("perplexity"),
        F.bool_or("trained_on").alias("trained_on"),
    )
    return texts.withColumn(
        "seen", F.bool_or("trained_on").over(Window.partitionBy("digest"))
    ).filter("not seen")


def _compute_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's perplexity ``quantile``. Rounding to 0.1% buckets bounds the aggregation state."""
    bucket = F.percentile(F.round(F.log("perplexity") * _STEPS_PER_NAT), quantile)
    return scored.groupBy("language").agg(
        F.count("*").alias("size"), F.exp(bucket / _STEPS_PER_NAT).alias("quantile")
    )
