"""Build training sequences from raw documents: quality filtering, exact and near dedup, PII redaction and packing.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages process texts of any
length without truncation and return empty output for empty input. All but the last preserve every input column,
regardless of its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.bpe import get_default_tokenizer_path
from chronolake.llm.corpus import read_table
from chronolake.llm.exact_dedup import drop_exact_duplicates
from chronolake.llm.near_dedup import drop_near_duplicates
from chronolake.llm.packing import split_documents, assign_sequences
from chronolake.llm.pii import redact
from chronolake.llm.quality import drop_low_quality
from chronolake.llm.queries import END_OF_DOCUMENT
from chronolake.llm.staging import staged
from chronolake.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the model trained on trusted text, plus empty texts, duplicate rows and null IDs."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping exactly one row per group: longest text, then smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Texts without words are not clustered and are kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into pieces of token IDs and assign each piece a sequence and an offset.

    Null or empty text yields a single end-of-document token.
    """
    pieces_df = split_documents(docs, get_default_tokenizer_path(), END_OF_DOCUMENT)
    return assign_sequences(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@staged
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return final_stage(docs.sparkSession, docs, sf_dir)
