"""Queries that run each operator with its production settings on a directory of corpus tables.

Texts and token ids are reported as hashes, so results are cheap to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm import bpe, packing
from chronolake.llm.corpus import WHITESPACE, is_held_out, read_table, text_or_empty
from chronolake.llm.embedding_dedup import embedding_duplicates
from chronolake.llm.exact_dedup import exact_duplicates, remove_whitespace
from chronolake.llm.near_dedup import near_duplicates
from chronolake.llm.pii import find_personal_data
from chronolake.llm.quality import classify_quality
from chronolake.llm.sharding import assign_shards, compute_shard
from chronolake.llm.substring_dedup import remove_repeated_spans
from chronolake.llm.toxicity import learn_lexicon, score_toxicity

SHARDS = 40
END_OF_DOCUMENT = 1
_RECORD_OVERHEAD_BYTES = 16
_BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IPv4 addresses, card numbers and phone numbers per document, and list all detected PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word span, and hash each document's remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    words = F.array_remove(F.split("text", WHITESPACE), "")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard after resharding to ``SHARDS + 1``."""
    content = text_or_empty().cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", compute_shard("doc_id", SHARDS + 1)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each piece with a checksum in place of its token ids."""
    pieces = packing.split_documents(
        read_table(spark, data_dir, "documents"),
        bpe.get_default_tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return packing.assign_sequences(
        pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a lexicon trained on the labels outside the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    held_out = is_held_out().alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out, "score", predicted, "n_matches"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all documents by their perplexity under a model trained on those labeled high quality."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and add a hash of each text with whitespace removed."""
    docs = read_table(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id", F.sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests.dropDuplicates(["doc_id"]), "doc_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.get_default_tokenizer_path()
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
