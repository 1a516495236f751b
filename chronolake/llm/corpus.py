"""Corpus table schemas and the document projection shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
WHITESPACE = r"[\x20\x09-\x0D]"
_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other input columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, for operators that reference documents by id."""
    return select_texts(docs).filter(F.isnotnull("doc_id"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, based on a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0
