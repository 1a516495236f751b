"""Exact deduplication by progressive refinement: compare lengths, then prefixes, then SHA-256 digests.

Texts are duplicates if they are identical after removing all ASCII whitespace. Only small keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.corpus import select_texts_with_ids
from chronolake.llm.joins import prefilter_by_ids, filter_kept_documents, salted_join
from chronolake.llm.staging import staged
from chronolake.scratch import materialize

PREFIX_CHARS = 64


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements are several times faster than a regular expression."""
    for character in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(character))
    return text


@staged
def exact_duplicates(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Return each row's ``doc_id``, the ``keep_id`` and ``group_size`` of its duplicate group, and a ``kept`` flag.

    Each group keeps the text with the most code points, breaking ties by smallest id. A document is marked unique as
    soon as one of its keys is unique; only the remaining candidates are reread and hashed in full, at any length.

    Null text is treated as empty. Repeated rows each count toward the group size and produce an output row. Rows with
    a null id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts_with_ids(docs)
    content = remove_whitespace(F.col("text"))
    keys = texts.select("doc_id", content.alias("content")).select(
        "doc_id",
        F.octet_length("content").alias("length"),
        F.xxhash64(
            F.octet_length("content"), F.left("content", F.lit(prefix_chars))
        ).alias("prefix"),
    )
    keys = candidates = materialize(keys, "cheap-keys")
    for key in ("length", "prefix"):
        candidates = _filter_duplicate_keys(candidates, key)

    hashed = prefilter_by_ids(texts, candidates).select(
        "doc_id", F.length("text").alias("chars"), _digest(content)
    )
    hashed = materialize(
        materialize(hashed, "digests").join(candidates, "doc_id", "left_semi"),
        "surviving-digests",
    )
    sort_key = F.struct(-F.col("chars"), "doc_id")
    groups = hashed.groupBy("digest").agg(
        F.min(sort_key).doc_id.alias("keep_id"), F.count("*").alias("size")
    )
    groups = materialize(groups, "equal-texts")
    grouped = salted_join(hashed, groups, "digest", "doc_id", sizes=groups)
    unique = keys.join(candidates, "doc_id", "left_anti").selectExpr(
        "doc_id", "doc_id as keep_id", "1L as size"
    )
    results = unique.unionByName(grouped.select(unique.columns))
    return results.selectExpr(
        "doc_id", "keep_id", "size as group_size", "doc_id = keep_id as kept"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per ``exact_duplicates`` group with all its columns, even if the input repeats that row."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def _filter_duplicate_keys(keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    key_counts = materialize(
        keys.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1"),
        f"shared-{key}",
    )
    return materialize(
        salted_join(keys, key_counts, key, "doc_id", "left_semi", sizes=key_counts),
        f"equal-{key}",
    )


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256)).alias("digest")
