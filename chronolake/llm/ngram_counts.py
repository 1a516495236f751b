"""Build the vocabulary and Kneser-Ney n-gram counts over the entire trusted corpus.

The highest order uses raw counts; lower orders use continuation counts (distinct preceding tokens). Each order is
pre-aggregated map-side and then shuffled by a hash of the full n-gram, so frequent n-grams do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm import parcels
from chronolake.llm.arrays import hash_strings, hash_prefixes
from chronolake.llm.ngrams import (
    RESERVED_IDS,
    TokenVocabulary,
    extract_ngrams,
    split_tokens,
    with_rare_words,
)
from chronolake.llm.tasks import Rows, map_chunks, map_rows
from chronolake.scratch import materialize
from chronolake.session import shuffle_partitions

MAX_FREQUENT_WORDS = 2**21 - RESERVED_IDS
_TEXT_BYTES_PER_CHUNK = 2**22
_TOKENS_PER_SHARD = 2**20
_NGRAMS_PER_BLOCK = 2**16
# Each record in a shuffle block holds an n-gram's tokens, count and occurrences.
_SHUFFLE_BLOCK_SCHEMA = "shard int, records binary"


class CorpusStats(NamedTuple):
    """A corpus's vocabulary (``alphabet``), total number of ``tokens`` and number of singletons (``unlisted``).

    ``rare_words`` holds the vocabulary ids that are not broadcast.
    """

    alphabet: TokenVocabulary
    tokens: int
    unlisted: int
    rare_words: DataFrame


def compute_corpus_stats(
    texts: DataFrame, order: int, frequent_words: int = MAX_FREQUENT_WORDS
) -> CorpusStats:
    """Count tokens and assign an id to each that occurs more than once, with no limit on vocabulary size.

    At most ``frequent_words`` tokens get sequential ids, ordered by descending frequency and then by hash. This bounds
    the broadcast, which takes eight bytes per word regardless of word length. The rest stay in a DataFrame.
    """

    def count_tokens(chunk: pa.RecordBatch) -> tuple:
        tokens = split_tokens(chunk["text"])
        return hash_strings(tokens.distinct).view(np.int64), np.bincount(tokens.codes)

    counts = map_chunks(
        texts, "token bigint, uses bigint", count_tokens, size=_TEXT_BYTES_PER_CHUNK
    )
    counts = materialize(
        counts.groupBy("token").agg(F.sum("uses").alias("uses")), "tokens"
    )
    histogram = (
        counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    freqs, num_distinct = (column.to_numpy() for column in histogram.columns)
    max_rare_freq = int(freqs[np.cumsum(num_distinct) > frequent_words].max(initial=1))
    frequent = counts.where(F.col("uses") > max_rare_freq).toArrow()
    words = pd.Index(
        frequent.sort_by([("uses", "descending"), ("token", "ascending")])[
            "token"
        ].to_numpy()
    )
    max_sequential_id = RESERVED_IDS - 1 + len(words)
    vocab_size = RESERVED_IDS - 1 + int(num_distinct[freqs > 1].sum())
    vocab = TokenVocabulary(
        texts.sparkSession.sparkContext.broadcast(words),
        max_sequential_id,
        vocab_size,
        order,
    )
    rare_words = counts.where(F.col("uses").between(2, max_rare_freq)).select("token")
    return CorpusStats(
        vocab,
        int(freqs @ num_distinct),
        int(num_distinct[freqs == 1].sum()),
        rare_words,
    )


def choose_shard_count(stats: CorpusStats) -> int:
    """Return the number of shards per n-gram order, sized so that each shard fits in a task's memory."""
    return max(
        shuffle_partitions(stats.rare_words.sparkSession),
        stats.tokens // _TOKENS_PER_SHARD,
    )


def count_ngrams(texts: DataFrame, stats: CorpusStats) -> dict[int, DataFrame]:
    """Materialize blocks of ``records`` for each order, holding every n-gram's tokens, count and occurrences.

    Reserved ids are included in the unigrams even if they never occur.
    """
    vocab = stats.alphabet
    num_shards = choose_shard_count(stats)

    def combine_and_shard(
        ngrams: np.ndarray, occurrences: np.ndarray
    ) -> Iterator[tuple]:
        table = parcels.sum_by_key(
            [np.vstack([ngrams, occurrences > 0, occurrences])], len(ngrams)
        )
        parts = parcels.partition_by_shard(
            table, hash_prefixes(table[: len(ngrams)])[-1], num_shards
        )
        return zip(*((shard, parcels.pack(part)) for shard, part in parts))

    def count_text_ngrams(chunk: pa.RecordBatch) -> Iterator[tuple]:
        ngrams, _ = extract_ngrams(chunk, vocab, is_trusted=True)
        return combine_and_shard(ngrams, np.ones_like(ngrams[0]))

    def count_suffixes(order: int, chunk: pa.RecordBatch) -> Iterator[tuple]:
        table = unpack_blocks(chunk)
        return combine_and_shard(table[:order], table[-1])

    def emit_zero_counts(chunk: pa.RecordBatch) -> Iterator[tuple]:
        ids = chunk["id"].to_numpy()
        return combine_and_shard(ids[None], np.zeros_like(ids))

    reserved = map_chunks(
        texts.sparkSession.range(1, RESERVED_IDS, numPartitions=1),
        _SHUFFLE_BLOCK_SCHEMA,
        emit_zero_counts,
        by=None,
    )
    texts = with_rare_words(texts, vocab, stats.rare_words)
    counts = {}
    partials = map_chunks(
        texts, _SHUFFLE_BLOCK_SCHEMA, count_text_ngrams, size=_TEXT_BYTES_PER_CHUNK
    )
    for order in range(vocab.order, 0, -1):
        shuffled = (
            partials if order > 1 else partials.union(reserved)
        ).repartitionById(num_shards, "shard")
        counts[order] = materialize(
            map_rows(shuffled, "records binary", partial(_sum_counts, order)), "ngrams"
        )
        partials = map_chunks(
            counts[order],
            _SHUFFLE_BLOCK_SCHEMA,
            partial(count_suffixes, order - 1),
            by="records",
        )
    return counts


def pack_blocks(table: np.ndarray, *labels: object) -> Iterator[tuple]:
    """Split a table into blocks and yield one row per block: the packed ``records`` followed by ``labels``."""
    for start in range(0, table.shape[1], _NGRAMS_PER_BLOCK):
        yield parcels.pack(table[:, start : start + _NGRAMS_PER_BLOCK]), *labels


def unpack_blocks(chunk: pa.RecordBatch) -> np.ndarray:
    """Unpack a batch of blocks into a single table."""
    return np.concatenate(
        list(map(parcels.unpack, chunk["records"].to_pylist())), axis=1
    )


def _sum_counts(order: int, rows: Rows) -> Iterator[tuple]:
    return pack_blocks(
        parcels.total((row.records for row in rows), fields=order + 2, keys=order)
    )
