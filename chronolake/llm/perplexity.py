"""Compute per-document perplexity with a sharded join between document n-grams and a model of any size.

The most frequent words and n-grams are broadcast and give each position a base weight on the map side. All other
n-grams, from both the model and the documents, are partitioned by their shortest non-broadcast suffix. This co-locates
all remaining matches for a position, and avoids skew because frequent model n-grams are never shuffle keys. Each shard
emits the weight deltas from its matches, and these partial sums are aggregated by document. Both shard and broadcast
lookups use a 64-bit hash of the n-gram's tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.arrays import hash_prefixes, lengths_to_offsets, find_run_starts
from chronolake.llm.corpus import select_texts_with_ids
from chronolake.llm.kneser_ney import UNITS_PER_NAT, LanguageModel
from chronolake.llm.ngram_counts import unpack_blocks
from chronolake.llm.ngrams import (
    TokenVocabulary,
    NgramPartition,
    extract_ngrams,
    with_rare_words,
)
from chronolake.llm.parcels import (
    partition_by_shard,
    pack,
    iter_partial_sums,
    total,
    unpack,
)
from chronolake.llm.staging import staged
from chronolake.llm.tasks import Rows, map_chunks, map_rows
from chronolake.operators.frames import union_all
from chronolake.scratch import materialize
from chronolake.session import shuffle_partitions

MAX_FREQUENT_NGRAMS = 2**21
NUM_PASSES = 2
_NGRAMS_PER_SHARD = 2**21
_TEXT_BYTES_PER_CHUNK = 2**22
# Shuffle block kinds, in the order a shard must process them.
_MODEL, _QUESTIONS, _TALLIES = range(3)
_SHUFFLE_BLOCK_SCHEMA = "shard int, kind int, records binary"
_TOTALS_SCHEMA = "doc_id bigint, weight bigint, positions bigint, copies bigint"


@staged
def perplexities(
    docs: DataFrame,
    model: LanguageModel,
    frequent_grams: int = MAX_FREQUENT_NGRAMS,
    sweeps: int = NUM_PASSES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_tokens`` and the ``perplexity`` of its full text.

    Perplexity is null if the text is null or has no tokens. Duplicate rows count once, rows with a null id are
    dropped, other columns are ignored, and empty input yields an empty result.

    In addition to the vocabulary's indexed words, at most ``frequent_grams`` n-grams per order are broadcast. The
    documents and the model are each split into ``sweeps`` partitions; each join scans the table and shuffles one
    partition of each. Neither setting affects the result.
    """
    vocab_size = model.alphabet.numbered
    count_threshold = model.positions // frequent_grams if frequent_grams else np.inf
    num_shards = math.ceil(
        max(shuffle_partitions(docs.sparkSession), model.n_grams // _NGRAMS_PER_SHARD)
        / sweeps
    )

    def is_indexed_word(table: np.ndarray) -> np.ndarray:
        return (table[0] > 0) & (table[0] <= vocab_size) & (table[1] == 0)

    def is_frequent(table: np.ndarray) -> np.ndarray:
        return is_indexed_word(table) | (table[-2] > count_threshold)

    def extract_frequent_weights(chunk: pa.RecordBatch) -> tuple:
        table = unpack_blocks(chunk)
        table = table.compress(is_frequent(table), axis=1)
        return hash_prefixes(table[:-2])[-1], table[-1]

    def shard_rare_ngrams(partition: NgramPartition, chunk: pa.RecordBatch) -> Iterable:
        table = unpack_blocks(chunk)
        table = table.compress(partition.holds(table) & ~is_frequent(table), axis=1)
        return list(ngram_join.deal_model(np.delete(table, -2, axis=0))) or [()] * 3

    def extract_rare_words(chunk: pa.RecordBatch) -> tuple:
        table = unpack_blocks(chunk)
        return (table[0, ~is_indexed_word(table)],)

    frequent_weights = map_chunks(
        model.blocks,
        "hash bigint, weight bigint",
        extract_frequent_weights,
        by="records",
    )
    ngram_join = _NgramJoin(
        model.alphabet, _broadcast_weights(frequent_weights), num_shards
    )
    rare_words = map_chunks(
        model.blocks.where(F.col("order") == 1),
        "token bigint",
        extract_rare_words,
        by="records",
    )
    partial_sums = []
    for pass_idx in range(sweeps):
        pass_docs = select_texts_with_ids(docs).where(
            F.pmod(F.hash("doc_id"), F.lit(sweeps)) == pass_idx
        )
        pass_docs = with_rare_words(pass_docs, model.alphabet, rare_words)
        for partition in (
            NgramPartition(partition_idx, sweeps) for partition_idx in range(sweeps)
        ):
            model_blocks = map_chunks(
                model.blocks,
                _SHUFFLE_BLOCK_SCHEMA,
                partial(shard_rare_ngrams, partition),
                by="records",
            )
            doc_blocks = map_chunks(
                pass_docs,
                _SHUFFLE_BLOCK_SCHEMA,
                partial(ngram_join.ask, partition),
                size=_TEXT_BYTES_PER_CHUNK,
            )
            shuffled = model_blocks.union(doc_blocks).repartitionById(
                num_shards, "shard"
            )
            joined = map_rows(
                shuffled.sortWithinPartitions("kind"),
                _SHUFFLE_BLOCK_SCHEMA,
                ngram_join.answer,
            )
            partial_sums.append(
                materialize(
                    map_rows(
                        joined.repartitionById(num_shards, "shard"),
                        _TOTALS_SCHEMA,
                        _sum_by_document,
                    ),
                    "tallies",
                )
            )

    max_counts = (F.max(name).alias(name) for name in ("positions", "copies"))
    totals = (
        union_all(partial_sums)
        .groupBy("doc_id")
        .agg(F.sum("weight").alias("weight"), *max_counts)
    )
    n_tokens = F.expr("positions div copies") - (model.alphabet.order - 1)
    perplexity = F.when(
        n_tokens > 0, F.exp(-F.col("weight") / F.col("positions") / UNITS_PER_NAT)
    )
    return totals.select(
        "doc_id", n_tokens.alias("n_tokens"), perplexity.alias("perplexity")
    )


class _NgramJoin(NamedTuple):
    """Stages of the sharded n-gram join. ``common`` broadcasts a Series of frequent n-gram weights, indexed by hash."""

    alphabet: TokenVocabulary
    common: Broadcast
    shards: int

    def deal_model(self, table: np.ndarray) -> Iterator[tuple]:
        """Partition model n-grams by shard, storing each weight as a delta from its base weight."""
        base_weights, shuffle_keys = self._first_weights(table[:-1])
        table[-1] -= base_weights
        parts = partition_by_shard(table, shuffle_keys, self.shards)
        return zip(*((shard, _MODEL, pack(part)) for shard, part in parts))

    def ask(self, partition: NgramPartition, chunk: pa.RecordBatch) -> Iterator[tuple]:
        """Sum base weights by document for one n-gram partition, and emit probes for possible longer matches."""
        (ngrams, lengths), doc_ids = (
            extract_ngrams(chunk, self.alphabet),
            chunk["doc_id"].to_numpy(),
        )
        selected_idx = np.flatnonzero(partition.holds(ngrams))
        ngrams = ngrams.take(selected_idx, axis=1)
        offsets = np.searchsorted(selected_idx, lengths_to_offsets(lengths))
        base_weights, shuffle_keys = self._first_weights(ngrams)
        partial_sums = np.stack(
            [
                doc_ids,
                np.diff(lengths_to_offsets(base_weights)[offsets]),
                lengths,
                np.ones_like(lengths),
            ]
        )
        needs_lookup = shuffle_keys != 0
        probes = np.vstack([np.repeat(doc_ids, np.diff(offsets)), ngrams]).compress(
            needs_lookup, axis=1
        )
        parts = partition_by_shard(probes, shuffle_keys[needs_lookup], self.shards)
        return zip(
            *self._to_documents([partial_sums]),
            *((shard, _QUESTIONS, pack(part)) for shard, part in parts),
        )

    def answer(self, parcels: Rows) -> Iterator[tuple]:
        """Join one shard's blocks and emit partial sums partitioned by document id."""
        return self._to_documents(_join_shard(parcels))

    def _first_weights(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each n-gram's longest broadcast suffix and the next longer one's hash (0 if absent)."""
        weights, shuffle_keys = np.zeros((2, ngrams.shape[1]), np.int64)
        active_idx = np.arange(ngrams.shape[1])
        for hashes in hash_prefixes(ngrams):
            shuffle_keys[active_idx] = suffix_hashes = hashes[active_idx]
            is_frequent, matched_weights = _look_up(self.common.value, suffix_hashes)
            active_idx = active_idx[is_frequent]
            weights[active_idx], shuffle_keys[active_idx] = matched_weights, 0
        return weights, shuffle_keys

    def _to_documents(self, partial_sums: Iterable[np.ndarray]) -> Iterator[tuple]:
        for table in iter_partial_sums(partial_sums):
            yield from (
                (shard, _TALLIES, pack(part))
                for shard, part in partition_by_shard(table, table[0], self.shards)
            )


def _broadcast_weights(frequent_weights: DataFrame) -> Broadcast:
    hashes, weights = (
        column.to_numpy() for column in frequent_weights.toArrow().columns
    )
    return frequent_weights.sparkSession.sparkContext.broadcast(
        pd.Series(weights, hashes)
    )


def _index_by_hash(tables: Iterable[np.ndarray]) -> pd.Series:
    """Build a Series of each record's last field, indexed by the hash of the n-gram in the preceding fields."""
    hashes, values = np.hstack(
        [np.stack([hash_prefixes(table[:-1])[-1], table[-1]]) for table in tables]
    )
    return pd.Series(values, hashes)


def _join_shard(parcels: Rows) -> Iterator[np.ndarray]:
    """Hash-join one shard: index its model n-grams, probe with streamed document n-grams, and yield partial sums."""
    model_index = pd.Series([], np.zeros(0, np.int64), np.int64)
    for kind, blocks in groupby(parcels, attrgetter("kind")):
        tables = (unpack(block.records) for block in blocks)
        if kind == _MODEL:
            model_index = _index_by_hash(tables)
        elif kind == _QUESTIONS:
            yield from (
                _sum_weight_deltas(model_index, probes[0], probes[1:])
                for probes in tables
            )
        else:
            yield from tables


def _sum_weight_deltas(
    model_index: pd.Series, doc_ids: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Look up the weight delta of each n-gram's longest suffix in ``model_index`` and sum the deltas by document."""
    deltas = np.zeros_like(doc_ids)
    starts = find_run_starts(doc_ids)
    for suffix_hashes in hash_prefixes(ngrams):
        is_match, matched_deltas = _look_up(model_index, suffix_hashes)
        deltas[is_match] = matched_deltas
    return np.stack(
        [
            doc_ids[starts],
            np.add.reduceat(deltas, starts),
            *np.zeros((2, len(starts)), np.int64),
        ]
    )


def _look_up(table: pd.Series, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the n-gram hashes found in ``table``, and the values for those matches."""
    indices = table.index.get_indexer(hashes)
    return indices >= 0, table.to_numpy()[indices[indices >= 0]]


def _sum_by_document(parcels: Rows) -> Iterator[list[int]]:
    return map(
        np.ndarray.tolist, total((block.records for block in parcels), fields=4).T
    )
