"""Estimate an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with sharded joins.

Each order has its own discounts for counts of one, two, and three or more. A context or suffix has at most one retained
n-gram per token id, which bounds the records per join key. N-grams outnumber the words in the trusted corpus, so they
are stored and joined in compressed blocks, with fixed-point log probabilities.

The model is a single n-gram table. Each entry combines its log probability with the back-off weights it incurs as a
context, minus those it avoids by matching (Heafield, Koehn and Lavie, 2012). The log probability of a text is then the
sum, over its positions, of the ``weight`` of the longest matching n-gram.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm import parcels
from chronolake.llm.arrays import hash_prefixes, find_run_starts
from chronolake.llm.corpus import select_texts
from chronolake.llm.ngram_counts import (
    MAX_FREQUENT_WORDS,
    CorpusStats,
    pack_blocks,
    count_ngrams,
    unpack_blocks,
    choose_shard_count,
    compute_corpus_stats,
)
from chronolake.llm.ngrams import RESERVED_IDS, UNKNOWN, TokenVocabulary, NgramPartition
from chronolake.llm.staging import staging, stored_meanwhile
from chronolake.llm.tasks import Rows, map_chunks, map_rows
from chronolake.operators.frames import union_all
from chronolake.scratch import materialize, scratch

ORDER = 3
# Fixed-point scale. Weights are stored as integers so that their sums do not depend on summation order.
UNITS_PER_NAT = 2**24
# Fallback discounts for an order with too few n-grams to estimate its own.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Schema for blocks of n-grams (with occurrences, count, context total and back-off) or contexts (with back-off only).
_SHARES = "records binary, order int, is_context boolean"
# The highest order has the most n-grams, so it is joined in this many passes to reduce peak shuffle space.
_SWEEPS = 3
_ALL = NgramPartition(0, 1)


class LanguageModel(NamedTuple):
    """A vocabulary, materialized ``blocks`` of one ``order`` each, and the ``n_grams`` and ``positions`` counts.

    Each entry in a block's ``records`` holds an n-gram's tokens (padded to the highest order), occurrences and weight.
    """

    alphabet: TokenVocabulary
    blocks: DataFrame
    n_grams: int
    positions: int


class _OrderStats(NamedTuple):
    """An order's number of ``n_grams``, ``total`` count, discounts (``taken``) and total discount mass."""

    n_grams: int
    total: int
    taken: np.ndarray
    taken_in_all: float

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.taken[np.minimum(counts, 3)]


def train_language_model(
    trusted: DataFrame,
    order: int = ORDER,
    frequent_words: int = MAX_FREQUENT_WORDS,
    min_count: int = 1,
) -> LanguageModel:
    """Train a model on the full text of all ``trusted`` documents. Its vocabulary and n-grams grow with the corpus.

    Every token that occurs more than once gets an id. At most ``frequent_words`` are broadcast and the rest are joined,
    which does not affect the result. Singleton tokens model out-of-vocabulary tokens: they are counted by word shape,
    and each gets an equal share of the shape's probability. By default every n-gram is retained. Higher-order n-grams
    occurring fewer than ``min_count`` times are counted but pruned, and their mass goes to the lower orders. Null text
    is treated as empty. An empty corpus yields a uniform distribution over tokens.
    """
    if order < 2:
        raise ValueError(f"the order must be at least 2, not {order}")
    spark = trusted.sparkSession
    # Each intermediate table is about as large as the trusted corpus, so release it right after its last use.
    with staging(
        spark, "language-model"
    ) as stage_output, ExitStack() as highest_stack, ExitStack() as lower_stack:
        with scratch(spark):
            with stored_meanwhile(select_texts(trusted), "trusted") as texts:
                census = compute_corpus_stats(texts, order, frequent_words)
                counted = count_ngrams(texts, census)
            orders = _compute_order_stats(counted)
            *lower, highest = _compute_context_weights(
                counted, orders, choose_shard_count(census), min_count
            )
            highest = highest_stack.enter_context(stored_meanwhile(highest, "shares"))
            lower = lower_stack.enter_context(
                stored_meanwhile(union_all(lower), "shares")
            )
        lower_blocks, below = [], None
        for n in range(1, order):
            below = materialize(
                _estimate(n, lower.union(highest), below, orders, census, _ALL),
                "chances",
            )
            blocks = map_chunks(
                below, "records binary", _drop_probabilities, by="records"
            )
            lower_blocks.append(blocks.withColumn("order", F.lit(n)))
        lower_stack.close()
        for pass_index in range(_SWEEPS):
            blocks = _estimate(
                order,
                highest,
                below,
                orders,
                census,
                NgramPartition(pass_index, _SWEEPS),
            )
            stage_output(blocks.withColumn("order", F.lit(order)))
        highest_stack.close()
        n_grams = sum(stats.n_grams for stats in orders.values())
        return LanguageModel(
            census.alphabet,
            stage_output(union_all(lower_blocks)),
            n_grams,
            orders[order].total,
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _DEFAULT_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3)
    return estimates if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _compute_order_stats(counted: dict[int, DataFrame]) -> dict[int, _OrderStats]:
    """Aggregate the counts of each order and estimate its discounts."""

    def build_histogram(order: int, chunk: pa.RecordBatch) -> tuple:
        counts, n_grams = np.unique(unpack_blocks(chunk)[-2], return_counts=True)
        return (
            np.full_like(counts, order),
            np.minimum(counts, 5),
            n_grams,
            counts * n_grams,
        )

    schema = "order bigint, count bigint, n_grams bigint, total bigint"
    parts = (
        map_chunks(df, schema, partial(build_histogram, order), by="records")
        for order, df in counted.items()
    )
    histograms = defaultdict(Counter)
    totals = Counter()
    orders = {}
    for order, count, n_grams, total in (
        union_all(parts).groupBy("order", "count").sum("n_grams", "total").collect()
    ):
        histograms[order][count] = n_grams
        totals[order] += total
    for order in counted:
        discounts = np.array(
            [
                0,
                *estimate_discounts(
                    *(histograms[order][count] for count in range(1, 5))
                ),
            ]
        )
        discount_mass = math.fsum(
            discounts[min(count, 3)] * n_grams
            for count, n_grams in histograms[order].items()
        )
        orders[order] = _OrderStats(
            histograms[order].total(), totals[order], discounts, discount_mass
        )
    return orders


def _compute_context_weights(
    counted: dict[int, DataFrame],
    orders: dict[int, _OrderStats],
    num_shards: int,
    min_count: int,
) -> list[DataFrame]:
    """Group each order's n-grams by context and compute each context's total count and back-off weight."""

    def process_unigrams(chunk: pa.RecordBatch) -> Iterator[tuple]:
        (tokens, counts, occurrences), total = unpack_blocks(chunk), orders[1].total
        backoff = _to_log_units(orders[1].taken_in_all / total if total else 1.0)
        context_fields = (
            np.full_like(tokens, value) for value in (max(total, 1), backoff)
        )
        return zip(
            *pack_blocks(
                np.stack([tokens, occurrences, counts, *context_fields]), 1, False
            )
        )

    def aggregate_contexts(order: int, counted: np.ndarray) -> Iterator[tuple]:
        ngrams, (counts, occurrences) = np.split(
            parcels.sort_by_key(counted, order), [order]
        )
        context_ids, _ = pd.factorize(hash_prefixes(ngrams[1:])[-1])
        first_idx = find_run_starts(np.maximum.accumulate(context_ids))
        is_retained = occurrences >= min_count
        totals = np.bincount(context_ids, counts).astype(np.int64)
        backoffs = _to_log_units(
            np.bincount(context_ids, counts - orders[order].kept(counts) * is_retained)
            / totals
        )
        records = np.vstack(
            [ngrams, occurrences, counts, totals[context_ids], backoffs[context_ids]]
        )
        yield from pack_blocks(records.compress(is_retained, axis=1), order, False)
        yield from pack_blocks(
            parcels.sort_by_key(
                np.vstack([ngrams[1:, first_idx], backoffs]), order - 1
            ),
            order - 1,
            True,
        )

    shares = [map_chunks(counted[1], _SHARES, process_unigrams, by="records")]
    for order in range(2, len(counted) + 1):
        shares.append(
            _cogroup_by_shard(
                num_shards,
                _SHARES,
                partial(aggregate_contexts, order),
                counted=(counted[order], slice(1, order)),
            )
        )
    return shares


def _estimate(
    order: int,
    shares: DataFrame,
    below: DataFrame | None,
    orders: dict[int, _OrderStats],
    census: CorpusStats,
    sweep: NgramPartition,
) -> DataFrame:
    """Interpolate one partition of an order with the order ``below``. Lower orders also keep log probabilities."""
    max_order = census.alphabet.order
    vocab_size = census.alphabet.size
    # If a word shape had the combined probability of all its tokens, a text of only unknown words would look fluent.
    oov_penalty = _to_log_units(1 + census.unlisted)

    def compute_weights(
        listed: np.ndarray,
        opened: np.ndarray | None = None,
        lower: np.ndarray | None = None,
    ) -> Iterator[tuple]:
        ngrams, (occurrences, counts, totals, backoffs) = np.split(
            parcels.sort_by_key(listed, order), [order]
        )
        if order == 1:
            # No n-gram incurs the empty context's back-off weight, so it must not be subtracted from unigrams.
            log_probs = _to_log_units(1 / vocab_size)
            adjustments = -oov_penalty * (
                (ngrams[0] >= UNKNOWN) & (ngrams[0] < RESERVED_IDS)
            )
        else:
            weights, log_probs = lower[-2:, _find_ngram_indices(ngrams[:-1], lower)]
            adjustments = weights - log_probs - backoffs
        if opened is not None:
            adjustments += np.append(opened[-1], 0)[_find_ngram_indices(ngrams, opened)]
        log_probs = _to_log_units(
            orders[order].kept(counts) / totals
            + np.exp((backoffs + log_probs) / UNITS_PER_NAT)
        )
        padding = np.zeros((max_order - order, len(counts)), np.int64)
        return pack_blocks(
            np.vstack(
                [
                    ngrams,
                    padding,
                    occurrences,
                    log_probs + adjustments,
                    *[log_probs] * (order < max_order),
                ]
            )
        )

    order_blocks = shares.where(F.col("order") == order)
    key = slice(max(order - 1, 1))
    sides = {"listed": (order_blocks.where("not is_context"), key)}
    if order < max_order:
        sides["opened"] = order_blocks.where("is_context"), key
    if order > 1:
        sides["lower"] = below, key
    return _cogroup_by_shard(
        math.ceil(choose_shard_count(census) / sweep.of),
        "records binary",
        compute_weights,
        sweep,
        **sides,
    )


def _drop_probabilities(chunk: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*pack_blocks(unpack_blocks(chunk)[:-1]))


def _cogroup_by_shard(
    num_shards: int,
    schema: str,
    step: Callable,
    sweep: NgramPartition = _ALL,
    **sides: tuple[DataFrame, slice],
) -> DataFrame:
    """Hash-partition each side's records by its key fields and call ``step`` with the tables of each shard.

    Sides with no records in a shard are omitted from the call. A shard with no records from the first side is skipped.
    """
    first_side = next(iter(sides))
    shuffle_schema = "shard int, side string, records binary"

    def partition_chunk(
        side: str, key: slice, chunk: pa.RecordBatch
    ) -> Iterable[tuple]:
        table = unpack_blocks(chunk)
        if sweep.of > 1:
            table = table.compress(sweep.holds(table), axis=1)
        parts = parcels.partition_by_shard(
            table, hash_prefixes(table[key])[-1], num_shards
        )
        packed = [
            (shard, side, parcels.pack(parcels.sort_by_key(part, 2)))
            for shard, part in parts
        ]
        return zip(*packed) if packed else [()] * 3

    def process_shard(rows: Rows) -> Iterator[tuple]:
        by_side = defaultdict(list)
        for row in rows:
            by_side[row.side].append(row.records)
        if first_side in by_side:
            yield from step(
                **{
                    side: np.hstack(list(map(parcels.unpack, packed)))
                    for side, packed in by_side.items()
                }
            )

    sharded = union_all(
        map_chunks(
            blocks.select("records"),
            shuffle_schema,
            partial(partition_chunk, side, key),
            by="records",
        )
        for side, (blocks, key) in sides.items()
    )
    return map_rows(sharded.repartitionById(num_shards, "shard"), schema, process_shard)


def _find_ngram_indices(ngrams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of the record in ``table`` that starts with each n-gram, or -1 if there is none."""
    return pd.Index(hash_prefixes(table[: len(ngrams)])[-1]).get_indexer(
        hash_prefixes(ngrams)[-1]
    )


def _to_log_units(values: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(values) * UNITS_PER_NAT).astype(np.int64)
