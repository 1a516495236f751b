"""Prefilter join inputs with a bounded-size broadcast Bloom filter to avoid shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. Each key sets three bits in one word; 3 million keys give about 2% false positives.
FILTER_WORDS = 2**19


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys_df``. False positives are possible, so an exact join must follow."""
    return split_by_candidate_keys(rows, keys_df, key)[0]


def split_by_candidate_keys(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and definite non-matches.

    ``key`` must have the same data type in both DataFrames.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) == bit_mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
