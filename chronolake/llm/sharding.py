"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key's shard depends on the key and the number of shards alone, so there is no ring or table to keep. When shards are
appended, a row either stays or moves to a new shard, and only the share that the new shards are due moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.ranks import with_gapless_rank

# The multiplier of the method's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key jumps about ln(shards) times. That any of 2**64 keys needs more jumps than this has a chance below 1e-30.
_MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``shards - 1``, exactly as the published algorithm does."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {shards}"
        )

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_random(now.high, now.low)
        target = F.floor(
            (now.target + 1) * (F.lit(float(2**31)) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            now.target < shards, state(high, low, now.target, target)
        ).otherwise(now)

    start = state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS)))
    return F.aggregate(jumps, start, jump, lambda end: end.shard.cast("int"))


def compute_shard(key: str, shards: int) -> Column:
    """Return the shard of a key column of any type. Null is a key like any other."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there: gapless from 0, in a shuffled order that is stable.

    Every row is kept, whatever its other columns hold. Rows with equal or null keys share a shard and take neighbouring
    slots. Columns that are already called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    return with_gapless_rank(
        rows.withColumn("shard", compute_shard(key, shards)), "shard", [key], "slot"
    )


def find_rows_to_move(
    rows: DataFrame, shards: int, grown: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change their place when ``shards`` become ``grown``, with their new ``shard``."""
    return rows.withColumn("shard", compute_shard(key, grown)).filter(
        F.col("shard") >= shards
    )


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write the rows as Parquet to a new folder per shard. Many tasks share a shard, each writing a range of slots."""
    placed = (
        assign_shards(rows, shards, key)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    placed.write.partitionBy("shard").parquet(path)


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the generator on the two halves of its state, since an overflow would be an error in ANSI mode.

    The multiplier's low half is taken as a signed number, which keeps every product below 2**63.
    """
    by_high, by_low = divmod(_MULTIPLIER + 2**31, 2**32)
    by_low -= 2**31
    lowest = low * by_low + 1
    upper = (
        F.shiftright(lowest, 32)
        + (high * by_low).bitwiseAND(_LOW_32_MASK)
        + low * by_high
    )
    return upper.bitwiseAND(_LOW_32_MASK), lowest.bitwiseAND(_LOW_32_MASK)
