"""Joins for skewed corpora, where one duplicate group may hold a third of all rows. Broadcasts have a fixed limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.operators.skew import target_split_count
from chronolake.scratch import materialize

MAX_HOT_KEYS = 4096
ROWS_PER_LANE = 512
ID_SLOTS = 2**21


def compute_salt_counts(
    sizes: DataFrame, key: str, size: str = "size", per_salt: int = ROWS_PER_LANE
) -> DataFrame:
    """Return the number of salt values (``lanes``) for each hot key, proportional to its size.

    ``sizes`` has one row per key. Any key outside the ``MAX_HOT_KEYS`` largest holds only a small fraction of the rows.
    """
    num_salts = F.least(
        F.ceil(F.col(size) / per_salt), F.lit(target_split_count(sizes.sparkSession))
    ).cast("int")
    hot_keys = (
        sizes.filter(F.col(size) > per_salt)
        .orderBy(F.desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    return F.broadcast(hot_keys.select(key, num_salts.alias("lanes")))


def add_salt(
    rows: DataFrame, salt_counts: DataFrame, key: str, *hash_cols: str
) -> DataFrame:
    """Add a salt column (``lane``) by hashing ``hash_cols``, so it is deterministic across task retries."""
    salt = F.pmod(F.hash(*hash_cols), F.coalesce("lanes", F.lit(1)))
    return rows.join(salt_counts, key, "left").withColumn("lane", salt).drop("lanes")


def replicate_for_salts(rows: DataFrame, salt_counts: DataFrame, key: str) -> DataFrame:
    """Replicate each row once per salt value (``lane``) of its key."""
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1))
    return rows.join(salt_counts, key, "left").withColumn("lane", salt).drop("lanes")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hash_col: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table with one row per key, salting hot keys by a hash of ``hash_col``.

    If the ``size`` of each key is already materialized, pass it in ``sizes`` to avoid recounting the rows.
    """
    salt_counts = compute_salt_counts(
        rows.groupBy(key).agg(F.count("*").alias("size")) if sizes is None else sizes,
        key,
    )
    salted = add_salt(rows, salt_counts, key, hash_col)
    replicated = replicate_for_salts(lookup, salt_counts, key)
    return salted.join(replicated, [key, "lane"], how).drop("lane")


def prefilter_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop most rows whose id is not in ``ids`` using a map-side filter with no false negatives.

    The ids are hashed into ``ID_SLOTS`` slots, and only the occupied slots are broadcast. The false positive rate
    grows with the number of ids, so an exact join must follow.
    """
    return _join_by_hash_slot(rows, ids, key, "left_semi")


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row, with all its columns, per ``kept`` document in the materialized per-row ``results``.

    Most documents are kept and not repeated. These skip the shuffle unless a dropped or repeated id shares their slot.
    """
    per_id = results.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged = materialize(per_id.filter("not kept or rows > 1"), "special-ids")
    valid = docs.filter(F.isnotnull("doc_id"))
    filtered = prefilter_by_ids(valid, flagged).join(
        flagged.filter("not kept").select("doc_id"), "doc_id", "left_anti"
    )
    return _join_by_hash_slot(valid, flagged, "doc_id", "left_anti").unionByName(
        filtered.dropDuplicates(["doc_id", "text"])
    )


def _join_by_hash_slot(
    rows: DataFrame, ids: DataFrame, key: str, how: str
) -> DataFrame:
    slot = F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(ID_SLOTS))
    occupied_slots = ids.select(slot.alias("slot")).distinct()
    return rows.join(F.broadcast(occupied_slots), slot == occupied_slots.slot, how)
