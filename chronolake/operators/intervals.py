"""Point-in-time joins that match each fact to the versions of its key valid at the fact's timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.times import is_valid_at
from chronolake.operators import skew
from chronolake.operators.skew import NONE_HOT, Hot, lookup, salt_count
from chronolake.scratch import materialize

LONG_HISTORY_VERSIONS = 64
_BITS_PER_LEVEL = 4
_END_OF_TIME = 2**63 - 1


def join_short_history(
    facts: DataFrame, versions: DataFrame, key: str, at: str, hot: Hot = NONE_HOT
) -> DataFrame:
    """Left-join each fact to every version of its key whose ``[valid_from, valid_to)`` contains the timestamp ``at``.

    Each fact is compared with all versions of its key, so use this only for histories known to be short.
    Otherwise, use ``join_history``.
    """
    return lookup(facts, versions, key, hot=hot, condition=is_valid_at(F.col(at)))


def join_nearest_version(
    facts: DataFrame, history: DataFrame, key: str, at: str, hot: Hot = NONE_HOT
) -> DataFrame:
    """Join like ``join_short_history``, falling back to the earliest version for facts that predate the history.

    The history must have no gaps. The added ``in_force`` column indicates whether the matched version was valid at
    ``at`` and is null for unknown keys, so one join serves as both a point-in-time lookup and a key existence check.
    """
    flagged_history = history.withColumn(
        "_first",
        F.row_number().over(Window.partitionBy(key).orderBy("valid_from")) == 1,
    )
    join_condition = F.expr(
        f"(_first or valid_from <= {at}) and (valid_to is null or {at} < valid_to)"
    )
    joined = lookup(facts, flagged_history, key, hot=hot, condition=join_condition)
    return joined.withColumn("in_force", F.col("valid_from") <= F.col(at)).drop(
        "_first"
    )


def join_history(
    facts: DataFrame, versions: DataFrame, key: str, at: str, hot: Hot = NONE_HOT
) -> DataFrame:
    """Compute the result of ``join_short_history`` in time linear in input and output size, for any history length.

    Intervals may be overlapping, duplicated or inverted. Keys with more than ``LONG_HISTORY_VERSIONS`` versions use a
    binned range join: intervals are grouped into levels by length, and each level has a time grid whose cell width
    matches its maximum interval length. An interval therefore spans at most two cells, a cell contains only a few
    disjoint intervals, and a fact probes one cell per level.
    Both inputs are scanned more than once, so they should be materialized.
    """
    versions = versions.filter(
        F.isnotnull(key) & F.expr("valid_to is null or valid_from < valid_to")
    )
    levels = materialize(_compute_grid_levels(versions, key, hot), "interval-levels")
    longest_histories = (
        levels.select(key, "_versions")
        .orderBy(F.desc("_versions"))
        .take(skew.MAX_HOT_KEYS)
    )
    if not longest_histories:
        return join_short_history(facts, versions, key, at, hot)

    total_versions = sum(count for _, count in longest_histories)
    hot_history_keys = {
        value: count / total_versions
        for value, count in longest_histories
        if count >= skew.HOT_KEY_ROWS
    }
    short_facts, long_facts = _split_by_history_length(
        lookup(facts, levels.drop("_versions"), key, hot=hot)
    )
    short_versions, long_versions = _split_by_history_length(
        lookup(versions, levels.drop("_versions"), key, hot=hot_history_keys)
    )

    # Facts with a hot key may also share a timestamp, so the join back to the facts needs its own salting.
    instant_key = F.expr(
        f"concat(string(unix_micros({at})), '|', string({key})) as _instant"
    )
    hot_instant_keys = (
        skew.find_hot_keys(facts.select(instant_key), "_instant")["_instant"]
        if hot
        else NONE_HOT
    )
    matched_versions = (
        _join_on_grid(long_facts, long_versions, key, at)
        .select("*", instant_key)
        .drop(key, at)
    )
    long_joined = lookup(
        long_facts.select("*", instant_key),
        matched_versions,
        "_instant",
        hot=hot_instant_keys,
    ).drop("_levels", "_instant")
    return join_short_history(short_facts, short_versions, key, at, hot).unionByName(
        long_joined
    )


def _compute_grid_levels(versions: DataFrame, key: str, hot: Hot) -> DataFrame:
    """Compute the grid ``_levels`` (at most 16) for each long history, with a salt count (``_salts``) per level.

    A level with few intervals has few cells, and every fact for the key probes one of them, which causes skew. For
    a hot key, such a level is replicated across enough salts to distribute its facts according to its share of rows.
    """
    min_cells = F.ceil(F.col("count") / 2**_BITS_PER_LEVEL)
    num_salts = F.ceil(salt_count(versions.sparkSession, key, hot) / min_cells)
    level_struct = F.struct("_level", num_salts.alias("_salts"))
    return (
        versions.groupBy(key, _level().alias("_level"))
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("_versions"),
            F.collect_list(level_struct).alias("_levels"),
        )
        .filter(F.col("_versions") > LONG_HISTORY_VERSIONS)
    )


def _split_by_history_length(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter("_levels is null").drop("_levels"), rows.filter(
        "_levels is not null"
    )


def _join_on_grid(
    facts: DataFrame, versions: DataFrame, key: str, at: str
) -> DataFrame:
    """Join each distinct (key, timestamp) pair in ``facts`` to the versions valid at that timestamp."""
    version_columns = versions.drop("_levels").columns
    start_micros, end_micros = _interval_bounds_micros()
    version_cells = (
        versions.select(*version_columns, F.inline("_levels"))
        .filter(F.col("_level") == _level())
        .withColumn(
            "_cell",
            F.explode(
                F.array_distinct(F.array(_cell(start_micros), _cell(end_micros)))
            ),
        )
        .withColumn("_salt", F.explode(F.expr("sequence(0, _salts - 1)")))
    )
    probes = (
        facts.select(key, at, F.inline("_levels"))
        .select(
            key,
            at,
            "_level",
            _cell(F.unix_micros(at)),
            F.pmod(F.xxhash64(at), "_salts"),
        )
        .toDF(key, at, "_level", "_cell", "_salt")
        .distinct()
    )
    return (
        probes.join(version_cells, [key, "_level", "_cell", "_salt"])
        .filter(is_valid_at(F.col(at)))
        .select(at, *version_columns)
    )


def _interval_bounds_micros() -> tuple[Column, Column]:
    return F.unix_micros("valid_from"), F.coalesce(
        F.unix_micros("valid_to") - 1, F.lit(_END_OF_TIME)
    )


def _level() -> Column:
    """Return the grid level (base-2 logarithm of the cell width) for the interval's length."""
    start_micros, end_micros = _interval_bounds_micros()
    bit_length = F.length(
        F.bin(F.coalesce(F.try_subtract(end_micros, start_micros), F.lit(_END_OF_TIME)))
    )
    return F.least(
        F.ceil(bit_length / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, F.lit(63)
    ).cast("int")


def _cell(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("_level"))
