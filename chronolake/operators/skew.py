"""Hot key detection and salted joins for skewed data.

The choice of hot keys affects only an operator's execution plan, never its result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.session import shuffle_partitions

# Maps each hot value of a column to its fraction of the total rows.
Hot = Mapping[Any, float]
NONE_HOT: Hot = MappingProxyType({})

HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 1_000
_PROBE_FRACTION = 0.01
_PIECES_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, Hot]:
    """Estimate from a sample which values, including null, would skew a partition. ``columns`` must share a data type.

    A value is hot if it has at least ``HOT_KEY_ROWS`` rows and exceeds the target split size. Only the ``MAX_HOT_KEYS``
    most frequent are returned, so any omitted value has a small share of the rows. The input is scanned once and
    should be materialized.
    """
    top_counts = (
        df.select(*columns, F.lit(None).alias("_any"))
        .sample(_PROBE_FRACTION, seed=1)
        .unpivot([], [*columns, "_any"], "name", "value")
        .groupBy("name", "value")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") >= HOT_KEY_ROWS * _PROBE_FRACTION)
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    sample_size = max((row.rows for row in top_counts), default=0)
    rows_per_split = sample_size / target_split_count(df.sparkSession)
    hot_counts = [row for row in top_counts if row.rows > rows_per_split]
    return {
        name: {
            row.value: row.rows / sample_size for row in hot_counts if row.name == name
        }
        for name in columns
    }


def is_hot(key: str, hot: Hot) -> Column:
    """Return a boolean column indicating whether the row's key is hot. The result is never null."""
    non_null_values = [value for value in hot if value is not None]
    return F.when(F.isnull(key), None in hot).otherwise(
        F.col(key).isin(non_null_values)
    )


def target_split_count(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed for hash partitioning to balance a table across partitions."""
    return _PIECES_PER_PARTITION * shuffle_partitions(spark)


def salt_count(spark: SparkSession, key: str, hot: Hot) -> Column:
    """Return the number of salt buckets for a row's key, proportional to its share of rows to keep the total small."""
    num_splits = target_split_count(spark)
    salt_counts = {value: math.ceil(share * num_splits) for value, share in hot.items()}
    count_expr = F.when(F.isnull(key), salt_counts.pop(None, 1))
    if salt_counts:
        salt_count_map = F.map_from_arrays(
            F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
        )
        count_expr = count_expr.when(
            F.col(key).isin(list(salt_counts)), salt_count_map[F.col(key)]
        )
    return count_expr.otherwise(1)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    hot: Hot = NONE_HOT,
    condition: Column | None = None,
) -> DataFrame:
    """Left-join facts to a dimension on ``key`` and an optional extra condition.

    Facts with ``hot`` keys are salted with a hash of their values and partition ID, which also distributes duplicate
    rows and is deterministic across task retries. Dimension rows are replicated only for those keys. There is no
    broadcast hint: Spark broadcasts the dimension if its measured size is small enough.
    """
    spark = facts.sparkSession
    dimension = dimension.withColumnRenamed(key, "_key")
    join_conditions = [F.col(key) == F.col("_key")] + (
        [] if condition is None else [condition]
    )
    if hot:
        salt = F.pmod(
            F.hash(*facts.columns, F.spark_partition_id()), salt_count(spark, key, hot)
        )
        facts = facts.withColumn("_salt", F.when(is_hot(key, hot), salt).otherwise(0))
        dimension = dimension.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), salt_count(spark, "_key", hot) - 1))
        )
        join_conditions.append(F.col("_salt") == F.col("_copy"))
    return facts.join(dimension, join_conditions, "left").drop("_key", "_salt", "_copy")
