"""Helpers for creating small DataFrames, unioning DataFrames, and comparing them as multisets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronolake.contract import Contract


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it can be pruned."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_report_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from job metadata (a few rows per batch). Keys not in the schema are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_entities(
    contracts: Iterable[Contract], build_df: Callable[[Contract], DataFrame]
) -> DataFrame:
    """Union one DataFrame per entity, prepending an ``entity`` column and renaming each key to ``business_key``."""

    def build_entity_df(contract: Contract) -> DataFrame:
        df = build_df(contract).withColumnRenamed(contract.key, "business_key")
        return df.select(F.lit(contract.name).alias("entity"), "*")

    return union_all(map(build_entity_df, contracts))


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ; ``surplus`` is the left count minus the right count.

    Duplicates are counted before the shuffle and, unlike in ``exceptAll``, never expanded again.
    """
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
    )
