"""Bucketed Parquet datasets that can be joined or grouped on the bucket key without a shuffle.

Spark supports bucketing only for catalog tables, so a directory is registered temporarily to write it or to plan a
read. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.folders import Folder
from chronolake.operators.frames import empty_frame
from chronolake.scratch import COMPACT_PARQUET_OPTIONS, scratch_path

# Each task sorts its bucket twice, for the join and for the write, and both sorts should fit in memory.
MOST_ROWS_PER_BUCKET = 2_000_000
_MIN_ROWS_PER_BUCKET = 20_000


class BucketedBatches:
    """A materialized intermediate result partitioned by ``batch_no``, with the same bucket count for every batch."""

    def __init__(self, rows: DataFrame, label: str, key: str, buckets: int) -> None:
        self.buckets = buckets
        self._key = key
        self._schema = get_schema_ddl(rows.drop("batch_no"))
        self._folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, label))
        write_bucketed(rows, self._folder.address, key, buckets, "batch_no")

    def read(self, batch_no: int) -> DataFrame:
        """Read one batch. It can be joined to a table with the same bucket count without a shuffle."""
        spark = self._folder.spark
        batch_dir = self._folder / f"batch_no={batch_no}"
        if batch_dir.exists():
            df = read_bucketed(
                spark, batch_dir.address, self._schema, self._key, self.buckets
            )
        else:
            df = empty_frame(spark, self._schema)
        return df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))


def get_schema_ddl(rows: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def choose_bucket_count(spark: SparkSession, rows: int) -> int:
    """Choose a bucket count that limits bucket size and maintains parallelism. As a power of two, it rarely changes."""
    parallelism = min(
        rows // _MIN_ROWS_PER_BUCKET, spark.sparkContext.defaultParallelism - 1
    )
    return 2 ** max(rows // MOST_ROWS_PER_BUCKET, parallelism).bit_length()


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, *partition_by: str
) -> None:
    """Write bucketed Parquet to a new directory. Input already partitioned by bucket produces one file per bucket."""
    writer = (
        rows.write.options(**COMPACT_PARQUET_OPTIONS).bucketBy(buckets, key).sortBy(key)
    )
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by) or None, path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` in any Spark session."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"clustered by ({key}) sorted by ({key}) into {buckets} buckets"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"create table {table_name} ({schema}) using parquet {bucket_spec} location '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"chronolake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
