"""Operators that take several steps, each stored in the shared folder so that a lost executor costs little."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chronolake.folders import Folder
from chronolake.scratch import scratch, scratch_path, shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run the steps of an operator, and yield a function that adds a frame to the one table that outlives them.

    The shuffle files of a step are released when its table is written, and those tables at the end. So the disk in use
    is that of the largest step, not the sum of all.
    """
    path = scratch_path(spark, label)

    def keep(result: DataFrame) -> DataFrame:
        result.write.parquet(path, mode="append")
        return spark.read.schema(result.schema).parquet(path)

    with scratch(spark), _shuffle_cleanup_enabled(spark):
        yield keep


@contextmanager
def stored_meanwhile(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Store a frame in a new folder, for a table that is needed less long than the others of its operator."""
    spark = frame.sparkSession
    with Folder(spark, shared_dir(spark)).temporary(label) as folder:
        frame.write.parquet(folder.path)
        yield spark.read.schema(frame.schema).parquet(folder.path)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator run at once in its own ``staging``, and leave nothing behind but its result."""

    @wraps(operator)
    def run(frame: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with staging(frame.sparkSession, operator.__name__.strip("_")) as keep:
            return keep(operator(frame, *args, **kwargs))

    return run


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark release the shuffle files of each statement when it ends, and not at some later garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
