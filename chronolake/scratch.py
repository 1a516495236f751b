"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chronolake.errors import LakeError
from chronolake.folders import Folder
from chronolake.parallel import run_concurrently

# Compared with the Parquet defaults, these options roughly halve the size of tables of keys, timestamps and amounts.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise LakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_process_temp_dir()


def work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` to a temporary directory that is deleted on exit. Final results must be stored elsewhere."""
    with Folder(spark, shared_dir(spark)).temporary("scratch") as folder:
        token = _scratch_folder.set(folder.path)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the innermost ``scratch`` directory, or in shared storage if none is active."""
    return f"{_scratch_folder.get() or shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, label: str, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage, protects against executor loss and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession,
        *(partial(materialize, frame, "reused") for frame in frames),
    )


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected while the DataFrame is written, avoiding an extra scan.

    Do not shuffle between this call and the write: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="chronolake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
