"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Any], fn: Callable[[Any], Any]
) -> dict:
    """Apply ``fn`` to every item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(fn, item) for item in items)))
    )


def run_pipelined(
    spark: SparkSession, items: Sequence[Any], *stages: Callable[[Any], Any]
) -> None:
    """Run items through a pipeline in order, passing each stage's output to the next stage.

    Stages overlap: while one stage processes an item, the previous stage processes the next item.
    """
    values = list(items)
    for cycle in range(len(values) + len(stages) - 1):
        ready_stages = {
            cycle - offset: stage
            for offset, stage in enumerate(stages)
            if 0 <= cycle - offset < len(values)
        }
        results = run_concurrently(
            spark,
            *(partial(stage, values[index]) for index, stage in ready_stages.items()),
        )
        for index, result in zip(ready_stages, results):
            values[index] = result
