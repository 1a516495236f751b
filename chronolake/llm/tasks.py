"""Helpers for applying Python functions to partitions in bounded-size Arrow batches."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 2**21
_ROWS_PER_BATCH = 1024
_ROW_OVERHEAD_BYTES = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = Iterator[tuple]


def map_chunks(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Iterable],
    *,
    by: str | None = "text",
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func``, which returns columns, to chunks of whole rows sized independently of Spark's Arrow batches.

    Chunks are never empty. Each has about ``size`` bytes or items in column ``by``, or ``size`` rows if ``by`` is None.
    """
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_record_batch(func(chunk), arrow_schema)
            for chunk in _iter_chunks(batches, by, size)
        )

    return _map_batches(df, process_batches, schema)


def map_rows(
    df: DataFrame, schema: str, func: Callable[[Rows], Iterable[tuple]]
) -> DataFrame:
    """Stream the rows of each partition, as named tuples, through a function that yields any number of rows."""
    arrow_schema = _arrow_schema(schema)
    column_names = df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", column_names, rename=True)
        parts = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = iter(
            func(
                row_type(*values)
                for part in parts
                for values in zip(*part.to_pydict().values())
            )
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield _build_record_batch(zip(*output_rows), arrow_schema)

    return _map_batches(df, process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[Rows], Iterable[tuple]],
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of each group through ``func``, sorted by ``order``.

    Unlike ``applyInArrow``, this has minimal per-group overhead and never buffers a whole group unless ``func`` does.
    """

    def process_groups(rows: Rows) -> Rows:
        for _, group in groupby(rows, attrgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        schema,
        process_groups,
    )


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB unless the session already sets a limit. This does not affect results.

    With Spark's default of 64 MB, each task holds several copies of that much text outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "1m")


def _map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    prefer_small_batches(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], by: str | None, size: int
) -> Iterator[pa.RecordBatch]:
    buffer, offset = [], 0
    for batch in filter(len, batches):
        ends = offset + np.cumsum(
            _estimate_row_sizes(batch[by]) if by else np.ones(len(batch), np.int64)
        )
        start = 0
        for end in np.flatnonzero(np.diff(ends // size, prepend=0)) + 1:
            yield pa.concat_batches([*buffer, batch.slice(start, end - start)])
            buffer, start = [], end
        buffer = [*buffer, batch.slice(start)]
        offset = ends[-1] % size
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _estimate_row_sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return (
        length_func(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _build_record_batch(columns: Iterable, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
