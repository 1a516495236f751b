"""Validate and release archive batches as their objects arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.scratch import materialize
from chronolake.sources.archive import (
    EVIDENCE,
    collect_batch_metadata,
    validate_batches,
    merge_batch_metadata,
)
from chronolake.streaming.increments import create_microbatch_writer

_QUEUE_SCHEMA = (
    "batch_id string, customer_rows bigint, order_rows bigint, product_rows bigint"
)


def read_queue(tables: Dataset) -> DataFrame:
    """Read the released batches."""
    return tables.read("queue", _QUEUE_SCHEMA)


def release_batches(objects: DataFrame, folder: Folder) -> DataStreamWriter:
    """Append each batch to ``queue`` exactly once, as soon as its manifest and objects arrive and pass validation.

    Each object arrives only once, so a batch is validated when it is complete. Until then, ``incomplete`` holds one
    small state row with its manifest and checksums. That state is removed afterwards.
    """

    def process_microbatch(microbatch: DataFrame, tables: Dataset) -> None:
        previous_state = [tables.read("incomplete")] if "incomplete" in tables else []
        batch_metadata = materialize(
            merge_batch_metadata(collect_batch_metadata(microbatch), *previous_state),
            "evidence",
        )
        valid_batches = validate_batches(batch_metadata.dropna()).filter(
            "status = 'ok'"
        )
        released = valid_batches.select(
            "batch_id", "customers.rows", "orders.rows", "products.rows"
        )
        tables.append("queue", released.toDF(*read_queue(tables).columns))
        is_incomplete = F.array_contains(F.array(*map(F.isnull, EVIDENCE)), True)
        tables.replace(
            "incomplete",
            batch_metadata.dropna("all", subset=EVIDENCE).filter(is_incomplete),
        )

    return create_microbatch_writer(objects, folder, process_microbatch)
