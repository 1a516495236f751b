"""Exactly-once writes of streaming micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.scratch import scratch


def create_microbatch_writer(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, Dataset], None],
) -> DataStreamWriter:
    """Return an unstarted writer that calls ``process_batch`` on each micro-batch to update the tables in ``folder``.

    All tables are committed atomically with the micro-batch ID. After a restart, Spark replays the last micro-batch.
    The replay is skipped if it was already committed; otherwise the earlier attempt left no visible changes.
    """

    def process_and_commit(batch_df: DataFrame, batch_id: int) -> None:
        dataset = Dataset(folder)
        if batch_id > dataset.notes.get("increment", -1):
            with scratch(folder.spark):
                process_batch(batch_df, dataset)
            dataset.commit(increment=batch_id)

    checkpoint_path = (folder / "_checkpoint").path
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_and_commit)
        .option("checkpointLocation", checkpoint_path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and block until the query terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()
