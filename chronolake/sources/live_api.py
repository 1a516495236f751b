"""Fetch paginated extracts from a live API in parallel on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronolake.scratch import materialize
from chronolake.sources import crawler

cloudpickle.register_pickle_by_value(crawler)

_RESPONSE_SCHEMA = (
    "response_id bigint, url string, http_status int, retry_after bigint, body string"
)


def fetch_responses(
    starts: DataFrame,
    token: str | None = None,
    *,
    scope: Sequence[str] = (),
    connections: int | None = None,
    max_pages: int = crawler.MAX_PAGES,
    transport: Callable[[Mapping], crawler.HttpsTransport] = crawler.HttpsTransport,
) -> DataFrame:
    """Crawl each distinct ``start_url`` and ``scope``, returning every attempt for ``paged_api`` to validate.

    At most ``connections`` requests run concurrently (default: one per core). Responses are materialized before being
    returned, so downstream actions and executor loss do not refetch a completed extract. The token is never persisted.
    ``transport`` is a factory that takes a row of ``starts`` and returns the transport for that extract.
    """
    extract_key = [*scope, "start_url"]
    schema = StructType(
        [*starts.select(extract_key).schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (row for batch in batches for row in batch.to_pylist()):
            attempts = enumerate(
                crawler.crawl(transport(start), start["start_url"], token, max_pages)
            )
            rows = [
                start | response._asdict() | {"response_id": response_id, "url": url}
                for response_id, (url, response) in attempts
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    num_partitions = connections or starts.sparkSession.sparkContext.defaultParallelism
    return materialize(
        starts.repartition(num_partitions, *extract_key)
        .dropDuplicates(extract_key)
        .mapInArrow(fetch_partition, schema),
        "responses",
    )
