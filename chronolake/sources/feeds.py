"""Read the retailer's feeds from a folder of Parquet tables covering any number of batches."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.folders import Folder
from chronolake.operators.frames import union_all

# Struct type containing the union of all entities' fields.
_ANY_ENTITY_STRUCT = f"struct<{','.join({f'{name}:string': None for contract in ENTITIES for name in contract.field_names})}>"

SCHEMAS = {
    **{
        f"raw_{contract.name}": f"{contract.text_schema}, batch_no bigint"
        for contract in ENTITIES
    },
    "backfill_orders": f"{ORDERS.text_schema}, batch_no bigint",
    "resubmissions": f"resubmission_id bigint, entity string, batch_no bigint, original {_ANY_ENTITY_STRUCT}, corrected {_ANY_ENTITY_STRUCT}",
    "batch_calendar": "batch_no bigint, cutoff_at timestamp",
    "stored_history": (
        f"customer_version_key string, {CUSTOMERS.schema([CUSTOMERS.key, *CUSTOMERS.attributes])}, "
        "valid_from timestamp, valid_to timestamp"
    ),
    "customer_corrections": f"correction_id bigint, {CUSTOMERS.schema()}",
    "erasure_requests": "request_id bigint, customer_id string, requested_at timestamp",
    "crm_exports": "file_id bigint, batch_no bigint, content string",
    "api_responses": (
        "response_id bigint, batch_no bigint, start_url string, url string, "
        "http_status int, retry_after int, body string"
    ),
    "catalog_products": PRODUCTS.schema(),
    "drop_files": "file_id bigint, batch_id string, delivery_no int, entity string, content string",
    "bronze_objects": "object_key string, content string",
}

# Bytes a scan may assign to one task even when cores are idle. Tables of whole documents have much larger row groups.
_RECORD_SPLIT_BYTES = 4 * 2**20
_DOCUMENT_SPLIT_BYTES = 128 * 2**20
_MIN_PARTITION_BYTES = 2**18
_INCREMENT_BYTES_PER_CORE = 2**30


class Feeds:
    """Reader for the ``NAME.parquet`` tables in a folder, using explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._place(name).path)

    def spread(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it if the scan would leave half the cores idle."""
        size_bytes = self._place(name).size()
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(size_bytes // _MIN_PARTITION_BYTES, cores)
        if (
            num_partitions > 2
            and size_bytes
            < cores
            * (
                _RECORD_SPLIT_BYTES
                if name.startswith("raw_")
                else _DOCUMENT_SPLIT_BYTES
            )
            / 2
        ):
            return self.table(name).repartition(
                num_partitions, "_metadata.file_name", "_metadata.row_index"
            )
        return self.table(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with micro-batches sized to the cluster."""
        max_bytes = (
            _INCREMENT_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # The streaming file source only accepts a single file through a glob pattern.
        escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", self._folder.path)
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")

    def raw(self, contract: Contract) -> DataFrame:
        """Read an entity's raw extracted rows."""
        return self.table(f"raw_{contract.name}")

    def batch_numbers(self, *tables: str) -> list[int]:
        """Return the distinct batch numbers in the given tables (default: the raw tables), in processing order."""
        dfs = map(self.table, tables) if tables else map(self.raw, ENTITIES)
        batches = union_all(df.select("batch_no") for df in dfs).distinct()
        return sorted(row.batch_no for row in batches.collect())

    def _place(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"
