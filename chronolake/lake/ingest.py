"""Ingest source data into Bronze. A batch is landed only if all of its extracts are complete."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.errors import ExtractFailed
from chronolake.lake.bronze import Manifest
from chronolake.lake.layout import Lake
from chronolake.operators.frames import create_report_frame, union_all
from chronolake.parallel import run_concurrently, map_concurrently
from chronolake.scratch import materialize
from chronolake.sources import drops
from chronolake.sources.csv_files import read_large_csv, scan_csv
from chronolake.sources.database import as_text_records
from chronolake.sources.files import records, get_rejected_files, read_whole_files
from chronolake.sources.json_files import read_large_json
from chronolake.sources.paged_api import read_extracts

# Input files, given as paths or glob patterns, or as a DataFrame with a ``content`` column.
Files = Sequence[str] | DataFrame

# Files above these sizes are split and read by multiple tasks.
LARGE_CSV_BYTES = 64 * 2**20
LARGE_JSON_BYTES = 64 * 2**20


def ingest_batch(
    lake: Lake,
    batch_id: str,
    exports: Files,
    responses: DataFrame,
    product_table: DataFrame,
) -> Manifest:
    """Ingest one batch from customer CSV exports, order API responses and the product table.

    Raises ``ExtractFailed`` without writing anything if a file is rejected or an extract fails.
    """
    customers, orders, products = run_concurrently(
        lake.spark,
        lambda: _read_entity_files(lake.spark, exports, CUSTOMERS),
        lambda: read_extracts(
            responses.withColumn("batch_id", F.lit(batch_id)), ORDERS, ["batch_id"]
        ),
        lambda: materialize(as_text_records(product_table, PRODUCTS), "catalogue"),
    )
    if failure := orders.failures.first():
        raise ExtractFailed(f"failed {failure.asDict()}")
    return lake.bronze.land(
        batch_id,
        {
            CUSTOMERS.name: customers,
            ORDERS.name: orders.records,
            PRODUCTS.name: products,
        },
    )


def ingest_batches(
    lake: Lake,
    batch_ids: Sequence[str],
    exports: DataFrame,
    responses: DataFrame,
    product_table: DataFrame,
) -> dict[str, Manifest | ExtractFailed]:
    """Like ``ingest_batch``, for files and responses with a ``batch_id`` column. Failures are isolated per batch.

    The product table is read once and included in full in every batch.
    """
    customers, orders, products = run_concurrently(
        lake.spark,
        lambda: materialize(
            scan_csv(exports.select("batch_id", "content"), CUSTOMERS), "exports"
        ),
        lambda: read_extracts(responses, ORDERS, ["batch_id"]),
        lambda: materialize(as_text_records(product_table, PRODUCTS), "catalogue"),
    )
    failures = union_all(
        [
            get_rejected_files(customers).withColumn("outcome", F.lit("refused_file")),
            orders.failures,
        ]
    )
    errors = dict(
        failures.groupBy("batch_id")
        .agg(F.sort_array(F.collect_set("outcome")))
        .collect()
    )
    valid_batch_ids = [batch_id for batch_id in batch_ids if batch_id not in errors]
    extracts = {
        CUSTOMERS.name: records(customers),
        ORDERS.name: orders.records,
        PRODUCTS.name: products.withColumn(
            "batch_id", F.explode(F.lit(valid_batch_ids).cast("array<string>"))
        ),
    }
    results = {
        manifest.batch_id: manifest
        for manifest in lake.bronze.land_all(valid_batch_ids, extracts)
    }
    results |= {
        batch: ExtractFailed(f"batch {batch}: {', '.join(reasons)}")
        for batch, reasons in errors.items()
    }
    return {batch_id: results[batch_id] for batch_id in batch_ids}


def ingest_files(
    lake: Lake, batch_id: str, files: Mapping[Contract, Files]
) -> Manifest:
    """Ingest one batch from each entity's files: CSV for customers and products, JSON arrays for orders."""
    extracts = map_concurrently(
        lake.spark,
        files,
        lambda contract: _read_entity_files(lake.spark, files[contract], contract),
    )
    return lake.bronze.land(
        batch_id, {contract.name: df for contract, df in extracts.items()}
    )


def ingest_drops(lake: Lake, files: DataFrame) -> DataFrame:
    """Ingest the first valid delivery of each batch not yet in Bronze, and return the status of every delivery."""
    committed = [
        {"batch_id": batch_id, "entity": entity, "digest": entry.digest}
        for batch_id in lake.bronze.committed()
        for entity, entry in lake.bronze.manifest(batch_id).entities.items()
    ]
    committed_df = create_report_frame(
        lake.spark, committed, "batch_id string, entity string, digest string"
    )
    scanned = drops.scan_drops(files)
    deliveries = materialize(
        drops.classify_deliveries(files, scanned, committed_df), "deliveries"
    )
    accepted = deliveries.filter("status = 'landed'").select(*drops.DELIVERY_KEY)
    extracts = {
        entity.name: records(df).join(accepted, accepted.columns, "semi")
        for entity, df in scanned.items()
    }
    lake.bronze.land_all(
        [delivery.batch_id for delivery in accepted.collect()], extracts
    )
    return deliveries.drop("landed_no")


def _read_entity_files(
    spark: SparkSession, files: Files, contract: Contract
) -> DataFrame:
    """Read an entity's files, raising ``ExtractFailed`` if any file is rejected."""
    scan, large_paths = drops.SCANNERS[contract], []
    max_bytes, read_large = (
        (LARGE_CSV_BYTES, read_large_csv)
        if scan is scan_csv
        else (LARGE_JSON_BYTES, read_large_json)
    )
    if not isinstance(files, DataFrame):
        files = materialize(
            read_whole_files(spark, *files, up_to=max_bytes), "delivered"
        )
        large_paths = [
            unquote(row.path) for row in files.filter("content is null").collect()
        ]
        files = files.filter("content is not null")
    scanned_df = materialize(scan(files, contract), "files")
    for rejected_file in get_rejected_files(scanned_df).take(1):
        raise ExtractFailed(f"refused_file {rejected_file.asDict()}")
    return union_all(
        [
            records(scanned_df),
            *(read_large(spark, path, contract) for path in large_paths),
        ]
    )
