"""Jobs that extract and audit source data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.operators.frames import union_all
from chronolake.plans.outputs import publish
from chronolake.scratch import materialize, observe_metrics
from chronolake.sources import archive, drops, paged_api
from chronolake.sources.csv_files import scan_csv
from chronolake.sources.database import Database, as_text_records
from chronolake.sources.feeds import Feeds
from chronolake.sources.files import records, get_rejected_files
from chronolake.sources.json_files import scan_json_arrays


def csv_source(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the customer CSV exports as text records, and list files with an invalid header in ``refused_exports``."""
    scanned_df = materialize(_scan_customer_exports(Feeds(spark, data_dir)), "exports")
    _report_rejected_inputs("refused_exports", get_rejected_files(scanned_df), root)
    return records(scanned_df).drop("position")


def json_array_source(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the JSON order files. Invalid files are rejected in full and listed in ``refused_order_files``."""
    scanned_df = materialize(_scan_order_files(Feeds(spark, data_dir)), "order-files")
    _report_rejected_inputs("refused_order_files", get_rejected_files(scanned_df), root)
    return records(scanned_df)


def paged_api_source(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read orders from complete paginated API extracts, and list incomplete extracts in ``failed_extracts``."""
    extracts = _read_order_extracts(Feeds(spark, data_dir))
    _report_rejected_inputs("failed_extracts", extracts.failures, root)
    return extracts.records


def refused_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all rejected CSV exports, order files and paginated API extracts."""
    feeds = Feeds(spark, data_dir)
    rejected_dfs = [
        get_rejected_files(_scan_customer_exports(feeds)).selectExpr(
            "'crm_exports' as source", "*", "'bad_header' as outcome"
        ),
        get_rejected_files(_scan_order_files(feeds)).selectExpr(
            "'drop_files' as source", "*", "'bad_array' as outcome"
        ),
        _read_order_extracts(feeds).failures.selectExpr(
            "'api_responses' as source", "*"
        ),
    ]
    return union_all(rejected_dfs).select(
        "source", "batch_no", "file_id", "start_url", "outcome"
    )


def api_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each paginated API extract against the retry, origin, cycle, redirect and page-limit rules."""
    return paged_api.audit_extracts(
        Feeds(spark, data_dir).spread("api_responses"), ["batch_no"]
    )


def database_snapshot_source(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Extract the product table as text records from ``database`` if given, otherwise from its copy in the feeds."""
    products = (
        database.read(spark)
        if database
        else Feeds(spark, data_dir).table("catalog_products")
    )
    return as_text_records(products, PRODUCTS)


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in delivered files: malformed structure and duplicate, missing or extra fields."""
    return drops.detect_schema_drift(Feeds(spark, data_dir).spread("drop_files")).drop(
        *drops.DELIVERY_KEY, "entity"
    )


def landing_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the keys whose records differ where a batch was delivered again with other content."""
    files_df = Feeds(spark, data_dir).spread("drop_files")
    scanned_df = drops.scan_drops(files_df)
    return drops.diff_redeliveries(
        scanned_df, drops.classify_deliveries(files_df, scanned_df)
    )


def manifest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each batch in the Bronze archive against its manifest and report the first failed check."""
    return archive.verify_archive(Feeds(spark, data_dir).table("bronze_objects"))


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order records from the archive's committed batches that pass integrity checks."""
    return archive.scan_archive(Feeds(spark, data_dir).table("bronze_objects"), ORDERS)


def _scan_customer_exports(feeds: Feeds) -> DataFrame:
    return scan_csv(feeds.spread("crm_exports"), CUSTOMERS)


def _scan_order_files(feeds: Feeds) -> DataFrame:
    return scan_json_arrays(
        feeds.spread("drop_files")
        .filter("entity = 'orders'")
        .select("file_id", "content"),
        ORDERS,
    )


def _read_order_extracts(feeds: Feeds) -> paged_api.Extracts:
    return paged_api.read_extracts(feeds.spread("api_responses"), ORDERS, ["batch_no"])


def _report_rejected_inputs(
    table_name: str, rejected_df: DataFrame, root: str | None
) -> None:
    rejected_df, observation = observe_metrics(rejected_df, count=F.count("*"))
    publish(table_name, rejected_df, root)
    if rejected_count := observation.get["count"]:
        logging.getLogger(__name__).warning(
            "%d inputs gave no records; see the table %s", rejected_count, table_name
        )
