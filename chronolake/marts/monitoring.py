"""Monitoring reports for the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.functions.money import order_count_and_revenue
from chronolake.functions.records import first_matching_name
from chronolake.operators.calendar import Cutoffs
from chronolake.operators.ordered import lower_median
from chronolake.operators.skew import Hot, lookup
from chronolake.scratch import materialize


def reconcile_row_counts(validated: DataFrame, contract: Contract) -> DataFrame:
    """Split each batch's row count into rejected, accepted (one per key) and superseded (duplicate or older) rows."""
    return (
        validated.groupBy("batch_no")
        .agg(
            F.expr("count(*) as input_rows"),
            F.expr("count_if(not is_valid) as rejected"),
            F.expr(
                f"count(distinct if(is_valid, {contract.key}, null)) as accepted_unique"
            ),
        )
        .withColumn("superseded", F.expr("input_rows - rejected - accepted_unique"))
    )


def count_errors_by_field(rejects: DataFrame) -> DataFrame:
    """Count rejected rows per failed field. ``only_fault`` counts the rows in which no other field failed."""
    return (
        rejects.withColumn("field", F.explode(F.split("failed_fields", ",")))
        .groupBy("entity", "batch_no", "field")
        .agg(
            F.expr("count(*) as rejected"),
            F.expr("count_if(field = failed_fields) as only_fault"),
        )
    )


def compute_freshness(cleaned: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each batch's latest update with its cutoff. One ``ahead`` of the cutoff would make later updates stale."""
    return (
        cleaned.groupBy("batch_no")
        .agg(F.max("updated_at").alias("newest_at"))
        .join(calendar, "batch_no", "full")
        .withColumn(
            "lag_seconds",
            F.expr("(unix_micros(cutoff_at) - unix_micros(newest_at)) div 1000000"),
        )
        .withColumn("ahead", F.expr("(newest_at >= cutoff_at) is true"))
    )


def compute_reject_recovery(validated: DataFrame, contract: Contract) -> DataFrame:
    """Report, for each key with rejected rows, whether a valid row arrived in a batch after the last rejection."""
    per_batch = (
        validated.filter(F.isnotnull(contract.key))
        .groupBy(contract.key, "batch_no")
        .agg(
            F.expr("count_if(not is_valid) as rejected"),
            F.expr("bool_or(is_valid) as has_valid"),
        )
    )
    status = first_matching_name(
        {
            "recovered": F.isnotnull("recovered_batch"),
            "never_valid": F.size("valid_in") == 0,
            "pending": F.lit(True),
        }
    )
    return (
        per_batch.groupBy(contract.key)
        .agg(
            F.expr("sum(rejected) as rejected_rows"),
            F.expr("max(if(rejected > 0, batch_no, null)) as last_rejected_batch"),
            F.expr("collect_list(if(has_valid, batch_no, null)) as valid_in"),
        )
        .filter("rejected_rows > 0")
        .withColumn(
            "recovered_batch",
            F.expr("array_min(filter(valid_in, batch -> batch > last_rejected_batch))"),
        )
        .withColumn("status", status)
        .drop("valid_in")
    )


def profile_columns(raw: DataFrame, contract: Contract) -> DataFrame:
    """Compute the null, blank and distinct counts and the maximum length of each raw field per batch."""
    return (
        raw.unpivot("batch_no", contract.field_names, "field", "value")
        .groupBy("batch_no", "field", "value")
        .count()
        .groupBy("batch_no", "field")
        .agg(
            F.expr("sum(count) as row_count"),
            F.expr("sum(if(value is null, count, 0)) as null_count"),
            F.expr("sum(if(trim(value) = '', count, 0)) as blank_count"),
            F.expr("count(value) as distinct_count"),
            F.expr("max(length(value)) as max_length"),
        )
    )


def find_keys_missing_from_extract(
    stored: DataFrame, raw: DataFrame, contract: Contract
) -> DataFrame:
    """Return the stored keys missing from the latest extract. Keys in invalid rows count as present."""
    missing_keys = (
        raw.groupBy(F.trim(contract.key).alias(contract.key))
        .agg(F.max("batch_no").alias("last_seen_batch"))
        .filter(F.col("last_seen_batch") < raw.agg(F.max("batch_no")).scalar())
    )
    return stored.join(missing_keys, contract.key).select(
        contract.key, "last_seen_batch", "updated_at"
    )


def summarize_late_orders(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate orders by due batch (the one whose cutoff covers them) and arrival batch (``first_batch``)."""
    cutoffs = Cutoffs(calendar)
    due_batches = (
        cutoffs.with_passed(calendar, "cutoff_at", "passed")
        .groupBy((F.col("passed") - 1).alias("passed"))
        .agg(F.min("batch_no").alias("due_batch"))
    )
    return (
        cutoffs.with_passed(
            orders.select("ordered_at", "first_batch", "order_amount"),
            "ordered_at",
            "passed",
        )
        .groupBy("passed", F.col("first_batch").alias("arrival_batch"))
        .agg(*order_count_and_revenue())
        .join(due_batches, "passed", "left")
        .withColumn("is_late", F.expr("(arrival_batch > due_batch) is true"))
        .select("due_batch", "arrival_batch", "is_late", "order_count", "revenue")
    )


def find_price_outliers(
    orders: DataFrame, hot_products: Hot, factor: int = 10
) -> DataFrame:
    """Return the orders priced more than ``factor`` times above or below their product's exact median price."""
    prices = materialize(
        orders.select("order_id", "product_id", "unit_price"), "prices"
    )
    medians = lower_median(prices, "product_id", "unit_price").withColumnRenamed(
        "median", "median_price"
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        lookup(prices, medians, "product_id", hot=hot_products)
        .withColumn(
            "direction",
            first_matching_name(
                {"high": price > median * factor, "low": price * factor < median}
            ),
        )
        .filter("direction is not null")
    )
