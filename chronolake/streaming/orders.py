"""Streaming jobs over raw order rows. Each returns a writer for the caller to start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chronolake.entities import ORDERS
from chronolake.folders import Folder
from chronolake.functions.money import TOTAL_TYPE, total
from chronolake.functions.times import utc_date, utc_hour
from chronolake.lake.dataset import Dataset
from chronolake.marts.star import with_customer_at_order
from chronolake.operators.cleaning import (
    filter_valid_rows,
    clean,
    validate_rows,
    rejected,
)
from chronolake.operators.frames import union_all
from chronolake.operators.skew import find_hot_keys
from chronolake.parallel import run_concurrently
from chronolake.scratch import materialize, observe_metrics
from chronolake.streaming.increments import create_microbatch_writer

# When versions tie on the latest updated_at and the earliest batch, keep the greatest by these columns.
_TIE_BREAKERS = "ordered_at, quantity, unit_price, customer_id, product_id"

_ORDERS_SCHEMA = f"{ORDERS.schema()}, batch_no bigint, ambiguous boolean"
SCHEMAS = {
    "orders": _ORDERS_SCHEMA,
    "attributed_orders": f"{_ORDERS_SCHEMA}, city string",
    "batch_counts": f"batch_no bigint, input_rows bigint, valid_rows bigint, rejected bigint, valid_amount {TOTAL_TYPE}",
    "daily_revenue": f"order_date date, city string, order_count bigint, revenue {TOTAL_TYPE}",
    "seen_versions": "order_id string, updated_at timestamp",
    "hourly_activity": "hour_start timestamp, deliveries bigint, versions bigint, order_count bigint",
}


def read(dataset: Dataset, table_name: str) -> DataFrame:
    """Read a table maintained by these jobs, using its declared schema."""
    return dataset.read(table_name, SCHEMAS[table_name])


def validate_orders(raw_df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Append valid rows to ``clean`` and invalid rows to ``quarantine``, and update ``batch_counts``."""

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        validated_df = materialize(batch_df, "judged")
        counts_df = validated_df.selectExpr(
            "batch_no",
            "1 as input_rows",
            "int(is_valid) as valid_rows",
            "int(not is_valid) as rejected",
            "if(is_valid, order_amount, 0) as valid_amount",
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: dataset.append("clean", filter_valid_rows(validated_df, ORDERS)),
            lambda: dataset.append("quarantine", rejected(validated_df, ORDERS)),
            lambda: dataset.replace(
                "batch_counts",
                _add_to_totals(read(dataset, "batch_counts"), counts_df, "batch_no"),
            ),
        )

    return create_microbatch_writer(
        validate_rows(raw_df, ORDERS), folder, process_batch
    )


def upsert_orders(raw_df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Upsert each order's latest version into ``orders``, regardless of arrival order, and quarantine invalid rows."""

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        validated_df = materialize(batch_df, "judged")
        valid_df = filter_valid_rows(validated_df, ORDERS)
        order_ids_df = valid_df.select("order_id").distinct()
        latest_df = _get_latest_versions(
            valid_df,
            read(dataset, "orders").join(order_ids_df, "order_id", "left_semi"),
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: _upsert_by_order_id(dataset, "orders", latest_df),
            lambda: dataset.append("quarantine", rejected(validated_df, ORDERS)),
        )

    return create_microbatch_writer(
        validate_rows(raw_df, ORDERS), folder, process_batch
    )


def track_revenue(
    raw_df: DataFrame, history_df: DataFrame, folder: Folder
) -> DataStreamWriter:
    """Incrementally update ``daily_revenue`` by city, using a stored customer snapshot history.

    Each order is stored with the city it was attributed to, so an update retracts exactly its previous contribution.
    """

    def to_revenue_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
        signed_measures = {
            "order_count": F.lit(sign),
            "revenue": F.col("order_amount") * sign,
        }
        return orders_df.withColumns(
            {"order_date": utc_date("ordered_at"), **signed_measures}
        )

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        incoming_df = materialize(_get_latest_versions(batch_df), "arrived")
        order_ids_df = incoming_df.select("order_id")
        previous_df = read(dataset, "attributed_orders").join(
            order_ids_df, "order_id", "left_semi"
        )
        updated_df = with_customer_at_order(
            _get_latest_versions(incoming_df, previous_df),
            history_df,
            find_hot_keys(incoming_df, "customer_id"),
        )
        updated_df = _upsert_by_order_id(
            dataset, "attributed_orders", updated_df.drop("version_key", "tier")
        )
        deltas_df = union_all(
            [to_revenue_deltas(updated_df, 1), to_revenue_deltas(previous_df, -1)]
        )
        revenue_df = _add_to_totals(
            read(dataset, "daily_revenue"), deltas_df, "order_date", "city"
        ).filter("order_count > 0")
        dataset.replace("daily_revenue", revenue_df)

    return create_microbatch_writer(clean(raw_df, ORDERS), folder, process_batch)


def track_activity(raw_df: DataFrame, folder: Folder) -> DataStreamWriter:
    """Count deliveries, distinct versions and distinct orders per ``updated_at`` hour in ``hourly_activity``."""

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        delivery_counts_df = batch_df.groupBy("order_id", "updated_at").agg(
            F.count("*").alias("deliveries")
        )
        incoming_df = materialize(delivery_counts_df, "arrived")
        seen_df = read(dataset, "seen_versions").join(
            incoming_df.select("order_id").distinct(), "order_id", "left_semi"
        )
        versions_df = (
            union_all([incoming_df, seen_df])
            .groupBy("order_id", "updated_at")
            .agg(
                F.expr("sum(deliveries) as deliveries"),
                F.expr("count(deliveries) = count(*) as is_new"),
            )
        )
        counts_df = versions_df.groupBy(
            "order_id", utc_hour("updated_at").alias("hour_start")
        ).agg(
            F.expr("sum(deliveries) as deliveries"),
            F.expr("count_if(is_new) as versions"),
            F.expr("int(bool_and(is_new)) as order_count"),
        )
        run_concurrently(
            incoming_df.sparkSession,
            lambda: dataset.append(
                "seen_versions",
                incoming_df.select(seen_df.columns).join(
                    seen_df, seen_df.columns, "left_anti"
                ),
            ),
            lambda: dataset.replace(
                "hourly_activity",
                _add_to_totals(
                    read(dataset, "hourly_activity"), counts_df, "hour_start"
                ),
            ),
        )

    return create_microbatch_writer(
        clean(raw_df, ORDERS).select("order_id", "updated_at"), folder, process_batch
    )


def _upsert_by_order_id(
    dataset: Dataset, table_name: str, orders_df: DataFrame
) -> DataFrame:
    """Upsert orders by ``order_id`` and return the materialized rows that were written."""
    orders_df, observation = observe_metrics(orders_df, rows=F.count("*"))
    orders_df = materialize(orders_df, "changed-orders")
    dataset.upsert(table_name, orders_df, "order_id", observation.get["rows"])
    return orders_df


def _get_latest_versions(*version_dfs: DataFrame) -> DataFrame:
    """Return each order's latest version, flagged ``ambiguous`` if rows with the latest timestamp conflict.

    The reduction is associative, so it can be applied incrementally.
    """
    combined_df = union_all(version_dfs)
    ambiguous_expr = (
        "coalesce(ambiguous, false)" if "ambiguous" in combined_df.columns else "false"
    )
    return (
        combined_df.withColumns(
            {
                "content": F.expr(f"struct({_TIE_BREAKERS})"),
                "ambiguous": F.expr(ambiguous_expr),
            }
        )
        .groupBy("order_id")
        .agg(
            F.expr("max(struct(updated_at, ~batch_no as earliness, content)) as kept"),
            F.expr("max(struct(updated_at, ambiguous, content)) as high"),
            F.expr("min(struct(-unix_micros(updated_at), content)) as low"),
        )
        .selectExpr(
            "order_id",
            "kept.content.*",
            "kept.updated_at",
            "~kept.earliness as batch_no",
            "high.ambiguous or high.content != low.content as ambiguous",
        )
        .withColumns(ORDERS.derivations)
    )


def _add_to_totals(
    totals_df: DataFrame, deltas_df: DataFrame, *group_keys: str
) -> DataFrame:
    """Add deltas to the running totals for each group, preserving column types."""
    sum_exprs = (
        total(name) if dtype == TOTAL_TYPE else F.sum(name)
        for name, dtype in totals_df.dtypes
        if name not in group_keys
    )
    return (
        totals_df.unionByName(deltas_df.select(totals_df.columns))
        .groupBy(*group_keys)
        .agg(*sum_exprs)
        .toDF(*totals_df.columns)
    )
