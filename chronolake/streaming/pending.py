"""Handling of late-arriving dimensions: orders stay pending until their customer and product arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ORDERS, PRODUCTS
from chronolake.folders import Folder
from chronolake.lake.dataset import Dataset
from chronolake.operators.cleaning import clean
from chronolake.operators.frames import union_all
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.parallel import map_concurrently
from chronolake.scratch import materialize
from chronolake.streaming.increments import create_microbatch_writer

_ID_COLUMNS = {
    ORDERS: ["order_id", "customer_id", "product_id"],
    CUSTOMERS: ["customer_id"],
    PRODUCTS: ["product_id"],
}
_WAITING_SCHEMA = "order_id string, customer_id string, product_id string, arrival_batch bigint, released_batch bigint"
_WAITING_CONDITION = "released_batch is null or released_batch > arrival_batch"


def read_waiting(dataset: Dataset) -> DataFrame:
    """Read orders that arrived before their customer or product. ``released_batch`` is null while still pending."""
    grouped_orders = dataset.read("waiting", _WAITING_SCHEMA).groupBy(
        *_ID_COLUMNS[ORDERS]
    )
    return grouped_orders.agg(
        *(F.min(name).alias(name) for name in ("arrival_batch", "released_batch"))
    ).filter(_WAITING_CONDITION)


def hold_early_orders(
    raw_streams: Mapping[Contract, DataFrame], folder: Folder
) -> DataStreamWriter:
    """Join the raw order, customer and product streams, recording early-arriving orders in ``waiting``.

    Arrival and release batch numbers can only decrease, so all tables are append-only and readers take the minimum.
    Each micro-batch appends the customers and products that are new or have an earlier arrival batch than recorded,
    then evaluates only its own orders and the waiting orders that reference those keys. No state is kept for an order
    that did not have to wait: only a row for that order from an earlier batch can change this, and such a row triggers
    re-evaluation.
    """

    def process_batch(batch_df: DataFrame, dataset: Dataset) -> None:
        arrivals_df = materialize(
            _get_first_arrivals(batch_df, "entity", *_ID_COLUMNS[ORDERS]), "arrived"
        )
        waiting_df = dataset.read("waiting", _WAITING_SCHEMA)
        orders_df = arrivals_df.filter(F.col("entity") == ORDERS.name)
        hot_keys = find_hot_keys(
            union_all([orders_df, waiting_df]), CUSTOMERS.key, PRODUCTS.key
        )

        def read_first_arrivals(contract: Contract, keys_df: DataFrame) -> DataFrame:
            stored_df = dataset.read(
                contract.name, f"{contract.key} string, arrival_batch bigint"
            )
            matched_df = stored_df.join(
                keys_df.select(contract.key).distinct(), contract.key, "left_semi"
            )
            return _get_first_arrivals(matched_df, contract.key).withColumnRenamed(
                "arrival_batch", contract.name
            )

        def record_arrivals(contract: Contract) -> DataFrame:
            """Append a dimension's new or earlier arrivals and return the waiting orders that reference them."""
            incoming_df = arrivals_df.filter(F.col("entity") == contract.name).select(
                contract.key, "arrival_batch"
            )
            is_first_arrival = (
                f"{contract.name} is null or arrival_batch < {contract.name}"
            )
            updates_df = (
                incoming_df.join(
                    read_first_arrivals(contract, incoming_df), contract.key, "left"
                )
                .filter(is_first_arrival)
                .select(incoming_df.columns)
            )
            updates_df = dataset.append(contract.name, updates_df).withColumnRenamed(
                "arrival_batch", "woken_by"
            )
            return lookup(
                waiting_df, updates_df, contract.key, hot=hot_keys[contract.key]
            ).filter("woken_by is not null")

        affected_by_dimension = map_concurrently(
            arrivals_df.sparkSession, (CUSTOMERS, PRODUCTS), record_arrivals
        )
        candidates = union_all([orders_df, *affected_by_dimension.values()]).groupBy(
            *_ID_COLUMNS[ORDERS]
        )
        enriched_df = candidates = materialize(
            candidates.agg(
                *(F.min(name).alias(name) for name in ("arrival_batch", "woken_by"))
            ),
            "due",
        )
        for contract in affected_by_dimension:
            enriched_df = lookup(
                enriched_df,
                read_first_arrivals(contract, candidates),
                contract.key,
                hot=hot_keys[contract.key],
            )
        has_both_dimensions = F.isnotnull(CUSTOMERS.name) & F.isnotnull(PRODUCTS.name)
        released_batch = F.when(
            has_both_dimensions,
            F.greatest("arrival_batch", CUSTOMERS.name, PRODUCTS.name),
        )
        waiting_updates_df = enriched_df.withColumn(
            "released_batch", released_batch
        ).filter(f"woken_by is not null or {_WAITING_CONDITION}")
        dataset.append("waiting", waiting_updates_df.select(waiting_df.columns))

    arrival_streams = (
        clean(raw_streams[contract], contract).selectExpr(
            f"'{contract.name}' as entity", *id_columns, "batch_no as arrival_batch"
        )
        for contract, id_columns in _ID_COLUMNS.items()
    )
    return create_microbatch_writer(union_all(arrival_streams), folder, process_batch)


def _get_first_arrivals(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.min("arrival_batch").alias("arrival_batch"))
