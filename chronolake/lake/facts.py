"""An incrementally maintained fact table, as an alternative to a full rebuild for every batch."""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.errors import BatchOutOfOrderError
from chronolake.folders import Folder
from chronolake.functions.money import total
from chronolake.functions.records import is_distinct_from
from chronolake.lake.dataset import Dataset
from chronolake.lake.gold import FACT_TABLE, SCHEMAS
from chronolake.marts.star import (
    FACT_COLUMNS,
    ORDER_COLUMNS,
    HotKeys,
    find_bestsellers,
    build_order_facts,
)
from chronolake.operators.frames import union_all
from chronolake.operators.narrowing import prefilter_by_keys
from chronolake.operators.skew import lookup
from chronolake.scratch import materialize, observe_metrics, scratch

_REPORTED = [name for name in FACT_COLUMNS if name != "customer_version_key"]
_EXACT = Context(prec=38)


class IncrementalFacts:
    """Order facts, each tagged with the ``batch_no`` that last wrote it.

    The table is bucketed by order ID. Orders affected by a batch are identified from key columns alone, and only those
    are rejoined. Full rows of the stored fact table are never shuffled.
    """

    def __init__(self, folder: Folder) -> None:
        self._dataset = Dataset(folder)

    def read(self) -> DataFrame:
        """Read the fact table, which has one row per order."""
        return self._dataset.read(FACT_TABLE, f"{SCHEMAS[FACT_TABLE]}, batch_no bigint")

    def is_past(self, batch_no: int) -> bool:
        """Return whether a batch later than ``batch_no`` has already been merged."""
        return batch_no < self._dataset.notes.get("batch_no", batch_no)

    def counts(self) -> list[dict]:
        """Return the metrics for every merged batch."""
        return [
            _get_version_metrics(Dataset(self._dataset.folder, i + 1))
            for i in range(self._dataset.version)
        ]

    def refresh(
        self,
        batch_no: int,
        orders: DataFrame,
        products: DataFrame,
        history: DataFrame,
        hot: HotKeys,
        num_buckets: int = 0,
    ) -> dict:
        """Merge one batch's changes, given Silver and the history as of that batch.

        An order is rejoined only if it is new or updated, its product changed, or its customer has a new version
        starting at or before the order time. Returns the batch metrics; a rerun changes nothing and returns them again.
        Pass the bucket count of ``orders`` as ``num_buckets`` to bucket the facts to match and avoid a join shuffle.
        """
        if self.is_past(batch_no):
            raise BatchOutOfOrderError(
                f"the facts already reflect a batch after {batch_no}"
            )
        if self._dataset.notes.get("batch_no") != batch_no:
            affected_orders = self._affected_orders(
                batch_no, orders, products, history, hot
            )
            with scratch(orders.sparkSession):
                bestsellers = find_bestsellers(orders, products)
                facts = build_order_facts(
                    affected_orders,
                    products,
                    history,
                    hot,
                    "old",
                    bestsellers=bestsellers,
                )
                self._merge(batch_no, facts, num_buckets)
        return _get_version_metrics(self._dataset)

    def _affected_orders(
        self,
        batch_no: int,
        orders: DataFrame,
        products: DataFrame,
        history: DataFrame,
        hot: HotKeys,
    ) -> DataFrame:
        """Return the orders to rejoin, each with its existing fact row, if any, in the ``old`` struct."""
        facts = self.read()
        in_batch = F.col("batch_no") == batch_no
        changed_products = products.filter(in_batch).select("product_id", "batch_no")
        new_versions = history.filter(F.col("opened_by") == batch_no).select(
            "customer_id", "valid_from"
        )
        by_product = prefilter_by_keys(
            facts.select("order_id", "product_id"), changed_products, "product_id"
        )
        by_product = lookup(
            by_product, changed_products, "product_id", hot=hot["product_id"]
        )
        by_customer = prefilter_by_keys(
            facts.select("order_id", "customer_id", "ordered_at"),
            new_versions,
            "customer_id",
        )
        by_customer = lookup(
            by_customer, new_versions, "customer_id", hot=hot["customer_id"]
        )
        affected_ids = [
            by_product.filter(in_batch).select("order_id"),
            by_customer.filter("valid_from <= ordered_at").select("order_id"),
        ]
        batch_orders = orders.filter(in_batch).select(ORDER_COLUMNS)
        old_fact = F.struct(*FACT_COLUMNS).alias("old")
        stale_facts = facts.join(union_all(affected_ids), "order_id", "left_semi").join(
            batch_orders, "order_id", "left_anti"
        )
        batch_orders = batch_orders.join(
            facts.select("order_id", old_fact), "order_id", "left"
        )
        return batch_orders.unionByName(stale_facts.select(*ORDER_COLUMNS, old_fact))

    def _merge(self, batch_no: int, facts: DataFrame, num_buckets: int) -> None:
        has_reported_change = is_distinct_from(
            F.struct(*_REPORTED), F.struct(*(f"old.{name}" for name in _REPORTED))
        )
        changes, observation = observe_metrics(
            facts.filter(is_distinct_from(F.struct(*FACT_COLUMNS), "old")).withColumn(
                "batch_no", F.lit(batch_no).cast("bigint")
            ),
            changed=F.count("*"),
            inserted=F.count_if(F.isnull("old")),
            restated=F.count_if(F.isnotnull("old") & has_reported_change),
            growth=(total() - total("old.order_amount")).cast("string"),
        )
        changes = materialize(changes.drop("old"), "changed-facts", compact=True)
        metrics = observation.get
        previous_totals = {"fact_rows": 0, "revenue": 0} | self._dataset.notes
        if metrics["changed"]:
            self._dataset.upsert(
                FACT_TABLE,
                changes,
                "order_id",
                metrics["inserted"],
                least_buckets=num_buckets,
            )
        self._dataset.commit(
            batch_no=batch_no,
            inserted=metrics["inserted"],
            restated=metrics["restated"],
            unchanged=previous_totals["fact_rows"] - metrics["restated"],
            fact_rows=previous_totals["fact_rows"] + metrics["inserted"],
            revenue=str(
                _EXACT.add(
                    Decimal(previous_totals["revenue"]), Decimal(metrics["growth"])
                )
            ),
        )


def _get_version_metrics(dataset: Dataset) -> dict:
    return dataset.notes | {"revenue": Decimal(dataset.notes["revenue"])}
