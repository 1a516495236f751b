"""Shared plan inputs: the state produced by replaying all batches in the feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.lake.layout import Lake
from chronolake.marts.star import HotKeys, build_order_facts, with_customer_at_order
from chronolake.operators import versions
from chronolake.operators.cleaning import filter_valid_rows, validate_rows, rejected
from chronolake.operators.frames import union_all
from chronolake.operators.history import snapshot_history
from chronolake.operators.skew import find_hot_keys
from chronolake.plans.outputs import open_lake
from chronolake.scratch import materialize_all, scratch
from chronolake.sources.feeds import Feeds


class Replay(Feeds):
    """Silver, history and fact tables as lazy DataFrames, each computed in one pass rather than batch by batch.

    Checks apply at row level: a stale or ambiguous row is skipped without rejecting its batch.
    """

    def judged(self, contract: Contract) -> DataFrame:
        """Return all raw rows, cleaned and annotated with validation results."""
        return validate_rows(self.spread(f"raw_{contract.name}"), contract)

    def cleaned(self, contract: Contract) -> DataFrame:
        """Return the cleaned rows that pass validation."""
        return filter_valid_rows(self.judged(contract), contract)

    def rejects(self) -> DataFrame:
        """Return the invalid rows of all entities."""
        return union_all(
            rejected(self.judged(contract), contract) for contract in ENTITIES
        )

    def winners(self, contract: Contract) -> DataFrame:
        """Return the latest version of each key in each batch."""
        return versions.batch_winners(self.cleaned(contract), contract)

    def reduced(
        self,
        contract: Contract,
        *transforms: Callable[[DataFrame, Contract], DataFrame],
        partitions: int = 0,
    ) -> DataFrame:
        """Transform the valid rows. Each transform must process keys independently so that all can share one shuffle."""
        key = contract.key
        hot_keys = (
            self.hot
            if contract is ORDERS
            else find_hot_keys(self.raw(contract).withColumn(key, F.trim(key)), key)
        )

        def apply_transforms(df: DataFrame) -> DataFrame:
            return reduce(
                lambda acc, transform: transform(acc, contract), transforms, df
            )

        return versions.reduce_by_key_with_skew(
            self.cleaned(contract), key, hot_keys[key], apply_transforms, partitions
        )

    def silver(self, contract: Contract) -> DataFrame:
        """Return the latest version of each key across all batches."""
        if contract is ORDERS:
            return versions.compute_final_state(
                self.cleaned(ORDERS), ORDERS, self.hot[ORDERS.key]
            )
        return versions.get_current_state(
            versions.get_latest_per_batch(self.cleaned(contract), contract), contract
        )

    def history(self, contract: Contract = CUSTOMERS) -> DataFrame:
        """Return the SCD Type 2 history produced by taking a snapshot after every batch."""
        return snapshot_history(self.winners(contract), contract)

    def preserved_history(self) -> DataFrame:
        """Return the legacy customer history from an earlier deployment. It may be corrupt."""
        return self.table("stored_history").withColumnRenamed(
            "customer_version_key", "version_key"
        )

    def attributed_orders(self) -> DataFrame:
        """Return Silver orders with the customer's ``city`` and ``tier`` as of order time."""
        return with_customer_at_order(self.silver(ORDERS), self.history(), self.hot)

    def facts(self) -> DataFrame:
        """Return the order fact table."""
        return build_order_facts(
            self.silver(ORDERS), self.silver(PRODUCTS), self.history(), self.hot
        )

    @cached_property
    def hot(self) -> HotKeys:
        """The skewed order, customer and product IDs whose order rows are split across multiple tasks."""
        key_columns = ("order_id", "customer_id", "product_id")
        return find_hot_keys(
            self.raw(ORDERS).withColumns({key: F.trim(key) for key in key_columns}),
            *key_columns,
        )

    @cached_property
    def batch_ids(self) -> list[str]:
        """The IDs used for the raw batches in Bronze, in batch order."""
        return list(map(str, self.batch_numbers()))

    def forecast_statuses(self) -> dict[int, str]:
        """Return the status each batch would get from a load that applies or rejects whole batches."""
        candidates = [
            self.reduced(contract, versions.batch_candidates, versions.contested)
            for contract in ENTITIES
        ]
        with scratch(self.spark):
            rejection_statuses = versions.forecast_refusals(
                dict(zip(ENTITIES, materialize_all(*candidates)))
            )
        return dict.fromkeys(self.batch_numbers(), "applied") | rejection_statuses

    def extracts(self) -> dict[str, DataFrame]:
        """Return each entity's raw rows with a ``batch_id`` column, ready to write to Bronze."""
        return {
            contract.name: with_batch_id(self.raw(contract)) for contract in ENTITIES
        }

    def landed(self, root: str | None = None) -> Lake:
        """Write all raw batches to Bronze and return the lake, creating a new one if ``root`` is omitted."""
        lake = open_lake(self.spark, root)
        lake.bronze.land_all(self.batch_ids, self.extracts())
        return lake


def with_batch_id(df: DataFrame) -> DataFrame:
    """Add a ``batch_id`` column by casting ``batch_no`` to a string."""
    return df.withColumn("batch_id", F.col("batch_no").cast("string"))
