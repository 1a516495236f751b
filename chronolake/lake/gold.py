"""Gold layer: dimension, fact and revenue tables, rebuilt together and published only if quality checks pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS
from chronolake.folders import Folder
from chronolake.functions.money import TOTAL_TYPE, total
from chronolake.lake.dataset import Dataset
from chronolake.marts import quality, star
from chronolake.marts.quality import QualityReport
from chronolake.operators.skew import NONE_HOT, find_hot_keys
from chronolake.parallel import run_concurrently
from chronolake.scratch import observe_metrics

DIMENSION_TABLE = "dim_customer_scd2"
FACT_TABLE = "fact_orders"
REVENUE_TABLE = "revenue_by_city"
SCHEMAS = {
    DIMENSION_TABLE: (
        f"customer_version_key string, {CUSTOMERS.schema([CUSTOMERS.key, *CUSTOMERS.attributes])}, "
        "valid_from timestamp, valid_to timestamp, is_current boolean"
    ),
    FACT_TABLE: ", ".join(
        [
            ORDERS.schema(star.ORDER_COLUMNS),
            *(f"{name} string" for name in star.LOOKED_UP),
        ]
    ),
    REVENUE_TABLE: f"customer_city_at_order string, order_count bigint, revenue {TOTAL_TYPE}",
}


@dataclass(frozen=True)
class RefreshResult:
    """The quality report for a rebuild, and summary metrics (``totals``) for the tables it wrote."""

    verdict: QualityReport
    totals: dict


class Gold:
    """Versioned Gold tables. Every refresh is retained for debugging; the latest to pass its checks is published."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def latest(self) -> Dataset:
        """Return the tables from the latest completed refresh, even if it failed its quality checks."""
        return Dataset(self._folder)

    def published(self) -> Dataset:
        """Return the published tables. Their ``notes`` record the ``batch_no`` they reflect."""
        return Dataset(self._folder, self.latest().notes.get("published", 0))

    def refresh(
        self,
        orders: DataFrame,
        products: DataFrame,
        history: DataFrame,
        *,
        short: bool,
        batch_no: int | None = None,
    ) -> RefreshResult:
        """Rebuild and validate all three tables from stored DataFrames, then commit them atomically."""
        spark = self._folder.spark
        dataset = self.latest()

        def build_dimension() -> RefreshResult:
            dimension, observation = observe_metrics(
                star.build_customer_dimension(history),
                history_rows=F.count("*"),
                current_customers=F.count_if("is_current"),
            )
            suite = quality.build_dimension_suite(
                dataset.replace(DIMENSION_TABLE, dimension),
                hot=NONE_HOT if short else None,
            )
            return RefreshResult(suite.run(), observation.get)

        def build_facts() -> RefreshResult:
            hot_keys = find_hot_keys(orders, "customer_id", "product_id")
            bestsellers = star.find_bestsellers(orders, products)
            facts, observation = observe_metrics(
                star.build_order_facts(
                    orders,
                    products,
                    history,
                    hot_keys,
                    short=short,
                    bestsellers=bestsellers,
                ),
                fact_rows=F.count("*"),
                unmatched_facts=F.expr(
                    "count_if(customer_version_key is null or product_name is null)"
                ),
                revenue=total().cast("string"),
            )
            facts = dataset.replace(FACT_TABLE, facts)
            report, _ = run_concurrently(
                spark,
                lambda: quality.build_fact_suite(facts, orders).run(),
                lambda: dataset.replace(
                    REVENUE_TABLE, star.aggregate_revenue_by_city(facts)
                ),
            )
            return RefreshResult(report, observation.get)

        dimension_result, fact_result = run_concurrently(
            spark, build_dimension, build_facts
        )
        report = QualityReport(
            dimension_result.verdict.results + fact_result.verdict.results
        )
        published_version = (
            dataset.version + 1 if report.passed else dataset.notes.get("published", 0)
        )
        dataset.commit(batch_no=batch_no, published=published_version)
        return RefreshResult(report, dimension_result.totals | fact_result.totals)
