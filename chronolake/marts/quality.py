"""The seventeen data quality tests for Silver and Gold, and diagnostics for orders with no matching dimension row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import CUSTOMERS
from chronolake.errors import DataTestsFailedError
from chronolake.functions.records import first_matching_name, explode_rows
from chronolake.marts.star import HotKeys, with_product
from chronolake.operators import checks
from chronolake.operators.frames import union_all
from chronolake.operators.intervals import join_nearest_version
from chronolake.operators.narrowing import prefilter_by_keys
from chronolake.operators.skew import Hot

RESULT_SCHEMA = "subject string, test string, violations bigint, passed boolean"


@dataclass(frozen=True)
class QualityReport:
    """The results of a data quality suite, one per test."""

    results: list[dict]

    @property
    def failures(self) -> list[str]:
        """The tests that found violations."""
        return [
            f"{result['subject']} {result['test']}"
            for result in self.results
            if not result["passed"]
        ]

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not self.failures

    def require(self) -> QualityReport:
        """Raise ``DataTestsFailedError`` unless every test passed."""
        if not self.passed:
            raise DataTestsFailedError(", ".join(self.failures))
        return self


@dataclass(frozen=True)
class QualitySuite:
    """Lazily evaluated tests: ``(subject, test)`` pairs and the ``subject, test, violations`` rows to aggregate."""

    tests: list[tuple[str, str]]
    findings: DataFrame

    def __add__(self, other: QualitySuite) -> QualitySuite:
        return QualitySuite(
            self.tests + other.tests, self.findings.unionByName(other.findings)
        )

    def run(self) -> QualityReport:
        """Run all tests in a single query, so that every failure is reported."""
        totals = self.findings.groupBy("subject", "test").sum("violations").collect()
        violation_counts = dict.fromkeys(self.tests, 0) | {
            (subject, test): count for subject, test, count in totals
        }
        return QualityReport(
            [
                {
                    "subject": subject,
                    "test": test,
                    "violations": count,
                    "passed": count == 0,
                }
                for (subject, test), count in violation_counts.items()
            ]
        )


class _KeyedTable(NamedTuple):
    name: str
    rows: DataFrame
    key: str
    required: Sequence[str]


def build_silver_suite(tables: Mapping[Contract, DataFrame]) -> QualitySuite:
    """Test that keys are unique and not null, and that every customer has the ``updated_at`` that snapshots need."""
    required_columns = {CUSTOMERS: ["updated_at"]}
    return _build_key_suite(
        *(
            _KeyedTable(
                contract.name, df, contract.key, required_columns.get(contract, [])
            )
            for contract, df in tables.items()
        )
    )


def build_timeline_suite(
    versions: DataFrame, key: str, version_key: str, hot: Hot | None = None
) -> QualitySuite:
    """Test that every key has exactly one current version and that its versions do not overlap."""
    current_version_suite = _build_violation_count_suite(
        checks.find_current_version_violations(versions, key),
        "dimension",
        "one_current",
    )
    # The version key only breaks ties between identical intervals, so blanking it does not affect the violation count.
    intervals = versions.withColumn(version_key, F.lit(""))
    return current_version_suite + _build_violation_count_suite(
        checks.find_invalid_intervals(intervals, key, version_key, hot),
        "dimension",
        "no_overlap",
    )


def build_dimension_suite(dimension: DataFrame, hot: Hot | None = None) -> QualitySuite:
    """Test the keys and validity intervals of the customer dimension."""
    key_suite = _build_key_suite(
        _filter_candidate_violations(
            _KeyedTable("dimension", dimension, "customer_version_key", ["customer_id"])
        )
    )
    return key_suite + build_timeline_suite(
        dimension, "customer_id", "customer_version_key", hot
    )


def build_fact_suite(facts: DataFrame, orders: DataFrame) -> QualitySuite:
    """Test that every order has exactly one fact row, with its full amount, a customer version and a product."""
    key_suite = _build_key_suite(
        _KeyedTable(
            "facts", facts, "order_id", ["customer_version_key", "product_name"]
        )
    )
    return key_suite + build_reconciliation_suite(facts, orders)


def build_reconciliation_suite(facts: DataFrame, orders: DataFrame) -> QualitySuite:
    """Test that the facts reconcile with the orders on row count and total amount."""
    return _build_violation_count_suite(
        checks.reconcile(orders, facts, "order_amount").filter("mismatch"),
        "facts",
        "reconcile",
    )


def find_unmatched_orders(
    orders: DataFrame, products: DataFrame, history: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the orders with no matching customer version or product, along with the cause."""
    versions = history.select("customer_id", "is_deleted", "valid_from", "valid_to")
    cause = first_matching_name(
        {
            "unknown_customer": F.isnull("in_force"),
            "before_first_version": ~F.col("in_force"),
            "deleted": F.col("is_deleted"),
        }
    )
    orders_with_product = with_product(orders, products, hot)
    return (
        join_nearest_version(
            orders_with_product,
            versions,
            "customer_id",
            "ordered_at",
            hot["customer_id"],
        )
        .withColumns(
            {"customer_cause": cause, "product_missing": F.isnull("product_name")}
        )
        .filter("customer_cause is not null or product_missing")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "ordered_at",
            "customer_cause",
            "product_missing",
        )
    )


def _filter_candidate_violations(table: _KeyedTable) -> _KeyedTable:
    """Prefilter to rows with a duplicate key hash or a null in a tested column, to avoid shuffling long keys."""
    hashed = table.rows.withColumn("_hash", F.xxhash64(table.key))
    has_null = F.expr(
        " or ".join(f"{name} is null" for name in (table.key, *table.required))
    )
    hash_groups = hashed.groupBy("_hash").agg(
        ((F.count("*") > 1) | F.bool_or(has_null)).alias("is_suspect")
    )
    return table._replace(
        rows=prefilter_by_keys(hashed, hash_groups.filter("is_suspect"), "_hash")
    )


def _build_key_suite(*tables: _KeyedTable) -> QualitySuite:
    tests = [(f"{table.name}.{table.key}", "unique") for table in tables]
    tests += [
        (f"{table.name}.{name}", "not_null")
        for table in tables
        for name in (table.key, *table.required)
    ]
    return QualitySuite(tests, union_all(map(_key_findings, tables)))


def _key_findings(table: _KeyedTable) -> DataFrame:
    """Count unique and not-null violations. Grouping by the key alone avoids a shuffle on bucketed tables."""
    null_count_aliases = {
        name: f"nulls_in_{name}" for name in (table.key, *table.required)
    }
    null_counts = (
        F.count_if(F.isnull(name)).alias(alias)
        for name, alias in null_count_aliases.items()
    )
    per_key = table.rows.groupBy(table.key).agg(
        (F.count(table.key) > 1).cast("bigint").alias("repeated"), *null_counts
    )
    test_specs = [
        (table.key, "unique", "repeated"),
        *((name, "not_null", alias) for name, alias in null_count_aliases.items()),
    ]
    findings = (
        {
            "subject": F.lit(f"{table.name}.{name}"),
            "test": F.lit(test),
            "violations": F.col(alias),
        }
        for name, test, alias in test_specs
    )
    return per_key.filter(
        F.greatest("repeated", *null_count_aliases.values()) > 0
    ).select(explode_rows(*findings))


def _build_violation_count_suite(
    violations: DataFrame, subject: str, test: str
) -> QualitySuite:
    findings = violations.select(F.lit(subject), F.lit(test), F.lit(1)).toDF(
        "subject", "test", "violations"
    )
    return QualitySuite([(subject, test)], findings)
