"""Compare sketch estimates with exact values computed from the reference SQL results."""

from collections import Counter
from decimal import Decimal

import pytest

from chronolake.marts import sketches
from chronolake.plans import monitoring, reports
from tests.support import run_reference_sql, make_df, rows

CITY_COLUMN = "customer_city_at_order"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, odd_dir):
    return sample_dir("0.1") if request.param == "sample" else odd_dir


def group_values_by_key(records, key_func, value_column):
    groups = {}
    for record in records:
        groups.setdefault(key_func(record), []).append(record[value_column])
    return groups


def test_approx_buyer_counts_are_within_eight_percent_by_month_and_overall(
    spark, data_dir
):
    facts = run_reference_sql("fact_orders", data_dir).to_pylist()
    buyers = group_values_by_key(
        facts, lambda fact: (fact[CITY_COLUMN], None), "customer_id"
    )
    buyers |= group_values_by_key(
        facts,
        lambda fact: (fact[CITY_COLUMN], fact["ordered_at"].date().replace(day=1)),
        "customer_id",
    )
    estimates = rows(reports.approx_buyers_by_city(spark, data_dir))
    assert len(estimates) == len(buyers)
    for city, month, order_count, estimate in estimates:
        assert order_count == len(buyers[city, month])
        assert estimate == pytest.approx(len(set(buyers[city, month])), rel=0.08, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    facts = (
        run_reference_sql("fact_orders", data_dir).sort_by("order_amount").to_pylist()
    )
    groups = group_values_by_key(
        facts,
        lambda fact: (fact["customer_tier_at_order"], fact["category"]),
        "order_amount",
    )
    estimates = rows(reports.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for tier, category, count, *quantile_values in estimates:
        assert (count, quantile_values) == (
            len(groups[tier, category]),
            sorted(quantile_values),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), quantile_values):
            ranks = [
                rank
                for rank, amount in enumerate(groups[tier, category], 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    max_amount = Decimal("999999999999999999.99")
    orders_df = make_df(
        spark, [(None, max_amount)], "tier string, order_amount decimal(20,2)"
    )
    assert rows(sketches.estimate_amount_quantiles(orders_df, ["tier"])) == [
        (None, 1, max_amount, max_amount, max_amount)
    ]


def test_approx_hot_keys_reports_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    orders = run_reference_sql("clean_orders", data_dir)
    counts = Counter(
        (field, key)
        for field in ("customer_id", "product_id")
        for key in orders[field].to_pylist()
    )
    hot_keys = rows(monitoring.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in hot_keys} >= {
        key for key, count in counts.items() if count >= 0.01 * len(orders)
    }
    for field, key, estimate, total_rows in hot_keys:
        assert total_rows == len(orders)
        assert counts[field, key] >= 0.005 * total_rows
        assert abs(estimate - counts[field, key]) <= 0.002 * total_rows


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(500_000).selectExpr(
        "if(id % 100 = 0, 'hot', string(id)) as key"
    )
    ((_, key, estimate, _),) = rows(sketches.find_heavy_hitters(keys_df, ["key"]))
    assert (key, estimate) == ("hot", pytest.approx(5_000, abs=1_000))
