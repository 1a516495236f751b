"""Tests that force the code paths for large or skewed data on small inputs and compare them with reference results."""

import random
from datetime import timedelta
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chronolake.operators import calendar, graph, intervals, ordered, skew
from chronolake.plans import (
    extraction,
    gold,
    histories,
    learning,
    monitoring,
    reports,
    restatements,
)
from tests.support import assert_matches_sql, at, make_df, rows


@pytest.fixture
def everything_is_hot(monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(intervals, "LONG_HISTORY_VERSIONS", 2)
    monkeypatch.setattr(calendar, "CUTOFFS_IN_PLAN", 1)
    monkeypatch.setattr(graph, "LINKS_IN_ONE_ROW", 1)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with rows split equally among one hot key, null keys and low-frequency keys."""
    key_expr = "case id % 3 when 0 then 'hot' when 1 then string(id % 5000) end as key"
    return spark.range(45_000).selectExpr(
        "id", key_expr, "pmod(hash(id), 20000) as value"
    )


@pytest.mark.parametrize(
    "plan",
    [
        extraction.api_extract_audit,
        gold.check_missing_dimension,
        gold.check_no_overlap,
        gold.fact_orders,
        gold.gold_rerun,
        histories.history_repair,
        histories.snapshot_resume,
        learning.customer_identity_groups,
        monitoring.late_order_report,
        monitoring.price_outliers,
        reports.customers_as_of,
        restatements.event_time_attribution,
        restatements.revenue_restatements,
    ],
)
def test_results_are_independent_of_size_thresholds(
    spark, odd_dir, everything_is_hot, plan
):
    assert_matches_sql(plan(spark, odd_dir), plan.__name__, odd_dir)


def test_detects_hot_keys_including_null(lopsided):
    assert skew.find_hot_keys(lopsided, "key")["key"] == pytest.approx(
        {"hot": 1 / 3, None: 1 / 3}, abs=0.1
    )


def test_total_salt_count_is_bounded_across_hot_keys(spark):
    hot_keys = dict.fromkeys(range(20), 1 / 20)
    ((total_salts,),) = rows(
        spark.range(20).agg(F.sum(skew.salt_count(spark, "id", hot_keys)))
    )
    assert total_salts <= skew.target_split_count(spark) + len(hot_keys)


def test_salted_lookup_balances_partitions(lopsided, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    dimension_df = lopsided.groupBy("key").agg(F.min("id").alias("first_id"))
    joined_df = skew.lookup(
        lopsided, dimension_df, "key", hot={"hot": 1 / 3, None: 1 / 3}
    )
    assert rows(joined_df) == rows(
        lopsided.join(dimension_df, "key", "left"), *joined_df.columns
    )
    partition_sizes = [
        count
        for _, count in rows(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count(F.hash("first_id")))
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_next_value_matches_lead_across_hot_key_splits(lopsided):
    expected_df = lopsided.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert rows(
        ordered.with_next_value(lopsided, "key", "value", "next", [F.col("id")])
    ) == rows(expected_df)


def test_next_value_handles_duplicate_rows_of_hot_key(spark):
    duplicates_df = spark.range(20_000).selectExpr("'hot' as key", "1 as value")
    assert rows(
        ordered.with_next_value(duplicates_df, "key", "value", "next")
        .groupBy("next")
        .count()
    ) == [(None, 1), (1, 19_999)]


def test_hot_key_median_is_exact(lopsided):
    values_by_key = {}
    for key, value in rows(lopsided, "key", "value"):
        values_by_key.setdefault(key, []).append(value)
    medians = dict(rows(ordered.lower_median(lopsided, "key", "value")))
    assert medians == {key: median_low(values_by_key[key]) for key in values_by_key}


def test_binned_range_join_matches_brute_force(spark):
    rng, start = random.Random(3), at("1969-12-25")
    timestamps = [
        start + timedelta(microseconds=int(2 ** rng.uniform(0, 46))) for _ in range(150)
    ]
    versions = [
        (number, "k", rng.choice(timestamps), rng.choice([*timestamps, None]))
        for number in range(200)
    ]
    facts = [
        ("k", ts - timedelta(microseconds=offset))
        for ts in timestamps
        for offset in (0, 1)
    ]
    expected = []
    for _, ts in facts:
        matches = [
            number
            for number, _, valid_from, valid_to in versions
            if valid_from <= ts and (valid_to is None or ts < valid_to)
        ]
        expected += [(ts, number) for number in matches or [None]]

    versions_df = make_df(
        spark,
        versions,
        "number int, key string, valid_from timestamp, valid_to timestamp",
    )
    facts_df = make_df(spark, facts, "key string, at timestamp")
    joined_df = intervals.join_history(
        facts_df, versions_df, "key", "at", hot={"k": 1.0}
    )
    assert rows(joined_df, "at", "number") == sorted(
        expected, key=lambda row: (row[0], row[1] or 0)
    )


def test_long_chain_and_star_graph_each_form_one_component(spark, everything_is_hot):
    nodes_df = spark.range(600).filter("id != 400")
    edges_df = nodes_df.selectExpr(
        "string(id) as left", "string(if(id < 400, id + 1, 401)) as right"
    )
    component_sizes_df = (
        graph.connected_components(edges_df).groupBy("component").count()
    )
    assert rows(component_sizes_df, "count") == [(199,), (401,)]
