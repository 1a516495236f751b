"""Tests that jobs limit the data they shuffle and write. All people, addresses and orders are synthetic."""

import gzip
import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronolake.entities import ORDERS, PRODUCTS
from chronolake.lake import facts
from chronolake.lake.ledger import Stage
from chronolake.marts import identity, quality, star
from chronolake.operators import narrowing, versions
from chronolake.plans import drills, gold
from chronolake.plans.outputs import open_lake
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize_all
from chronolake.sources.json_files import scan_json_arrays
from tests.support import (
    assert_matches_sql,
    make_customer,
    extracts,
    make_df,
    order,
    make_product,
    rows,
    write_feeds,
)

MANY_ORDERS = [order(f"O{i}") for i in range(200)]


@pytest.fixture
def watch(monkeypatch, setting):
    """Disable auto-broadcast joins and return a helper that spies on the first argument of each call to a function."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def install_spy(module, name, summarize):
        captured, original = [], getattr(module, name)

        def spy(first_arg, *args, **kwargs):
            captured.append(summarize(first_arg))
            return original(first_arg, *args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return captured

    return install_spy


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_batch_no(batch_no, records):
    return [record | {"batch_no": batch_no} for record in records]


@pytest.mark.parametrize("words", [1, 2**19])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", words)
    keys_df = spark.range(1000).selectExpr("nullif(id, 1) as id")
    candidates, non_candidates = map(
        rows, narrowing.split_by_candidate_keys(keys_df, spark.range(0, 1000, 5), "id")
    )
    assert {(key,) for key in range(0, 1000, 5)} <= set(candidates)
    assert (
        len(candidates + non_candidates) == len({*candidates, *non_candidates}) == 1000
    )


def test_run_until_does_not_prepare_later_batches(spark, lake):
    for batch_id in "12":
        lake.bronze.land(batch_id, extracts(spark, orders=[order(quantity="0")]))
    drills.run_until(lake, "1", Stage.CHECKED)
    assert rows(lake.quarantine.read(), "batch_no") == [(1,)]


def test_incremental_refresh_shuffles_only_facts_with_changed_dimensions(
    spark, tmp_path, watch
):
    updated_customer = make_customer("C2", "2026-01-01 06:00:00", city="brook")
    data_dir = write_feeds(
        tmp_path,
        raw_orders=with_batch_no(1, [*MANY_ORDERS, order("of C2", customer_id="C2")]),
        raw_customers=with_batch_no(1, [make_customer(), make_customer("C2")])
        + with_batch_no(2, [updated_customer]),
        raw_products=with_batch_no(1, [make_product()]),
    )
    join_input_counts = watch(facts, "lookup", lambda df: df.count())
    assert rows(
        gold.incremental_fact_refresh(spark, data_dir), "inserted", "restated"
    ) == [(0, 1), (201, 0)]
    assert join_input_counts == [0, 0, 0, 1]


def test_facts_match_reference_with_partial_product_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(star, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(star, "_PROBE_FRACTION", 1.0)
    replay = Replay(spark, odd_dir)
    orders_df, products_df = materialize_all(
        replay.silver(ORDERS), replay.silver(PRODUCTS)
    )
    bestsellers = star.find_bestsellers(orders_df, products_df)
    assert 0 < bestsellers.products.count() < products_df.count()
    facts_df = star.build_order_facts(
        orders_df, products_df, replay.history(), replay.hot, bestsellers=bestsellers
    )
    assert_matches_sql(facts_df, "fact_orders", odd_dir)


def test_dimension_checks_shuffle_only_invalid_version_keys(spark, watch):
    dimension_df = spark.range(200).selectExpr(
        "nullif(string(greatest(id, 1)), '2') as customer_version_key",
        "nullif(string(id), '3') as customer_id",
        "timestamp_seconds(0) as valid_from",
        "timestamp(null) as valid_to",
    )
    grouped_row_counts = watch(
        quality, "_key_findings", lambda table: table.rows.count()
    )
    assert [
        result["violations"]
        for result in quality.build_dimension_suite(dimension_df).run().results
    ] == [1, 1, 1, 0, 0]
    assert grouped_row_counts == [4]


def test_status_forecast_keeps_only_keys_that_can_cause_batch_rejection(
    spark, tmp_path, watch
):
    revisions = [
        order("O7", updated_at=f"2026-01-0{day}") | {"batch_no": batch_no}
        for batch_no, day in ((2, 5), (3, 3), (4, 2))
    ]
    orders = (
        with_batch_no(1, MANY_ORDERS)
        + with_batch_no(2, [order("X"), order("X", quantity="2")])
        + revisions
    )
    candidate_keys = watch(
        versions,
        "forecast_refusals",
        lambda candidates: set(rows(candidates[ORDERS], "order_id")),
    )
    statuses = Replay(
        spark, write_feeds(tmp_path, raw_orders=orders)
    ).forecast_statuses()
    assert statuses == {1: "applied", 2: "conflict", 3: "applied", 4: "stale"}
    assert candidate_keys == [{("O7",), ("X",)}]


def test_spelling_variants_are_generated_only_for_candidate_duplicates(spark, watch):
    accounts_df = spark.range(200).selectExpr(
        "string(id) as customer_id", "md5(string(greatest(id, 1))) as name"
    )
    accounts_df = accounts_df.selectExpr(
        "*", "name || '@mail.example' as email", "'Arden' as city"
    )
    candidate_ids = watch(identity, "_keyed", lambda df: set(rows(df, "customer_id")))
    assert rows(
        identity.find_probable_duplicates(accounts_df),
        "customer_id",
        "matched_customer_id",
    ) == [("1", "0")]
    assert set.union(*candidate_ids) == {("0",), ("1",)}


def test_jobs_write_gzipped_jsonl_that_any_lake_can_read_and_verify(spark, lake):
    manifest = open_lake(spark, lake.root.path).bronze.land(
        "1", extracts(spark, orders=MANY_ORDERS)
    )
    part_files = Path(lake.root.path, manifest.entities["orders"].path).glob("part-*")
    lines = [
        line
        for path in part_files
        for line in gzip.decompress(path.read_bytes()).decode().splitlines()
    ]
    assert sorted(lines) == sorted(
        json.dumps(row, sort_keys=True, separators=(",", ":")) for row in MANY_ORDERS
    )
    assert lake.bronze.verify(["1"]) == {"1": manifest}
    assert lake.bronze.land("1", extracts(spark, orders=MANY_ORDERS)) == manifest


def test_decoding_large_json_batch_uses_bounded_python_memory(spark, monkeypatch):
    decoders, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: decoders.append(func)
        or arrow_udf(return_type)(func),
    )
    scan_json_arrays(make_df(spark, [], "content string"), ORDERS)
    documents = pa.array([json.dumps(MANY_ORDERS), None, "[]"] * 400)
    tracemalloc.start()
    try:
        decoded, (_, peak_bytes) = (
            decoders[0](documents),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < documents.nbytes
    assert (
        decoded.to_pylist() == [{"records": MANY_ORDERS}, None, {"records": []}] * 400
    )
