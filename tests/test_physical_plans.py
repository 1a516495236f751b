"""Check the physical plans of lazy queries for unscalable operators and unnecessary scans or shuffles."""

import re

import pytest

from chronolake.entities import ORDERS
from chronolake.lake import dataset
from chronolake.marts.quality import build_silver_suite
from chronolake.operators.versions import compare_with_stored, compute_final_state
from chronolake.plans import (
    extraction,
    gold,
    histories,
    refining,
    reports,
    restatements,
)
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize
from tests.support import rows

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "SinglePartition",
    "Python",
)


def capture_explain(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "plan",
    [
        extraction.csv_source,
        gold.check_missing_dimension,
        histories.history_compaction,
        refining.stale_update_guard,
        reports.attribution_drift,
        reports.cohort_retention,
        reports.rolling_city_revenue,
        reports.top_products_by_city,
        restatements.revenue_restatements,
    ],
)
def test_plan_has_no_unscalable_operators(spark, sample_dir, setting, capsys, plan):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    explain_output = capture_explain(plan(spark, sample_dir("0.1")), capsys)
    assert [
        operator for operator in UNSCALABLE_OPERATORS if operator in explain_output
    ] == []


def test_facts_scan_each_feed_once_and_prune_note_column(spark, sample_dir, capsys):
    explain_output = capture_explain(Replay(spark, sample_dir("0.1")).facts(), capsys)
    assert explain_output.count("ReadSchema") == 3
    assert "note" not in explain_output


def test_silver_orders_shuffle_once_and_hot_key_handling_gives_same_state(
    spark, odd_dir, capsys
):
    replay = Replay(spark, odd_dir)
    assert (
        len(re.findall(r"\) Exchange", capture_explain(replay.silver(ORDERS), capsys)))
        == 1
    )
    assert rows(
        compute_final_state(replay.cleaned(ORDERS), ORDERS, {"O1": 0.3, "O2": 0.3})
    ) == rows(replay.silver(ORDERS))


def get_bucketed_scan_shuffle_flags(node, shuffled=False):
    """Return one flag per bucketed table scan in a physical plan: True if it has an Exchange ancestor."""
    if "chronolake_" in node.nodeName():
        return [shuffled]
    children = (node.children().apply(index) for index in range(node.children().size()))
    return [
        flag
        for child in children
        for flag in get_bucketed_scan_shuffle_flags(
            child, shuffled or node.nodeName() == "Exchange"
        )
    ]


def test_stale_update_guard_upsert_and_key_check_do_not_shuffle_stored_silver(
    spark, odd_dir, lake, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = materialize(Replay(spark, odd_dir).winners(ORDERS), "winners")
    table = lake.silver(ORDERS)
    table.upsert(deduplicated_df.filter("batch_no = 2"))
    incoming_df = deduplicated_df.filter("batch_no = 5")
    original_write = dataset.write_bucketed
    step_dfs = [
        compare_with_stored(incoming_df, table.read(), ORDERS),
        build_silver_suite({ORDERS: table.read()}).findings,
    ]
    monkeypatch.setattr(
        dataset,
        "write_bucketed",
        lambda df, *args: (step_dfs.append(df), original_write(df, *args)),
    )
    table.upsert(incoming_df)
    assert [
        get_bucketed_scan_shuffle_flags(
            step_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        for step_df in step_dfs
    ] == [[False]] * 3
