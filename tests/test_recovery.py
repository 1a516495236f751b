"""Putting things right on a lake that already holds state: undo, retry, resolve and resubmit."""

import pytest

from chronolake.entities import ORDERS
from chronolake.lake.ledger import Stage
from chronolake.lake.resubmission import resubmit
from chronolake.plans import refining
from tests.support import assert_matches_sql, at, extracts, order, rows, write_feeds


def get_batch_statuses(lake):
    return [
        (entry["batch_id"], entry["status"])
        for entry in lake.ledger().entries
        if entry["stage"] == Stage.CHECKED
    ]


def test_each_batch_creates_a_version_and_latest_can_be_rolled_back_and_reapplied(
    spark, odd_dir, lake
):
    refining.silver_orders(spark, odd_dir, lake.root.path)
    assert [lake.silver(ORDERS, version + 1).batch_no for version in range(7)] == [
        -1,
        2,
        4,
        5,
        7,
        9,
        10,
    ]
    assert rows(lake.silver(ORDERS, 2).read().select("batch_no").distinct()) == [
        (-1,),
        (2,),
    ]
    assert_matches_sql(
        refining.silver_restore(spark, odd_dir, lake.root.path),
        "silver_restore",
        odd_dir,
    )
    assert_matches_sql(
        refining.silver_orders(spark, odd_dir, lake.root.path), "silver_orders", odd_dir
    )


def test_rewriting_batch_without_invalid_rows_clears_its_rejects(spark, lake, tmp_path):
    def run_quarantine(*orders):
        data_dir = write_feeds(tmp_path, raw_orders=orders)
        return rows(
            refining.quarantine_rows(spark, data_dir, lake.root.path), "batch_no"
        )

    assert run_quarantine(
        order(quantity="x", batch_no=1), order(quantity="x", batch_no=2)
    ) == [(1,), (2,)]
    assert run_quarantine(order(batch_no=2)) == [(1,)]
