"""Each streaming job gets shuffled rows in three increments, and is stopped before one commit and after another."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chronolake.entities import CUSTOMERS, ORDERS
from chronolake.lake.dataset import Dataset
from chronolake.operators.cleaning import rejected
from chronolake.operators.history import event_history
from chronolake.plans import streams
from chronolake.plans.replay import Replay
from tests.support import (
    assert_matches_sql,
    make_customer,
    order,
    make_product,
    rows,
    write_table,
)

NUM_MICROBATCHES = 3


@pytest.fixture
def disturbed(spark, odd_dir, tmp_path, folder, monkeypatch):
    """Run a plan again and again on one checkpoint while its tables grow, check its result and return its tables."""
    commit = Dataset.commit

    def stop_before(tables, **notes):
        raise InterruptedError

    def stop_after(tables, **notes):
        commit(tables, **notes)
        raise InterruptedError

    def deliver(name, share):
        records = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
        random.Random(1).shuffle(records)
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        write_table(
            tmp_path / f"{name}.parquet/{share.start}.parquet", name, records[share]
        )

    def run(plan, *streamed, fixed=()):
        for name in fixed:
            deliver(name, slice(0, None))
        for number, stop in enumerate((stop_after, stop_before, stop_after)):
            for name in streamed:
                deliver(name, slice(number, None, NUM_MICROBATCHES))
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patched.setattr(Dataset, "commit", stop)
                plan(spark, str(tmp_path), folder.path)
            result = plan(spark, str(tmp_path), folder.path)
        assert_matches_sql(result, plan.__name__, odd_dir)
        (job,) = (folder / "marts").names()
        tables = Dataset(folder / "marts" / job)
        assert tables.version == NUM_MICROBATCHES
        return tables

    return run


def test_validation_sends_every_row_to_exactly_one_table(spark, odd_dir, disturbed):
    tables = disturbed(streams.stream_validate_orders, "raw_orders")
    feeds = Replay(spark, odd_dir)
    assert_matches_sql(tables.read("clean"), "clean_orders", odd_dir)
    assert rows(tables.read("quarantine")) == rows(
        rejected(feeds.judged(ORDERS), ORDERS)
    )


def test_the_upsert_keeps_the_newest_version_and_quarantines_once(
    spark, odd_dir, disturbed
):
    tables = disturbed(streams.stream_silver_upsert, "raw_orders")
    assert rows(tables.read("quarantine")) == rows(
        rejected(Replay(spark, odd_dir).judged(ORDERS), ORDERS)
    )


def test_history_takes_late_versions_and_sets_contradictions_aside(
    spark, odd_dir, disturbed
):
    tables = disturbed(streams.stream_customer_history, "raw_customers")
    _, ambiguous = event_history(Replay(spark, odd_dir).cleaned(CUSTOMERS), CUSTOMERS)
    assert rows(tables.read("ambiguous"), *CUSTOMERS.columns) == rows(ambiguous) != []


def test_revenue_takes_back_revised_orders(disturbed):
    disturbed(streams.stream_revenue_by_city, "raw_orders", fixed=["raw_customers"])


def test_activity_counts_a_resent_version_once(disturbed):
    disturbed(streams.stream_order_activity, "raw_orders")


def test_a_batch_is_released_once_whichever_object_comes_last(disturbed):
    tables = disturbed(streams.stream_batch_commits, "bronze_objects")
    assert (
        tables.read("incomplete").dropna().isEmpty()
        and not tables.read("incomplete").isEmpty()
    )


def test_orders_wait_for_their_customer_and_product(disturbed):
    disturbed(
        streams.stream_pending_orders, "raw_orders", "raw_customers", "raw_products"
    )


@pytest.mark.parametrize(
    ("plan", "arrival", "table", "written"),
    [
        (
            streams.stream_customer_history,
            make_customer("C1", "2026-01-01 00:00:30"),
            "revisions",
            2,
        ),
        (streams.stream_pending_orders, make_customer("C7"), "waiting", 1),
    ],
)
def test_one_arriving_row_writes_only_the_rows_that_it_changes(
    spark, tmp_path, lake, plan, arrival, table, written
):
    state = {
        "raw_customers": [
            make_customer("C1", f"2026-01-01 00:{minute:02}:00") for minute in range(60)
        ],
        "raw_orders": [
            order(f"O{number}", customer_id=f"C{number}") for number in range(60)
        ],
        "raw_products": [make_product()],
    }
    sizes = []
    for batch_no, delivery in enumerate([state, {"raw_customers": [arrival]}]):
        for name, records in delivery.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            numbered = [record | {"batch_no": batch_no} for record in records]
            write_table(tmp_path / f"{name}.parquet/{batch_no}.parquet", name, numbered)
        plan(spark, str(tmp_path), lake.root.path)
        sizes.append(
            {name: tables.read(name).count() for tables, name in lake.marts().values()}
        )
    assert sizes[1][table] - sizes[0][table] == written
    assert sum(sizes[1].values()) - sum(sizes[0].values()) == 2
