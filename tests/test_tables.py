"""Test the silver, quarantine, history and incremental fact tables in isolation."""

import pytest
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS, ORDERS
from chronolake.errors import BatchOutOfOrderError, LakeError
from chronolake.lake.dataset import Dataset
from chronolake.lake.facts import IncrementalFacts
from chronolake.lake.history import HistoryTable
from chronolake.marts.star import FACT_COLUMNS
from chronolake.operators.cleaning import rejected
from chronolake.plans import gold, histories
from chronolake.plans.replay import Replay
from chronolake.scratch import materialize
from tests.support import assert_matches_sql, rows


@pytest.fixture
def feeds(spark, odd_dir):
    return Replay(spark, odd_dir)


def test_incremental_upserts_match_full_rebuild_and_replays_add_no_version(
    feeds, lake, odd_dir
):
    deduplicated_df = materialize(feeds.winners(ORDERS), "winners")
    table = lake.silver(ORDERS)
    assert table.read().isEmpty()
    batch_dfs = [
        deduplicated_df.filter(F.col("batch_no") == batch_no)
        for batch_no in feeds.batch_numbers()
    ]
    for batch_df in (*batch_dfs, batch_dfs[-1], batch_dfs[0]):
        table.upsert(batch_df)
    assert (table.version, table.row_count) == (len(batch_dfs), table.read().count())
    assert_matches_sql(lake.silver(ORDERS).read(), "silver_orders", odd_dir)


def test_quarantine_replace_preserves_other_batches(feeds, lake):
    rejected_df = rejected(feeds.judged(ORDERS), ORDERS)
    lake.quarantine.replace(rejected_df)
    lake.quarantine.replace(rejected_df.filter("batch_no = -1"), [-1, 2], ["orders"])
    assert rows(lake.quarantine.read()) == rows(rejected_df.filter("batch_no != 2"))


def test_snapshot_is_atomic_and_does_not_rewrite_closed_versions(
    feeds, lake, monkeypatch
):
    initial_df = lake.history().adopt(feeds.preserved_history()).read()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Dataset, "commit", lambda self: 1 / 0)
        lake.history().snapshot(feeds.silver(CUSTOMERS))
    assert rows(lake.history().read()) == rows(initial_df)

    lake.history().snapshot(feeds.silver(CUSTOMERS))
    closed_files = {path for path in initial_df.inputFiles() if "part=closed" in path}
    assert closed_files and closed_files < set(lake.history().read().inputFiles())
    with pytest.raises(LakeError, match="already holds"):
        lake.history().adopt(feeds.preserved_history())


def test_rerun_backfills_snapshots_missed_after_failure(
    spark, odd_dir, lake, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(HistoryTable, "snapshot", lambda *_: 1 / 0)
        histories.scd2_snapshot(spark, odd_dir, lake.root.path)
    assert lake.silver(CUSTOMERS).version > 1
    assert_matches_sql(
        histories.scd2_snapshot(spark, odd_dir, lake.root.path),
        "scd2_snapshot",
        odd_dir,
    )


def test_manually_closed_version_is_reopened_with_new_version_key(feeds, lake):
    manually_closed_df = feeds.history().withColumn(
        "valid_to", F.coalesce("valid_to", "valid_from")
    )
    history = lake.history().adopt(manually_closed_df)
    history.snapshot(feeds.silver(CUSTOMERS))
    keys = rows(history.read(), "version_key")
    assert (
        len(set(keys))
        == len(keys)
        == manually_closed_df.count() + feeds.silver(CUSTOMERS).count()
    )


def test_corrections_are_idempotent_and_preserve_previous_table_version(feeds, lake):
    corrections_df = feeds.table("customer_corrections")
    first_result = rows(
        lake.history().adopt(feeds.history()).correct(corrections_df).read()
    )
    assert rows(lake.history().correct(corrections_df).read()) == first_result
    assert rows(lake.history(1).read()) == rows(feeds.history())


def test_repair_accounts_for_every_stored_row(feeds, lake):
    history = lake.history().adopt(feeds.preserved_history()).repair()
    dropped_count = sum(copies for (copies,) in rows(history.set_aside(), "copies"))
    assert (
        history.read().count() + dropped_count
        == lake.history(1).read().count()
        == feeds.preserved_history().count()
    )


def test_unchanged_snapshot_writes_nothing(feeds, lake):
    customers_df = materialize(feeds.silver(CUSTOMERS), "customers")
    lake.history().snapshot(customers_df, silver_version=1)
    initial_size = lake.root.size()
    lake.history().snapshot(customers_df, silver_version=1)
    lake.history().snapshot(customers_df)
    assert lake.root.size() == initial_size


def test_incremental_fact_refresh_matches_full_rebuild_and_is_idempotent(
    feeds, folder, odd_dir
):
    *_, last_counts = batch_counts = gold.refresh_facts(IncrementalFacts(folder), feeds)
    version = Dataset(folder).version
    assert gold.refresh_facts(IncrementalFacts(folder), feeds) == batch_counts
    assert [batch["batch_no"] for batch in batch_counts] == feeds.batch_numbers()
    inputs = (
        feeds.silver(ORDERS),
        feeds.table("catalog_products"),
        feeds.history(),
        feeds.hot,
    )
    assert (
        IncrementalFacts(folder).refresh(last_counts["batch_no"], *inputs)
        == last_counts
    )
    with pytest.raises(BatchOutOfOrderError):
        IncrementalFacts(folder).refresh(2, *inputs)
    assert Dataset(folder).version == version
    assert_matches_sql(
        IncrementalFacts(folder).read().select(FACT_COLUMNS), "fact_orders", odd_dir
    )


def test_full_quality_gate_fails_while_silver_only_passes(feeds):
    assert len(gold.run_quality_gate(feeds, silver_only=True).require().results) == 7
    assert not gold.run_quality_gate(feeds).passed
