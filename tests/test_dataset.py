from concurrent.futures import ThreadPoolExecutor

import pytest

from chronolake.errors import ConcurrentWriteError, LakeError, LockTimeoutError
from chronolake.lake.dataset import Dataset
from chronolake.lake.journal import Journal
from chronolake.lake.lock import RunLock
from tests.support import make_df, rows


def test_writes_become_visible_atomically_on_commit(spark, folder):
    writer = Dataset(folder)
    writer.replace("left", spark.range(2))
    writer.append("right", spark.range(3))
    assert Dataset(folder).read("left", "id bigint").isEmpty()
    with pytest.raises(LakeError, match="no table right"):
        Dataset(folder).read("right")

    writer.commit()
    assert [Dataset(folder).read(table).count() for table in ("left", "right")] == [
        2,
        3,
    ]


def test_second_concurrent_commit_fails(spark, folder):
    first_writer = Dataset(folder)
    second_writer = Dataset(folder)
    first_writer.replace("table", spark.range(1))
    second_writer.replace("table", spark.range(2))
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
    assert Dataset(folder).read("table").count() == 1


def test_upsert_inserts_updates_rebuckets_and_can_be_rolled_back(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("chronolake.lake.buckets.MOST_ROWS_PER_BUCKET", 5)
    dataset = Dataset(folder)
    dataset.upsert(
        "table",
        make_df(spark, [("a", 1), ("b", 2), ("c", 2), ("d", 3)], "key string, day int"),
        "key",
        4,
    )
    before_df = dataset.commit().read("table")
    changes_df = make_df(
        spark, [("b", 4), ("c", 1), ("d", 4), ("e", 4)], "key string, day int"
    )
    dataset.upsert("table", changes_df, "key", 4, replaces="new.day > old.day")
    after_df = dataset.commit().read("table")

    assert rows(after_df) == [("a", 1), ("b", 4), ("c", 2), ("d", 4), ("e", 4)]
    assert (len(before_df.inputFiles()), len(after_df.inputFiles())) == (1, 2)
    assert rows(Dataset(folder).restore(1).read("table")) == rows(before_df)
    assert rows(Dataset(folder, 2).read("table")) == rows(after_df)


def test_journal_finds_latest_entry(folder):
    journal = Journal(folder)
    for number in range(20):
        assert journal.last_number() == number
        journal.write(number + 1, {"number": number + 1})
    assert journal.read(20) == {"number": 20}


def test_concurrent_file_creation_succeeds_exactly_once(folder):
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda caller_id: folder.create_json("claim.json", caller_id), range(16)
            )
        )
    assert created.count(True) == 1
    assert folder.read_json("claim.json") == created.index(True)
    assert folder.names() == ["claim.json"]


def test_lock_is_exclusive_and_released_on_error(folder):
    with pytest.raises(LockTimeoutError), RunLock(folder), RunLock(
        folder, wait_seconds=0
    ):
        pytest.fail("two callers hold the lock")
    with RunLock(folder, wait_seconds=0) as lock:
        lock.renew()


def test_heartbeat_extends_lock_beyond_initial_lease(folder, monkeypatch):
    monkeypatch.setattr("chronolake.lake.lock._HEARTBEAT_SECONDS", 0.2)
    with RunLock(folder, lease_seconds=3), pytest.raises(LockTimeoutError), RunLock(
        folder, wait_seconds=4
    ):
        pytest.fail("two callers hold the lock")


def test_expired_lease_is_taken_over_and_previous_holder_cannot_renew(folder):
    expired_lock = RunLock(folder, lease_seconds=0).__enter__()
    with RunLock(folder, wait_seconds=0) as new_lock:
        with pytest.raises(ConcurrentWriteError):
            expired_lock.renew()
        expired_lock.__exit__()
        new_lock.renew()
