import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chronolake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    compute_shard,
    write_shards,
)
from tests.llm.corpora import documents, get_executed_plan
from tests.support import make_df, rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = sorted(
        [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
        ]
    )
    result = make_df(spark, [(key,) for key in keys], "key bigint").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert rows(result) == [(key, reference_jump_hash(key, shards)) for key in keys]


def test_resharding_is_balanced_and_only_moves_rows_to_new_shards(spark):
    ids = spark.range(20_000).toDF("doc_id")
    assignments = rows(
        ids.select("doc_id", compute_shard("doc_id", 8), compute_shard("doc_id", 10))
    )
    moved = [
        (doc_id, new_shard)
        for doc_id, old_shard, new_shard in assignments
        if old_shard != new_shard
    ]
    assert rows(find_rows_to_move(ids, 8, 10)) == moved
    assert {new_shard for _, new_shard in moved} == {8, 9}
    assert all(
        1850 < size < 2150
        for size in Counter(new_shard for *_, new_shard in assignments).values()
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, setting):
    ids = spark.range(3000).toDF("doc_id")
    assignments = rows(assign_shards(ids, 3), "shard", "slot", "doc_id")
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]
    setting("spark.sql.shuffle.partitions", "37")
    assert (
        rows(assign_shards(ids.repartition(5), 3), "shard", "slot", "doc_id")
        == assignments
    )


def test_assigns_edge_case_rows_without_python_udfs(spark):
    docs = documents(
        spark, [(1, None), (1, None), (None, ""), (None, "x" * 2_000_000), (2, "text")]
    )
    sharded_df = assign_shards(docs, 1)
    assert sharded_df.columns == docs.columns
    assert rows(sharded_df, "shard", "slot") == [(0, slot) for slot in range(5)]
    assert not any(
        term in get_executed_plan(sharded_df)
        for term in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    assert rows(assign_shards(documents(spark, []), 4)) == []


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(200)]).select("doc_id", "text")
    write_shards(docs, str(tmp_path / "shards"), 4)
    columns = ("doc_id", "text", "shard", "slot")
    assert rows(spark.read.parquet(str(tmp_path / "shards")), *columns) == rows(
        assign_shards(docs, 4), *columns
    )
