from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chronolake.llm import parcels

TABLES = st.lists(
    st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1
).map(lambda records: np.array(records).T)


@given(TABLES, st.integers(1, 300))
def test_sharding_preserves_records_and_colocates_equal_keys(table, num_shards):
    shards = [
        parcels.unpack(parcels.pack(shard))
        for _, shard in parcels.partition_by_shard(table, table[0], num_shards)
    ]
    assert sorted(np.concatenate(shards, axis=1).T.tolist()) == sorted(table.T.tolist())
    assert sum(len(set(shard[0])) for shard in shards) == len(set(table[0]))


def test_totals_are_independent_of_batch_size(monkeypatch):
    tables = np.random.default_rng(0).integers(-20, 20, (9, 2, 30))
    expected = Counter()
    for key, value in np.concatenate(tables, axis=1).T.tolist():
        expected[key] += value
    for batch_size in (1, 70, 1000):
        monkeypatch.setattr(parcels, "RECORDS_AT_ONCE", batch_size)
        assert dict(parcels.total(map(parcels.pack, tables), 2).T.tolist()) == dict(
            expected
        )
    assert parcels.total([], 2).shape == (2, 0)
