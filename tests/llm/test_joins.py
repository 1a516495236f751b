import numpy as np
import pytest

from chronolake.folders import Folder
from chronolake.llm import joins
from chronolake.llm.components import union_sets
from chronolake.llm.staging import staged
from chronolake.llm.tasks import map_chunks
from chronolake.scratch import materialize, shared_dir
from tests.llm.corpora import reference_components
from tests.support import rows


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) as key")


def test_salting_distributes_hot_key_evenly(skewed):
    salt_counts = joins.compute_salt_counts(
        skewed.groupBy("key").count(), "key", "count"
    )
    bucket_sizes = rows(
        joins.add_salt(skewed, salt_counts, "key", "id").groupBy("key", "lane").count(),
        "count",
    )
    assert bucket_sizes[-1][0] < 1.2 * joins.ROWS_PER_LANE


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-1, 500).selectExpr("id as key", "id * 2 as value")
    assert rows(joins.salted_join(skewed, lookup_df, "key", "id", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_map_chunks_rebatches_to_requested_size(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    for chunk_size, expected in ((70, [30, 70]), (25, [25] * 4)):
        sizes_df = map_chunks(
            spark.range(0, 100, 1, 1),
            "rows int",
            lambda chunk: [[len(chunk)]],
            by=None,
            size=chunk_size,
        )
        assert [count for (count,) in rows(sizes_df)] == expected


def test_union_sets_finds_connected_components():
    edges = np.random.default_rng(1).integers(0, 500, (400, 2))
    assert dict(
        enumerate(union_sets(np.arange(500), *edges.T))
    ) == reference_components(range(500), edges.tolist())


def test_staged_operator_cleans_up_intermediate_data(spark):
    @staged
    def doubled(df):
        return materialize(df, "step").selectExpr("id * 2 as id")

    shared_folder = Folder(spark, shared_dir(spark))
    existing_names = set(shared_folder.names())
    assert rows(doubled(spark.range(2))) == [(0,), (2,)]
    assert [
        name.split("-")[0] for name in set(shared_folder.names()) - existing_names
    ] == ["doubled"]
