from unittest.mock import MagicMock

import pytest

from chronolake.errors import LakeError
from chronolake.folders import Folder
from chronolake.parallel import run_concurrently, run_pipelined
from chronolake.scratch import materialize, scratch, shared_dir


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = MagicMock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        shared_dir(cluster_spark)


def test_local_session_gets_stable_shared_dir_without_setting_checkpoint_dir():
    local_spark = MagicMock()
    local_spark.sparkContext.master = "local[2]"
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    assert shared_dir(local_spark) == shared_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_removes_only_files_written_within_its_context(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with scratch(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(outer_df, "passing"))
        assert temp_df.count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in outer_df.inputFiles()[0]
    assert outer_df.count() == 3
    assert not Folder(spark, temp_df.inputFiles()[0]).exists()


def test_run_pipelined_preserves_order_and_stops_on_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_pipelined(spark, [1, 2, 0, 4], lambda item: 4 // item, results.append)
    assert results == [4, 2]
