"""Output helpers. Plans write under the caller's ``root``, which defaults to a new directory in shared storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chronolake.folders import Folder
from chronolake.lake.catalog import refresh_catalog
from chronolake.lake.dataset import Dataset
from chronolake.lake.layout import Lake
from chronolake.scratch import scratch, work_dir


def open_lake(spark: SparkSession, root: str | None = None) -> Lake:
    """Open the lake at ``root``, or a new empty lake if omitted, with gzip compression for Bronze writes."""
    return Lake(spark, root or work_dir(spark, "lake"), gzip_bronze=True)


def job_folder(spark: SparkSession, job_name: str, root: str | None = None) -> Folder:
    """Return the output folder for a job that runs outside the batch pipeline."""
    return open_lake(spark, root).job_folder(job_name)


def lake_job(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a plan that returns stored output so that its scratch data is deleted and the catalog refreshed afterwards."""

    @wraps(plan)
    def wrapper(
        spark: SparkSession, data_dir: str, root: str | None = None
    ) -> DataFrame:
        with scratch(spark):
            result = plan(spark, data_dir, root)
        refresh_catalog(open_lake(spark, root))
        return result

    return wrapper


def publish(table_name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite a table, register it for SQL queries and return the stored data."""
    lake = open_lake(df.sparkSession, root)
    dataset = Dataset(lake.job_folder(table_name))
    stored_df = dataset.replace(table_name, df)
    dataset.commit().register_views()
    refresh_catalog(lake)
    return stored_df
