"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every batch uses the same few hundred generated classes; the default cache size would force recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression multiplies the calls needed to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings. Results do not depend on these defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("chronolake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if the setting is not numeric."""
    conf_value = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(conf_value)
        if conf_value.isdigit()
        else spark.sparkContext.defaultParallelism
    )
