"""Maintain SCD Type 2 customer history from a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chronolake.entities import CUSTOMERS
from chronolake.folders import Folder
from chronolake.functions.records import is_distinct_from
from chronolake.lake.dataset import Dataset
from chronolake.operators.cleaning import clean
from chronolake.operators.frames import union_all
from chronolake.operators.history import event_history
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.parallel import run_concurrently
from chronolake.scratch import materialize
from chronolake.streaming.increments import create_microbatch_writer

_VERSION_KEY_COLUMNS = [CUSTOMERS.key, "valid_from"]
_VERSION_VALUE_COLUMNS = [*CUSTOMERS.attributes, "valid_to", "version_key"]
_REVISIONS_SCHEMA = (
    f"{CUSTOMERS.key} string, valid_from timestamp, revision int, "
    f"version struct<{CUSTOMERS.schema(CUSTOMERS.attributes)}, valid_to timestamp, version_key string>"
)


def read_history(tables: Dataset) -> DataFrame:
    """Read the customer versions written by ``maintain_history``."""
    return _get_latest_revisions(tables.read("revisions", _REVISIONS_SCHEMA))


def maintain_history(raw: DataFrame, folder: Folder) -> DataStreamWriter:
    """Maintain each customer's full version history, quarantining conflicting rows in ``ambiguous``.

    A customer's history is rebuilt from the version preceding their earliest row in the micro-batch. This splits
    validity intervals for late-arriving versions and retracts conflicting ones. Only changed versions are appended to
    ``revisions``, with retractions written as null tombstones.
    """
    key = CUSTOMERS.key

    def process_microbatch(microbatch: DataFrame, tables: Dataset) -> None:
        updates = materialize(microbatch.distinct(), "arrived")
        earliest_updates = updates.groupBy(key).agg(
            F.min("updated_at").alias("earliest")
        )

        def read_affected_customers(table: str, schema: str) -> DataFrame:
            stored = tables.read(table, schema)
            return lookup(
                stored, earliest_updates, key, hot=find_hot_keys(stored, key)[key]
            ).filter("earliest is not null")

        old_history = _get_latest_revisions(
            read_affected_customers("revisions", _REVISIONS_SCHEMA), "earliest"
        )
        old_history = materialize(
            old_history.filter("valid_to is null or valid_to >= earliest"), "affected"
        )
        quarantined = read_affected_customers("ambiguous", CUSTOMERS.schema()).filter(
            "updated_at >= earliest"
        )
        events = union_all(
            [
                updates,
                quarantined,
                old_history.withColumnRenamed("valid_from", "updated_at"),
            ]
        )
        new_history, ambiguous = event_history(
            events.select(CUSTOMERS.columns), CUSTOMERS
        )

        old, new = (
            df.select(*_VERSION_KEY_COLUMNS, F.struct(*_VERSION_VALUE_COLUMNS))
            for df in (old_history, new_history)
        )
        joined = new.toDF(*_VERSION_KEY_COLUMNS, "version").join(
            old.toDF(*_VERSION_KEY_COLUMNS, "old"), _VERSION_KEY_COLUMNS, "full"
        )
        revision = F.lit(tables.version).alias("revision")
        changed_versions = joined.filter(is_distinct_from("version", "old")).select(
            *_VERSION_KEY_COLUMNS, revision, "version"
        )
        run_concurrently(
            updates.sparkSession,
            lambda: tables.append("revisions", changed_versions),
            lambda: tables.append(
                "ambiguous", ambiguous.subtract(quarantined.select(CUSTOMERS.columns))
            ),
        )

    return create_microbatch_writer(
        clean(raw, CUSTOMERS).select(CUSTOMERS.columns), folder, process_microbatch
    )


def _get_latest_revisions(revisions: DataFrame, *extra_cols: str) -> DataFrame:
    latest = revisions.groupBy(*_VERSION_KEY_COLUMNS, *extra_cols).agg(
        F.max_by("version", "revision").alias("version")
    )
    return latest.filter("version is not null").select(
        *_VERSION_KEY_COLUMNS, *extra_cols, "version.*"
    )
