"""Backfill Silver from an archive of batches landed by another system.

An archive may contain many small batches, so they are validated together to avoid running Spark jobs per batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import ENTITIES
from chronolake.errors import LakeError
from chronolake.lake.catalog import refresh_catalog
from chronolake.lake.layout import Lake
from chronolake.operators import versions
from chronolake.operators.cleaning import filter_valid_rows, validate_rows, rejected
from chronolake.operators.frames import multiset_difference, union_entities, union_all
from chronolake.operators.ordered import with_running_total
from chronolake.parallel import run_concurrently, map_concurrently
from chronolake.scratch import materialize
from chronolake.sources.archive import read_records, verify_archive

_COUNT_COLUMNS = ("input_rows", "rejected", "accepted_unique", "inserted", "updated")


def load_archive(lake: Lake, archive_df: DataFrame) -> DataFrame:
    """Load an archive in batch ID order into a lake that has not processed any batches of its own.

    Returns each batch's status and counts per entity. A batch is ``unverified`` if it fails manifest verification,
    and the usual ``conflict`` and ``stale`` rejections apply. The load is idempotent: reloading the same archive
    changes no rows and returns the same report.
    """
    spark = lake.spark
    with lake.lock():
        if lake.ledger().entries:
            raise LakeError(
                "an archive can only be loaded before the lake's own batches"
            )
        batches = _assign_batch_numbers(verify_archive(archive_df))
        verified_batches = batches.filter("status = 'ok'").select(
            "batch_id", "batch_no"
        )

        def validate_entity(contract: Contract) -> DataFrame:
            return materialize(
                validate_rows(
                    read_records(archive_df, contract, verified_batches), contract
                ),
                "judged",
            )

        def deduplicate_entity(contract: Contract) -> DataFrame:
            return materialize(
                versions.batch_candidates(
                    filter_valid_rows(validated[contract], contract), contract
                ),
                "candidates",
            )

        validated = map_concurrently(spark, ENTITIES, validate_entity)
        candidates = map_concurrently(spark, ENTITIES, deduplicate_entity)
        conflicts = union_all(
            df.filter("ambiguous").select("batch_no") for df in candidates.values()
        ).distinct()
        compared, stale = _compare_applied_batches(candidates, conflicts)

        def upsert(contract: Contract) -> None:
            state = versions.get_current_state(
                compared[contract].withColumn("tied", F.lit(False)), contract
            )
            lake.silver(contract).upsert(materialize(state, "state"))

        rejects = union_all(
            rejected(df, contract) for contract, df in validated.items()
        )
        quarantine = partial(
            lake.quarantine.replace,
            rejects,
            range(-batches.count(), 0),
            [c.name for c in ENTITIES],
        )
        run_concurrently(
            spark, quarantine, lambda: map_concurrently(spark, ENTITIES, upsert)
        )
        refresh_catalog(lake)

    rejected_batches = conflicts.selectExpr("*", "'conflict' as refusal").union(
        stale.selectExpr("*", "'stale'")
    )
    flags = union_entities(
        ENTITIES,
        lambda c: _build_count_flags(batches, validated[c], candidates[c], compared[c]),
    )
    return _build_report(batches.join(rejected_batches, "batch_no", "left"), flags)


def _assign_batch_numbers(batches: DataFrame) -> DataFrame:
    """Number batches in ID order ending at -1, reserving positive numbers for batches loaded after the archive."""
    ranked = with_running_total(
        materialize(batches.withColumn("one", F.lit(1)), "batches"),
        "one",
        "batch_id",
        "one",
    )
    return materialize(
        ranked.selectExpr(
            "batch_id", "status", "running_total - grand_total - 1 as batch_no"
        ),
        "order",
    )


def _compare_applied_batches(
    candidates: Mapping[Contract, DataFrame], conflicts: DataFrame
) -> tuple[dict[Contract, DataFrame], DataFrame]:
    """Return the applied batches' candidate rows with their ``verdict`` column, and the stale batch numbers.

    Only an applied batch can make a later one stale, so this iterates to a fixed point, comparing all batches with
    those considered applied in the previous pass. The longest chain of dependent rejections sets the number of passes.
    """
    stale = conflicts.limit(0)
    while True:
        excluded = stale.withColumn("out", F.lit(True))
        compared = {
            contract: versions.compare_with_earlier_batches(
                df.join(conflicts, "batch_no", "left_anti").join(
                    excluded, "batch_no", "left"
                ),
                contract,
                "out is null",
            )
            for contract, df in candidates.items()
        }
        stale_dfs = (
            df.filter(F.col("verdict").isin(*versions.REFUSING_VERDICTS))
            for df in compared.values()
        )
        previous = stale
        stale = materialize(
            union_all(df.select("batch_no") for df in stale_dfs).distinct(), "stale"
        )
        if multiset_difference(previous, stale).isEmpty():
            return {
                contract: df.filter("out is null") for contract, df in compared.items()
            }, stale


def _build_count_flags(
    batches: DataFrame, validated: DataFrame, candidates: DataFrame, compared: DataFrame
) -> DataFrame:
    """Return a row for each batch, record and key of an entity, flagging the counts it contributes to."""
    return union_all(
        [
            batches.select("batch_no"),
            validated.selectExpr(
                "batch_no", "true as input_rows", "not is_valid as rejected"
            ),
            candidates.selectExpr("batch_no", "true as accepted_unique"),
            compared.selectExpr(
                "batch_no",
                "verdict = 'new' as inserted",
                "verdict = 'newer' as updated",
            ),
        ]
    )


def _build_report(batches: DataFrame, flags: DataFrame) -> DataFrame:
    counts = flags.groupBy("entity", "batch_no").agg(
        *(F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
    )
    counts = with_running_total(
        materialize(counts, "counts"), "entity", "batch_no", "inserted"
    )
    is_verified = F.col("status") == "ok"
    status = F.when(is_verified, F.coalesce("refusal", F.lit("applied"))).otherwise(
        "unverified"
    )
    verified_counts = {
        name: F.when(is_verified, F.col(name)) for name in _COUNT_COLUMNS[:3]
    }
    report = batches.join(counts, "batch_no").withColumns(
        {"status": status, **verified_counts}
    )
    return report.select(
        "batch_id",
        "entity",
        "status",
        *_COUNT_COLUMNS,
        F.col("running_total").alias("silver_rows"),
    )
