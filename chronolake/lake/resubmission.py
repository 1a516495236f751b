"""Load corrections for quarantined rows and record which rejects they resolve."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import ENTITIES
from chronolake.functions.records import (
    canonical_json,
    content_digest,
    fingerprint,
    first_matching_name,
)
from chronolake.lake.catalog import refresh_catalog
from chronolake.lake.dataset import Dataset
from chronolake.lake.layout import Lake
from chronolake.lake.ledger import Stage
from chronolake.lake.runs import take_snapshot
from chronolake.operators import versions
from chronolake.operators.cleaning import (
    filter_valid_rows,
    clean,
    validate_rows,
    rejected,
)
from chronolake.operators.frames import union_all
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.parallel import run_concurrently, map_concurrently
from chronolake.scratch import materialize, scratch

_RESOLVED_OUTCOMES = ("superseded", "replay", "inserted", "updated")


class ResubmissionResult(NamedTuple):
    """The ``outcomes`` of all rejects, with their raw records, and the ``unmatched`` resubmissions."""

    outcomes: DataFrame
    unmatched: DataFrame


def resubmit(lake: Lake, resubmissions: DataFrame) -> ResubmissionResult:
    """Ingest the latest correction for each reject as a batch, and upsert the valid, non-conflicting ones.

    A resubmission matches the rejects with the same ``entity`` and ``batch_no`` whose raw record equals its
    ``original``. Rows are validated individually, so an invalid correction does not block the others. Gold is updated
    by the next batch or rerun.

    The batch id is derived from the content and its number is lower than all others, so it does not affect queue order.
    Outcomes are persisted before any table changes, which makes the job idempotent: retrying with the same
    resubmissions resumes an interrupted run and returns the same result.
    """
    json_lines = resubmissions.select(F.to_json(F.struct("*")).alias("line"))
    batch_id = f"resubmitted_{json_lines.agg(content_digest('line')).first()[0][:16]}"
    with lake.lock(), scratch(lake.spark):
        ledger = lake.ledger()
        job_dataset = Dataset(lake.job_folder(batch_id))
        if not ledger.last(Stage.CHECKED, batch_id=batch_id, status="resubmitted"):
            ledger.require(Stage.SNAPSHOT, before=batch_id)
            if not job_dataset.version:
                _validate_resubmissions(lake, resubmissions, job_dataset)
            # The first entry prevents the queue from picking up the ingested batch if this job is interrupted.
            ledger.record(
                batch_id, Stage.CHECKED, batch_no=None, status="resubmitting", counts={}
            )
            _load(
                lake,
                batch_id,
                job_dataset.read("corrections"),
                job_dataset.notes["batch_no"],
            )
            ledger.record(
                batch_id, Stage.CHECKED, batch_no=None, status="resubmitted", counts={}
            )
    return ResubmissionResult(
        job_dataset.read("outcomes"), job_dataset.read("unmatched")
    )


def _validate_resubmissions(
    lake: Lake, resubmissions: DataFrame, job_dataset: Dataset
) -> None:
    def canonicalize(col_name: str) -> Column:
        cases = (
            F.when(
                F.col("entity") == entity.name,
                canonical_json(entity.field_names, col_name),
            )
            for entity in ENTITIES
        )
        return F.coalesce(*cases)

    reject_key = fingerprint("entity", "batch_no", "raw_record")
    rejects = lake.quarantine.read().withColumn("reject", reject_key)
    candidates = resubmissions.withColumns(
        {"raw_record": canonicalize("original"), "record": canonicalize("corrected")}
    )
    candidates = materialize(candidates.withColumn("reject", reject_key), "offers")
    known_keys = rejects.select("reject").distinct()
    latest = candidates.groupBy("reject").agg(
        F.max(F.struct("resubmission_id", "entity", "record")).alias("newest")
    )
    latest = materialize(
        latest.join(known_keys, "reject", "left_semi").select("reject", "newest.*"),
        "counting",
    )
    silver_dfs = {contract: lake.silver(contract).read() for contract in ENTITIES}
    classified = map_concurrently(
        lake.spark,
        ENTITIES,
        lambda contract: _classify_corrections(latest, silver_dfs[contract], contract),
    )
    corrections = job_dataset.replace(
        "corrections", union_all(classified.values())
    ).drop("entity", "record")

    outcomes = lookup(
        rejects, corrections, "reject", hot=find_hot_keys(rejects, "reject")["reject"]
    )
    outcomes = outcomes.fillna({"outcome": "open"}).withColumn(
        "settled", F.col("outcome").isin(*_RESOLVED_OUTCOMES)
    )
    batch_nos = union_all(
        df.select("batch_no") for df in (rejects, *silver_dfs.values())
    )
    unmatched = candidates.join(known_keys, "reject", "left_anti").select(
        resubmissions.columns
    )
    (min_batch_no,), *_ = run_concurrently(
        lake.spark,
        batch_nos.agg(F.least(F.min("batch_no"), F.lit(0))).first,
        lambda: job_dataset.replace("outcomes", outcomes.drop("reject")),
        lambda: job_dataset.replace("unmatched", lake.suppressions.screen(unmatched)),
    )
    job_dataset.commit(batch_no=min_batch_no - 1)


def _classify_corrections(
    corrections: DataFrame, silver_df: DataFrame, contract: Contract
) -> DataFrame:
    """Classify an entity's corrections by comparing them with the stored row and other corrections for the same key."""
    validated = materialize(
        validate_rows(
            _to_raw_rows(corrections, contract, 0), contract, *corrections.columns
        ),
        "judged",
    )
    latest = versions.compare_with_stored(
        versions.get_latest_per_batch(filter_valid_rows(validated, contract), contract),
        silver_df,
        contract,
    )
    should_write = ~F.col("tied") & F.col("verdict").isin(*versions.WRITING_VERDICTS)
    key_status = latest.select(
        contract.key,
        "tied",
        "verdict",
        F.greatest("updated_at", "stored.updated_at").alias("newest_at"),
        F.when(should_write, F.col("updated_at"))
        .otherwise(F.col("stored.updated_at"))
        .alias("kept_at"),
    )
    outcome = first_matching_name(
        {
            "invalid": ~F.col("is_valid"),
            "superseded": F.expr("updated_at < newest_at"),
            "conflict": F.expr("tied or verdict = 'conflict'"),
            "replay": F.expr("verdict = 'replay'"),
            "inserted": F.expr("verdict = 'new'"),
            "updated": F.expr("verdict = 'newer'"),
        }
    )
    compared = lookup(
        validated,
        key_status,
        contract.key,
        hot=find_hot_keys(validated, contract.key)[contract.key],
    )
    silver_updated_at = F.when(outcome.isin(*_RESOLVED_OUTCOMES), F.col("kept_at"))
    return compared.select(
        *corrections.columns,
        outcome.alias("outcome"),
        silver_updated_at.alias("silver_updated_at"),
    )


def _load(lake: Lake, batch_id: str, corrections: DataFrame, batch_no: int) -> None:
    raw_dfs = {
        contract: _to_raw_rows(corrections, contract, batch_no) for contract in ENTITIES
    }
    lake.bronze.land(batch_id, {contract.name: df for contract, df in raw_dfs.items()})
    lake.quarantine.replace(
        union_all(
            rejected(validate_rows(df, contract), contract)
            for contract, df in raw_dfs.items()
        )
    )

    def upsert(contract: Contract) -> None:
        changes = clean(
            raw_dfs[contract].filter(F.col("outcome").isin("inserted", "updated")),
            contract,
        )
        lake.silver(contract).upsert(materialize(changes.distinct(), "corrected"))

    map_concurrently(lake.spark, ENTITIES, upsert)
    take_snapshot(lake)
    refresh_catalog(lake)


def _to_raw_rows(
    corrections: DataFrame, contract: Contract, batch_no: int
) -> DataFrame:
    entity_df = corrections.filter(F.col("entity") == contract.name)
    parsed = entity_df.withColumns(
        {
            "raw": F.from_json("record", contract.text_schema),
            "batch_no": F.lit(batch_no),
        }
    )
    return parsed.select(
        *corrections.columns, "raw.*", F.col("batch_no").cast("bigint")
    )
