"""Deduplicate and resolve record versions within a batch, across batches, and against stored state.

Rows are deduplicated with ``min`` and ``max`` over structs rather than ranked in a window. Both use partial aggregation
before the shuffle, so even a key that makes up a third of a feed reaches its reducer as one row per task. The windows
in this module run over batch winners: the latest unambiguous records, at most one per key and batch. Derived columns
are excluded from shuffles and recomputed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.operators.frames import union_all
from chronolake.operators.skew import Hot, is_hot

WRITING_VERDICTS = ("new", "newer")
REFUSING_VERDICTS = ("stale", "conflict")


def get_latest_per_batch(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return the latest cleaned record per key and batch, with the group's row count in ``valid_rows``.

    ``tied`` flags an unresolvable conflict: records share the latest timestamp but have different attributes.
    """
    attributes_sql = _attributes_struct_sql(contract)
    return (
        rows.groupBy(contract.key, "batch_no")
        .agg(
            F.expr(f"max(struct(updated_at, {attributes_sql} as content)) as high"),
            F.expr(
                f"min(struct(-unix_micros(updated_at), {attributes_sql} as content)) as low"
            ),
            F.expr("count(*) as valid_rows"),
        )
        .withColumn("tied", F.expr("high.content != low.content"))
        .select(
            contract.key,
            "high.content.*",
            "high.updated_at",
            "batch_no",
            "valid_rows",
            "tied",
        )
        .withColumns(contract.derivations)
    )


def batch_winners(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return the latest cleaned record per key and batch, excluding groups whose latest records conflict."""
    return get_latest_per_batch(rows, contract).filter("not tied").drop("tied")


def get_current_state(latest_per_batch: DataFrame, contract: Contract) -> DataFrame:
    """Return each key's latest batch winner, breaking ties by earliest batch, as sequential upserts would.

    Takes the output of ``get_latest_per_batch``. ``first_batch`` is the first batch with a valid row for the key,
    whether tied or not.
    """
    version_sql = f"struct(updated_at, ~batch_no as earliness, {_attributes_struct_sql(contract)} as content)"
    return (
        latest_per_batch.groupBy(contract.key)
        .agg(
            F.expr(f"max(if(tied, null, {version_sql})) as newest"),
            F.expr("min(batch_no) as first_batch"),
        )
        .filter("newest is not null")
        .selectExpr(
            "*",
            "newest.content.*",
            "newest.updated_at",
            "~newest.earliness as batch_no",
        )
        .withColumns(contract.derivations)
        .select(*contract.columns, "batch_no", "first_batch")
    )


def compute_final_state(rows: DataFrame, contract: Contract, hot: Hot) -> DataFrame:
    """Compute ``get_current_state`` from cleaned rows, using a single shuffle for all but the ``hot`` keys."""
    return reduce_by_key_with_skew(
        rows,
        contract.key,
        hot,
        lambda df: get_current_state(get_latest_per_batch(df, contract), contract),
    )


def reduce_by_key_with_skew(
    rows: DataFrame,
    key: str,
    hot: Hot,
    reduce_fn: Callable[[DataFrame], DataFrame],
    partitions: int = 0,
) -> DataFrame:
    """Apply a reduction that handles each key independently, using a single shuffle for all but the ``hot`` keys.

    When most keys have only one or two rows, pre-aggregating them just adds a second shuffle. By default, Spark
    chooses the number of ``partitions``.
    """
    repartition_args = (partitions, key) if partitions else (key,)
    if not hot:
        return reduce_fn(rows.repartition(*repartition_args))
    is_hot_key = is_hot(key, hot)
    return reduce_fn(
        rows.filter(~is_hot_key).repartition(*repartition_args)
    ).unionByName(reduce_fn(rows.filter(is_hot_key)))


def find_conflicting_versions(rows: DataFrame, contract: Contract) -> DataFrame:
    """Find the (batch, key, timestamp) groups that contain conflicting rows, including superseded versions."""
    return (
        rows.groupBy("batch_no", *contract.field_names)
        .count()
        .groupBy("batch_no", contract.key, "updated_at")
        .agg(F.count("*").alias("variants"), F.sum("count").alias("row_count"))
        .filter("variants > 1")
    )


def deduplicate_by_key_and_time(
    rows: DataFrame, contract: Contract, *scope: str
) -> DataFrame:
    """Deduplicate cleaned rows by key, timestamp and the ``scope`` columns.

    ``valid_rows`` counts the rows in each group, and ``ambiguous`` flags groups with conflicting attributes.
    """
    attributes_sql = _attributes_struct_sql(contract)
    return (
        rows.groupBy(contract.key, *scope, "updated_at")
        .agg(
            F.expr(f"max({attributes_sql}) as high"),
            F.expr(f"min({attributes_sql}) as low"),
            F.expr("count(*) as valid_rows"),
        )
        .selectExpr(
            contract.key,
            *scope,
            "high.*",
            "updated_at",
            "valid_rows",
            "high != low as ambiguous",
        )
        .withColumns(contract.derivations)
    )


def batch_candidates(rows: DataFrame, contract: Contract) -> DataFrame:
    """Like ``get_latest_per_batch``, but flag a key ``ambiguous`` if it conflicts at any timestamp in the batch."""
    return (
        deduplicate_by_key_and_time(rows, contract, "batch_no")
        .groupBy(contract.key, "batch_no")
        .agg(
            F.expr(
                f"max(struct(updated_at, {_attributes_struct_sql(contract)} as content)) as newest"
            ),
            F.expr("bool_or(ambiguous) as ambiguous"),
            F.expr("sum(valid_rows) as valid_rows"),
        )
        .select(
            contract.key,
            "newest.content.*",
            "newest.updated_at",
            "batch_no",
            "ambiguous",
            "valid_rows",
        )
        .withColumns(contract.derivations)
    )


def compare_with_stored(
    incoming_df: DataFrame, stored_df: DataFrame, contract: Contract
) -> DataFrame:
    """Add the matching ``stored`` row as a struct and a ``verdict`` to each incoming row. Expects one row per key.

    The stored table is first semi-joined to the incoming keys. If Spark can broadcast them, the table is scanned
    without a shuffle; otherwise both joins use the table's bucketing, or share one shuffle if it is not bucketed.
    """
    matched_df = stored_df.join(
        incoming_df.select(contract.key), contract.key, "left_semi"
    ).selectExpr(
        contract.key,
        f"struct(updated_at, batch_no, {_attributes_struct_sql(contract)} as content) as stored",
    )
    return incoming_df.join(matched_df, contract.key, "left").withColumn(
        "verdict", _classify_change(contract)
    )


def compare_with_earlier_batches(
    winners: DataFrame, contract: Contract, state_filter: str = "true"
) -> DataFrame:
    """Like ``compare_with_stored``, but compare every batch with the state from earlier batches in a single pass.

    Only winners that satisfy the SQL predicate ``state_filter`` contribute to that state.
    """
    version_sql = f"if({state_filter}, struct(updated_at, ~batch_no, {_attributes_struct_sql(contract)} as content), null)"
    previous_state = F.expr(f"max({version_sql})").over(
        _earlier_batches_window(contract)
    )
    return winners.withColumn("stored", previous_state).withColumn(
        "verdict", _classify_change(contract)
    )


def written_versions(winners: DataFrame, contract: Contract) -> DataFrame:
    """Return the batch winners an upsert would write: those newer than the key's winners in all earlier batches."""
    return (
        winners.withColumn(
            "_stored_at", F.max("updated_at").over(_earlier_batches_window(contract))
        )
        .filter("_stored_at is null or updated_at > _stored_at")
        .select(*contract.columns, "batch_no")
    )


def contested(candidates: DataFrame, contract: Contract) -> DataFrame:
    """Filter ``batch_candidates`` to keys that could cause a batch rejection, whichever other batches are rejected.

    A key that is never ambiguous, stale or conflicting across all batches cannot become so in a subset of them.
    """
    is_violation = F.col("ambiguous") | F.col("verdict").isin(*REFUSING_VERDICTS)
    return (
        compare_with_earlier_batches(candidates, contract)
        .withColumn(
            "has_fault", F.bool_or(is_violation).over(Window.partitionBy(contract.key))
        )
        .filter("has_fault")
        .select(candidates.columns)
    )


def forecast_refusals(candidates: Mapping[Contract, DataFrame]) -> dict[int, str]:
    """Predict which batches a load into empty tables would reject, and why, from materialized ``batch_candidates``.

    A rejected batch cannot make a later one stale, so each iteration rejects only the earliest stale batch.
    """
    ambiguous_batches = union_all(
        df.filter("ambiguous").select("batch_no") for df in candidates.values()
    )
    rejections = {
        row.batch_no: "conflict" for row in ambiguous_batches.distinct().collect()
    }
    while True:
        not_rejected = ~F.col("batch_no").isin(list(rejections))
        verdicts = union_all(
            compare_with_earlier_batches(df.filter(not_rejected), contract).select(
                "batch_no", "verdict"
            )
            for contract, df in candidates.items()
        )
        (first_stale_batch,) = (
            verdicts.filter(F.col("verdict").isin(*REFUSING_VERDICTS))
            .agg(F.min("batch_no"))
            .first()
        )
        if first_stale_batch is None:
            return rejections
        rejections[first_stale_batch] = "stale"


def _earlier_batches_window(contract: Contract) -> WindowSpec:
    return (
        Window.partitionBy(contract.key)
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _attributes_struct_sql(contract: Contract) -> str:
    return f"struct({', '.join(name for name in contract.attributes if name in contract.field_names)})"


def _classify_change(contract: Contract) -> Column:
    return F.expr(f"""case
            when stored.updated_at is null then 'new'
            when updated_at > stored.updated_at then 'newer'
            when updated_at < stored.updated_at then 'stale'
            when {_attributes_struct_sql(contract)} = stored.content then 'replay'
            else 'conflict'
        end""")
