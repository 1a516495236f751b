"""SCD Type 2 history: each key has versions with half-open validity intervals, and the latest is open-ended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.functions.records import is_distinct_from
from chronolake.operators.frames import multiset_difference, union_all
from chronolake.operators.ordered import with_next_value, with_running_total
from chronolake.operators.skew import NONE_HOT, Hot, lookup
from chronolake.operators.versions import deduplicate_by_key_and_time, written_versions
from chronolake.scratch import materialize


def version_key(
    key: str, start_col: str = "valid_from", reissue: Column | None = None
) -> Column:
    """Derive a deterministic surrogate key from a version's business key and start time.

    ``reissue`` is a number that distinguishes a version from earlier ones with the same start time.
    """
    return F.sha2(
        F.concat_ws(
            "|", F.unix_micros(start_col), F.lit(0) if reissue is None else reissue, key
        ),
        256,
    )


def snapshot_history(winners: DataFrame, contract: Contract) -> DataFrame:
    """Compute, in one pass, the history that applying a snapshot after each batch would produce.

    A key has at most one version per batch, which bounds the window size here and the fan-out of downstream joins.
    """
    batch_window = Window.partitionBy(contract.key).orderBy("batch_no")
    return written_versions(winners, contract).select(
        version_key(contract.key, "updated_at").alias("version_key"),
        contract.key,
        *contract.attributes,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(batch_window).alias("valid_to"),
        F.col("batch_no").alias("opened_by"),
        F.lead("batch_no").over(batch_window).alias("closed_by"),
    )


def get_history_as_of_batch(history: DataFrame, batch_no: int) -> DataFrame:
    """Return a snapshot history as of the end of the given batch."""
    is_closed = F.col("closed_by") <= batch_no
    return history.filter(F.col("opened_by") <= batch_no).withColumns(
        {name: F.when(is_closed, F.col(name)) for name in ("valid_to", "closed_by")}
    )


def apply_snapshot_fast(
    open_versions: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Compute the result of ``apply_snapshot`` with a single join, for a history built only from snapshots.

    Such a history has one open version per key, and no closed version that starts later.
    """
    key = contract.key
    new_versions = union_all(
        [open_versions.limit(0), _build_open_versions(current, contract)]
    )
    old, new = (
        df.select(key, F.struct(*open_versions.columns))
        for df in (open_versions, new_versions)
    )
    closed = (
        F.col("old")
        .withField("valid_to", F.col("new.valid_from"))
        .withField("closed_by", F.col("new.opened_by"))
    )
    output_rows = F.when(
        F.expr("old.valid_from < new.valid_from"), F.array(closed, "new")
    )
    joined = old.toDF(key, "old").join(new.toDF(key, "new"), key, "full")
    return joined.select(
        F.inline(output_rows.otherwise(F.array(F.coalesce("old", "new"))))
    )


def find_snapshot_changes(
    open_versions: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Return the current-state rows for which a snapshot would open or close a version."""
    earliest_open = open_versions.groupBy(contract.key).agg(
        F.min("valid_from").alias("valid_from")
    )
    return current.join(earliest_open, contract.key, "left").filter(
        "valid_from is null or valid_from < updated_at"
    )


def apply_snapshot(
    history: DataFrame, current: DataFrame, contract: Contract, hot: Hot = NONE_HOT
) -> DataFrame:
    """Apply a snapshot of the current state, and return the rows that replace the history's open versions.

    An open version is closed when its key's current row is newer, and any key left without an open version gets a new
    one. Only timestamps are compared, and a key missing from ``current`` stays open. Previously closed versions are
    immutable and are not returned. The history may be corrupt; it is not repaired.
    """
    key = contract.key
    is_open = F.isnull("valid_to")
    superseded = F.col("valid_from") < F.col("updated_at")
    existing = lookup(
        history.filter(is_open),
        current.select(key, "updated_at", "batch_no"),
        key,
        hot=hot,
    ).withColumns(
        {
            "valid_to": F.when(superseded, F.col("updated_at")),
            "closed_by": F.when(superseded, F.col("batch_no")),
        }
    )

    key_stats = history.groupBy(key).agg(
        F.max(F.when(is_open, F.col("valid_from"))).alias("_open_from"),
        F.max("valid_from").alias("_last_from"),
        F.count("*").alias("_versions"),
    )
    reissue = F.when(
        F.col("_last_from") >= F.col("updated_at"), F.col("_versions")
    ).otherwise(0)
    inserts = current.join(key_stats, key, "left").filter(
        "_open_from is null or _open_from < updated_at"
    )
    return union_all(
        [
            existing.select(history.columns),
            _build_open_versions(inserts, contract, reissue),
        ]
    )


def _build_open_versions(
    current: DataFrame, contract: Contract, reissue: Column | None = None
) -> DataFrame:
    return current.select(
        version_key(contract.key, "updated_at", reissue).alias("version_key"),
        contract.key,
        *contract.attributes,
        F.col("updated_at").alias("valid_from"),
        F.col("batch_no").alias("opened_by"),
    )


def close_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Set ``valid_to`` to the key's next ``valid_from``. Input must be materialized and unique on key and start."""
    return with_next_value(versions, key, "valid_from", "valid_to")


def event_history(events: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Build a history from every version in the cleaned events, and return it with the distinct ambiguous rows.

    Conflicting rows with the same key and timestamp cannot be ordered, so none of them becomes a version.
    """
    join_keys = [contract.key, "updated_at"]
    deduplicated = materialize(
        deduplicate_by_key_and_time(events, contract), "instants"
    )
    versions = deduplicated.filter("not ambiguous").select(
        contract.key, *contract.attributes, "updated_at"
    )
    ambiguous = (
        events.select(contract.columns)
        .distinct()
        .join(deduplicated.filter("ambiguous"), join_keys, "left_semi")
    )
    history = close_intervals(
        versions.withColumnRenamed("updated_at", "valid_from"), contract.key
    )
    return history.withColumn(
        "version_key", version_key(contract.key)
    ), ambiguous.select(contract.columns)


def apply_corrections(
    history: DataFrame, corrections: DataFrame, contract: Contract
) -> DataFrame:
    """Upsert backdated versions into a history, matching on key and start time.

    ``corrections`` are cleaned rows with a ``correction_id``; the highest ID takes precedence per key and timestamp.
    """
    key = contract.key
    versions = union_all(
        [history, corrections.withColumnRenamed("updated_at", "valid_from")]
    )
    deduplicated = (
        versions.groupBy(key, "valid_from")
        .agg(
            F.max(F.struct("correction_id", *contract.attributes)).alias("kept"),
            F.max("version_key").alias("_key"),
        )
        .select(
            F.coalesce("_key", version_key(key)).alias("version_key"),
            key,
            "kept.*",
            "valid_from",
        )
    )
    return close_intervals(materialize(deduplicated, "corrected-versions"), key)


def rebuild_intervals(
    history: DataFrame, contract: Contract
) -> tuple[DataFrame, DataFrame]:
    """Rebuild a corrupt history with contiguous intervals and new version keys, and return it with the dropped rows.

    Rows are deduplicated on key and start time, keeping the greatest by version key and attributes. ``repaired`` flags
    versions that had duplicates or whose ``valid_to`` changed. Rows with a null key are also dropped. Each distinct
    dropped row is returned once, with its count in ``copies``.
    """
    key = contract.key
    history = history.select(
        "version_key", key, *contract.attributes, "valid_from", "valid_to"
    )
    deduplicated = materialize(
        history.filter(F.isnotnull(key))
        .groupBy(key, "valid_from")
        .agg(
            F.max(F.struct("version_key", *contract.attributes, "valid_to")).alias(
                "kept"
            ),
            F.count("*").alias("_rows"),
        )
        .select(key, "valid_from", "kept.*", "_rows"),
        "version-starts",
    )
    rebuilt = (
        close_intervals(deduplicated.withColumnRenamed("valid_to", "_stored_to"), key)
        .withColumn("version_key", version_key(key))
        .select(
            *history.columns,
            ((F.col("_rows") > 1) | is_distinct_from("valid_to", "_stored_to")).alias(
                "repaired"
            ),
        )
    )
    return rebuilt, multiset_difference(
        history, deduplicated.select(history.columns)
    ).withColumnRenamed("surplus", "copies")


def find_history_gaps(history: DataFrame, key: str) -> DataFrame:
    """Return the maximal intervals not covered by any version, from each key's earliest ``valid_from`` onwards.

    The history may be arbitrarily corrupt. A sweep line over the interval bounds counts active versions, so a hot key's
    long timeline is sliced like any other running total. An open-ended gap has a null ``valid_to``.
    """
    keyed = history.filter(F.isnotnull(key))
    valid_intervals = keyed.filter("valid_to is null or valid_from < valid_to")
    deltas = union_all(
        [
            keyed.groupBy(key).agg(
                F.min("valid_from").alias("valid_from"), F.lit(0).alias("change")
            ),
            valid_intervals.selectExpr(key, "valid_from", "1 as change"),
            valid_intervals.filter("valid_to is not null").selectExpr(
                key, "valid_to as valid_from", "-1 as change"
            ),
        ]
    )
    bounds = deltas.groupBy(key, "valid_from").agg(
        F.expr("sum(change) as net"), F.expr("any(change = 0) as first")
    )
    coverage = with_running_total(
        materialize(bounds.filter("first or net != 0"), "bounds"),
        key,
        "valid_from",
        "net",
    )
    gap_bounds = coverage.filter("running_total = 0 or running_total = net").select(
        key, "valid_from", "running_total"
    )
    return (
        close_intervals(materialize(gap_bounds, "edges"), key)
        .filter("running_total = 0")
        .drop("running_total")
    )


def merge_unchanged_versions(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive snapshot versions that have the same values in ``tracked_cols``."""
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        history.withColumn(
            "_starts_run",
            is_distinct_from(tracked_values, F.lag(tracked_values).over(window)),
        )
        .withColumn("_run", F.count_if("_starts_run").over(window))
        .groupBy(key, "_run", *tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.count("*").alias("versions"),
        )
        .drop("_run")
    )


def with_latest_value(
    history: DataFrame, key: str, attribute: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to every snapshot version, with the value of ``attribute`` in its key's latest version."""
    window = Window.partitionBy(key).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return history.withColumn(output_col, F.last(attribute).over(unbounded_window))
