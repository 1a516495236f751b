"""Skew-aware ordered window functions that distribute each hot key across multiple tasks.

Non-hot keys use a regular window. Rows with hot keys are range-partitioned into consecutive slices. Each slice is
windowed independently, and one summary row per slice propagates values across slice boundaries. The input is
scanned more than once, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.operators.skew import Hot, find_hot_keys, is_hot
from chronolake.scratch import materialize
from chronolake.session import shuffle_partitions

_SLICES_PER_PARTITION = 4


def with_next_value(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    tiebreakers: Sequence[Column] = (),
    hot: Hot | None = None,
) -> DataFrame:
    """Add the next row's ``value_col`` within each key, in ascending order of ``value_col`` and ``tiebreakers``.

    ``value_col`` must be non-null. Pass ``hot`` to skip the scan that detects hot keys.
    """
    sort_cols = [F.col(value_col), *tiebreakers]
    non_hot_df, sliced_df = _slice_hot_keys(df, key, sort_cols, hot)
    result = non_hot_df.withColumn(
        output_col, F.lead(value_col).over(Window.partitionBy(key).orderBy(*sort_cols))
    )
    if sliced_df is None:
        return result

    cross_slice_window = Window.partitionBy(key).orderBy("_slice")
    slice_window = Window.partitionBy(key, "_slice").orderBy(*sort_cols)
    first_values = sliced_df.groupBy(key, "_slice").agg(
        F.min(value_col).alias("_first")
    )
    boundary_values = first_values.select(
        key, "_slice", F.lead("_first").over(cross_slice_window).alias("_next_first")
    )
    hot_df = _join_slices(
        sliced_df.withColumn(output_col, F.lead(value_col).over(slice_window)),
        boundary_values,
        key,
    )
    return result.unionByName(
        hot_df.withColumn(output_col, F.coalesce(output_col, "_next_first")).select(
            result.columns
        )
    )


def with_running_total(
    df: DataFrame, key: str, order_by: str, weight_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``grand_total`` of ``weight_col`` within each key."""

    def build_total_columns(
        sum_col: str, sort_col: str, *partition_cols: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        window_specs = {
            "running_total": window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            ),
            "grand_total": window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return {name: F.sum(sum_col).over(spec) for name, spec in window_specs.items()}

    non_hot_df, sliced_df = _slice_hot_keys(df, key, [F.col(order_by)])
    result = non_hot_df.withColumns(build_total_columns(weight_col, order_by, key))
    if sliced_df is None:
        return result

    slice_totals = (
        sliced_df.groupBy(key, "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumns(build_total_columns("_weight", "_slice", key))
        .select(
            key,
            "_slice",
            F.expr("running_total - _weight").alias("_before"),
            F.col("grand_total").alias("_all"),
        )
    )
    hot_df = _join_slices(
        sliced_df.withColumns(build_total_columns(weight_col, order_by, key, "_slice")),
        slice_totals,
        key,
    ).withColumns(
        {
            "running_total": F.expr("_before + running_total"),
            "grand_total": F.col("_all"),
        }
    )
    return result.unionByName(hot_df.select(result.columns))


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's exact lower ``median``: the value at position ceil(n / 2) in ascending order.

    Spark's exact percentile holds all of a key's values in one buffer. To avoid that, this counts the rows per distinct
    value and locates the median from the cumulative counts.
    """
    value_counts = materialize(
        df.groupBy(key, value_col).agg(F.count("*").alias("_rows")), "value-counts"
    )
    median_rank = F.expr("(grand_total + 1) div 2")
    return (
        with_running_total(value_counts, key, value_col, "_rows")
        .filter(
            (F.expr("running_total - _rows") < median_rank)
            & (median_rank <= F.col("running_total"))
        )
        .select(key, F.col(value_col).alias("median"))
    )


def _slice_hot_keys(
    df: DataFrame, key: str, sort_cols: Sequence[Column], hot: Hot | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into non-hot and hot rows, range-partitioning the hot rows into consecutive slices numbered ``_slice``."""
    hot = find_hot_keys(df, key)[key] if hot is None else hot
    if not hot:
        return df, None
    # The row ID lets identical rows span partitions. Sorting first keeps it deterministic across task retries.
    sliced_df = (
        df.filter(is_hot(key, hot))
        .sortWithinPartitions(*sort_cols, *df.columns)
        .withColumn("_serial", F.monotonically_increasing_id())
        .repartitionByRange(
            _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession),
            key,
            *sort_cols,
            "_serial",
        )
        .select(*df.columns, F.spark_partition_id().alias("_slice"))
    )
    return df.filter(~is_hot(key, hot)), materialize(sliced_df, "hot-slices")


def _join_slices(sliced_df: DataFrame, slice_summary: DataFrame, key: str) -> DataFrame:
    slice_summary = slice_summary.withColumnsRenamed(
        {key: "_key", "_slice": "_of_slice"}
    )
    return sliced_df.join(
        slice_summary,
        F.equal_null(key, "_key") & (F.col("_slice") == F.col("_of_slice")),
    )
