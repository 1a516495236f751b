"""Bucketing of timestamps by calendar cutoffs, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.functions.times import count_at_or_below
from chronolake.operators.history import close_intervals
from chronolake.operators.intervals import join_history
from chronolake.operators.ordered import with_running_total
from chronolake.scratch import materialize

CUTOFFS_IN_PLAN = 256


class Cutoffs:
    """The distinct ``cutoff_at`` values of a calendar.

    Up to ``CUTOFFS_IN_PLAN`` cutoffs are inlined in the query plan as a binary search. Larger calendars are joined as a
    table of periods.
    """

    def __init__(self, calendar: DataFrame) -> None:
        cutoffs = calendar.select(F.col("cutoff_at").alias("valid_from")).distinct()
        self._bounds = sorted(
            row[0]
            for row in cutoffs.select(F.unix_micros("valid_from")).take(
                CUTOFFS_IN_PLAN + 1
            )
        )
        self._periods = (
            _build_numbered_periods(cutoffs)
            if len(self._bounds) > CUTOFFS_IN_PLAN
            else None
        )

    def with_passed(self, df: DataFrame, time_col: str, name: str) -> DataFrame:
        """Add column ``name`` with the number of cutoffs at or before ``time_col``, or null for a null timestamp."""
        if self._periods is None:
            return df.withColumn(
                name,
                F.when(
                    F.isnotnull(time_col),
                    count_at_or_below(self._bounds, F.unix_micros(time_col)),
                ),
            )
        facts = materialize(
            df.selectExpr("0 as timeline", f"{time_col} as at", "struct(*) as row"),
            "dated",
        )
        joined = join_history(facts, self._periods, "timeline", "at", hot={0: 1.0})
        return joined.select(
            "row.*",
            F.when(F.isnotnull("at"), F.coalesce("passed", F.lit(0))).alias(name),
        )


def _build_numbered_periods(cutoffs: DataFrame) -> DataFrame:
    weighted = cutoffs.select(
        F.lit(0).alias("timeline"), "valid_from", F.lit(1).alias("weight")
    )
    numbered = with_running_total(weighted, "timeline", "valid_from", "weight")
    starts = numbered.select(
        "timeline", "valid_from", F.col("running_total").cast("int").alias("passed")
    )
    return materialize(
        close_intervals(materialize(starts, "cutoffs"), "timeline"), "periods"
    )
