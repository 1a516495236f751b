"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.functions.money import total
from chronolake.functions.records import first_matching_name, explode_rows
from chronolake.operators.ordered import with_next_value
from chronolake.operators.skew import Hot


def project_key_check_cells(
    df: DataFrame, key: str, required: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Unpivot a table's keys and the nulls in its ``required`` columns for ``find_duplicates_and_nulls``."""
    cells = (
        {"column_name": F.lit(prefix + name), "value": F.col(name).cast("string")}
        for name in (key, *required)
    )
    return df.select(explode_rows(*cells)).filter(
        (F.col("column_name") == prefix + key) | F.isnull("value")
    )


def find_duplicates_and_nulls(cells: DataFrame) -> DataFrame:
    """Return duplicate keys and columns containing nulls. Cells from any number of tables share one shuffle."""
    return (
        cells.groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .filter("value is null or row_count > 1")
        .selectExpr("if(value is null, 'not_null', 'unique') as test", "*")
    )


def find_current_version_violations(history: DataFrame, key: str) -> DataFrame:
    """Return the keys that do not have exactly one open version."""
    return (
        history.groupBy(key)
        .agg(
            F.count_if(F.isnull("valid_to")).alias("current_versions"),
            F.count("*").alias("versions"),
        )
        .filter("current_versions != 1")
    )


def find_invalid_intervals(
    history: DataFrame, key: str, version_key: str, hot: Hot | None = None
) -> DataFrame:
    """Return the versions whose interval is empty, is inverted, or overlaps the next one. Gaps are allowed."""
    intervals = history.select(version_key, key, "valid_from", "valid_to")
    tiebreakers = [F.asc_nulls_last("valid_to"), F.asc_nulls_last(version_key)]
    violation = first_matching_name(
        {
            "empty_or_inverted": F.expr("valid_to <= valid_from"),
            "open_with_successor": F.expr("valid_to is null and next_from is not null"),
            "overlap": F.expr("valid_to > next_from"),
        }
    )
    with_next_start = with_next_value(
        intervals, key, "valid_from", "next_from", tiebreakers, hot
    )
    return with_next_start.withColumn("problem", violation).filter(
        F.isnotnull("problem")
    )


def find_history_state_mismatches(
    history: DataFrame, current: DataFrame, contract: Contract
) -> DataFrame:
    """Return the keys whose latest open version does not match their current row, with the reason in ``problem``."""
    attributes = F.struct(*contract.attributes)
    latest_open = (
        history.filter(F.isnull("valid_to") & F.isnotnull(contract.key))
        .groupBy(contract.key)
        .agg(F.max(F.struct("valid_from", attributes.alias("content"))).alias("open"))
    )
    violation = first_matching_name(
        {
            "no_open_version": F.isnull("open"),
            "not_in_silver": F.isnull("updated_at"),
            "history_behind": F.expr("open.valid_from < updated_at"),
            "history_ahead": F.expr("open.valid_from > updated_at"),
            "attributes_differ": F.col("open.content") != attributes,
        }
    )
    compared = current.join(latest_open, contract.key, "full").withColumn(
        "problem", violation
    )
    return compared.filter("problem is not null").select(
        contract.key, "updated_at", "open.valid_from", "problem"
    )


def reconcile(
    silver: DataFrame, facts: DataFrame, amount_col: str, period: Column | None = None
) -> DataFrame:
    """Compare the row counts and amounts of two tables overall and, optionally, by ``period``.

    The grand total has a null period. Both sides go through one aggregation, so each is scanned once.
    """
    periods = F.array(F.lit(None)) if period is None else F.array(F.lit(None), period)
    # A placeholder row ensures that the grand total appears even when both tables are empty.
    combined = silver.sparkSession.range(1, numPartitions=1).select(
        F.lit("neither").alias("side")
    )
    measures = {}
    for side, df in (("silver", silver), ("fact", facts)):
        tagged = df.select(
            F.lit(side).alias("side"), amount_col, F.explode(periods).alias("period")
        )
        combined = combined.unionByName(tagged, allowMissingColumns=True)
        measures[f"{side}_rows"] = F.count_if(F.col("side") == side)
        measures[f"{side}_amount"] = total(
            F.when(F.col("side") == side, F.col(amount_col))
        )
    return (
        combined.groupBy("period")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("period", "silver_rows", "fact_rows", "silver_amount", "fact_amount")
        .withColumn(
            "mismatch",
            F.expr("silver_rows != fact_rows or silver_amount != fact_amount"),
        )
    )
