"""Exact decimal arithmetic and aggregations for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price exactly, returning null if the result overflows ``AMOUNT_TYPE``."""
    return (quantity * unit_price).try_cast(AMOUNT_TYPE)


def cast_to_total(amount: Column | str) -> Column:
    """Cast a sum to the ``TOTAL_TYPE`` used by all reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str = "order_amount") -> Column:
    """Sum amounts exactly, returning 0 for empty input."""
    return cast_to_total(F.sum(amount))


def order_count_and_revenue() -> list[Column]:
    """Return the ``order_count`` and ``revenue`` aggregations used by most reports."""
    return [F.count("*").alias("order_count"), total().alias("revenue")]
