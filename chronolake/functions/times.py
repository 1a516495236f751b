"""UTC date and timestamp arithmetic, and half-open validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight = micros - F.pmod(micros, MICROS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS``, with six decimal places if it has fractional seconds."""
    text = timestamp.cast("string")
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def is_valid_at(timestamp: Column) -> Column:
    """Check whether a timestamp falls in ``[valid_from, valid_to)``. A null ``valid_to`` means open-ended."""
    return (F.col("valid_from") <= timestamp) & (
        F.col("valid_to").isNull() | (timestamp < F.col("valid_to"))
    )


def count_at_or_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending bounds that are <= ``value``, using a binary search unrolled into nested CASE expressions."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < bounds[middle], search(low, middle)).otherwise(
            search(middle + 1, high)
        )

    return search(0, len(bounds))
