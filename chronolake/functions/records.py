"""Record-level expressions: canonical JSON, row hashes, checksums and comparisons."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.functions.times import format_timestamp_ntz, to_utc_ntz

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}

EMPTY_DIGEST = hashlib.sha256(b"0").hexdigest()


def cast_to_strings(df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Cast the given columns to strings. Timestamps are formatted in UTC; ``timestamp_ntz`` is assumed to be UTC."""

    def to_string(name: str, dtype: str) -> Column:
        if dtype == "timestamp":
            return format_timestamp_ntz(to_utc_ntz(name))
        return (
            format_timestamp_ntz(F.col(name))
            if dtype == "timestamp_ntz"
            else F.col(name).cast("string")
        )

    return df.withColumns(
        {name: to_string(name, dtype) for name, dtype in df.dtypes if name in fields}
    )


def canonical_json(fields: Iterable[str], within: str | None = None) -> Column:
    """Serialize columns, or fields ``within`` a struct, as JSON with sorted keys, string values and explicit nulls."""
    values = (
        F.col(f"{within}.{name}" if within else name).cast("string").alias(name)
        for name in sorted(fields)
    )
    return F.to_json(F.struct(*values), _LOSSLESS_JSON_OPTIONS)


def fingerprint(*columns: Column | str) -> Column:
    """Hash typed values with SHA-256, distinguishing null from an empty string and keeping microsecond precision."""
    return F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256)


def content_digest(column: str) -> Column:
    """Aggregate a column's non-null values into an order-independent checksum that is sensitive to duplicates.

    Summing two 64-bit hashes per value allows partial aggregation in each task, with no sort or collect.
    With XOR, duplicate pairs would cancel out. This detects accidental corruption, not deliberate tampering.
    """
    hashes = (
        F.when(F.isnotnull(column), F.xxhash64(F.lit(seed), column)) for seed in (1, 2)
    )
    return F.sha2(
        F.concat_ws(
            ":",
            F.count(column),
            *(F.sum(value.cast("decimal(28,0)")) for value in hashes),
        ),
        256,
    )


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Check for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into one row per mapping of column names to values."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not re-evaluate them.

    Catalyst's predicate pushdown inlines projected expressions into filters. It does not do so for a generator,
    and a single-row generator still supports whole-stage code generation.
    """
    return explode_rows(columns)
