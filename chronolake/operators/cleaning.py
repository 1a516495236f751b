"""Trimming, casting and validation of raw rows against a contract. Every row is either accepted or rejected."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.functions.records import (
    canonical_json,
    evaluate_once,
    concat_matching_names,
)

REJECT_REASON = "contract_validation_failed"
REJECT_SCHEMA = "batch_no bigint, entity string, business_key string, reject_reason string, failed_fields string, raw_record string"


def validate_rows(
    raw_df: DataFrame, contract: Contract, *passthrough_cols: str
) -> DataFrame:
    """Clean rows containing ``batch_no`` and the contract's fields as strings, and add an ``is_valid`` flag.

    Invalid rows also get ``business_key``, ``failed_fields`` and ``raw_record``. Other columns are dropped unless
    listed in ``passthrough_cols``. Supports streaming DataFrames.
    """
    parsed_cols, derived_cols, output_cols = _build_validation_projections(contract)
    return (
        raw_df.select(*parsed_cols, *passthrough_cols)
        .select("*", *derived_cols)
        .select(*output_cols, *passthrough_cols)
    )


def filter_valid_rows(validated_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the valid rows from the output of ``validate_rows``."""
    return validated_df.filter("is_valid").select("batch_no", *contract.columns)


def rejected(validated_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the invalid rows from the output of ``validate_rows``, in the reject schema shared by all entities."""
    return validated_df.filter("not is_valid").select(
        "batch_no",
        F.lit(contract.name).alias("entity"),
        "business_key",
        F.lit(REJECT_REASON).alias("reject_reason"),
        "failed_fields",
        "raw_record",
    )


def clean(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the valid rows, trimmed, normalised and cast. Duplicates are preserved."""
    return filter_valid_rows(validate_rows(raw_df, contract), contract)


@cache
def _build_validation_projections(
    contract: Contract,
) -> tuple[list[Column], list[Column], list[Column]]:
    """Build the three projections for ``validate_rows``. Cached because they are the same for every batch."""
    parsed_cols = [
        F.col("batch_no"),
        F.trim(contract.key).alias("business_key"),
        F.struct(*contract.field_names).alias("_raw"),
        evaluate_once(
            **{field.name: field.rule(F.trim(field.name)) for field in contract.fields}
        ),
    ]
    derived_cols = [column.alias(name) for name, column in contract.derivations.items()]

    failures = {
        field.name: F.isnull(field.name)
        for field in contract.fields
        if not field.nullable
    }
    for column in contract.derived:
        failures[column.name] = reduce(
            and_, map(F.isnotnull, column.inputs), F.isnull(column.name)
        )
    is_valid = reduce(and_, map(F.isnotnull, failures))
    output_cols = [
        *map(F.col, ("batch_no", *contract.columns)),
        is_valid.alias("is_valid"),
        F.when(~is_valid, F.col("business_key")).alias("business_key"),
        F.when(~is_valid, concat_matching_names(dict(sorted(failures.items())))).alias(
            "failed_fields"
        ),
        F.when(~is_valid, canonical_json(contract.field_names, within="_raw")).alias(
            "raw_record"
        ),
    ]
    return parsed_cols, derived_cols, output_cols
