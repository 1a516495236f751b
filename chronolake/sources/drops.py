"""Parse and validate file drops, given as rows of ``batch_id``, ``delivery_no``, ``entity`` and ``content``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.contract import SAFE_BATCH_ID, Contract
from chronolake.entities import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from chronolake.functions.parsing import matches
from chronolake.functions.records import (
    canonical_json,
    content_digest,
    first_matching_name,
    explode_rows,
)
from chronolake.operators.frames import union_entities, union_all
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.parallel import map_concurrently
from chronolake.scratch import materialize
from chronolake.sources.csv_files import csv_structure, scan_csv
from chronolake.sources.files import records
from chronolake.sources.json_files import json_array_structure, scan_json_arrays

DELIVERY_KEY = ["batch_id", "delivery_no"]

SCANNERS = {CUSTOMERS: scan_csv, ORDERS: scan_json_arrays, PRODUCTS: scan_csv}
_STRUCTURE_CHECKS = {
    CUSTOMERS: csv_structure,
    ORDERS: json_array_structure,
    PRODUCTS: csv_structure,
}
_ENTITY_NAMES = [contract.name for contract in ENTITIES]


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """List each schema ``problem`` per file and the affected ``field``. All except extra fields are ``fatal``."""
    structures = union_all(
        check(_filter_entity_files(files, contract), contract)
        for contract, check in _STRUCTURE_CHECKS.items()
    )
    null_field_array = F.array(F.lit(None).cast("string"))
    fields_by_problem = {
        problem: F.when(F.col(problem), null_field_array)
        for problem in ("unreadable", "not_object")
    }
    fields_by_problem |= {
        problem: F.col(problem)
        for problem in ("duplicate_header", "missing_field", "extra_field")
    }
    metadata_cols = files.drop("content").columns
    return (
        structures.select(
            *metadata_cols,
            explode_rows(
                *(
                    {"problem": F.lit(name), "fields": fields}
                    for name, fields in fields_by_problem.items()
                )
            ),
        )
        .select(*metadata_cols, "problem", F.explode("fields").alias("field"))
        .withColumn("fatal", F.col("problem") != "extra_field")
    )


def scan_drops(files: DataFrame) -> dict[Contract, DataFrame]:
    """Scan each entity's files and materialize the results so that they are parsed only once."""
    return map_concurrently(
        files.sparkSession,
        SCANNERS,
        lambda contract: materialize(
            SCANNERS[contract](_filter_entity_files(files, contract), contract),
            "dropped-records",
        ),
    )


def classify_deliveries(
    files: DataFrame,
    scanned: Mapping[Contract, DataFrame],
    committed_digests: DataFrame | None = None,
) -> DataFrame:
    """Return each delivery's ``status`` and, for valid deliveries, its ``record_count``.

    A batch's first valid delivery is ``landed``; later ones are ``replayed`` if their records match it and ``changed``
    otherwise. ``committed_digests`` holds the ``batch_id``, ``entity`` and ``digest`` committed by previous runs.
    """
    unknown_entities = files.filter(~F.col("entity").isin(_ENTITY_NAMES)).select(
        DELIVERY_KEY
    )
    checksums = union_entities(
        scanned,
        lambda contract: _compute_delivery_checksums(scanned[contract], contract),
    )
    entities = union_all(
        [checksums, unknown_entities]
        if committed_digests is None
        else [checksums, unknown_entities, committed_digests]
    )
    deliveries = entities.groupBy(DELIVERY_KEY).agg(
        ((F.count("*") == len(ENTITIES)) & (F.count("entity") == len(ENTITIES))).alias(
            "complete"
        ),
        F.bool_or("refused").alias("refused"),
        F.sum("row_count").alias("record_count"),
        F.array(
            *(
                F.max(F.when(F.col("entity") == name, F.col("digest")))
                for name in _ENTITY_NAMES
            )
        ).alias("digests"),
    )
    error_status = first_matching_name(
        {
            "unsafe_id": ~matches(F.col("batch_id"), SAFE_BATCH_ID),
            "wrong_entities": ~F.col("complete"),
            "bad_file": F.col("refused"),
        }
    )
    first_valid = F.min(
        F.when(error_status.isNull(), F.struct("delivery_no", "digests"))
    ).over(Window.partitionBy("batch_id"))
    valid_status = first_matching_name(
        {
            "landed": F.expr("delivery_no = first.delivery_no"),
            "replayed": F.expr("digests = first.digests"),
            "changed": F.lit(True),
        }
    )
    return (
        deliveries.withColumn("first", first_valid)
        .filter("delivery_no is not null")
        .withColumn("status", F.coalesce(error_status, valid_status))
        .withColumn(
            "record_count", F.when(error_status.isNull(), F.col("record_count"))
        )
        .select(
            *DELIVERY_KEY,
            "status",
            "record_count",
            F.col("first.delivery_no").alias("landed_no"),
        )
    )


def diff_redeliveries(
    scanned: Mapping[Contract, DataFrame], deliveries: DataFrame
) -> DataFrame:
    """Count missing and extra rows per business key in each ``changed`` delivery, relative to the landed one."""
    changed = deliveries.filter("status = 'changed'").select(*DELIVERY_KEY, "landed_no")
    changed = materialize(changed, "changed-deliveries")
    join_condition = F.expr("sent_in in (landed_no, delivery_no)")

    def diff_entity(contract: Contract) -> DataFrame:
        rows = records(scanned[contract]).selectExpr(
            "batch_id", "delivery_no as sent_in", *contract.field_names
        )
        return (
            lookup(
                rows,
                changed,
                "batch_id",
                hot=find_hot_keys(rows, "batch_id")["batch_id"],
                condition=join_condition,
            )
            .filter("delivery_no is not null")
            .groupBy(*DELIVERY_KEY, *contract.field_names)
            .agg(F.expr("sum(if(sent_in = landed_no, 1, -1)) as surplus"))
            .filter("surplus != 0")
            .groupBy(*DELIVERY_KEY, contract.key)
            .agg(
                F.expr("sum(greatest(surplus, 0)) as missing_rows"),
                F.expr("sum(greatest(-surplus, 0)) as extra_rows"),
            )
        )

    return union_entities(scanned, diff_entity).select(
        *DELIVERY_KEY, "entity", "business_key", "missing_rows", "extra_rows"
    )


def _filter_entity_files(files: DataFrame, contract: Contract) -> DataFrame:
    return files.filter(F.col("entity") == contract.name)


def _compute_delivery_checksums(scanned: DataFrame, contract: Contract) -> DataFrame:
    """Compute each delivery's checksum exactly as the Bronze layer does."""
    return (
        scanned.withColumn(
            "line",
            F.when(F.isnotnull("position"), canonical_json(contract.field_names)),
        )
        .groupBy(DELIVERY_KEY)
        .agg(
            F.bool_or("refused").alias("refused"),
            F.count("line").alias("row_count"),
            content_digest("line").alias("digest"),
        )
    )
