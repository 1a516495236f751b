"""Reader for a batch archive written by an external system, provided as rows of ``object_key`` and ``content``.

A batch consists of one ``bronze/ID/ENTITY.jsonl`` per entity and a ``bronze/ID/manifest.json`` listing each file's key,
row count and SHA-256. Objects are hashed map-side, so only their metadata and the manifests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.contract import Contract
from chronolake.entities import ENTITIES
from chronolake.functions.records import evaluate_once
from chronolake.operators.frames import union_all
from chronolake.scratch import materialize
from chronolake.sources import exact_json
from chronolake.sources.json_files import decode_json

_OBJECT_KEY = r"\Abronze/([^/]+)/([^/]+)\z"
_TEXT = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4})*+"'
_MEMBER = rf" *+{_TEXT} *+: *+(?:{_TEXT}|null) *+"
_FLAT_OBJECT = rf"\A\{{{_MEMBER}(?:,{_MEMBER})*+\}}\r?\z"
_ENTITY_NAMES = sorted(contract.name for contract in ENTITIES)
EVIDENCE = ["manifest", *_ENTITY_NAMES]


def collect_batch_metadata(objects: DataFrame) -> DataFrame:
    """Aggregate objects into one row per batch with its ``manifest`` and each entity's checksum and row count."""
    file_stats = F.struct(
        F.sha2("content", 256).alias("sha256"),
        F.size(_content_lines()).cast("bigint").alias("rows"),
    )
    manifest_col = F.when(F.col("file") == "manifest.json", F.col("content")).alias(
        "manifest"
    )
    entity_cols = (
        F.when(F.col("file") == f"{name}.jsonl", file_stats).alias(name)
        for name in _ENTITY_NAMES
    )
    return merge_batch_metadata(
        _parse_object_keys(objects).select("batch_id", manifest_col, *entity_cols)
    )


def merge_batch_metadata(*parts: DataFrame) -> DataFrame:
    """Merge partial batch metadata into one row per batch."""
    return (
        union_all(parts)
        .groupBy("batch_id")
        .agg(*(F.max(name).alias(name) for name in EVIDENCE))
    )


def validate_batches(metadata_df: DataFrame) -> DataFrame:
    """Add each batch's ``status`` (``ok`` or the first failed check) and the first ``entity`` that failed that check."""
    entity_fields = ", ".join(
        f"{name} struct<key string, sha256 string, rows double>"
        for name in _ENTITY_NAMES
    )
    manifest_schema = f"batch_id string, right_entities boolean, {entity_fields}"
    manifest_col = decode_json(
        "manifest", exact_json.read_manifest, _ENTITY_NAMES, manifest_schema
    )
    batch_checks = {
        "uncommitted": "manifest is null",
        "bad_manifest": "document is null",
        "wrong_batch": "document.batch_id is distinct from batch_id",
        "wrong_entities": "not document.right_entities",
    }
    entity_checks = {
        "wrong_path": "document.{0}.key is distinct from concat('bronze/', batch_id, '/{0}.jsonl')",
        "missing_object": "{0} is null",
        "checksum": "document.{0}.sha256 is distinct from {0}.sha256",
        "row_count": "document.{0}.rows is distinct from {0}.rows",
    }
    check_result = F.coalesce(
        *(
            _failure_when(condition, status)
            for status, condition in batch_checks.items()
        ),
        *(
            _failure_when(condition.format(name), status, name)
            for status, condition in entity_checks.items()
            for name in _ENTITY_NAMES
        ),
        _failure_when("true", "ok"),
    )
    return (
        metadata_df.select("*", manifest_col)
        .withColumn("finding", check_result)
        .select("batch_id", "finding.*", *_ENTITY_NAMES)
    )


def verify_archive(objects: DataFrame) -> DataFrame:
    """Validate every batch against its manifest."""
    return validate_batches(collect_batch_metadata(objects)).select(
        "batch_id", "status", "entity"
    )


def scan_archive(objects: DataFrame, contract: Contract) -> DataFrame:
    """Read an entity's records from all valid batches using the contract's text schema. Malformed lines yield nulls."""
    valid_batches = materialize(
        verify_archive(objects).filter("status = 'ok'").select("batch_id"),
        "intact-batches",
    )
    return read_records(objects, contract, valid_batches)


def read_records(
    objects: DataFrame, contract: Contract, batches: DataFrame
) -> DataFrame:
    """Read an entity's records for the materialized ``batches``, including the batch columns in each record.

    Spark's built-in parser handles the common case, a flat JSON object of strings and nulls. Only the remaining
    lines, whose values must be preserved verbatim, use the exact decoder.
    """
    entity_objects = _parse_object_keys(
        objects.filter(F.col("object_key").endswith(f"/{contract.name}.jsonl"))
    )
    lines = entity_objects.join(batches, "batch_id").select(
        *batches.columns, F.explode(_content_lines()).alias("line")
    )
    is_flat = F.col("line").rlike(_FLAT_OBJECT)
    parsers = (
        (is_flat, evaluate_once(document=F.from_json("line", contract.text_schema))),
        (
            ~is_flat,
            decode_json(
                "line",
                exact_json.read_record,
                contract.field_names,
                contract.text_schema,
            ),
        ),
    )
    documents = union_all(
        lines.filter(condition).select(*batches.columns, parsed_col)
        for condition, parsed_col in parsers
    )
    return documents.select(*batches.columns, "document.*")


def _parse_object_keys(objects: DataFrame) -> DataFrame:
    path_cols = {
        name: F.regexp_extract("object_key", _OBJECT_KEY, group)
        for name, group in (("batch_id", 1), ("file", 2))
    }
    return objects.withColumns(path_cols).filter("batch_id != ''")


def _content_lines() -> Column:
    return F.array_remove(F.split("content", "\n"), "")


def _failure_when(condition: str, status: str, entity: str | None = None) -> Column:
    check_result = F.struct(
        F.lit(status).alias("status"), F.lit(entity).cast("string").alias("entity")
    )
    return F.when(F.expr(condition), check_result)
