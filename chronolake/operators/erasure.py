"""PII erasure for customers who requested it. Rows, keys and all other values are preserved.

Data subjects are identified in the ``subject`` column by customer ID and by hashed email address. The hashes match
rejected rows that have no key, without retaining the address itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.entities import CUSTOMERS
from chronolake.functions.records import canonical_json
from chronolake.operators.skew import find_hot_keys, lookup

PII_FIELDS = ("name", "email")
# Columns where rejected, withheld and resubmitted rows embed a raw record of their ``entity``, as JSON or a struct.
_RAW_RECORD_COLUMNS = ("raw_record", "record", "original", "corrected")


def resolve_erasure_subjects(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return subject keys for the trimmed requested IDs and all emails in their history. Skip null and empty IDs."""
    key = CUSTOMERS.key
    ids = requests.select(F.trim(key).alias(key)).filter(F.col(key) != "").distinct()
    versions = lookup(
        history,
        ids.withColumn("is_requested", F.lit(True)),
        key,
        hot=find_hot_keys(history, key)[key],
    )
    email_keys = versions.filter("is_requested and email is not null").select(
        _email_subject_key(F.col("email"))
    )
    return (
        ids.select(_id_subject_key(F.col(key)).alias("subject"))
        .union(email_keys)
        .distinct()
    )


def has_pii_columns(df: DataFrame) -> bool:
    """Return whether the schema contains raw record columns, or the customer key and PII fields."""
    return bool(_get_raw_record_columns(df)) or {CUSTOMERS.key, *PII_FIELDS} <= set(
        df.columns
    )


def erase_pii(df: DataFrame, subjects: DataFrame) -> DataFrame:
    """Null out the subjects' PII, including inside raw records. ``was_blanked`` flags rows changed by this call."""
    if record_cols := _get_raw_record_columns(df):
        df = df.withColumn("was_blanked", F.lit(False))
        for record_col in record_cols:
            df = _erase_raw_record_pii(df, record_col, subjects)
        return df
    flagged = _flag_for_erasure(
        df, _id_subject_key(F.col(CUSTOMERS.key)), F.coalesce(*PII_FIELDS), subjects
    )
    redacted_cols = {
        name: F.when(~F.col("_is_due"), F.col(name)) for name in PII_FIELDS
    }
    return flagged.withColumns(redacted_cols).withColumnRenamed(
        "_is_due", "was_blanked"
    )


def _erase_raw_record_pii(
    df: DataFrame, record_col: str, subjects: DataFrame
) -> DataFrame:
    is_json, record = dict(df.dtypes)[record_col] == "string", F.col("_record")
    parsed = df.withColumn(
        "_record",
        (
            F.from_json(record_col, CUSTOMERS.text_schema)
            if is_json
            else F.col(record_col)
        ),
    )
    key = F.trim(record[CUSTOMERS.key])
    id_or_email_key = F.when(key != "", _id_subject_key(key)).otherwise(
        _email_subject_key(record.email)
    )
    subject_key = F.when(F.col("entity") == CUSTOMERS.name, id_or_email_key)
    flagged = _flag_for_erasure(
        parsed,
        subject_key,
        F.coalesce(*(record[name] for name in PII_FIELDS)),
        subjects,
    )
    for name in PII_FIELDS:
        record = record.withField(name, F.lit(None).cast("string"))
    redacted_record = (
        canonical_json(CUSTOMERS.field_names, within="_record")
        if is_json
        else F.col("_record")
    )
    return (
        flagged.withColumn("_record", record)
        .withColumn(
            record_col,
            F.when(F.col("_is_due"), redacted_record).otherwise(F.col(record_col)),
        )
        .withColumn("was_blanked", F.expr("was_blanked or _is_due"))
        .drop("_record", "_is_due")
    )


def _flag_for_erasure(
    df: DataFrame, subject_key: Column, coalesced_pii: Column, subjects: DataFrame
) -> DataFrame:
    keyed = df.withColumn("_subject", subject_key)
    requested = subjects.selectExpr("subject as _subject", "true as _listed")
    joined = lookup(
        keyed, requested, "_subject", hot=find_hot_keys(keyed, "_subject")["_subject"]
    )
    return joined.withColumn(
        "_is_due", F.isnotnull("_listed") & F.isnotnull(coalesced_pii)
    ).drop("_subject", "_listed")


def _get_raw_record_columns(df: DataFrame) -> list[str]:
    return [
        record_col
        for record_col in _RAW_RECORD_COLUMNS
        if {"entity", record_col} <= set(df.columns)
    ]


def _id_subject_key(customer_id: Column) -> Column:
    return F.concat(F.lit("id:"), customer_id)


def _email_subject_key(email: Column) -> Column:
    return F.concat(F.lit("email:"), F.sha2(F.lower(F.trim(email)), 256))
