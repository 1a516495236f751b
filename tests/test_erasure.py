"""Tests for erasing customer PII from a lake with several processed batches. All people and addresses are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from chronolake.entities import CUSTOMERS
from chronolake.lake.dataset import Dataset
from chronolake.lake.resubmission import resubmit
from chronolake.operators.erasure import erase_pii, resolve_erasure_subjects
from tests.support import make_customer, extracts, make_df, order, rows, write_table

SUBJECT_PII = {"name": "Ida Quill", "email": "quill@mail.example"}
LATEST_CUSTOMER_RECORDS = [
    make_customer(
        "C1",
        "2026-01-02",
        name="Ida Quill",
        email="ida.quill@mail.example",
        city="brook",
    ),
    make_customer("C1", "never", **SUBJECT_PII),
    make_customer(" ", name="I. Quill", email=" QUILL@mail.example "),
    make_customer(None),
]


def requests(spark, *customer_ids):
    return make_df(
        spark, [(customer_id,) for customer_id in customer_ids], "customer_id string"
    )


def find_folders_with_subject_pii(lake):
    files = (path for path in Path(lake.root.path).rglob("*.parquet") if path.is_file())
    return {
        f"file:{path.parent}"
        for path in files
        if "quill" in str(pq.ParquetFile(path).read().to_pylist()).lower()
    }


def test_no_version_references_replaced_folders_after_repeated_rewrites(spark, folder):
    dataset = Dataset(folder)
    for key in ("a", "b"):
        dataset.upsert(
            "counts", make_df(spark, [(key, 1)], "key string, count int"), "key", 1
        )
        dataset.commit()
    for _ in range(2):
        replaced_paths = dataset.rewrite(
            lambda df: df.selectExpr("key", "count * 10 as count")
        )
    snapshots = [Dataset(folder, version) for version in (1, 2)]
    assert [rows(snapshot.read("counts")) for snapshot in snapshots] == [
        [("a", 100)],
        [("a", 100), ("b", 100)],
    ]
    assert len(replaced_paths) == 4 and not any(
        set(snapshot.files("counts")) & set(replaced_paths) for snapshot in snapshots
    )


def test_erasure_preserves_other_account_with_same_email(spark):
    accounts_df = make_df(
        spark,
        [make_customer("C1", **SUBJECT_PII), make_customer("C2", **SUBJECT_PII)],
        CUSTOMERS.text_schema,
    )
    erased_df = erase_pii(
        accounts_df, resolve_erasure_subjects(requests(spark, "C1", "C1"), accounts_df)
    )
    assert rows(erased_df, "customer_id", "name", "email") == [
        ("C1", None, None),
        ("C2", *SUBJECT_PII.values()),
    ]
