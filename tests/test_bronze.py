import json
from pathlib import Path

import pytest

from chronolake.entities import CUSTOMERS, PRODUCTS
from chronolake.errors import LandingRejectedError
from chronolake.lake import ingest
from chronolake.plans.landing import bronze_land
from chronolake.sources.feeds import Feeds
from tests.support import (
    at,
    make_customer,
    extracts,
    make_df,
    order,
    make_product,
    rows,
)

CUSTOMER_RECORDS = [
    make_customer("C1", name=' "x"\n'),
    make_customer("C2", city=None),
    make_customer("C2", city=None),
]


def read_bronze_files(lake):
    return {
        path: path.read_bytes()
        for path in Path(lake.root.path).glob("bronze/batch_id=*/**/*")
        if path.is_file()
    }


def test_writes_only_contract_fields_as_strings(spark, lake):
    batch = extracts(spark, customers=CUSTOMER_RECORDS)
    batch["customers"] = batch["customers"].selectExpr(
        "* except (is_deleted)", "false as is_deleted", "1 as extra"
    )
    manifest = lake.bronze.land("007", batch)

    part_files = Path(lake.root.path, manifest.entities["customers"].path).glob(
        "part-*"
    )
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert sorted(lines) == sorted(
        json.dumps(row, sort_keys=True, separators=(",", ":"))
        for row in CUSTOMER_RECORDS
    )
    assert [entry.row_count for entry in manifest.entities.values()] == [3, 0, 0]
    assert lake.bronze.verify(["007"]) == {"007": manifest}
    assert rows(lake.bronze.read(CUSTOMERS), "batch_id") == [("007",)] * 3


def test_landing_is_idempotent_and_rejects_conflicting_content(spark, lake):
    manifest = lake.bronze.land("a", extracts(spark, customers=CUSTOMER_RECORDS))
    files_before = read_bronze_files(lake)
    assert (
        lake.bronze.land("a", extracts(spark, customers=CUSTOMER_RECORDS[::-1]))
        == manifest
    )
    for conflicting_records in (
        CUSTOMER_RECORDS[:2],
        CUSTOMER_RECORDS[:1],
        CUSTOMER_RECORDS + CUSTOMER_RECORDS[1:],
        [*CUSTOMER_RECORDS[:2], make_customer("C2", city="")],
    ):
        with pytest.raises(LandingRejectedError, match="other content"):
            lake.bronze.land("a", extracts(spark, customers=conflicting_records))
    assert read_bronze_files(lake) == files_before


def test_rejects_unsafe_ids_and_missing_entities_or_fields_before_writing(spark, lake):
    batch = extracts(spark, customers=CUSTOMER_RECORDS)
    invalid_cases = [(batch_id, batch) for batch_id in ("", "../x", "a b", "a\n", "é")]
    invalid_cases += [
        ("a", {"customers": batch["customers"]}),
        ("a", batch | {"orders": batch["orders"].drop("quantity")}),
    ]
    for batch_id, batch_extracts in invalid_cases:
        with pytest.raises(LandingRejectedError):
            lake.bronze.land(batch_id, batch_extracts)
    assert not lake.root.exists()


def test_rerun_marks_previously_landed_deliveries_as_replayed(spark, lake, odd_dir):
    files_df = Feeds(spark, odd_dir).table("drop_files")
    first_run = rows(ingest.ingest_drops(lake, files_df))
    files_before = read_bronze_files(lake)
    assert lake.bronze.committed() == ["007", "A", "a"]
    expected = [
        (batch_id, delivery_no, status.replace("landed", "replayed"), count)
        for batch_id, delivery_no, status, count in first_run
    ]
    assert rows(ingest.ingest_drops(lake, files_df)) == expected
    assert read_bronze_files(lake) == files_before


def test_timestamp_serialization_is_independent_of_session_time_zone(
    spark, lake, setting
):
    typed_df = make_df(
        spark,
        [make_product(updated_at=at("2026-01-01 12:00:00.25"))],
        PRODUCTS.schema(),
    )
    for time_zone in ("UTC", "America/New_York"):
        setting("spark.sql.session.timeZone", time_zone)
        lake.bronze.land("typed", extracts(spark) | {"products": typed_df})
    assert rows(lake.bronze.read(PRODUCTS), "updated_at") == [
        ("2026-01-01 12:00:00.250000",)
    ]
