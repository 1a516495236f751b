import csv
import json
from functools import partial

import pytest

from chronolake.cli import main
from chronolake.entities import PRODUCTS
from chronolake.sources.database import Database
from chronolake.sources.live_api import fetch_responses
from tests.support import make_customer, make_df, order, make_product
from tests.test_paged_api import START_URL, TOKEN, make_page, make_mock_transport


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run(*args):
        exit_code = main(["--root", str(tmp_path / "lake"), *args])
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out) if captured.out else captured.err

    return run


def delivered(directory, orders_json):
    """Write the input files for one batch and return the CLI options that point to them."""
    for name, record in (("customers", make_customer()), ("products", make_product())):
        with open(directory / name, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file).writerows([record.keys(), record.values()])
    (directory / "orders").write_text(orders_json)
    return [
        f"--{name}={directory / name}" for name in ("customers", "orders", "products")
    ]


def test_batch_runs_end_to_end_from_file_ingestion_to_sql(command, tmp_path):
    assert (
        command(
            "ingest-files",
            "monday",
            *delivered(tmp_path, json.dumps([order(quantity=3)])),
        )[0]
        == 0
    )
    assert command("verify") == (0, {"monday": "ok"})
    assert command("status")[1]["batches"][0]["status"] == "queued"
    assert command("run")[1][0]["status"] == "passed"

    command(
        "ingest-files",
        "tuesday",
        *delivered(tmp_path, json.dumps([order("O2", product_id="P9")])),
    )
    assert command("run", "tuesday")[0] == 1
    assert command("restore", "orders", "monday") == (0, {"silver_rows": 1})
    assert command("rerun-gold")[0] == 0
    assert command("sql", "select revenue from revenue_by_city") == (
        0,
        [{"revenue": "30.00"}],
    )
    assert command("publish", "--silver=cli_silver", "--gold=cli_gold")[0] == 0
    assert command("sql", "select order_id from cli_silver.orders") == (
        0,
        [{"order_id": "O1"}],
    )


def test_sql_results_are_not_silently_truncated(command, tmp_path):
    assert command("sql", "select * from range(2)", "--rows=2") == (
        0,
        [{"id": 0}, {"id": 1}],
    )
    assert command("sql", "select * from range(3)", "--rows=2") == (
        1,
        [{"id": 0}, {"id": 1}],
    )
    assert (
        command("sql", "select * from range(300)", f"--output={tmp_path / 'result'}")[
            1
        ]["rows"]
        == 300
    )


@pytest.mark.parametrize(
    ("name", "is_split"), [('Pell, "Ona"', True), ("two\nlines", False)]
)
def test_large_csv_ingestion_matches_whole_file_ingestion(
    command, tmp_path, setting, monkeypatch, name, is_split
):
    options = delivered(tmp_path, "[]")
    with open(tmp_path / "customers", "a", newline="") as file:
        csv.writer(file).writerows(
            make_customer(f"C{i}", name=name, city="").values() for i in range(3000)
        )
    whole_entry = command("ingest-files", "whole", *options)[1]["entities"]["customers"]
    setting("spark.sql.files.maxPartitionBytes", "50000")
    monkeypatch.setattr("chronolake.lake.ingest.LARGE_CSV_BYTES", 50_000)
    split_entry = command("ingest-files", "split", *options)[1]["entities"]["customers"]
    assert (split_entry["row_count"], split_entry["digest"]) == (
        3001,
        whole_entry["digest"],
    )
    assert (
        len(list((tmp_path / "lake" / split_entry["path"]).glob("part-*"))) > 2
    ) == is_split


def test_large_json_ingestion_matches_whole_file_ingestion(
    command, tmp_path, setting, monkeypatch
):
    options = delivered(tmp_path, json.dumps([order(f"O{i}") for i in range(1000)]))
    whole_entry = command("ingest-files", "whole", *options)[1]["entities"]["orders"]
    setting("spark.sql.files.maxPartitionBytes", "50000")
    monkeypatch.setattr("chronolake.lake.ingest.LARGE_JSON_BYTES", 50_000)
    split_entry = command("ingest-files", "split", *options)[1]["entities"]["orders"]
    assert (split_entry["row_count"], split_entry["digest"]) == (
        1000,
        whole_entry["digest"],
    )


def test_ingest_live_lands_batch_and_run_live_builds_gold(
    spark, command, tmp_path, monkeypatch
):
    """The token and JDBC URL are dummy values."""
    monkeypatch.setenv("SHOP_TOKEN", TOKEN)
    monkeypatch.setenv("SHOP_DATABASE", "jdbc:made-up")
    transport = make_mock_transport(
        {
            START_URL: [make_page(f"{START_URL}/2", "O1")],
            f"{START_URL}/2": [make_page(None, "O2", "O3")],
        }
    )
    monkeypatch.setattr(
        "chronolake.cli.fetch_responses", partial(fetch_responses, transport=transport)
    )
    jdbc_sources = []
    products_df = make_df(
        spark, [make_product(), make_product("P2")], PRODUCTS.text_schema
    )
    monkeypatch.setattr(
        Database, "read", lambda source, _: jdbc_sources.append(source) or products_df
    )
    options = [delivered(tmp_path, "")[0], f"--orders-url={START_URL}"]
    options += ["--token-variable=SHOP_TOKEN", "--jdbc-url-variable=SHOP_DATABASE"]

    exit_code, manifest = command("ingest-live", "monday", *options)
    assert (
        exit_code,
        [entry["row_count"] for entry in manifest["entities"].values()],
    ) == (0, [1, 3, 2])

    exit_code, summary = command(
        "run-live",
        "tuesday",
        *options,
        "--slice=a < 5",
        "--slice=a >= 5",
        "--pin-snapshot=begin",
    )
    assert (exit_code, summary["status"], summary["fact_rows"]) == (0, "passed", 3)
    assert (jdbc_sources[-1].slices, jdbc_sources[-1].pin_snapshot) == (
        ["a < 5", "a >= 5"],
        "begin",
    )


@pytest.mark.parametrize("orders", ["[{}]", ""])
def test_invalid_or_empty_file_is_reported_and_nothing_is_ingested(
    command, tmp_path, orders
):
    exit_code, message = command("ingest-files", "monday", *delivered(tmp_path, orders))
    assert exit_code == 1 and "ExtractFailed" in message and "orders" in message
    assert command("verify") == (0, {})
