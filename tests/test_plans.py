"""Compare each plan that can be expressed in SQL with its reference query, on sample and edge-case feeds."""

from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules
from threading import Lock

import pytest

from chronolake import plans
from tests.support import (
    assert_has_documented_columns,
    assert_matches_sql,
    run_reference_sql,
    write_feeds,
)

MODULES = [
    import_module(f"{plans.__name__}.{module_info.name}")
    for module_info in iter_modules(plans.__path__)
]
ALL_PLANS = {
    name: plan
    for module in MODULES
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__
    and list(signature(plan).parameters)[:2] == ["spark", "data_dir"]
}
PLANS = {
    name: plan
    for name, plan in ALL_PLANS.items()
    if files(plans).joinpath(f"sql/{name}.sql").is_file()
}


@pytest.mark.parametrize("name", sorted(ALL_PLANS.keys() - PLANS.keys()))
def test_plan_without_reference_sql_has_documented_columns(spark, sample_dir, name):
    assert_has_documented_columns(ALL_PLANS[name](spark, sample_dir("0.001")), name)


@pytest.mark.parametrize(
    "name", ["check_reconcile", "quality_gate", "revenue_rollup", "silver_restore"]
)
def test_plan_matches_reference_sql_on_empty_feeds(spark, tmp_path, name):
    assert_matches_sql(PLANS[name](spark, write_feeds(tmp_path)), name, tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "customer_erasure",
        "history_correction",
        "revenue_by_city",
        "silver_change_feed",
        "silver_products",
        "snapshot_resume",
    ],
)
def test_plan_is_idempotent_on_same_lake(spark, odd_dir, tmp_path, name):
    PLANS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(PLANS[name](spark, odd_dir, str(tmp_path)), name, odd_dir)


@pytest.mark.parametrize(
    ("name", "table", "source"),
    [
        ("csv_source", "refused_exports", "crm_exports"),
        ("json_array_source", "refused_order_files", "drop_files"),
        ("paged_api_source", "failed_extracts", "api_responses"),
    ],
)
def test_source_reports_rejected_inputs(spark, odd_dir, name, table, source):
    PLANS[name](spark, odd_dir)
    assert (
        spark.table(table).count()
        == run_reference_sql("refused_inputs", odd_dir)["source"]
        .to_pylist()
        .count(source)
        > 0
    )


@pytest.mark.parametrize(
    ("name", "column", "outcomes"),
    [
        ("api_extract_audit", "outcome", 8),
        ("check_missing_dimension", "customer_cause", 4),
        ("check_no_overlap", "problem", 3),
        ("ingest_file_drops", "status", 6),
        ("manifest_verify", "status", 9),
        ("required_fields_check", "problem", 5),
        ("stale_update_guard", "verdict", 5),
    ],
)
def test_edge_case_feeds_cover_expected_outcomes(odd_dir, name, column, outcomes):
    assert len(run_reference_sql(name, odd_dir)[column].unique()) == outcomes
