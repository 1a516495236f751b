"""End-to-end batch runs and failure modes on a persisted lake, with a customer who changes city between two orders."""

from decimal import Decimal

import pytest

from chronolake.entities import ENTITIES
from chronolake.lake.ledger import Stage, sort_batch_ids
from chronolake.plans.drills import run_until
from tests.support import at, make_customer, extracts, order, make_product, rows

UNCHANGED_CUSTOMER = make_customer("C2", city="colby", tier="gold")
FIRST_BATCH = {
    "customers": [
        make_customer("C1"),
        UNCHANGED_CUSTOMER,
        make_customer("C3", email="nobody"),
    ],
    "orders": [
        order("O1", quantity="2", unit_price="45.00"),
        order("O9", quantity="-1"),
    ],
    "products": [make_product("P1"), make_product("P2")],
}
SECOND_BATCH = {
    "customers": [
        make_customer("C1", "2026-01-02", city="brook", tier="gold"),
        UNCHANGED_CUSTOMER,
    ],
    "orders": [order("O2", "2026-01-02 00:00:00", product_id="P2", unit_price="70.00")],
    "products": FIRST_BATCH["products"],
}
EXPECTED_HISTORY = [
    ("C1", "Arden", at("2026-01-01"), at("2026-01-02"), False),
    ("C1", "Brook", at("2026-01-02"), None, True),
    ("C2", "Colby", at("2026-01-01"), None, True),
]
EXPECTED_CITY_REVENUE = [("Arden", 1, Decimal(90)), ("Brook", 1, Decimal(70))]


@pytest.fixture
def landed(spark, lake):
    lake.bronze.land("day_1", extracts(spark, **FIRST_BATCH))
    lake.bronze.land("day_2", extracts(spark, **SECOND_BATCH))
    return lake


def get_table_versions(lake):
    return [
        table.version
        for table in (*map(lake.silver, ENTITIES), lake.history(), lake.gold.latest())
    ]


def test_batches_sort_numerically_and_late_batches_are_skipped_by_default(lake):
    assert sort_batch_ids(["b", "10", "a", "9", "-1"]) == ["-1", "9", "10", "a", "b"]
    assert sort_batch_ids(["day_10", "day_2-resolved", "day_2", "3"]) == [
        "3",
        "day_2",
        "day_2-resolved",
        "day_10",
    ]
    ledger = lake.ledger()
    ledger.record("9", Stage.CHECKED, batch_no=9, status="stale")
    assert ledger.numbers(["12", "a"]) == {"12": 12, "a": 13}
    assert ledger.numbers(["8", "12"]) == {"12": 12}
    assert ledger.numbers(["8", "9"], late_too=True) == {"8": 8, "9": 9}
