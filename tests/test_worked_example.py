"""Test the plans on two small synthetic batches with manually calculated expected results.

C1 moves from Arden to Brook on 1 February, C2 only changes name, C3 is missing from the second export, and C4 arrives
soft-deleted. O3 is revised, O4 is placed exactly when C1 moves, O5 arrives one batch late, O6 references an unknown
customer and product, and O7 references a deleted customer.
"""

import hashlib
import json
from datetime import date

import pytest

from tests.support import at, make_customer, order, make_product, rows, write_feeds
from tests.test_plans import PLANS

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))
SECONDS_PER_DAY = 86_400
CUSTOMER_CSV_HEADER = ",".join(make_customer()) + "\n"


def parse_day(month_day):
    return at(f"2026-{month_day}")


def batches(*record_batches):
    return [
        row | {"batch_no": batch_no}
        for batch_no, batch in enumerate(record_batches, 1)
        for row in batch
    ]


def stored(version_key, customer_id, valid_from, valid_to):
    bounds = {
        "valid_from": parse_day(valid_from),
        "valid_to": valid_to and parse_day(valid_to),
    }
    return {
        "customer_version_key": version_key,
        "customer_id": customer_id,
        "is_deleted": False,
        **bounds,
    }


def make_delivery(delivery_no, orders):
    files = {
        "customers": CUSTOMER_CSV_HEADER,
        "orders": json.dumps(orders),
        "products": ",".join(make_product()) + "\n",
    }
    return [
        {
            "file_id": 10 * delivery_no + index,
            "batch_id": "a",
            "delivery_no": delivery_no,
            "entity": entity,
            "content": content,
        }
        for index, (entity, content) in enumerate(files.items())
    ]


def make_archived_batch(batch_id, lines, manifest_row_count):
    contents = {"customers": "", "orders": "\n".join(lines), "products": ""}
    manifest_entries = {
        entity: {
            "key": f"bronze/{batch_id}/{entity}.jsonl",
            "rows": manifest_row_count if content else 0,
            "sha256": hashlib.sha256(content.encode()).hexdigest(),
        }
        for entity, content in contents.items()
    }
    objects = {
        manifest_entries[entity]["key"]: content for entity, content in contents.items()
    }
    objects[f"bronze/{batch_id}/manifest.json"] = json.dumps(
        {"batch_id": batch_id, "entities": manifest_entries}
    )
    return [{"object_key": key, "content": content} for key, content in objects.items()]


TABLES = {
    "raw_customers": batches(
        [
            make_customer("C1"),
            make_customer("C2", city="colby", tier="gold"),
            make_customer("C3"),
            make_customer("C4", email="none"),
            make_customer("C5", email="none", tier="tin"),
        ],
        [
            make_customer("C1", "2026-02-01", city="brook", tier="gold"),
            make_customer(
                "C2", "2026-02-05", city="colby", tier="gold", name="Ona Roe"
            ),
            make_customer("C2", "2026-02-06", tier="tin"),
            make_customer("C4", "2026-02-03", city="colby", is_deleted="1"),
        ],
    ),
    "raw_products": batches(
        [
            make_product("P1"),
            make_product("P2", product_name="Kite", category="Toys"),
            make_product("P3", product_name=" ", category=None),
        ],
        [make_product("P1", "2026-02-01", category="Home")],
    ),
    "raw_orders": batches(
        [
            *[order("O1", "2026-01-10", quantity="2")] * 2,
            order("O2", "2026-01-16", product_id="P2", unit_price="30"),
            order("O3", "2026-01-20", customer_id="C2", unit_price="40"),
            order("O9", quantity="-1"),
        ],
        [
            order(
                "O3",
                "2026-01-20",
                customer_id="C2",
                unit_price="45",
                updated_at="2026-02-02",
            ),
            order("O4", "2026-02-01", unit_price="50"),
            order(
                "O5",
                "2026-01-17",
                product_id="P2",
                unit_price="5",
                updated_at="2026-02-10",
            ),
            order(
                "O6", "2026-03-02", customer_id="C9", product_id="P9", unit_price="7"
            ),
            order("O7", "2026-02-15", customer_id="C4", unit_price="8"),
        ],
    ),
    "backfill_orders": [
        order("B1", "2026-01-18", batch_no=3),
        order("B2", "2026-01-25", batch_no=3),
    ],
    "batch_calendar": batches(
        [{"cutoff_at": parse_day("02-01")}], [{"cutoff_at": parse_day("03-01")}]
    ),
    "customer_corrections": [
        make_customer(
            "C1",
            parse_day("01-16"),
            city="Dale",
            tier="BASIC",
            is_deleted=False,
            correction_id=1,
        )
    ],
    "stored_history": [
        stored("k1", "C1", "01-01", "01-17"),
        stored("k2", "C1", "01-16", "01-18"),
        stored("k2", "C1", "01-25", None),
        stored(None, "C2", "01-05", "01-05"),
    ],
    "crm_exports": batches(
        [
            {"file_id": 1, "content": CUSTOMER_CSV_HEADER},
            {"file_id": 2, "content": "name,name\n"},
        ]
    ),
    "drop_files": [
        *make_delivery(1, [order("O1"), order("O2"), order("O2")]),
        *make_delivery(2, [order("O2"), order("O1", quantity="5")]),
        *make_delivery(3, {}),
    ],
    "bronze_objects": [
        *make_archived_batch(
            "sound",
            [
                '{"order_id": "O\\u0031", "extra": null}',
                '{"order_id": 2, "unit_price": 1.50}',
                "{",
            ],
            3,
        ),
        *make_archived_batch("miscounted", ['{"order_id": "O3"}'], 2),
    ],
}

EXPECTED = {
    "attribution_drift": [
        (None, 15, 7, 1, 0),
        ("Arden", 55, 0, 3, 0),
        ("Brook", 50, 105, 0, 3),
        ("Colby", 45, 53, 0, 1),
    ],
    "cohort_retention": [
        (JAN, "BASIC", 0, 1, 1, 55),
        (JAN, "BASIC", 1, 1, 1, 50),
        (JAN, "GOLD", 0, 1, 1, 45),
        (FEB, None, 0, 1, 1, 8),
        (MAR, None, 0, 1, 1, 7),
    ],
    "rolling_city_revenue": [
        (None, date(2026, 2, 15), 8, 8, 8),
        (None, date(2026, 3, 2), 7, 7, 15),
        ("Arden", date(2026, 1, 10), 20, 20, 20),
        ("Arden", date(2026, 1, 16), 30, 50, 50),
        ("Arden", date(2026, 1, 17), 5, 35, 55),
        ("Brook", FEB, 50, 50, 50),
        ("Colby", date(2026, 1, 20), 45, 45, 45),
    ],
    "top_products_by_city": [
        (None, 1, "P1", "Kettle", 1, 8),
        (None, 2, "P9", None, 1, 7),
        ("Arden", 1, "P2", "Kite", 2, 35),
        ("Arden", 2, "P1", "Kettle", 2, 20),
        ("Brook", 1, "P1", "Kettle", 1, 50),
        ("Colby", 1, "P1", "Kettle", 1, 45),
    ],
    "revenue_rollup": [
        (0, None, None, None, 7, 8, 4, 165),
        (1, JAN, None, None, 4, 5, 2, 100),
        (1, FEB, None, None, 2, 2, 2, 58),
        (1, MAR, None, None, 1, 1, 1, 7),
        (2, JAN, "BASIC", None, 3, 4, 1, 55),
        (2, JAN, "GOLD", None, 1, 1, 1, 45),
        (2, FEB, None, None, 1, 1, 1, 8),
        (2, FEB, "GOLD", None, 1, 1, 1, 50),
        (2, MAR, None, None, 1, 1, 1, 7),
        (3, JAN, "BASIC", "Home", 1, 2, 1, 20),
        (3, JAN, "BASIC", "Toys", 2, 2, 1, 35),
        (3, JAN, "GOLD", "Home", 1, 1, 1, 45),
        (3, FEB, None, "Home", 1, 1, 1, 8),
        (3, FEB, "GOLD", "Home", 1, 1, 1, 50),
        (3, MAR, None, None, 1, 1, 1, 7),
    ],
    "revenue_restatements": [
        (1, JAN, "Arden", 0, 2, 0, 50),
        (1, JAN, "Colby", 0, 1, 0, 40),
        (2, JAN, "Arden", 2, 3, 50, 55),
        (2, JAN, "Colby", 1, 1, 40, 45),
        (2, FEB, None, 0, 1, 0, 8),
        (2, FEB, "Brook", 0, 1, 0, 50),
        (2, MAR, None, 0, 1, 0, 7),
    ],
    "revenue_by_city": [
        (None, 2, 15),
        ("Arden", 3, 55),
        ("Brook", 1, 50),
        ("Colby", 1, 45),
    ],
    "customers_as_of": [
        (1, "Arden", "BASIC", 1, 0),
        (1, "Brook", "GOLD", 1, 0),
        (1, "Colby", "GOLD", 1, 0),
        (2, "Arden", "BASIC", 1, 0),
        (2, "Brook", "GOLD", 1, 0),
        (2, "Colby", "BASIC", 0, 1),
        (2, "Colby", "GOLD", 1, 0),
    ],
    "customer_transitions": [
        ("city", "Arden", "Brook", 1, 1, parse_day("02-01")),
        ("tier", "BASIC", "GOLD", 1, 1, parse_day("02-01")),
    ],
    "customer_version_activity": [
        (
            "C1",
            parse_day("01-01"),
            parse_day("02-01"),
            "Arden",
            "BASIC",
            3,
            55,
            parse_day("01-17"),
            55,
        ),
        (
            "C1",
            parse_day("02-01"),
            None,
            "Brook",
            "GOLD",
            1,
            50,
            parse_day("02-01"),
            105,
        ),
        (
            "C2",
            parse_day("01-01"),
            parse_day("02-05"),
            "Colby",
            "GOLD",
            1,
            45,
            parse_day("01-20"),
            45,
        ),
        ("C2", parse_day("02-05"), None, "Colby", "GOLD", 0, 0, None, 45),
        ("C3", parse_day("01-01"), None, "Arden", "BASIC", 0, 0, None, 0),
    ],
    "correction_impact": [("Arden", "Dale", 2, 1, 35)],
    "category_restatement": [
        (None, None, 1, 7),
        ("Home", "Home", 2, 58),
        ("Kitchen", "Home", 2, 65),
        ("Toys", "Toys", 2, 35),
    ],
    "history_compaction": [
        ("C1", "Arden", "BASIC", False, parse_day("01-01"), parse_day("02-01"), 1),
        ("C1", "Brook", "GOLD", False, parse_day("02-01"), None, 1),
        ("C2", "Colby", "GOLD", False, parse_day("01-01"), None, 2),
        ("C3", "Arden", "BASIC", False, parse_day("01-01"), None, 1),
        ("C4", "Colby", "BASIC", True, parse_day("02-03"), None, 1),
    ],
    "product_history": [
        ("P1", "Kettle", "Home", parse_day("02-01"), None, True),
        ("P1", "Kettle", "Kitchen", parse_day("01-01"), parse_day("02-01"), False),
        ("P2", "Kite", "Toys", parse_day("01-01"), None, True),
    ],
    "history_gaps": [
        ("C1", parse_day("01-18"), parse_day("01-25"), "B1", parse_day("01-18"), 10),
        ("C2", parse_day("01-05"), None, "O3", parse_day("01-20"), 45),
    ],
    "inferred_members": [
        ("customers", "C9", parse_day("03-02"), None, 1, 7),
        ("products", "P9", None, None, 1, 7),
    ],
    "absent_keys": [
        ("customers", "C3", 1, parse_day("01-01")),
        ("products", "P2", 1, parse_day("01-01")),
    ],
    "late_order_report": [
        (None, 2, False, 1, 7),
        (1, 1, False, 3, 95),
        (1, 2, True, 1, 5),
        (2, 2, False, 2, 58),
    ],
    "quarantine_recovery": [
        ("customers", "C2", 1, 2, None, "pending"),
        ("customers", "C4", 1, 1, 2, "recovered"),
        ("customers", "C5", 1, 1, None, "never_valid"),
        ("orders", "O9", 1, 1, None, "never_valid"),
        ("products", "P3", 1, 1, None, "never_valid"),
    ],
    "raw_column_profile": [
        ("products", 1, "category", 3, 1, 0, 2, 7),
        ("products", 1, "product_id", 3, 0, 0, 3, 2),
        ("products", 1, "product_name", 3, 0, 1, 3, 6),
        ("products", 1, "updated_at", 3, 0, 0, 1, 10),
    ],
    "batch_metrics": [
        ("customers", 1, 5, 2, 3, 0),
        ("customers", 2, 4, 1, 3, 0),
        ("orders", 1, 5, 1, 3, 1),
        ("orders", 2, 5, 0, 5, 0),
        ("products", 1, 3, 1, 2, 0),
        ("products", 2, 1, 0, 1, 0),
    ],
    "batch_preflight": [(1, "applied"), (2, "applied")],
    "rejects_by_field": [
        ("customers", 1, "email", 2, 1),
        ("customers", 1, "tier", 1, 0),
        ("customers", 2, "tier", 1, 1),
        ("orders", 1, "quantity", 1, 1),
        ("products", 1, "category", 1, 0),
        ("products", 1, "product_name", 1, 0),
    ],
    "source_freshness": [
        (
            "orders",
            1,
            parse_day("01-20"),
            parse_day("02-01"),
            12 * SECONDS_PER_DAY,
            False,
        ),
        ("orders", 2, parse_day("03-02"), parse_day("03-01"), -SECONDS_PER_DAY, True),
    ],
    "refused_inputs": [
        ("crm_exports", 1, 2, None, "bad_header"),
        ("drop_files", None, 31, None, "bad_array"),
    ],
    "landing_replay_diff": [
        ("a", 2, "orders", "O1", 1, 1),
        ("a", 2, "orders", "O2", 1, 0),
    ],
    "bronze_scan": [
        ("sound", None, None, None, None, None, None, None),
        ("sound", "2", None, None, None, "1.50", None, None),
        ("sound", "O1", None, None, None, None, None, None),
    ],
    "check_unique_not_null": [
        ("not_null", "customer_version_key", None, 1),
        ("unique", "customer_version_key", "k2", 2),
    ],
    "check_one_current": [("C2", 0, 1)],
    "check_no_overlap": [
        (None, "C2", parse_day("01-05"), parse_day("01-05"), None, "empty_or_inverted"),
        (
            "k1",
            "C1",
            parse_day("01-01"),
            parse_day("01-17"),
            parse_day("01-16"),
            "overlap",
        ),
    ],
    "check_history_current": [
        ("C1", parse_day("02-01"), parse_day("01-25"), "history_behind"),
        ("C2", parse_day("02-05"), None, "no_open_version"),
        ("C3", parse_day("01-01"), None, "no_open_version"),
        ("C4", parse_day("02-03"), None, "no_open_version"),
    ],
    "check_missing_dimension": [
        ("O6", "C9", "P9", parse_day("03-02"), "unknown_customer", True),
        ("O7", "C4", "P1", parse_day("02-15"), "deleted", False),
    ],
    "check_reconcile": [
        (None, 7, 8, 165, 195, True),
        (JAN, 4, 5, 100, 130, True),
        (FEB, 2, 2, 58, 58, False),
        (MAR, 1, 1, 7, 7, False),
    ],
}
# Filter the two largest reports to the rows covered by EXPECTED.
RESULT_FILTERS = {
    "raw_column_profile": "entity = 'products' and batch_no = 1",
    "source_freshness": "entity = 'orders'",
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_manually_calculated_results(spark, example_dir, name):
    assert (
        rows(PLANS[name](spark, example_dir).filter(RESULT_FILTERS.get(name, "true")))
        == EXPECTED[name]
    )
