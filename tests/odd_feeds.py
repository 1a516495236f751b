"""Generators for small synthetic test feeds with deliberately corrupted data.

Values are sampled from small sets, so ties, duplicates, boundary timestamps and conflicts are frequent.
"""

import csv
import hashlib
import io
import json
import random
from datetime import timedelta

from chronolake.entities import CUSTOMERS, PRODUCTS
from tests.support import at, make_customer, order, make_product

CUSTOMER_IDS = ["C1", "C1", "C1", "C2", "C3", "c3", "C4", "C5", "C6", "Ç7", "C8"]
PRODUCT_IDS = ["P1", "P1", "P2", "P3", "p3", "P4", "P5", "P6"]
CITIES = ["arden", " ARDEN ", "new  brook-east", "élan", "\tarden", "", None]
NAMES = [
    "Ona Pell",
    'Ty "T" Roe',
    "Pell, Ona",
    "two\nlines",
    "back\\slash",
    "🌿",
    "",
    None,
]
# The third timestamp falls in the spring DST gap of the session time zone.
TIMESTAMPS = [
    at("2026-02-14 02:30:00") + timedelta(days=11 * step) for step in range(10)
]
SERVICE_URL = "https://shop.example/orders"


def generate_edge_case_tables(seed):
    dice = random.Random(seed)
    tables = {
        **_generate_raw_feeds(dice),
        "batch_calendar": [
            {"batch_no": 9 - step, "cutoff_at": dice.choice(TIMESTAMPS[1:8])}
            for step in range(6)
        ],
        "stored_history": [_generate_stored_version(dice) for _ in range(40)]
        + [_generate_stored_version(dice)] * 3,
        "customer_corrections": [
            _generate_correction(dice, correction_id) for correction_id in range(25)
        ],
        "erasure_requests": [
            {"customer_id": key}
            for key in (" C1 ", "C1", "c3", "c4", "Ç7", "C99", "", " ", None)
        ],
        "crm_exports": _generate_exports(dice),
        "api_responses": _generate_responses(dice),
        "catalog_products": [
            make_product(
                key, TIMESTAMPS[2] + timedelta(microseconds=micros), category=category
            )
            for key, micros, category in (
                ("P1", 0, " Toys"),
                ("P2", 120_000, ""),
                ("P3", 1, "Audio"),
            )
        ],
        "drop_files": _generate_drops(dice),
        "bronze_objects": _generate_archive(dice),
    }
    tables["bronze_objects"] += _archive_raw_feeds(tables)
    tables["backfill_orders"] = [
        _generate_order(dice, dice.choice(TIMESTAMPS)) | {"batch_no": 11}
        for _ in range(30)
    ]
    return tables | {"resubmissions": _generate_resubmissions(dice, tables)}


def _format_timestamp_randomly(dice, instant):
    local_time = instant + timedelta(hours=5, minutes=30)
    return dice.choice(
        [
            f"{instant:%F %T}",
            f" {instant:%FT%T}Z",
            f"{instant:%F %T}.000",
            f"{local_time:%F %T}+05:30",
        ]
    )


def _generate_customer(dice, instant, key=None):
    return make_customer(
        key or dice.choice(CUSTOMER_IDS),
        _format_timestamp_randomly(dice, instant),
        name=dice.choice(NAMES),
        email=f"{dice.choice(['box', 'BOX'])}{dice.randrange(400)}@mail.example",
        city=dice.choice(CITIES),
        tier=dice.choice(["basic", "GOLD ", "Platinum"]),
        is_deleted=dice.choice(["false", "0", "False", "FALSE", "1"]),
    )


def _generate_order(dice, instant, key=None):
    return order(
        key or f"O{dice.randrange(60)}",
        _format_timestamp_randomly(
            dice,
            dice.choice(TIMESTAMPS) - timedelta(microseconds=dice.choice([0, 0, 1])),
        ),
        customer_id=dice.choice([*CUSTOMER_IDS, " C2 ", "C98", "C99"]),
        product_id=dice.choice([*PRODUCT_IDS, "P99"]),
        quantity=dice.choice(["1", "2", " 3"]),
        unit_price=dice.choice(
            [
                "1.005",
                "1.01",
                "10.10",
                "10.11",
                "1e2",
                ".1",
                "-0.004",
                "9999999999999999.99",
            ]
        ),
        updated_at=_format_timestamp_randomly(dice, instant),
    )


def _product(dice, instant, key=None):
    names = ["Kettle", " Kite "]
    categories = ["Toys", "toys", "Audio"]
    key = key or dice.choice(PRODUCT_IDS)
    return make_product(
        key,
        _format_timestamp_randomly(dice, instant),
        product_name=dice.choice(names),
        category=dice.choice(categories),
    )


def _generate_raw_feeds(dice):
    """Generate raw batches: 4 has conflicting records, 7 is stale, 10 has only orders, and the rest are chronological."""
    time_ranges = {
        -1: (0, 2),
        2: (2, 4),
        4: (0, 8),
        5: (4, 6),
        7: (1, 7),
        9: (6, 8),
        10: (8, 10),
    }
    factories = {
        "raw_customers": (_generate_customer, 9),
        "raw_orders": (_generate_order, 40),
        "raw_products": (_product, 5),
    }
    tables = {name: [] for name in factories}
    for name, (factory, count) in factories.items():
        for batch_no, (start, end) in time_ranges.items():
            records = [
                factory(dice, dice.choice(TIMESTAMPS[start:end]))
                for _ in range(count * (4 if batch_no == 4 else 1))
            ]
            if batch_no != 4:
                keys = sorted(
                    {
                        (next(iter(row.values())), dice.choice(TIMESTAMPS[start:end]))
                        for row in records
                    }
                )
                records = [factory(dice, instant, key) for key, instant in keys]
            rows_to_corrupt = dice.sample(records, min(2, len(records)))
            corrupted_rows = [
                row | {dice.choice(list(row)[2:][-3:]): dice.choice([None, " "])}
                for row in rows_to_corrupt
            ]
            missing_key_row = records[0] | {
                next(iter(records[0])): dice.choice([None, ""])
            }
            if batch_no != 10 or name == "raw_orders":
                tables[name] += [
                    row | {"batch_no": batch_no}
                    for row in (
                        *records,
                        *records[:2],
                        *corrupted_rows,
                        missing_key_row,
                    )
                ]
        dice.shuffle(tables[name])
    tables["raw_orders"] += [
        order("ancient", "0001-01-02", batch_no=2),
        order("far", "9999-12-30", batch_no=2),
    ]
    deleted_customer = make_customer(
        "C98", _format_timestamp_randomly(dice, TIMESTAMPS[0]), is_deleted="true"
    )
    tables["raw_customers"] += [
        deleted_customer | {"batch_no": batch_no} for batch_no in (-1, 2)
    ]
    return tables


def _generate_stored_version(dice):
    return {
        "customer_version_key": dice.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"]),
        "customer_id": dice.choice([*CUSTOMER_IDS, None, " C2"]),
        "name": f"Name {dice.random()}",
        "city": dice.choice(CITIES),
        "tier": dice.choice(["GOLD", None]),
        "is_deleted": dice.choice([False, False, False, True, None]),
        "valid_from": dice.choice(TIMESTAMPS),
        "valid_to": dice.choice([*TIMESTAMPS, None, None, None]),
    }


def _generate_correction(dice, correction_id):
    overrides = {
        "correction_id": correction_id,
        "tier": "gold",
        "is_deleted": dice.random() < 0.2,
    }
    return make_customer(
        dice.choice([*CUSTOMER_IDS, "C99"]),
        dice.choice(TIMESTAMPS),
        city=dice.choice(CITIES),
        **overrides,
    )


def _generate_csv(dice, fields, records):
    buffer = io.StringIO()
    quoting = dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_ending = dice.choice(["\n", "\r\n"])
    header = dice.sample([*fields, "extra"], len(fields) + 1)
    writer = csv.DictWriter(buffer, header, quoting=quoting, lineterminator=line_ending)
    writer.writeheader()
    writer.writerows(records)
    return dice.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue() + line_ending


def _generate_exports(dice):
    files = [
        (
            batch_no,
            _generate_csv(
                dice,
                CUSTOMERS.field_names,
                [_generate_customer(dice, TIMESTAMPS[batch_no], key)],
            ),
        )
        for batch_no in (1, 2, 3, 5)
        for key in ("C1", "C2", "C3")
    ]
    files += [
        (2, ""),
        (2, "\n" + files[0][1]),
        (2, "customer_id,name\nC1,x\n"),
        (2, "name," + files[0][1].upper()),
    ]
    return [
        {"file_id": i, "batch_no": batch_no, "content": text}
        for i, (batch_no, text) in enumerate(files)
    ]


def _generate_responses(dice):
    """Generate API responses: batches 1, 2, 4 and 5 each have one valid pagination chain; batch 3 has random faults."""
    responses = []

    def add_response(batch_no, start_url, url, next_url, status=200):
        data = [
            _generate_order(dice, TIMESTAMPS[batch_no], f"O{len(responses)}-{n}")
            for n in range(dice.randrange(3))
        ]
        body = json.dumps({"data": data, "next": next_url})
        if batch_no == 3 and dice.random() < 0.15:
            body = dice.choice(
                [
                    None,
                    body[:-1],
                    '{"data": {}}',
                    '{"data": [], "next": 5}',
                    '{"data": [7]}',
                    "[]",
                ]
            )
        responses.append(
            {
                "batch_no": batch_no,
                "start_url": start_url,
                "url": url,
                "http_status": status,
                "body": body,
            }
        )

    for batch_no in (1, 2, 4, 5):
        add_response(batch_no, SERVICE_URL, SERVICE_URL, None, 503)
        add_response(batch_no, SERVICE_URL, SERVICE_URL, f"{SERVICE_URL}?page=2")
        add_response(batch_no, SERVICE_URL, f"{SERVICE_URL}?page=2", "")
    for chain_id in range(60):
        start_url = f"{SERVICE_URL if chain_id else SERVICE_URL.replace('https', 'http')}?view={chain_id}"
        page_urls = [start_url, f"{start_url}&page=2", f"{start_url}&page=3"]
        next_urls = [
            *page_urls,
            *page_urls[1:] * 2,
            None,
            None,
            "/orders",
            "https://shop.example:8443/orders",
        ]
        for url in page_urls * dice.randrange(1, 7):
            add_response(
                3,
                start_url,
                url,
                dice.choice(next_urls),
                dice.choice([200] * 8 + [429, 503] * 3 + [302, 404]),
            )
    return [response | {"response_id": i} for i, response in enumerate(responses)]


def _generate_drops(dice):
    records = {
        "customers": [_generate_customer(dice, TIMESTAMPS[0]) for _ in range(6)]
        + [make_customer(None)],
        "orders": [_generate_order(dice, TIMESTAMPS[0]) for _ in range(6)],
        "products": [],
    }

    def generate_files(records_by_entity):
        for entity, entity_records in records_by_entity.items():
            entity_records = dice.sample(entity_records, len(entity_records))
            for chunk in (entity_records[:2], entity_records[2:]):
                fields = (CUSTOMERS if entity == "customers" else PRODUCTS).field_names
                yield entity, (
                    json.dumps(chunk, indent=1)
                    if entity == "orders"
                    else _generate_csv(dice, fields, chunk)
                )

    modified_records = records | {
        "customers": records["customers"][:-1],
        "orders": records["orders"] + records["orders"][:1] * 2,
    }
    malformed_files = [("orders", text) for text in ("{}", "[1, {}]", "[] []", "")] + [
        ("products", "a,a,,category\n")
    ]
    deliveries = {
        ("a", 1): [*generate_files(records), *malformed_files],
        ("a", 2): generate_files(records),
        ("a", 3): generate_files(modified_records),
        ("a", 5): generate_files(records),
        ("A", 1): generate_files(modified_records),
        ("007", 1): generate_files({"customers": [], "orders": []}),
        ("007", 2): generate_files(records | {"Orders": []}),
        ("007", 3): generate_files(records),
        ("../a", 1): generate_files(records),
        ("a\n", 1): generate_files(records),
    }
    file_rows = [
        (*delivery_key, *file)
        for delivery_key, files in deliveries.items()
        for file in files
    ]
    columns = ("batch_id", "delivery_no", "entity", "content")
    return [dict(zip(columns, row), file_id=i) for i, row in enumerate(file_rows)]


def _generate_archive(dice):
    objects = {
        "bronze/too/deep/orders.jsonl": "",
        "bronze//manifest.json": "{}",
        "bronze/notes/readme": "hello",
    }
    for i in range(40):
        prefix = f"bronze/b{i}"
        lines = [
            json.dumps(_generate_order(dice, TIMESTAMPS[0])),
            "",
            '{"order_id": 7, "quantity": [1,2]}',
        ]
        lines += ["[1]", '{"order_id": "x"} y']
        contents = {
            "customers": "{}\n{}",
            "orders": "\n".join(lines) + "\n",
            "products": "",
        }
        entries = _build_manifest_entries(prefix, contents)
        for entity in dice.sample(sorted(contents), dice.choice([0, 1, 2])):
            entries[entity][dice.choice(["key", "rows", "sha256"])] = dice.choice(
                [None, "x", 9]
            )
        manifest = json.dumps({"batch_id": f"b{i}", "entities": entries})
        invalid_manifests = [
            manifest * 2,
            "[]",
            manifest.replace('": "b', '": "B', 1),
            manifest.replace('"products"', '"coupons"'),
        ]
        files = {f"{entity}.jsonl": text for entity, text in contents.items()}
        files["manifest.json"] = dice.choice([manifest] * 10 + invalid_manifests)
        objects |= {
            f"{prefix}/{name}": text
            for name, text in files.items()
            if dice.random() > 0.08
        }
    return [{"object_key": key, "content": text} for key, text in objects.items()]


def _build_manifest_entries(prefix, contents):
    return {
        entity: {
            "key": f"{prefix}/{entity}.jsonl",
            "rows": sum(map(bool, text.split("\n"))),
            "sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for entity, text in contents.items()
    }


def _archive_raw_feeds(tables):
    """Build a valid archive of the raw batches, ordered so a stale batch has newer data than a later valid batch."""
    objects = {}
    for i, batch_numbers in enumerate([(2,), (4,), (-1, 10), (5,), (9,), (7,), (10,)]):
        prefix = f"bronze/feed{i}"
        contents = {
            entity: "\n".join(
                json.dumps(row)
                for row in tables[f"raw_{entity}"]
                if row["batch_no"] in batch_numbers
            )
            for entity in ("customers", "orders", "products")
        }
        objects |= {
            f"{prefix}/{entity}.jsonl": text for entity, text in contents.items()
        }
        manifest = {
            "batch_id": f"feed{i}",
            "entities": _build_manifest_entries(prefix, contents),
        }
        objects[f"{prefix}/manifest.json"] = json.dumps(manifest)
    return [{"object_key": key, "content": text} for key, text in objects.items()]


def _generate_resubmissions(dice, tables):
    resubmissions = []
    for entity, factory in (
        ("customers", _generate_customer),
        ("orders", _generate_order),
        ("products", _product),
    ):
        raw_rows = tables[f"raw_{entity}"]
        for row in [row for row in raw_rows if {None, "", " "} & set(row.values())] * 2:
            candidates = [
                None,
                row,
                dice.choice(raw_rows),
                *(factory(dice, dice.choice(TIMESTAMPS[7:])) for _ in range(4)),
            ]
            metadata = {
                "entity": dice.choice([entity, entity, "coupons"]),
                "batch_no": row["batch_no"],
            }
            resubmissions.append(
                metadata
                | {
                    "original": dice.choice([row, row, row, None]),
                    "corrected": dice.choice(candidates),
                }
            )
    return [
        resubmission | {"resubmission_id": i}
        for i, resubmission in enumerate(resubmissions)
    ]
