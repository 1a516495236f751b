from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronolake.contract import Contract, Field
from chronolake.entities import CUSTOMERS, ORDERS
from chronolake.functions import parsing, times
from chronolake.functions.records import fingerprint
from chronolake.operators.cleaning import clean, validate_rows, rejected
from tests.support import at, make_customer, make_df, order, rows

CASES = {
    parsing.parse_time: {
        "2026-03-08": at("2026-03-08"),
        "2026-03-08 02:30:00": at("2026-03-08 02:30:00"),
        "2026-11-01T01:30:00.000001Z": at("2026-11-01 01:30:00.000001"),
        "2026-01-01 05:30:00.5+05:30": at("2026-01-01 00:00:00.5"),
        "2026-01-01 00:00:00-18:00": at("2026-01-01 18:00:00"),
        "2024-02-29": at("2024-02-29"),
        **dict.fromkeys(
            [
                "2026",
                "2026-1-1",
                "2026-02-30",
                "12:00:00",
                "2026-01-01 24:00:00",
                "2026-01-01 23:59:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-01-01 00:00",
                "2026-01-01Z",
                "2026-01-01 00:00:00.1234567",
                "2026-01-01\n",
                "now",
                "",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-01-01 00:00:00+18:01",
                "2026-01-01 00:00:00+01:60",
                "2026-01-01 00:00:00 UTC",
                None,
            ]
        ),
    },
    parsing.parse_money: {
        "1.005": Decimal("1.01"),
        "1.00499999999999999999999999999999999999999": Decimal("1.00"),
        "+.5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "1e2": Decimal("100.00"),
        "5E-3": Decimal("0.01"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(["-0.004", "-0", "1e-99999999", "0e99999999"], Decimal("0.00")),
        **dict.fromkeys(["-0.005", "9999999999999999.995", "1e16", "1e99999999"]),
        **dict.fromkeys(["12,50", "NaN", "1d", "\t1", ".", None]),
    },
    parsing.parse_positive_int: {
        "1": 1,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["0", "-1", "+1", "01", "1.0", "2147483648", "12\n", "٣", "", None]
        ),
    },
    parsing.parse_flag: {
        "TRUE": True,
        "1": True,
        "False": False,
        "0": False,
        **dict.fromkeys(["yes", "t", "", None]),
    },
    parsing.email_address: {
        "Ona@Mail.Example": "ona@mail.example",
        "a@..b": "a@..b",
        "a@b.c.": "a@b.c.",
        **dict.fromkeys(
            ["a@b", "@b.c", "a@.b", "a@b.", "a@@b.c", "a b@c.d", "a@b.c\n", None]
        ),
    },
    parsing.title_case: {
        "nEW  bROOK-east": "New  Brook-east",
        "ÉLAN": "Élan",
        "\tARDEN": "\tarden",
        "": "",
        None: None,
    },
}


def raw(spark, contract, *records):
    return make_df(spark, records, contract.text_schema).withColumn(
        "batch_no", F.lit(1)
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_field_rules(spark, setting, rule, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    input_df = make_df(spark, zip(CASES[rule]), "text string")
    assert dict(rows(input_df, "text", rule(F.col("text")))) == CASES[rule]


def test_rejected_row_lists_all_failed_fields_and_preserves_raw_values(spark):
    invalid_customer = make_customer(
        " C1 ", "soon", email=None, tier="tin", name=None, city=None
    )
    assert rows(
        rejected(
            validate_rows(
                raw(spark, CUSTOMERS, invalid_customer, make_customer()), CUSTOMERS
            ),
            CUSTOMERS,
        )
    ) == [
        (
            1,
            "customers",
            "C1",
            "contract_validation_failed",
            "email,tier,updated_at",
            '{"city":null,"customer_id":" C1 ","email":null,"is_deleted":"false","name":null,"tier":"tin",'
            '"updated_at":"soon"}',
        )
    ]


def test_order_amount_is_flagged_only_when_inputs_are_valid(spark):
    max_price = "9999999999999999.99"
    orders_df = raw(
        spark,
        ORDERS,
        *(
            order(quantity, quantity=quantity, unit_price=max_price)
            for quantity in ("100", "101", "x")
        ),
    )
    assert rows(
        validate_rows(orders_df, ORDERS), "order_id", "order_amount", "failed_fields"
    ) == [
        ("100", Decimal("999999999999999999.00"), None),
        ("101", None, "order_amount"),
        ("x", None, "quantity"),
    ]


def test_new_entity_requires_only_a_contract(spark):
    updated_at_field = Field("updated_at", "timestamp", parsing.parse_time)
    fields = (
        Field("code"),
        Field("open", "boolean", parsing.parse_flag),
        updated_at_field,
    )
    contract = Contract("shops", "code", fields)
    cleaned_df = clean(
        raw(spark, contract, (" S1", "1", "2026-01-01"), ("S2", "?", "2026-01-01")),
        contract,
    )
    assert rows(cleaned_df) == [(1, "S1", True, at("2026-01-01"))]
    with pytest.raises(ValueError, match="updated_at"):
        Contract("shops", "code", fields[:2])


def test_fingerprint_distinguishes_nulls_empty_strings_and_microseconds(spark):
    noon = at("2026-01-01 12:00:00")
    values = [
        (None, "a", noon),
        ("a", None, noon),
        ("", "a", noon),
        ("", "a", noon.replace(microsecond=1)),
    ]
    duplicated_df = make_df(spark, values * 2, "one string, two string, time timestamp")
    hashed_df = duplicated_df.select(fingerprint(*duplicated_df.columns))
    assert hashed_df.distinct().count() == len(values)


@pytest.mark.parametrize(
    "text",
    ["1969-12-31 23:59:59.999999", "2026-03-01 00:00:00", "2026-03-08 02:30:00.120000"],
)
def test_datetime_functions_use_utc(spark, text):
    timestamp = at(text)
    columns = (
        times.utc_date("t"),
        times.utc_month("t"),
        times.utc_hour("t"),
        times.format_timestamp_ntz(times.to_utc_ntz("t")),
    )
    assert rows(make_df(spark, [(timestamp,)], "t timestamp"), *columns) == [
        (
            timestamp.date(),
            date(timestamp.year, timestamp.month, 1),
            at(f"{text[:13]}:00"),
            text,
        )
    ]
