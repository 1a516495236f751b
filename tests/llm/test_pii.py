"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronolake.llm.pii import (
    build_anchor_automaton,
    find_personal_data,
    redact,
    find_spans,
)
from tests.llm.corpora import documents, get_executed_plan, prose
from tests.support import rows

AUTOMATON = build_anchor_automaton()


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+- ()_aZ0159é😀\n",
    "255",
    "256",
    "1.2.3",
    "x.org",
    "4111 1111 1111 1111",
    "+1 (555) 010",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_anchor_expansion_matches_full_regex_scan(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in find_spans(AUTOMATON, text) if span[0] in PATTERNS
    ] == expected


@pytest.mark.parametrize(
    ("before", "value", "kind"),
    [
        ("write to ", "ona [at] mail [dot] example", "spelled_email"),
        ("host ", "2001:db8::8a2e:370:7334", "ipv6"),
        ("see ", "https://shop.example/cart?session=91ab", "url"),
        ("at ", "12 Old Mill Road", "street"),
        ("Tel.: ", "(555) 010-4477", "local_phone"),
        ("IBAN ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ("Account no. ", "0012-4455-90", "account"),
        ("SSN: ", "123-45-6789", "ssn"),
        ("db_password=", "made4test9", "secret"),
        ("key ", "AKIA" + "X7" * 8, "access_key"),
    ],
)
def test_detects_additional_pii_types_from_context_and_format(before, value, kind):
    text = f"İé {before}{value}, then more"
    assert [
        (detected_kind, text[start:end])
        for detected_kind, start, end in find_spans(AUTOMATON, text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        prose(1),
        "Meet at 12:30:45 in the hotel 2024 2025; see https://shop.example/about. std::vector is fine.",
        "The token: something. Our account is overdrawn. IBAN GB83 WEST 1234 5698 7654 32 has a wrong checksum.",
        "Versions 1.2.3 and 300.1.1.1.1 were made by @ona for 4111 1111 1111 1112.",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_spans(AUTOMATON, text) == []


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1 ", ":", "token=", "http://", "tel ", " Road"]
)
def test_long_runs_of_anchors_take_linear_time(unit):
    text = unit * 100_000 + " ona@mail.example"
    assert ("email", len(text) - 16, len(text)) in find_spans(AUTOMATON, text)


def test_edge_cases_return_one_row_per_input_row(spark):
    long_text = "word " * 400_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text + "10.0.0.1"),
            (4, "a@b.c"),
            (4, "a@b.c"),
            (None, "plain"),
        ],
    )
    spans_df = find_personal_data(docs)
    email_span = {"kind": "email", "start": 0, "end": 5}
    ip_span = {"kind": "ip", "start": len(long_text), "end": len(long_text) + 8}
    assert rows(spans_df) == [
        (None, []),
        (1, []),
        (2, []),
        (3, [ip_span]),
        (4, [email_span]),
        (4, [email_span]),
    ]
    assert "Exchange" not in get_executed_plan(spans_df)
    assert rows(find_personal_data(documents(spark, []))) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(spark, ["é ona@10.0.0.1 or +1 555 010 4477.", None, "", "nothing"])
    assert redact(docs).columns == docs.columns
    assert rows(redact(docs), "doc_id", "text") == [
        (0, "é <EMAIL> or <PHONE>."),
        (1, None),
        (2, ""),
        (3, "nothing"),
    ]
