"""Tests for fuzzy account matching. All people and addresses are synthetic."""

import pytest

from chronolake.marts.identity import find_probable_duplicates
from chronolake.plans import learning
from tests.support import run_reference_sql, make_df, rows

SCHEMA = "customer_id string, name string, email string, city string"


def test_matches_spelling_variants_but_not_namesakes_or_placeholders(spark):
    accounts = [
        ("A", "Renée O'Hara", "renee.ohara@mail.example", "St. Élan"),
        ("B", 'ohara, "Ren" RENEE', "ReneeOhara+shop@mail.example", None),
        ("C", "Renee OHarra", "renee.ohara@mail.example", "Brook"),
        ("D", "Renee Ohara", "renee.ohara@post.example", "Brook"),
        ("E", "Renee Ohara", "rene.ohara@other.example", "st elan"),
        ("namesake", "Renee Ohara", "r1988@mail.example", "St. Élan"),
        ("partner", "Sam Ohara", "renee.ohara@mail.example", "St. Élan"),
        ("blank1", "", "none@mail.example", None),
        ("blank2", None, "none@mail.example", None),
        (None, "Renee Ohara", "renee.ohara@mail.example", None),
    ]
    matches = rows(find_probable_duplicates(make_df(spark, accounts * 2, SCHEMA)))
    assert [row[:3] for row in matches] == [
        ("B", "A", "same_address_similar_name,same_name_and_mailbox"),
        ("C", "A", "same_address_similar_name"),
        ("D", "A", "same_name_and_mailbox"),
        ("E", "A", "same_name_and_city_similar_mailbox"),
    ]
    assert matches[0][3] == pytest.approx(0.85)


@pytest.mark.parametrize("length", [40, 70, 9000])
def test_tolerates_single_typo_regardless_of_name_length(spark, length):
    name = ("abcdefghijk" * 900)[:length]
    name_variants = {
        "A": name,
        "wrong": f"{name[:33]}z{name[34:]}",
        "short": name[1:],
        "other": name[::-1],
    }
    accounts = [
        (customer_id, variant, "ona@mail.example", None)
        for customer_id, variant in name_variants.items()
    ]
    matches_df = find_probable_duplicates(make_df(spark, accounts, SCHEMA))
    assert rows(matches_df, "customer_id", "matched_customer_id") == [
        ("short", "A"),
        ("wrong", "A"),
    ]


def test_matches_accounts_with_missing_name_or_similar_name_and_email(spark):
    accounts = [
        ("A", None, "john.smith@post.example", "Arden"),
        ("B", "John Smith", "john.smith@mail.example", "Arden"),
        ("C", "Jon Smith", "jon.smith@mail.example", "Arden"),
        ("elsewhere", "Joan Smith", "joan.smith@mail.example", "Brook"),
        ("no address", "John Smith", None, "Arden"),
    ]
    assert [
        row[:3]
        for row in rows(find_probable_duplicates(make_df(spark, accounts, SCHEMA)))
    ] == [
        ("A", "B", "no_name_same_mailbox_and_city"),
        ("C", "B", "same_city_similar_name_and_address"),
    ]


def test_identical_accounts_produce_one_match_per_duplicate(spark):
    profile_exprs = (
        "'Ona Pell' as name",
        "'ona@mail.example' as email",
        "'Arden' as city",
    )
    duplicates_df = spark.range(8_000).selectExpr(
        "string(id) as customer_id", *profile_exprs
    )
    assert rows(
        find_probable_duplicates(duplicates_df).groupBy("matched_customer_id").count()
    ) == [("0", 7_999)]


def test_fuzzy_matches_on_sample_feeds_mostly_agree_with_identity_groups(
    spark, sample_dir
):
    groups = run_reference_sql(
        "customer_identity_groups", sample_dir("0.01")
    ).to_pylist()
    identity_ids = {row["customer_id"]: row["identity_id"] for row in groups}
    pairs = rows(
        learning.fuzzy_customer_match(spark, sample_dir("0.01")),
        "customer_id",
        "matched_customer_id",
    )
    same_identity = [
        identity_ids[left] == identity_ids[right]
        for left, right in pairs
        if left in identity_ids and right in identity_ids
    ]
    assert len(same_identity) > 20 and sum(same_identity) >= 0.9 * len(same_identity)
