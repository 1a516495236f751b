"""Identity resolution: find customer accounts that belong to the same person.

Accounts that share a match key are each linked to the smallest id in the group rather than pairwise, so an email
address shared by a million accounts produces only a million edges.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.operators.frames import union_all
from chronolake.operators.graph import connected_components
from chronolake.operators.narrowing import prefilter_by_keys
from chronolake.operators.skew import find_hot_keys, lookup
from chronolake.scratch import materialize
from chronolake.session import shuffle_partitions

# Maps accented Latin letters to their base letters. Stroked letters have no Unicode decomposition, so they are listed.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(ord("à"), ord("ž") + 1))
    if not unicodedata.is_normalized("NFD", letter)
} | {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}

# A typo is a single-character edit. Longer strings are split into this many equal segments, of which one may differ.
_STRETCHES = 64
# Each normalised record produces dozens of match keys, all of which its task holds during aggregation.
_SPELLINGS_PER_TASK = 50_000

_BOTH_SIMILAR = "same_city_similar_name_and_address"
_NAMELESS = "no_name_same_mailbox_and_city"


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id in its connected component, linking accounts by shared email address."""
    accounts = materialize(
        customers.select("customer_id", "email").distinct(), "accounts"
    )
    edges = _with_group_aggregates(
        accounts, "email", F.min("customer_id").alias("right")
    ).withColumnRenamed("customer_id", "left")
    components = materialize(connected_components(edges), "components")
    groups = _with_group_aggregates(
        components,
        "component",
        F.min("node").alias("identity_id"),
        F.count("*").alias("group_size"),
    )
    return groups.select(
        F.col("node").alias("customer_id"), "identity_id", "group_size"
    )


def find_probable_duplicates(customers: DataFrame) -> DataFrame:
    """Return candidate duplicate pairs: accounts with any versions that fuzzy-match on two attributes.

    Matching ignores case, accents, punctuation, name order, quoted nicknames, and dots and plus tags in the mailbox
    (the email local part). ``evidence`` lists the matched rules, where "similar" allows one typo regardless of string
    length. Accounts without a name are matched on mailbox and city. ``score``, at most 1, is the weighted name, email
    address and city similarity of the closest pair of versions.
    """
    candidates = _select_match_candidates(
        materialize(_normalise_details(customers), "spellings", compact=True)
    )
    # Apply the two fuzzy conditions in sequence, so that only records with a similar mailbox are compared by name.
    similar_mailboxes = _materialise_shared_key_rows(
        _keyed(
            candidates, _BOTH_SIMILAR, ["city", "domain"], _deletion_variants("mailbox")
        )
    )
    keyed_by_rule = [
        _keyed(
            candidates,
            "same_address_similar_name",
            ["address"],
            _deletion_variants("name"),
        ),
        _keyed(candidates, "same_name_and_mailbox", ["name"], F.array("mailbox")),
        _keyed(
            candidates,
            "same_name_and_city_similar_mailbox",
            ["name", "city"],
            _deletion_variants("mailbox"),
        ),
        _keyed(candidates, _NAMELESS, ["city"], F.array("mailbox")),
        _keyed(similar_mailboxes, _BOTH_SIMILAR, ["key"], _deletion_variants("name")),
    ]
    similarity = (
        0.45 * _edit_similarity("name")
        + 0.4 * _edit_similarity("address")
        + 0.15 * _edit_similarity("city")
    )
    representative = F.min(F.struct(F.isnull("name"), *candidates.columns)).alias(
        "first"
    )
    return (
        _with_group_aggregates(
            _materialise_shared_key_rows(union_all(keyed_by_rule)),
            "key",
            representative,
        )
        .filter(
            f"customer_id != first.customer_id and (rule != '{_NAMELESS}' or name is null)"
        )
        .drop("key")
        .distinct()
        .groupBy("customer_id", F.col("first.customer_id").alias("matched_customer_id"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("evidence"),
            F.round(F.max(similarity), 4).alias("score"),
        )
    )


def _with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-key aggregates back to materialised rows. A window would send all rows of a hot key to one task."""
    return lookup(
        rows, rows.groupBy(key).agg(*aggregates), key, hot=find_hot_keys(rows, key)[key]
    )


def _normalise_details(customers: DataFrame) -> DataFrame:
    """Normalise the attributes used for matching. Missing or empty values become null, so they never match."""
    normalised_columns = {
        "name": F.array_join(
            F.sort_array(_extract_words(F.regexp_replace("name", r"\"[^\"]*\"|'", ""))),
            " ",
        ),
        "mailbox": F.regexp_replace(
            _normalise_text(F.substring_index("email", "@", 1)), r"\+.*|[\s._-]", ""
        ),
        "domain": F.lower(F.trim(F.substring_index("email", "@", -1))),
        "city": F.array_join(_extract_words(F.col("city")), ""),
    }
    return (
        customers.filter("customer_id is not null")
        .select("customer_id", "name", "email", "city")
        .distinct()
        .select(
            "customer_id",
            *(
                F.nullif(column, F.lit("")).alias(name)
                for name, column in normalised_columns.items()
            ),
        )
    )


def _select_match_candidates(records: DataFrame) -> DataFrame:
    """Materialise the records of accounts that share a blocking key with another account, adding ``address``.

    Most accounts share none. They are filtered out using hashes alone, so their name variants are never generated.
    """
    records = _repartition_by_account(records).withColumn(
        "address", F.concat("mailbox", F.lit("@"), "domain")
    )
    blocking_columns = [
        ["address"],
        ["name", "mailbox"],
        ["name", "city"],
        ["city", "mailbox"],
    ]
    exact_keys = F.array(
        *(_hash_or_null(*map(F.col, names)) for names in blocking_columns)
    )
    fuzzy_keys = F.transform(
        _deletion_variants("mailbox"),
        lambda variant: _hash_or_null(F.col("city"), F.col("domain"), variant),
    )
    blocking_keys = records.select(
        "customer_id",
        F.explode(F.array_compact(F.concat(exact_keys, fuzzy_keys))).alias("key"),
    )
    candidate_ids = materialize(
        _filter_shared_keys(blocking_keys).select("customer_id").distinct(),
        "comparable",
        compact=True,
    )
    candidates = prefilter_by_keys(records, candidate_ids, "customer_id").join(
        candidate_ids, "customer_id", "left_semi"
    )
    return _repartition_by_account(materialize(candidates, "spellings", compact=True))


def _repartition_by_account(records: DataFrame) -> DataFrame:
    """Repartition materialised records by ``customer_id`` and deduplicate them."""
    num_partitions = max(
        shuffle_partitions(records.sparkSession), records.count() // _SPELLINGS_PER_TASK
    )
    return records.repartition(num_partitions, "customer_id").distinct()


def _hash_or_null(*values: Column) -> Column:
    return F.when(F.isnotnull(F.concat(*values)), F.xxhash64(*values))


def _keyed(
    records: DataFrame, rule: str, exact_columns: list[str], variants: Column
) -> DataFrame:
    """Explode each record into one match ``key`` per variant. Records that share a key match under ``rule``."""
    exploded = records.dropna(subset=exact_columns).withColumn(
        "variant", F.explode(F.array_compact(variants))
    )
    return exploded.withColumns(
        {"rule": F.lit(rule), "key": F.xxhash64(F.lit(rule), *exact_columns, "variant")}
    ).drop("variant")


def _materialise_shared_key_rows(keyed_records: DataFrame) -> DataFrame:
    """Materialise the rows whose match key is shared by more than one account."""
    return materialize(_filter_shared_keys(keyed_records), "matches", compact=True)


def _filter_shared_keys(keyed_records: DataFrame) -> DataFrame:
    account_hash = F.xxhash64("customer_id")
    shared_keys = (
        keyed_records.groupBy("key")
        .agg((F.min(account_hash) != F.max(account_hash)).alias("shared"))
        .filter("shared")
        .select("key")
    )
    shared_keys = materialize(shared_keys, "shared-keys")
    return prefilter_by_keys(keyed_records, shared_keys, "key").join(
        shared_keys, "key", "left_semi"
    )


def _deletion_variants(column_name: str) -> Column:
    """Return the variants of a string with one segment deleted. Strings one typo apart share a variant.

    Segments are computed for both the string's length and that length plus one, in case it is missing a character.
    The segment count is capped, so the cost is linear in the string length.
    """

    def build_variants(length: Column) -> Column:
        num_segments = F.least(length, F.lit(_STRETCHES))

        def delete_segment(segment: Column) -> Column:
            start, end = (
                F.floor(bound * length / num_segments).cast("int")
                for bound in (segment - 1, segment)
            )
            return F.concat(
                F.left(column_name, start), F.right(column_name, length - end)
            )

        return F.transform(F.sequence(F.lit(1), num_segments), delete_segment)

    return F.array_distinct(
        F.concat(
            build_variants(F.length(column_name)),
            build_variants(F.length(column_name) + 1),
        )
    )


def _normalise_text(text: Column) -> Column:
    return F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(_normalise_text(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _edit_similarity(name: str) -> Column:
    value = F.col(name)
    matched_value = F.col("first")[name]
    normalised_distance = F.levenshtein(value, matched_value) / F.greatest(
        F.length(value), F.length(matched_value)
    )
    return F.when(value == matched_value, 1.0).otherwise(
        F.coalesce(1 - normalised_distance, F.lit(0.0))
    )
