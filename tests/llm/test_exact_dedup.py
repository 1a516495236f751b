from chronolake.llm import joins
from chronolake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import documents
from tests.support import rows

LONG_TEXT = "x" * 2_000_000
TEXTS = [
    *[
        (1, "ab c"),
        (2, "a\tb\r\nc"),
        (3, " a\x0bb\x0cc"),
        (4, "abc"),
        (5, "abd"),
        (6, "a\xa0bc"),
        (7, "ABC"),
    ],
    *[(8, None), (9, ""), (10, " \n")],
    *[(11, LONG_TEXT + "a"), (12, LONG_TEXT + "b"), (13, LONG_TEXT + " a")],
    *[(14, "twice"), (14, "twice"), (None, "abc"), (15, "of a length of its own")],
]
EXPECTED_GROUPS = [
    *[
        (1, 2, 4),
        (2, 2, 4),
        (3, 2, 4),
        (4, 2, 4),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
        (8, 10, 3),
        (9, 10, 3),
        (10, 10, 3),
    ],
    *[(11, 13, 2), (12, 12, 1), (13, 13, 2), (14, 14, 2), (14, 14, 2), (15, 15, 1)],
]


def test_keeps_longest_text_then_smallest_id(spark):
    assert rows(exact_duplicates(documents(spark, TEXTS))) == [
        (*group, group[0] == group[1]) for group in EXPECTED_GROUPS
    ]


def test_saturated_id_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(joins, "ID_SLOTS", 1)
    assert (
        rows(
            exact_duplicates(documents(spark, TEXTS)), "doc_id", "keep_id", "group_size"
        )
        == EXPECTED_GROUPS
    )


def test_counts_all_rows_in_skewed_group(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, string(id), 'copy') as text"
    )
    assert rows(exact_duplicates(docs).groupBy("group_size", "kept").count()) == [
        (1, True, 3000),
        (6000, False, 5999),
        (6000, True, 1),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, TEXTS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "unrelated") for doc_id in (2, 5, 6, 7, 10, 12, 13, 14, 15)
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(exact_duplicates(documents(spark, []))) == []
