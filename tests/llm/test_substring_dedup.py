import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronolake.llm import substring_dedup
from chronolake.llm.substring_dedup import BROADCAST_WORDS, remove_repeated_spans
from chronolake.llm.suffix_automaton import (
    add_passage,
    matching_statistics,
    new_automaton,
)
from tests.llm.corpora import documents, edited, words
from tests.support import rows

SHORT_TEXTS = st.text("abc", max_size=14)


def longest_match(text, end, references):
    return max(
        length
        for length in range(end + 1)
        if any(text[end - length : end] in ref for ref in references)
    )


@given(st.lists(SHORT_TEXTS, min_size=1, max_size=3), SHORT_TEXTS)
def test_matching_statistics_returns_longest_match_lengths(passages, query):
    automaton = new_automaton()
    for i, text in enumerate(passages):
        prior_matches = [
            longest_match(text, end + 1, [*passages[:i], text[:end]])
            for end in range(len(text))
        ]
        assert add_passage(automaton, text) == prior_matches
    expected = [longest_match(query, end + 1, passages) for end in range(len(query))]
    assert matching_statistics(automaton, query) == expected


def brute_force_substring_dedup(texts, window_size):
    seen, results = set(), []
    for doc_id, tokens in enumerate(text.split() for text in texts):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_tokens = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
        results.append((doc_id, remaining_tokens, len(tokens), len(removed_positions)))
    return results


def run_substring_dedup(spark, texts, *args):
    result = remove_repeated_spans(documents(spark, texts), *args)
    return [(doc_id, text.split(), *counts) for doc_id, text, *counts in rows(result)]


@pytest.mark.parametrize("broadcast_words", [0, 150, BROADCAST_WORDS])
def test_overlapping_spans_match_brute_force_for_any_broadcast_limit(
    spark, broadcast_words
):
    rng, source = random.Random(1), words(1, 300)
    spans = [
        source[start : start + rng.choice([12, 19, 20, 21, 60])]
        for start in rng.choices(range(240), k=120)
    ]
    texts = [
        " ".join([*spans[i], *words(i, 5, 3), *spans[i + 1]]) for i in range(0, 120, 2)
    ]
    texts += [edited(source, seed % 4, 6) for seed in range(8)] + [
        "la " * 70,
        "la di " * 40,
        "di la " * 9,
    ]
    assert run_substring_dedup(
        spark, texts, 20, broadcast_words
    ) == brute_force_substring_dedup(texts, 20)


def test_small_vocabulary_matches_brute_force(spark):
    texts = [" ".join(words(seed, 150, variety=2)) for seed in range(40)]
    assert run_substring_dedup(spark, texts, 12) == brute_force_substring_dedup(
        texts, 12
    )


def test_deduplicates_passage_shared_by_all_documents_across_buckets(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(substring_dedup, "_WORDS_PER_LANE", 1000)
    texts = [
        " ".join([*words(seed, 6, 4), *words("shared", 25), *words(-seed, 6, 4)])
        for seed in range(1200)
    ]
    assert run_substring_dedup(spark, texts, 20, 0) == brute_force_substring_dedup(
        texts, 20
    )


def test_removes_distant_repeats_within_long_document(spark):
    tokens = words(2, 100_000)
    texts = [" ".join(tokens + tokens[8000:30_000]), " ".join(tokens[-40:])]
    assert run_substring_dedup(spark, texts) == brute_force_substring_dedup(texts, 20)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = " ".join(words(3, 20))
    records = [
        (None, passage),
        (-7, passage),
        (-7, passage),
        (1, None),
        (2, ""),
        (3, f" a\xa0b\n\n{passage}\tend\n"),
    ]
    assert rows(remove_repeated_spans(documents(spark, records))) == [
        *[(None, passage, 20, 0), (-7, passage, 20, 0), (-7, passage, 20, 0)],
        *[(1, "", 0, 0), (2, "", 0, 0), (3, " a\xa0b\n\nend\n", 22, 20)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
