import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from chronolake.llm import kneser_ney
from chronolake.llm.kneser_ney import estimate_discounts, train_language_model
from chronolake.llm.ngram_counts import compute_corpus_stats
from chronolake.llm.ngrams import RESERVED_IDS, split_tokens
from chronolake.llm.perplexity import MAX_FREQUENT_NGRAMS, perplexities
from chronolake.llm.quality import classify_quality
from tests.llm.corpora import documents, labels, prose, words
from tests.support import rows


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using the recursive definition."""

    def __init__(self, texts, order, size, min_count):
        self.order = order
        self.size = size
        self.followers = defaultdict(dict)
        self.taken = {}
        top_order_ngrams = [ngram for text in texts for ngram in self.grams(text)]
        counts = Counter(top_order_ngrams)
        for length in range(order, 0, -1):
            occurrences = Counter(ngram[-length:] for ngram in top_order_ngrams)
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in range(1, 5))
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
                self.taken[ngram] = (
                    count
                    if length > 1 and occurrences[ngram] < min_count
                    else discounts[min(count, 3) - 1]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [None] * (self.order - 1) + text.split() + [None] * (self.order - 1)
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / self.size
        backoff_prob = self.chance(ngram[1:])
        counts = self.followers[ngram[:-1]]
        discounted_count = counts.get(ngram, 0) - self.taken.get(ngram, 0)
        return (
            (discounted_count + sum(map(self.taken.get, counts)) * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )

    def perplexity(self, text):
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.chance(ngram)) for ngram in ngrams) / len(ngrams)
        )


def skewed_text(seed):
    rng = random.Random(seed)
    ranks = rng.choices(
        range(40), [1 / (rank + 1) for rank in range(40)], k=rng.randrange(1, 90)
    )
    return " ".join(
        f"{'ab'[position % 2]}{rank}" for position, rank in enumerate(ranks)
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        estimate_discounts(100, 0, 25, 10)
        == estimate_discounts(1, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_tokenizes_words_punctuation_runs_and_newlines():
    tokens = split_tokens(pa.array(["Été, x2!!\n\n ok", "", "ok"]))
    assert tokens.distinct.take(tokens.codes).to_pylist() == [
        "Été",
        ",",
        "x2",
        "!!",
        "\n\n",
        "ok",
        "ok",
    ]
    assert tokens.offsets.tolist() == [0, 6, 6, 7]


@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (4, 1)])
def test_sharded_perplexities_match_reference_model(spark, order, min_count):
    training_texts = [skewed_text(seed) for seed in range(150)]
    texts = [
        *training_texts[:5],
        *map(skewed_text, range(200, 230)),
        "a1 unseen b2",
        "unseen",
    ]
    model = train_language_model(
        documents(spark, training_texts), order, min_count=min_count
    )
    reference = ReferenceKneserNeyModel(
        training_texts, order, model.alphabet.size, min_count
    )
    for max_frequent_ngrams, num_passes in ((0, 1), (300, 3), (MAX_FREQUENT_NGRAMS, 1)):
        scored = rows(
            perplexities(
                documents(spark, texts), model, max_frequent_ngrams, num_passes
            )
        )
        assert [n_tokens for _, n_tokens, _ in scored] == [
            len(text.split()) for text in texts
        ]
        assert [value for *_, value in scored] == pytest.approx(
            list(map(reference.perplexity, texts)), rel=1e-6
        )


def test_model_keeps_singleton_ngrams_by_default(spark):
    training_texts = ["a b c d", "d c b a"]
    model = train_language_model(documents(spark, training_texts))
    expected = list(
        map(
            ReferenceKneserNeyModel(
                training_texts, 3, model.alphabet.size, 1
            ).perplexity,
            training_texts,
        )
    )
    scored = rows(perplexities(documents(spark, training_texts), model))
    assert [value for *_, value in scored] == pytest.approx(expected, rel=1e-6)


def test_training_deletes_intermediate_tables_after_last_use(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table_counts = []
    original_estimate = kneser_ney._estimate

    def estimate_spy(order, *args):
        table_counts.append(
            (
                order,
                len(list(checkpoint_dir.rglob("trusted-*"))),
                len(list(checkpoint_dir.rglob("shares-*"))),
            )
        )
        return original_estimate(order, *args)

    monkeypatch.setattr(kneser_ney, "_estimate", estimate_spy)
    train_language_model(documents(spark, ["a b c d", "d c b a"]))
    assert table_counts == [(1, 0, 2), (2, 0, 2), *[(3, 0, 1)] * 3]
    assert list(checkpoint_dir.rglob("shares-*")) == []


def test_filters_junk_using_per_language_thresholds(spark):
    # Synthetic low-quality documents.
    junk = [
        prose(1).upper().replace(" ", "!! "),
        prose(2).replace(" ", " | "),
        "baker " * 80,
    ]
    clean = [prose(seed) for seed in range(200)]
    unknown_lang_docs = [
        (1000 + seed, " ".join(reversed(prose(seed).split()))) for seed in range(20)
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (302, " "),
        (303, prose(303, 40_000)),
        (304, prose(304)),
        (304, prose(304)),
    ]
    docs = documents(spark, [*enumerate(clean + junk), *edge_cases, (None, "x")]).union(
        documents(spark, unknown_lang_docs, lang=None)
    )
    result = classify_quality(
        docs, labels(spark, quality=dict.fromkeys(range(120), 1) | {200: 0, 201: None})
    )

    assert rows(result.filter("not kept"), "doc_id") == [
        (200,),
        (201,),
        (202,),
        (300,),
        (301,),
        (302,),
    ]
    assert result.count() == docs.count() - 1
    (_, unknown_lang_threshold), (_, en_threshold) = rows(
        result.select("lang", "limit").distinct()
    )
    held_out_scores = [
        value
        for (value,) in rows(
            result.filter("lang = 'en' and not trained_on").dropna(), "perplexity"
        )
    ]
    assert (
        unknown_lang_threshold
        > en_threshold
        == pytest.approx(3 * statistics.median(held_out_scores), rel=1e-3)
    )


def test_heavily_duplicated_text_does_not_skew_threshold(spark):
    # Synthetic language with 300 fixed phrases.
    phrases = [" ".join(words(seed, 2)) for seed in range(300)]
    duplicated_text, *unique_texts = (
        " ".join(random.Random(seed).choices(phrases, k=60)) for seed in range(201)
    )
    duplicates = [duplicated_text + " " * (i % 2 * i) for i in range(100)]
    labels_df = labels(spark, quality=dict.fromkeys([*range(180), *range(200, 220)], 1))
    result = classify_quality(documents(spark, unique_texts + duplicates), labels_df)

    assert rows(result.groupBy("kept").count()) == [(True, 300)]
    held_out_scores = [
        value
        for (value,) in rows(
            result.filter("doc_id < 200 and not trained_on"), "perplexity"
        )
    ]
    assert rows(result.select("limit").distinct()) == [
        (pytest.approx(3 * statistics.median(held_out_scores), rel=1e-3),)
    ]


def test_repeated_words_get_ids_regardless_of_broadcast_limit(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = documents(
        spark,
        [make_text("a", 100)] * 3 + [make_text("b", 70_000)] * 2 + [make_text("c", 50)],
    ).select("text")
    for max_frequent_words, broadcast_count in ((2**21, 70_100), (2**13, 100)):
        vocab, token_count, oov_count, rare_words = compute_corpus_stats(
            texts, 3, max_frequent_words
        )
        assert (vocab.size - RESERVED_IDS + 1, token_count, oov_count) == (
            70_100,
            140_350,
            50,
        )
        assert (len(vocab.words.value), rare_words.count()) == (
            broadcast_count,
            70_100 - broadcast_count,
        )


def test_scores_for_non_broadcast_words_match_reference_model(spark):
    training_texts = [skewed_text(seed) for seed in range(150)]
    texts = [
        *training_texts[:5],
        *map(skewed_text, range(200, 230)),
        "a39 unseen b38",
        "unseen",
    ]
    model = train_language_model(
        documents(spark, training_texts), frequent_words=10, min_count=1
    )
    assert (
        model.alphabet.numbered < RESERVED_IDS + 10
        and model.alphabet.size == RESERVED_IDS - 1 + 80
    )
    expected = list(
        map(
            ReferenceKneserNeyModel(
                training_texts, 3, model.alphabet.size, 1
            ).perplexity,
            texts,
        )
    )
    for max_frequent_ngrams, num_passes in ((0, 1), (300, 2)):
        scored = rows(
            perplexities(
                documents(spark, texts), model, max_frequent_ngrams, num_passes
            )
        )
        assert [value for *_, value in scored] == pytest.approx(expected, rel=1e-6)


def test_rejects_texts_of_unknown_or_shuffled_rare_words(spark):
    # Synthetic language with 3,000 fixed phrases, plus synthetic low-quality documents.
    phrases = [words(seed, 5) for seed in range(3000)]

    def generate_fluent_words(seed, num_phrases=60):
        return [
            word
            for phrase in random.Random(seed).choices(phrases, k=num_phrases)
            for word in phrase
        ]

    junk = [
        words("unknown", 300),
        random.Random(0).sample(generate_fluent_words(500), 300),
    ]
    texts = [
        *map(generate_fluent_words, range(400)),
        *junk,
        [*generate_fluent_words(501, 1), "newcomer"],
    ]
    labels_df = labels(spark, quality=dict.fromkeys(range(350), 1))
    result = classify_quality(documents(spark, map(" ".join, texts)), labels_df)
    assert rows(result.filter("not kept"), "doc_id") == [(400,), (401,)]


def test_keeps_non_null_texts_without_training_data(spark):
    result = classify_quality(
        documents(spark, [prose(1), "$$$ !!", None]), labels(spark)
    )
    assert rows(result, "doc_id", "kept") == [(0, True), (1, True), (2, False)]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(classify_quality(documents(spark, []), labels(spark, quality={1: 1})))
        == []
    )
