"""Tests for toxicity scoring. All insults are synthetic test data and do not target anyone."""

import random

import pyarrow as pa
import pytest

from chronolake.llm.folding import fold_texts
from chronolake.llm.toxicity import MAX_EXAMPLES, Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import documents, labels, get_executed_plan, prose
from tests.support import rows


def compute_scores(spark, texts, lexicon):
    return [
        score
        for _, score in rows(
            score_toxicity(documents(spark, texts), lexicon), "doc_id", "score"
        )
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOTS",
        "ídïots",
        "1d10t5",
        "іdіоtѕ",
        "id\u200biots",
        "ｉｄｉｏｔｓ",
        "id!ot$",
        "*idiots*!",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert fold_texts(pa.array([f"you\n{disguise}, 455 $$$"])) == [" you idiots "]


def test_lexicon_matches_words_and_prefixes_except_in_allowlisted_phrases():
    lexicon = Lexicon(
        {" trash ": 2, " idiot": 3, " idiotic ": 1}, frozenset({" trash can "})
    )
    (text,) = fold_texts(pa.array(["Trash, trashy idiotic trash can nonidiot trash"]))
    assert lexicon.matches(text) == {0: 2, 13: 3, 40: 2}


def test_stem_matches_only_longer_words():
    assert Lexicon({" lose": 3}).matches(" lose losers lose ") == {5: 3}


def test_learns_stem_from_few_examples_despite_matches_in_long_clean_texts(spark):
    toxic_texts = [
        f"{prose(seed)} grelk{seed}a grelk{seed}b grelk{seed}c" for seed in range(4)
    ]
    long_texts = [
        " ".join(f"w{seed}x{i}" for i in range(3000)) + " grelkwood"
        for seed in range(4)
    ]
    texts = [
        *toxic_texts,
        *long_texts,
        *(f"{prose(seed)} grelk" for seed in range(100, 130)),
    ]
    labels_df = labels(
        spark,
        toxic={doc_id: int(doc_id < len(toxic_texts)) for doc_id in range(len(texts))},
    )
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    eval_texts = [
        f"{prose(1000)} {words}"
        for words in ("grelkish grelkface grelkoid", "grelk grelk grelk")
    ]
    assert [
        score >= 0.5
        for score in compute_scores(spark, [*eval_texts, long_texts[0]], lexicon)
    ] == [True, False, False]


def test_does_not_learn_stem_from_single_document(spark):
    texts = [" ".join(f"grelk{i}x" for i in range(200)), *map(prose, range(40))]
    labels_df = labels(
        spark, toxic={doc_id: int(doc_id == 0) for doc_id in range(len(texts))}
    )
    assert not learn_lexicon(documents(spark, texts), labels_df).weights


def test_score_decreases_with_text_length_and_counts_trailing_matches(spark):
    texts = [
        "idiot moron",
        prose(1) + " idiot moron",
        prose(1, 50_000) + " idiot moron",
        prose(1),
    ]
    short, medium, long, clean = compute_scores(
        spark, texts, Lexicon({" idiot ": 4, " moron ": 4})
    )
    assert short > medium > 0.5 > long > clean


@pytest.mark.parametrize("max_examples", [700, MAX_EXAMPLES])
def test_learned_lexicon_flags_unseen_variants_and_ignores_benign_phrases(
    spark, max_examples
):
    rng = random.Random(2)
    suffixes = ["", "s", "ish", "face", "head", "ling", "ed", "y"]
    texts = [
        f"{prose(seed)} grelk{rng.choice(suffixes)} {prose(-seed, 1)} blarg"
        for seed in range(80)
    ]
    texts += [
        prose(seed) + " blarg berry" * (seed % 150 == 0) for seed in range(100, 900)
    ]
    toxic_labels = {doc_id: int(doc_id < 80) for doc_id in range(len(texts))} | {
        5: None,
        10**6: 1,
    }
    lexicon = learn_lexicon(
        documents(spark, texts),
        labels(spark, toxic=toxic_labels),
        max_examples=max_examples,
    )
    eval_texts = [
        f"{prose(1000)} {words}"
        for words in ("GR3LKOID bl@rg", "blarg berry, blarg berry", "")
    ]
    assert [score >= 0.5 for score in compute_scores(spark, eval_texts, lexicon)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("known", [{}, {1: 0, 2: 0}, {1: 1, 3: 0}])
def test_edge_case_rows_score_low_with_insufficient_labels(spark, known):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    )
    result = score_toxicity(docs, learn_lexicon(docs, labels(spark, toxic=known)))
    assert [
        (doc_id, 0 < score < 0.5) for doc_id, score in rows(result, "doc_id", "score")
    ] == [(doc_id, True) for doc_id in (None, 1, 2, 3, 3)]
    assert "Exchange" not in get_executed_plan(result)


def test_empty_input_returns_no_scores(spark):
    assert (
        compute_scores(spark, [], learn_lexicon(documents(spark, []), labels(spark)))
        == []
    )
