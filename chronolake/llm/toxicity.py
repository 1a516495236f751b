"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick in normalised text and adjusted for length.

The lexicon is learned from labelled documents. Its entries are whole words and stems, weighted by the log ratio of
their frequency in toxic and clean texts. Exception phrases suppress the matches inside them, and a logistic function
converts the weight per word to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.arrays import get_segment_positions, find_run_starts, split_words
from chronolake.llm.corpus import select_texts_with_ids, select_texts
from chronolake.llm.folding import fold_texts
from chronolake.llm.staging import staging
from chronolake.llm.tasks import Rows, map_chunks, map_rows
from chronolake.scratch import materialize, observe_metrics

MAX_EXAMPLES = 1_000_000
MAX_ENTRIES = 20_000
# Harmless English phrases that contain an abusive word.
HARMLESS_PHRASES = (
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DOCUMENTS = 3
_MIN_WEIGHT = math.log(10)
# Smoothing term added to every text's length, so that a single word cannot dominate a very short text's score.
_PRIOR_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Normalised entries and their weights: ``" word "`` matches a word, and ``" stem"`` a prefix of a longer one."""

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 4.0
    intercept: float = -4.0

    def matches(self, normalised_text: str) -> dict[int, float]:
        """Return the highest entry weight for each matched word, keyed by the offset of the preceding space."""
        match_weights, suppressed = {}, set()
        for last, (length, weight) in (
            self._automaton.iter(normalised_text) if self.weights else ()
        ):
            start = last + 1 - length
            if weight is None:
                suppressed.update(range(start, last))
            elif normalised_text[last + 1 : last + 2] != " ":
                match_weights[start] = max(weight, match_weights.get(start, weight))
        return {
            start: weight
            for start, weight in match_weights.items()
            if start not in suppressed
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in {**self.weights, **dict.fromkeys(self.exceptions)}.items():
            automaton.add_word(entry, (len(entry), weight))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, the ``n_matches`` and ``evidence`` for its full text, and a ``score`` from 0 to 1.

    The score depends only on the text. Null or empty text has zero evidence and the lowest score. Each input row gives
    one output row, including duplicates and rows without an id, and empty input gives an empty result. Other columns
    are ignored, and no shuffle is needed.
    """
    scored = map_chunks(
        select_texts(docs),
        "doc_id bigint, n_matches bigint, evidence double",
        lambda chunk: (
            chunk["doc_id"],
            *_compute_evidence(lexicon, fold_texts(chunk["text"])),
        ),
    )
    return scored.withColumn(
        "score", 1 / (1 + F.exp(-lexicon.intercept - lexicon.slope * F.col("evidence")))
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = HARMLESS_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Learn a lexicon from the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labels are sampled by a hash of the id, then broadcast to avoid shuffling the corpus in the
    join. The model has at most ``max_entries`` entries, with the same limit on learned exception phrases. Texts are
    deduplicated after normalisation, null labels are ignored, and ties are broken alphabetically. The lexicon is empty
    unless both classes have examples.
    """
    valid = labels.filter(F.col("toxic").isin(0, 1)).selectExpr(
        "cast(doc_id as bigint)", "toxic = 1 as toxic"
    )
    labelled = (
        select_texts_with_ids(docs)
        .join(F.broadcast(_sample_labels(valid, max_examples)), "doc_id")
        .select("toxic", "text")
    )
    normalised = map_chunks(
        labelled,
        "toxic boolean, text string",
        lambda chunk: (chunk["toxic"], fold_texts(chunk["text"])),
    )
    with staging(docs.sparkSession, "lexicon"):
        examples = materialize(normalised.distinct(), "examples")
        lexicon = Lexicon(_select_significant_entries(examples, max_entries))
        allowlist = fold_texts(pa.array(list(exceptions), pa.string()))
        lexicon = replace(
            lexicon,
            exceptions=frozenset(
                [*allowlist, *_find_harmless_phrases(examples, lexicon, max_entries)]
            ),
        )
        return _calibrate(examples, lexicon)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the labels in the lowest hash buckets. High buckets are filtered out before the shuffle."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    return (
        labels.filter(bucket < 2 * sample_size)
        .orderBy(bucket, "doc_id", "toxic")
        .limit(sample_size)
    )


def _compute_evidence(
    lexicon: Lexicon, normalised: list[str]
) -> tuple[list[int], np.ndarray]:
    matches = [lexicon.matches(text) for text in normalised]
    weight, n_words = np.array(
        [
            (sum(hits.values()), text.count(" ") - 1)
            for hits, text in zip(matches, normalised)
        ]
    ).T
    return list(map(len, matches)), np.log1p(
        weight * _PRIOR_WORDS / (n_words + _PRIOR_WORDS)
    )


def _select_significant_entries(
    examples: DataFrame, max_entries: int
) -> dict[str, float]:
    """Select the entries significantly associated with toxic texts, correcting for multiple comparisons."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return {}
    schema = "entry string, toxic bigint, clean bigint, toxic_texts bigint"
    counts = map_chunks(examples, schema, _count_entries, size=2**23)
    counts = counts.groupBy("entry").sum().toDF(*counts.columns)
    is_word = F.col("entry").endswith(" ")
    counts, totals = observe_metrics(
        counts,
        **{label: F.sum(F.when(is_word, F.col(label))) for label in ("toxic", "clean")},
    )
    candidates = materialize(
        counts.filter(F.expr("toxic + clean") >= _MIN_DOCUMENTS), "candidates"
    )
    if candidates.isEmpty() or not all(totals.get.values()):
        return {}
    # Under the null hypothesis, rare words follow the toxic share of occurrences and common words that of texts.
    base_rate = max(
        totals.get["toxic"] / sum(totals.get.values()),
        class_counts[True] / sum(class_counts.values()),
    )

    def compute_llr_term(count_col: str, expected_rate: float) -> Column:
        return F.col(count_col) * F.log(
            F.greatest(count_col, F.lit(1)) / (F.expr("toxic + clean") * expected_rate)
        )

    weight = F.log(
        (F.col("toxic") / base_rate + 1) / (F.col("clean") / (1 - base_rate) + 1)
    )
    log_likelihood_ratio = compute_llr_term("toxic", base_rate) + compute_llr_term(
        "clean", 1 - base_rate
    )
    frequent = candidates.filter(F.col("toxic_texts") >= _MIN_DOCUMENTS)
    significant = frequent.filter(
        (weight >= _MIN_WEIGHT)
        & (log_likelihood_ratio >= math.log1p(candidates.count()))
    )
    return dict(
        significant.orderBy(log_likelihood_ratio.desc(), "entry")
        .select("entry", weight)
        .take(max_entries)
    )


def _count_entries(chunk: pa.RecordBatch) -> list[pa.Array]:
    """Count the toxic and clean occurrences of each word and stem in a chunk, and the toxic texts containing it.

    Each distinct word counts once per text. Several forms of a stem therefore count for more than one form repeated,
    and a long clean text, which contains almost any stem, counts against it only as much as its length warrants.
    """
    words = split_words(chunk["text"])
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)

    def deduplicate_per_text(
        codes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_keys = np.sort(codes.astype(np.int64) * len(chunk) + text_indices)
        return np.divmod(pair_keys[find_run_starts(pair_keys)], len(chunk))

    word_idx, text_idx = deduplicate_per_text(
        words.codes, get_segment_positions(np.diff(words.offsets))[0]
    )
    word_length = pc.utf8_length(words.distinct).to_numpy()[word_idx]
    padded_words = pc.binary_join_element_wise("", words.distinct, "", " ")
    batches = []
    for length in (0, *_STEM_LENGTHS):
        entries = (
            pc.utf8_slice_codeunits(padded_words, 0, 1 + length)
            if length
            else padded_words
        ).dictionary_encode()
        entry_idx = entries.indices.to_numpy()[word_idx]
        toxic, clean = (
            (word_length > length) & (is_toxic[text_idx] == label)
            for label in (True, False)
        )
        occurrences = (
            entry_idx[toxic],
            entry_idx[clean],
            deduplicate_per_text(entry_idx[toxic], text_idx[toxic])[0],
        )
        counts = [
            np.bincount(indices, minlength=len(entries.dictionary))
            for indices in occurrences
        ]
        batch = pa.record_batch(
            [entries.dictionary, *counts], ["entry", "toxic", "clean", "toxic_texts"]
        )
        batches.append(batch.filter(counts[0] + counts[1] > 0))
    return pa.concat_batches(batches).columns


def _find_harmless_phrases(
    examples: DataFrame, lexicon: Lexicon, max_entries: int
) -> list[str]:
    """Find bigrams that contain a lexicon match and occur in several clean texts but no toxic ones."""

    def extract_bigrams(rows: Rows) -> Iterator[tuple]:
        for toxic, text in rows:
            bigrams = set()
            for start in lexicon.matches(text):
                end = text.index(" ", start + 1)
                bounds = (text.rfind(" ", 0, start), end), (
                    start,
                    text.find(" ", end + 1),
                )
                bigrams.update(
                    text[first : last + 1]
                    for first, last in bounds
                    if min(first, last) >= 0
                )
            yield from ((phrase, toxic) for phrase in bigrams)

    phrase_stats = map_rows(
        examples, "phrase string, toxic boolean", extract_bigrams
    ).groupBy("phrase")
    phrase_stats = phrase_stats.agg(
        F.count("*").alias("texts"), F.bool_or("toxic").alias("toxic")
    )
    harmless = phrase_stats.filter(~F.col("toxic") & (F.col("texts") >= _MIN_DOCUMENTS))
    return [
        row.phrase
        for row in harmless.orderBy(F.desc("texts"), "phrase").take(max_entries)
    ]


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit a logistic regression to the evidence histogram by Newton's method. An L2 penalty keeps the fit finite."""
    evidence = map_chunks(
        examples,
        "toxic boolean, n_matches bigint, evidence double",
        lambda chunk: (
            chunk["toxic"],
            *_compute_evidence(lexicon, chunk["text"].to_pylist()),
        ),
    )
    histogram = evidence.groupBy(F.round("evidence", 2), "toxic").count().collect()
    # Add one clean pseudo-observation with zero evidence, so the model predicts clean when there are no labels.
    value, is_toxic, counts = np.array([(0, False, 1), *sorted(histogram)], float).T
    design = np.column_stack([value, np.ones_like(value)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (
            counts * probability * (1 - probability)
        ) @ design + 0.1 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (counts * (is_toxic - probability)) - 0.1 * coefficients
        )
    return replace(
        lexicon, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
