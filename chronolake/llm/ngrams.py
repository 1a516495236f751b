"""Per-task tokenization and n-gram extraction for the quality model.

A token is a case-sensitive word, a run of symbols, or a line break. Out-of-vocabulary (OOV) words map to their word
shape, so a rare name scores as normal while all-caps text or a symbol run does not. N-grams are the columns of an array
of token ids, with the last token in the first row. Id 0 is used only to pad lower-order n-grams.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.arrays import (
    TokenizedTexts,
    split_bytes,
    flatten_bytes,
    hash_strings,
)
from chronolake.llm.tasks import map_chunks
from chronolake.scratch import materialize

BOUNDARY, UNKNOWN, _FIRST_SHAPE = 1, 2, 3
_SHAPE_TESTS = (
    "utf8_is_digit",
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_alnum",
)
_SHAPE_LENGTHS = (6, 12, 24)
RESERVED_IDS = _FIRST_SHAPE + (len(_SHAPE_TESTS) + 1) * (len(_SHAPE_LENGTHS) + 1)
# Text that repeats one word is highly predictable, so consecutive occurrences beyond this limit map to UNKNOWN.
_MAX_REPEAT = 3

_BLANK, _LINE_BREAK, _SIGN, _WORD = range(4)
_BYTE_CLASSES = bytes(
    (
        _LINE_BREAK
        if byte == 10
        else _BLANK if chr(byte) in string.whitespace else _WORD if is_word else _SIGN
    )
    for byte, is_word in enumerate(
        [*map(str.isalnum, map(chr, range(128))), *[True] * 128]
    )
)


class TokenVocabulary(NamedTuple):
    """A model's token vocabulary, of unbounded ``size``, and its n-gram ``order``.

    Reserved tokens and the most frequent words have ids 1 to ``numbered``; ``words`` holds an index of those words'
    hashes, in id order. All other words in the vocabulary are rare words, which use their hash as their id.
    """

    words: Broadcast
    numbered: int
    size: int
    order: int


class NgramPartition(NamedTuple):
    """One of ``of`` equal n-gram partitions, keyed by last token so that an n-gram and its suffixes are co-located."""

    number: int
    of: int

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-grams that belong to this partition."""
        return ngrams[0] % self.of == self.number


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into tokens."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    non_blank = np.flatnonzero(byte_classes[starts[:-1]] != _BLANK)
    tokens = split_bytes(data, starts).take(non_blank).dictionary_encode()
    offsets = np.searchsorted(starts[non_blank], text_offsets)
    return TokenizedTexts(
        tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy(), offsets
    )


def with_rare_words(
    texts: DataFrame, vocab: TokenVocabulary, rare_words: DataFrame
) -> DataFrame:
    """Add a column of the ``rare_words`` ids found in each text. Uses a join, so the id table can be any size."""
    if vocab.numbered == vocab.size:
        return texts.withColumn("rare_words", F.lit(None).cast("array<bigint>"))

    def find_unmatched_tokens(chunk: pa.RecordBatch) -> tuple:
        tokens = split_tokens(chunk["text"])
        hashes = hash_strings(tokens.distinct).view(np.int64)
        unmatched = (vocab.words.value.get_indexer(hashes) < 0)[tokens.codes]
        return (
            np.repeat(chunk["asker"].to_numpy(), np.diff(tokens.offsets))[unmatched],
            hashes[tokens.codes[unmatched]],
        )

    # Hash collisions on this join key are harmless: the texts just receive extra, unused words.
    texts = texts.withColumn("asker", F.xxhash64("doc_id", "text"))
    candidates = map_chunks(texts, "asker bigint, token bigint", find_unmatched_tokens)
    matched = candidates.join(rare_words.toDF("token"), "token", "left_semi")
    matched = materialize(
        matched.groupBy("asker").agg(F.collect_set("token").alias("rare_words")),
        "rare-words",
    )
    return texts.join(matched, "asker", "left").drop("asker")


def extract_ngrams(
    texts: pa.RecordBatch, vocab: TokenVocabulary, is_trusted: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-grams of a batch of ``with_rare_words`` rows and the n-gram count per text.

    Each text is padded on both sides with ``order - 1`` boundary tokens, so it begins and ends in the same context.
    The repeat limit is not applied to trusted text, so the model does not learn to expect masked repeats.
    """
    tokens = split_tokens(texts["text"])
    pad_width = vocab.order - 1
    codes = np.insert(tokens.codes, np.repeat(tokens.offsets, pad_width), -1)
    ids = np.append(
        _get_token_ids(
            tokens.distinct, vocab, texts["rare_words"].flatten().to_numpy()
        ),
        BOUNDARY,
    )[codes]
    if not is_trusted:
        repeats = [codes == np.roll(codes, lag) for lag in range(1, _MAX_REPEAT + 1)]
        ids[np.all([codes >= 0, *repeats], axis=0)] = UNKNOWN

    ngrams = np.stack(
        [ids[pad_width - lag : len(ids) - lag] for lag in range(vocab.order)]
    )
    return ngrams, np.diff(tokens.offsets) + pad_width


def _get_token_ids(
    tokens: pa.Array, vocab: TokenVocabulary, rare_words: np.ndarray
) -> np.ndarray:
    hashes = hash_strings(tokens).view(np.int64)
    ranks = vocab.words.value.get_indexer(hashes)
    ids = np.where(ranks < 0, hashes, RESERVED_IDS + ranks)
    is_oov = (ranks < 0) & ~np.isin(hashes, rare_words)
    ids[is_oov] = _get_shape_ids(tokens.filter(is_oov))
    return ids


def _get_shape_ids(tokens: pa.Array) -> np.ndarray:
    masks = [
        pc.call_function(predicate, [tokens]).to_numpy(zero_copy_only=False)
        for predicate in _SHAPE_TESTS
    ]
    shape = np.select(masks, range(len(masks)), len(masks))
    length_bucket = np.searchsorted(_SHAPE_LENGTHS, pc.utf8_length(tokens).to_numpy())
    return _FIRST_SHAPE + shape * (len(_SHAPE_LENGTHS) + 1) + length_bucket
