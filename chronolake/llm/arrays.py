"""Task-local ragged array helpers: a batch of texts, or their words, stored as one flat array with offsets."""

from __future__ import annotations

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd number closest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash for each string. Values must be non-null."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def hash_words(words: TokenizedTexts, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash for every word, hashing each distinct word only once."""
    return hash_strings(words.distinct, seed)[words.codes]


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes; entry ``i`` is for the window starting at ``i``."""
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        window_hashes = mix_bits(
            window_hashes + hashes[offset : offset + len(window_hashes)]
        )
    return window_hashes


def hash_prefixes(matrix: np.ndarray) -> np.ndarray:
    """Hash the column prefixes of an integer matrix: row ``i`` covers the first ``i + 1`` values, skipping zeros."""
    hashes = np.empty(matrix.shape, np.uint64)
    running_hash = np.uint64(0)
    for row, values in enumerate(matrix.view(np.uint64)):
        next_hash = mix_bits(running_hash + values)
        hashes[row] = running_hash = (
            next_hash
            if values.all()
            else np.where(values == 0, running_hash, next_hash)
        )
    return hashes.view(np.int64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values so that similar inputs give dissimilar outputs."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of contiguous segments, return each element's segment index and position in that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a byte buffer as an Arrow array of the slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
