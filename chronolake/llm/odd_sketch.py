"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014), computed within a task.

An odd sketch flips one bit for each MinHash sample. Samples shared by two documents cancel in the XOR of their
sketches, so its popcount estimates the number of differing samples. The estimate is most accurate when few differ.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronolake.llm.arrays import (
    lengths_to_offsets,
    get_segment_positions,
    hash_windows,
    find_run_starts,
    mix_bits,
    split_words,
    hash_words,
)

SKETCH_BITS = 1024
_DEVIATIONS = 5.5
_CELLS_PER_CHUNK = 2**22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_hashes = np.insert(
        hash_words(words), np.repeat(words.offsets[1:], shingle_size - 1), 0
    )
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    text_idx, positions = get_segment_positions(shingle_counts)
    shingles = hash_windows(padded_hashes, shingle_size)[
        words.offsets[text_idx] + text_idx * (shingle_size - 1) + positions
    ]
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    )
    return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]


def minhash(shingle_sets: list[np.ndarray], num_samples: int) -> np.ndarray:
    """Return one MinHash signature (a row of 32-bit minima) per set. An empty set is treated as ``{0}``."""
    shingle_sets = [
        hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in shingle_sets
    ]
    starts = lengths_to_offsets([len(hashes) for hashes in shingle_sets])[:-1]
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    permuted = np.empty_like(hashes)
    multipliers = (
        mix_bits(mix_bits(np.arange(1, num_samples + 1, dtype=np.uint64))).astype(
            np.uint32
        )
        | 1
    )
    minima = [
        np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    return np.stack(minima, axis=1)


def compute_band_keys(minima: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key that also depends on the band's position."""
    return (
        _hash_with_index(minima)
        .reshape(len(minima), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(minima: np.ndarray) -> np.ndarray:
    """Reduce each MinHash signature to ``SKETCH_BITS`` parity bits, packed into 64-bit words."""
    bit_idx = (_hash_with_index(minima) % SKETCH_BITS).astype(np.int64) + np.arange(
        len(minima)
    )[:, None] * SKETCH_BITS
    parities = (
        np.bincount(bit_idx.ravel(), minlength=len(minima) * SKETCH_BITS).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parities).view(np.int64).reshape(len(minima), -1)


def most_differing_bits(similarity: float, num_samples: int) -> int:
    """Return a Hamming distance that the sketches of a pair with this similarity exceed with probability about 1e-7.

    Each differing sample flips two bits, and ``flips`` flips leave ``n / 2 * (1 - exp(-2 * flips / n))`` of n bits set
    on average. The margin covers the variance from both sampling and bit collisions.
    """
    flips = 2 * num_samples * (1 - similarity)
    parity_bias = math.exp(-2 * flips / SKETCH_BITS)
    sampling_var = 4 * num_samples * similarity * (1 - similarity) * parity_bias**2
    collision_var = SKETCH_BITS / 4 * (1 - parity_bias**2) - flips * parity_bias**2
    return math.ceil(
        SKETCH_BITS / 2 * (1 - parity_bias)
        + _DEVIATIONS * math.sqrt(sampling_var + collision_var)
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right shingle sets by multiplying incidence matrices."""
    common_shingles = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _CELLS_PER_CHUNK // (len(left) + len(right))
    for start in range(0, len(common_shingles), chunk_size):
        chunk = common_shingles[start : start + chunk_size]
        sizes += (
            _build_incidence_matrix(left, chunk)
            @ _build_incidence_matrix(right, chunk).T
        ).astype(np.int64)
    return sizes


def _build_incidence_matrix(
    shingle_sets: list[np.ndarray], shingles: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(shingle_sets), len(shingles)), np.float32)
    for row, hashes in zip(matrix, shingle_sets):
        hashes = hashes[
            hashes.searchsorted(shingles[0]) : hashes.searchsorted(
                shingles[-1], "right"
            )
        ]
        columns = shingles.searchsorted(hashes)
        row[columns[shingles[columns] == hashes]] = 1
    return matrix


def _hash_with_index(minima: np.ndarray) -> np.ndarray:
    """Hash each MinHash sample together with its index in the signature."""
    return mix_bits(
        mix_bits(np.arange(minima.shape[1], dtype=np.uint64) << np.uint64(32) | minima)
    )
