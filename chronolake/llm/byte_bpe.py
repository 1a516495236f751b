"""Vectorized byte-level BPE for the texts in a single task.

Texts are split at boundaries that no token can span: those of the tokenizer's split pattern, and those between two
bytes that are not adjacent in any vocabulary token. The distinct fragments are merged independently in vectorized
passes, and their ids are concatenated.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from chronolake.llm.arrays import split_bytes, flatten_bytes, lengths_to_offsets

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
# A sample character for each class except _OTHER, and the suffixes that the split pattern attaches to an apostrophe.
_CLASS_SAMPLES = "a1\t"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_END_OF_FRAGMENT, _MERGED_AWAY = -1, -2


class Vocabulary(NamedTuple):
    """A tokenizer stored as plain arrays. ``pairs`` and ``merged`` are ordered by merge rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pa.Array
    merged: np.ndarray
    forced_cut: np.ndarray
    special: dict[bytes, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format, rejecting unsupported options that would change the ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    _require_plain_byte_level(spec)
    token_to_id = spec["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]

    # In the file, printable bytes map to themselves and the rest map to characters starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    alphabet = [
        chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    special = {added["content"].encode(): added["id"] for added in spec["added_tokens"]}
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in token_to_id.items()
        if token_id not in special.values()
    }

    is_forced_split = np.ones(2**16, bool)
    is_forced_split[
        list(
            {
                first << 8 | second
                for token in tokens.values()
                for first, second in pairwise(token)
            }
        )
    ] = False
    tokens |= {token_id: content for content, token_id in special.items()}
    return Vocabulary(
        tokens=pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
        pairs=pa.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            pa.int64(),
        ),
        merged=np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        ),
        forced_cut=is_forced_split,
        special=special,
    )


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of non-null texts and the offsets of the texts within them."""
    data, text_offsets = flatten_bytes(texts)
    special_starts, special_ends, special_ids = _find_special_tokens(
        vocabulary, data, text_offsets
    )
    split_mask = _find_pattern_splits(
        data, np.concatenate([text_offsets, special_starts, special_ends])
    )
    split_mask[1:-1] |= find_forced_splits(vocabulary, data)
    for start, end in zip(special_starts, special_ends):
        split_mask[start + 1 : end] = False

    starts = np.flatnonzero(split_mask)
    fragments = split_bytes(data, starts).dictionary_encode()
    special_id_lists = pa.LargeListArray.from_arrays(
        np.arange(len(special_ids) + 1), special_ids.astype(np.int32)
    )
    encoded = pa.concat_arrays(
        [_merge_fragments(vocabulary, fragments.dictionary), special_id_lists]
    )
    codes = fragments.indices.to_numpy().copy()
    codes[np.searchsorted(starts, special_starts)] = len(
        fragments.dictionary
    ) + np.arange(len(special_ids))
    ordered_ids = encoded.take(codes)
    return (
        ordered_ids.flatten().to_numpy(),
        ordered_ids.offsets.to_numpy()[np.searchsorted(starts, text_offsets)],
    )


def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> list[str]:
    """Decode lists of token ids to texts. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.tokens))
    data, token_offsets = flatten_bytes(vocabulary.tokens.take(flat_ids[is_known]))
    text_offsets = token_offsets[
        lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
    ]
    return [
        data[start:end].tobytes().decode(errors="replace")
        for start, end in pairwise(text_offsets)
    ]


def find_forced_splits(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that do not occur in any token."""
    return vocabulary.forced_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            added[option]
            for added in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _find_special_tokens(
    vocabulary: Vocabulary, data: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the start offsets, end offsets and ids of the special tokens in the texts."""
    spans, raw = [], data.tobytes()
    if present := sorted(
        (content for content in vocabulary.special if content in raw),
        key=len,
        reverse=True,
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        matches = (
            match
            for start, end in pairwise(text_offsets)
            for match in pattern.finditer(raw, start, end)
        )
        spans = [(*match.span(), vocabulary.special[match[0]]) for match in matches]
    return np.array(spans, np.int64).reshape(-1, 3).T


def _find_pattern_splits(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer pattern splits, restarting at each of ``boundaries``.

    A pre-token is a run of one character class. The last whitespace character before non-whitespace is split from its
    run and, if it is a space, attached to the next pre-token. An apostrophe that starts a pre-token consumes a
    contraction suffix and nothing after it.
    """
    char_class, is_lead_byte = _classify_characters(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    split_mask = is_boundary.copy()
    split_mask[1:-1] |= char_class[1:] != char_class[:-1]

    last_space = np.flatnonzero(
        (char_class[:-1] == _SPACE) & (char_class[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    split_mask[last_space[data[last_space] == ord(" ")] + 1] = False
    while len(last_space):
        split_mask[last_space[is_lead_byte[last_space]]] = True
        last_space = last_space[~is_lead_byte[last_space]] - 1

    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        split_mask[positions + 1], split_mask[positions + 1 + len(suffix)] = False, True
    return split_mask


def _classify_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and whether it is the first byte of its character.

    Each distinct character is classified by the library's own pre-tokenizer, so both use the same Unicode version.
    """
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def classify(code_point: int) -> int:
        matches = (
            len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1
            for sample in _CLASS_SAMPLES
        )
        return next(
            (class_id for class_id, is_match in enumerate(matches) if is_match), _OTHER
        )

    char_class = np.frombuffer(
        data.tobytes().translate(bytes(map(classify, range(128))).ljust(256)), np.uint8
    ).copy()
    is_lead_byte = (data & 0xC0) != 0x80
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    encoded = pa.array(code_points).dictionary_encode()
    classes = np.array(
        [classify(code_point) for code_point in encoded.dictionary.to_pylist()],
        np.uint8,
    )
    char_class[non_ascii] = classes[encoded.indices.to_numpy()][
        np.cumsum(is_lead_byte[non_ascii]) - 1
    ]
    return char_class, is_lead_byte


def _merge_fragments(vocabulary: Vocabulary, fragments: pa.Array) -> pa.Array:
    """Return the token ids of each fragment. Each pass applies the lowest-rank merge in every unfinished fragment."""
    no_merge_rank = len(vocabulary.pairs)

    def get_merge_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_ranks = pc.index_in(left.astype(np.int64) << 32 | right, vocabulary.pairs)
        return pair_ranks.fill_null(no_merge_rank).to_numpy()

    data, offsets = flatten_bytes(fragments)
    symbols = np.insert(vocabulary.byte_ids[data], offsets[1:], _END_OF_FRAGMENT)
    active = np.arange(len(symbols), dtype=np.int32)
    sizes = np.diff(offsets) + 1
    ranks = get_merge_ranks(symbols, np.roll(symbols, -1))
    while len(sizes):
        starts = lengths_to_offsets(sizes)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        can_merge = min_ranks < no_merge_rank
        keep_mask = np.repeat(can_merge, sizes)
        merge_idx = _drop_overlaps(
            np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & keep_mask)
        )
        symbols[active[merge_idx]], symbols[active[merge_idx + 1]] = (
            vocabulary.merged[ranks[merge_idx]],
            _MERGED_AWAY,
        )
        keep_mask[merge_idx + 1] = False

        is_merged = np.zeros(len(active), bool)
        is_merged[merge_idx] = True
        sizes = np.add.reduceat(keep_mask, starts, dtype=np.int32)[can_merge]
        keep_idx = np.flatnonzero(keep_mask)
        active = active[keep_idx]
        ranks = ranks[keep_idx]
        is_merged = is_merged[keep_idx]
        changed_idx = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        ranks[changed_idx] = get_merge_ranks(
            symbols[active[changed_idx]], symbols[active[changed_idx + 1]]
        )

    symbols = symbols[symbols != _MERGED_AWAY]
    ends = np.flatnonzero(symbols == _END_OF_FRAGMENT)
    return pa.LargeListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), symbols[symbols >= 0]
    )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaa``, by keeping every other one from the left."""
    overlaps_previous = np.diff(positions, prepend=-2) == 1
    if not overlaps_previous.any():
        return positions
    return positions[
        (positions - np.maximum.accumulate(np.where(overlaps_previous, 0, positions)))
        % 2
        == 0
    ]
