import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronolake.llm.bpe import decode, get_default_tokenizer_path, encode, round_trip
from chronolake.llm.byte_bpe import (
    decode_ids,
    encode_texts,
    find_forced_splits,
    load_vocabulary,
)
from tests.llm.corpora import documents, get_executed_plan, prose
from tests.support import make_df, rows

VOCABULARY = load_vocabulary(get_default_tokenizer_path())
REFERENCE_TOKENIZER = Tokenizer.from_file(get_default_tokenizer_path())
TEXT_FRAGMENTS = [
    *"' \t\n\r\x0b\x1c\x85\xa0　strevmldA7½!=é中😀\0",
    "'ll",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.one_of(
    st.text(max_size=30),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
)


def encode_to_lists(texts):
    ids, offsets = encode_texts(VOCABULARY, pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def by_library(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=20))
def test_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(texts) == list(map(by_library, texts))


def test_long_runs_without_splits_merge_left_to_right():
    texts = [
        unit * count
        for unit in ("a", "=", " ", "ha", "0", "\n", "é")
        for count in (3, 17, 20_001)
    ]
    assert encode_to_lists(texts) == list(map(by_library, texts))


def test_forced_splits_occur_within_words_but_never_within_tokens():
    regular_tokens = VOCABULARY.tokens.to_pylist()[:-1]
    assert not any(
        find_forced_splits(VOCABULARY, np.frombuffer(token, np.uint8)).any()
        for token in regular_tokens
    )
    assert find_forced_splits(
        VOCABULARY, np.frombuffer("größenwahnsinnig".encode(), np.uint8)
    ).any()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.one_of(st.integers(0, 300), st.integers(50_200, 50_300)), max_size=8
        ),
        max_size=5,
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(id_lists):
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert decode_ids(VOCABULARY, pa.array(id_lists, pa.list_(pa.int32()))) == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(get_default_tokenizer_path()).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    pairs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "it's<|endoftext|>")] * 2,
        (4, prose(1, 30_000)),
    ]
    decoded_df = decode(
        encode(documents(spark, pairs), get_default_tokenizer_path()),
        get_default_tokenizer_path(),
    )
    assert rows(decoded_df) == [
        (doc_id, by_library(text), text or "") for doc_id, text in pairs
    ]
    assert rows(
        round_trip(documents(spark, pairs), get_default_tokenizer_path())
    ) == rows(decoded_df)
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_handles_null_token_ids_and_empty_input(spark):
    token_ids_df = make_df(
        spark, [(1, None), (2, [None, 64, -5])], "doc_id bigint, ids array<int>"
    )
    assert rows(
        decode(token_ids_df, get_default_tokenizer_path()), "doc_id", "text"
    ) == [(1, ""), (2, "a")]
    assert (
        rows(
            decode(
                encode(documents(spark, []), get_default_tokenizer_path()),
                get_default_tokenizer_path(),
            )
        )
        == []
    )
