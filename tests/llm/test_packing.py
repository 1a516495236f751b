import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronolake.llm.bpe import get_default_tokenizer_path
from chronolake.llm.packing import (
    assemble_sequences,
    split_documents,
    piece_lengths,
    assign_sequences,
)
from tests.llm.corpora import documents, prose
from tests.support import rows

END, PAD = 1, 50256


def run_packing(docs, capacity=256, slack=4):
    return assign_sequences(
        split_documents(docs, get_default_tokenizer_path(), END, capacity, slack),
        capacity,
    )


@given(st.integers(1, 20_000), st.integers(1, 4096), st.integers(0, 64))
def test_piece_lengths_sum_to_token_count_and_fill_slots_within_slack(
    num_tokens, capacity, slack
):
    lengths = list(piece_lengths(num_tokens, capacity, slack))
    assert sum(lengths) == num_tokens
    assert all(
        0 <= capacity // (capacity // length) - length <= slack for length in lengths
    )


def test_sequences_contain_all_documents_with_little_padding(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        prose(0, 4000),
        *(prose(seed, rng.randrange(1, 60)) for seed in range(400)),
    ]
    sequences = rows(assemble_sequences(run_packing(documents(spark, texts)), PAD, 256))
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))

    pieces_by_doc = defaultdict(list)
    num_mixed_sequences = 0
    for _, token_bytes, pieces in sequences:
        ids, offset = np.frombuffer(token_bytes, "<u4").tolist(), 0
        for piece in pieces:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] : offset])
            )
        assert len(ids) == 256 and ids[offset:] == [PAD] * (256 - offset)
        num_mixed_sequences += {256 // piece["length"] for piece in pieces} != {
            len(pieces)
        }

    reference_tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    expected = {
        doc_id: [*reference_tokenizer.encode(text or "").ids, END]
        for doc_id, text in enumerate(texts)
    }
    assert {
        doc_id: [i for _, ids in sorted(doc_pieces) for i in ids]
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == expected
    assert sum(map(len, expected.values())) > 0.97 * 256 * len(sequences)
    assert num_mixed_sequences < 2 * 16


def test_packing_is_independent_of_partitioning(spark, setting):
    docs = documents(spark, [prose(seed % 7, 3) for seed in range(100)])
    expected = rows(run_packing(docs))
    setting("spark.sql.shuffle.partitions", "3")
    assert rows(run_packing(docs.repartition(2))) == expected


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    packed_df = run_packing(
        documents(spark, [(1, "word"), (1, "word"), (None, "word")])
    )
    assert rows(packed_df, "sequence_id", "offset", "length", "doc_tokens") == [
        (0, 0, 2, 2),
        (0, 2, 2, 2),
        (0, 4, 2, 2),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert rows(assemble_sequences(run_packing(documents(spark, [])), PAD)) == []
