"""Encode documents to byte-level BPE ids using forced-boundary splitting, and decode them. No shuffle is required."""

from __future__ import annotations

import os
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.byte_bpe import (
    Vocabulary,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from chronolake.llm.corpus import select_texts
from chronolake.llm.tasks import map_chunks

# Larger chunks contain more duplicate fragments, and each distinct fragment is merged only once.
TEXT_BYTES_PER_CHUNK = 2**22
_DECODED_SCHEMA = "doc_id bigint, ids array<int>, text string"


def get_default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text, matching the ``tokenizers`` library for the same file.

    Special tokens in the text map to their own ids, and none are added. Null or empty text yields an empty list. Each
    input row produces one output row, including duplicates and rows with a null id; empty input gives an empty result.
    Other columns are ignored. The tokenizer file is read only by the process that plans the job.
    """
    encode_fn = partial(_encode_chunk, load_vocabulary(tokenizer_path))
    return map_chunks(
        select_texts(docs),
        "doc_id bigint, ids array<int>",
        encode_fn,
        size=TEXT_BYTES_PER_CHUNK,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    ids_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_chunks(
        ids_df,
        _DECODED_SCHEMA,
        lambda chunk: _decode_chunk(vocabulary, *chunk.columns),
        by="ids",
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    vocabulary = load_vocabulary(tokenizer_path)

    def encode_and_decode(chunk: pa.RecordBatch) -> tuple:
        return _decode_chunk(vocabulary, *_encode_chunk(vocabulary, chunk))

    return map_chunks(
        select_texts(docs),
        _DECODED_SCHEMA,
        encode_and_decode,
        size=TEXT_BYTES_PER_CHUNK,
    )


def _encode_chunk(
    vocabulary: Vocabulary, chunk: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    ids, offsets = encode_texts(vocabulary, chunk["text"])
    return chunk["doc_id"], pa.ListArray.from_arrays(offsets, ids)


def _decode_chunk(vocabulary: Vocabulary, doc_ids: pa.Array, ids: pa.Array) -> tuple:
    return doc_ids, ids, decode_ids(vocabulary, ids)
