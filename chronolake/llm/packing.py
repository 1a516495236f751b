"""Harmonic bin packing of documents into training sequences (based on Lee and Lee, 1985).

A piece of length ``n`` belongs to size class ``capacity // n``, and a sequence of class ``k`` holds exactly ``k``
pieces. A piece's rank within its class therefore determines its sequence, and workers only need to share counts.

The standard algorithm wastes up to half a sequence on pieces near the lower bound of their class. Here such a piece is
split so that its prefix exactly fills a slot of the next class, which limits the padding per piece to ``max_padding``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.llm.arrays import split_bytes, lengths_to_offsets
from chronolake.llm.bpe import TEXT_BYTES_PER_CHUNK
from chronolake.llm.byte_bpe import encode_texts, load_vocabulary
from chronolake.llm.corpus import select_texts
from chronolake.llm.ranks import unused_name, with_gapless_rank
from chronolake.llm.staging import staged
from chronolake.llm.tasks import map_chunks
from chronolake.scratch import materialize

CAPACITY = 2048
SLACK = 32
_ID_TYPE = np.dtype("<u4")


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = CAPACITY,
    max_padding: int = SLACK,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split them into pieces that fit their size classes.

    Returns ``doc_id``, the piece's ``start`` and ``length``, its ``ids`` as little-endian unsigned 32-bit integers,
    and ``doc_tokens``. Null or empty text yields only ``eos_id``, and long text is never truncated. Every row is
    processed, including duplicates and rows with a null id. Empty input yields no pieces. Other columns are
    ignored.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def tokenize_and_split(chunk: pa.RecordBatch) -> tuple:
        ids, offsets = encode_texts(vocabulary, chunk["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype(_ID_TYPE)
        doc_tokens = np.diff(offsets) + 1
        lengths_by_doc = [
            list(piece_lengths(num_tokens, capacity, max_padding))
            for num_tokens in doc_tokens.tolist()
        ]
        doc_idx = np.repeat(np.arange(len(chunk)), list(map(len, lengths_by_doc)))
        lengths = np.fromiter(chain.from_iterable(lengths_by_doc), np.int64)
        bounds = lengths_to_offsets(lengths)
        pieces = split_bytes(ids.view(np.uint8), bounds * _ID_TYPE.itemsize)
        return (
            chunk["doc_id"].take(doc_idx),
            bounds[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
            lengths,
            pieces,
            doc_tokens[doc_idx],
        )

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_chunks(
        select_texts(docs), schema, tokenize_and_split, size=TEXT_BYTES_PER_CHUNK
    )


def piece_lengths(num_tokens: int, capacity: int, max_padding: int) -> Iterator[int]:
    """Split a token count into full sequences, then into pieces that each need at most ``max_padding`` pad tokens."""
    while num_tokens:
        size_class = capacity // num_tokens
        length = (
            num_tokens
            if size_class and capacity // size_class - num_tokens <= max_padding
            else capacity // (size_class + 1)
        )
        yield length
        num_tokens -= length


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece from ``split_documents`` a ``sequence_id`` (contiguous from 0) and an ``offset`` within it.

    The pieces are materialized, and the layout is planned from ``doc_id``, ``start`` and ``length`` only; ties get
    adjacent slots. Token ids and any other columns are shuffled just once, in the join with that layout.
    """
    row_id_col = unused_name("row")
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    metadata = materialized.metadataColumn("_metadata")
    materialized = materialized.withColumn(
        row_id_col,
        F.struct(metadata.row_index.alias("index"), metadata.file_name.alias("file")),
    )
    layout = _layout(
        materialized.select(
            F.col(row_id_col).alias("row"), "doc_id", "start", "length"
        ),
        capacity,
    )
    return materialized.join(
        layout.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with padded ``ids`` and ``pieces`` for the attention mask."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequence_tokens = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        sequence_tokens,
        capacity * _ID_TYPE.itemsize,
        F.lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    layout = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    grouped = assigned_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select("sequence_id", padded.alias("ids"), layout.alias("pieces"))


@staged
def _layout(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to sequences by size class. Incomplete sequences, at most one per class, are packed together.

    There are fewer than ``2 * sqrt(capacity)`` classes, and only two aggregates per class are collected to the driver.
    """
    classified = pieces.withColumn("share", F.expr(f"{capacity} div length"))
    ranked = materialize(
        with_gapless_rank(classified, "share", ["doc_id", "start", "length"], "rank"),
        "ranks",
    )

    complete_counts = {
        size_class: count // size_class
        for size_class, count in sorted(classified.groupBy("share").count().collect())
    }
    base_ids = dict(
        zip(complete_counts, accumulate(complete_counts.values(), initial=0))
    )
    sequence_idx = F.expr("rank div share")
    is_complete = sequence_idx < _look_up_by_class(complete_counts)
    remainder_lengths = dict(
        ranked.filter(~is_complete).groupBy("share").sum("length").collect()
    )
    remainder_id = sum(complete_counts.values()) + _look_up_by_class(
        _first_fit_decreasing(remainder_lengths, capacity)
    )

    assigned = ranked.withColumn(
        "sequence_id",
        F.when(is_complete, _look_up_by_class(base_ids) + sequence_idx).otherwise(
            remainder_id
        ),
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("share", "rank")
    )
    return assigned.select(
        "row", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
    )


def _first_fit_decreasing(sizes: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Map each item to a bin index, placing items from largest to smallest into the first bin with enough space."""
    free_space = [capacity] * len(sizes)
    assignments = {}
    for item in sorted(sizes, key=lambda item: (-sizes[item], item)):
        assignments[item] = next(
            bin_idx
            for bin_idx, available in enumerate(free_space)
            if available >= sizes[item]
        )
        free_space[assignments[item]] -= sizes[item]
    return assignments


def _look_up_by_class(mapping: Mapping[int, int]) -> Column:
    keys, values = (
        F.lit(list(items)).cast("array<bigint>")
        for items in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), F.col("share"))
