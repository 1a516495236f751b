"""Tests for the built-in queries on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chronolake.llm import queries, statements
from chronolake.llm.bpe import get_default_tokenizer_path
from chronolake.llm.corpus import SCHEMAS
from tests.support import rows


@pytest.fixture(scope="module")
def data_dir(sample_dir):
    return sample_dir("0.01")


def column(data_dir, table, name):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", name])
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return column(data_dir, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts):
    encodings = Tokenizer.from_file(get_default_tokenizer_path()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "name",
    [
        "exact_duplicate_groups",
        "near_duplicate_groups",
        "repeated_passage_removal",
        "embedding_duplicate_groups",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(statements, name.upper()))
        result = getattr(queries, name)(spark, data_dir)
        assert result.columns == expected.columns
        assert rows(result) == sorted(expected.fetchall())


def test_pii_counts_and_digests_match_spans(spark, data_dir, texts):
    pii_rows = rows(queries.personal_data_spans(spark, data_dir))
    assert [doc_id for doc_id, emails, *_ in pii_rows if emails] == sorted(
        key for key in texts if "@" in texts[key]
    )
    for _, *counts, digest, spans in pii_rows:
        assert digest == sha256(",".join(spans.split(",")[: sum(counts)]))


def test_token_digests_match_tokenizers_library(spark, data_dir, texts, token_ids):
    expected = [
        (key, len(ids), sha256(",".join(map(str, ids))), sha256(texts[key]))
        for key, ids in token_ids.items()
    ]
    assert rows(queries.token_round_trip(spark, data_dir)) == sorted(expected)


def test_shard_metadata_matches_source_texts(spark, data_dir, texts):
    shard_rows = rows(queries.document_shards(spark, data_dir))
    expected = [
        (key, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for key, text in texts.items()
    ]
    assert [row[:4] for row in shard_rows] == sorted(expected)
    assert all(
        0 <= shard < 40 and new_shard in (shard, 40)
        for *_, shard, _, new_shard in shard_rows
    )


def test_packed_chunk_checksums_match_token_ids(spark, data_dir, token_ids):
    doc_offsets, seq_lengths = Counter(), Counter()
    for doc_id, start, length, checksum, n_tokens, seq_id, _ in rows(
        queries.packed_sequences(spark, data_dir)
    ):
        ids = np.array([*token_ids[doc_id], 1], "<u4")
        assert (start, checksum, n_tokens) == (
            doc_offsets[doc_id],
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        doc_offsets[doc_id] += length
        seq_lengths[seq_id] += length
    assert doc_offsets == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    assert max(
        seq_lengths.values()
    ) == 2048 and seq_lengths.total() > 0.985 * 2048 * len(seq_lengths)


def test_detects_toxic_documents_in_held_out_set(spark, sample_dir):
    toxic_labels = column(sample_dir("0.1"), "labels", "toxic")
    scored = rows(
        queries.toxicity_scores(spark, sample_dir("0.1")).filter("held_out"),
        "doc_id",
        "predicted",
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in scored)
    confusion = Counter(
        (toxic_labels[doc_id], predicted)
        for doc_id, predicted in scored
        if doc_id in toxic_labels
    )
    assert confusion[1, 1] > 9 * max(confusion[1, 0], confusion[0, 1])


def test_separates_junk_from_clean_text_in_held_out_set(spark, data_dir):
    quality_labels = column(data_dir, "labels", "quality")
    scored = rows(
        queries.quality_scores(spark, data_dir).filter("not trained_on"),
        "doc_id",
        "kept",
    )
    confusion = Counter(
        (quality_labels[doc_id], kept)
        for doc_id, kept in scored
        if doc_id in quality_labels
    )
    assert (
        confusion[1, True] > 49 * confusion[1, False]
        and confusion[0, False] > 19 * confusion[0, True]
    )
