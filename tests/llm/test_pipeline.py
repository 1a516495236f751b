import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chronolake.llm.bpe import get_default_tokenizer_path
from tests.llm.corpora import documents, labels, prose
from tests.support import rows

# The low-quality text and the email address are synthetic test data.
INJECTED_DOCS = [
    *[
        (200, prose(200).upper().replace(" ", "!! ")),
        (201, None),
        (202, ""),
        (None, prose(203)),
    ],
    *[(210, prose(130).replace(". ", ".  ")), (211, prose(211)), (211, prose(211))],
    (220, f"{prose(131)} {prose(220, 1)}"),
    (230, f"{prose(230, 5000)} ona@mail.example"),
]


def write_corpus(spark, corpus_dir, texts):
    documents(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    labels(spark, quality=dict.fromkeys(range(100), 1)).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*enumerate(map(prose, range(150))), *INJECTED_DOCS],
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, corpus).write.parquet(f"{corpus}/{name}")
        docs = stage_outputs[name] = spark.read.parquet(f"{corpus}/{name}")
    return stage_outputs


def test_each_stage_drops_only_expected_documents(spark, outputs):
    ids_by_stage = {
        name: [doc_id for (doc_id,) in rows(docs, "doc_id")]
        for name, docs in outputs.items()
    }
    deduplicated_base_ids = [doc_id for doc_id in range(150) if doc_id != 130]
    assert ids_by_stage["quality"] == [*range(150), 210, 211, 220, 230]
    assert ids_by_stage["exact_dedup"] == [*deduplicated_base_ids, 210, 211, 220, 230]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii"]
        == sorted(set(ids_by_stage["packing"]))
        == [*deduplicated_base_ids, 210, 211, 230]
    )
    assert [docs.dtypes for docs in outputs.values()][:-1] == [
        documents(spark, []).dtypes
    ] * 4


def test_packing_uses_redacted_text(outputs):
    redacted_text = f"{prose(230, 5000)} <EMAIL>"
    assert rows(outputs["pii"].filter("doc_id = 230"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    num_tokens = (
        len(Tokenizer.from_file(get_default_tokenizer_path()).encode(redacted_text).ids)
        + 1
    )
    assert rows(
        outputs["packing"].filter("doc_id = 230").groupBy("doc_tokens").sum("length")
    ) == [(num_tokens, num_tokens)]


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus, outputs):
    assert rows(corpus_pipeline.run(spark, corpus)) == rows(outputs["packing"])


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
