import numpy as np
import pytest

from chronolake.llm.embedding_dedup import embedding_duplicates, quantise
from tests.llm.corpora import reference_components
from tests.support import make_df, rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, size string, space string, kept string"


def embeddings(spark, records):
    return make_df(spark, records, SCHEMA)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantisation_error_bound_holds_for_all_pairs(dimensions):
    vectors = np.random.default_rng(dimensions).standard_cauchy((200, dimensions))
    codes, scale, error = quantise(vectors.ravel(), np.arange(201) * dimensions)
    dequantised = codes.reshape(vectors.shape) * scale[:, None]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + error, 1 + error) - 1 + 1e-12
    ).all()


@pytest.mark.parametrize("block_rows", [25, 4096])
def test_clusters_near_threshold_match_brute_force(spark, setting, block_rows):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12, 24))[rng.integers(0, 12, 400)] + 0.17 * rng.normal(
        size=(400, 24)
    )
    vectors = np.vstack([vectors, np.tile(vectors[7], (1100, 1)), vectors[:30] * 3])
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    records = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = embedding_duplicates(embeddings(spark, records), block_rows=block_rows)
    assert rows(result_df) == [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in component_ids.items()
    ]


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    expected_duplicates = [(30, 1, 30, True), (31, 1, 30, False), (31, 1, 30, False)]
    assert (
        rows(embedding_duplicates(embeddings(spark, records)))
        == expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(embedding_duplicates(embeddings(spark, []))) == []
