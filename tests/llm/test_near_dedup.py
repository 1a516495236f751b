from itertools import combinations

import numpy as np
import pyarrow as pa

from chronolake.llm import odd_sketch
from chronolake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpora import documents, edited, reference_components, words
from tests.support import rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_near_dedup(texts):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0
        < 3 * len(shingle_sets[a] | shingle_sets[b])
        <= 4 * len(shingle_sets[a] & shingle_sets[b])
    ]
    component_ids = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_shingle_set_sizes_and_intersections_match_reference():
    texts = [
        "",
        " ",
        "a",
        "A b",
        "a b c d",
        "a b c d e",
        "a\tb c  d e\nf",
        "É b",
        "é b",
        "a a a a a a a",
    ]
    shingle_sets = odd_sketch.build_shingle_sets(pa.array(texts), 5)
    expected = [
        [len(shingles(left) & shingles(right)) for right in texts] for left in texts
    ]
    assert (
        odd_sketch.intersection_sizes(shingle_sets, shingle_sets).tolist() == expected
    )


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    shingle_hashes = np.random.default_rng(1).integers(0, 2**64, (2000, 80), np.uint64)
    config = SimilarityConfig()
    base, at_threshold, dissimilar = (
        odd_sketch.minhash(list(subset), config.samples)
        for subset in (
            shingle_hashes[:, :70],
            shingle_hashes[:, 10:],
            shingle_hashes[:, 45:],
        )
    )

    def compute_distances(signatures):
        return odd_sketch.hamming_distances(
            *map(odd_sketch.odd_sketches, (base, signatures))
        ).diagonal()

    assert (
        compute_distances(at_threshold).max()
        <= config.most_differing_bits
        < compute_distances(dissimilar).min()
    )
    shared_bands = odd_sketch.compute_band_keys(
        base, config.bands
    ) == odd_sketch.compute_band_keys(at_threshold, config.bands)
    assert shared_bands.any(axis=1).all() and abs(shared_bands.mean() - 0.75**5) < 0.01


def test_transitive_chains_ties_and_edge_cases_match_brute_force(spark):
    chain_words = words(1, 400)
    tie_words = words(2, 44)
    long_doc_words = words(3, 150_000)
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(300, -1, -12)),
        *(
            " ".join(doc_words)
            for doc_words in (tie_words, tie_words[:34], tie_words[11:])
        ),
        *[None, "", " ", None, "One two", "one\tTWO ", "one two three", "Été", "été"],
        *[
            " ".join(long_doc_words),
            edited(long_doc_words, 1, 500),
            " ".join(long_doc_words[:75_000] + words(4, 75_000)),
        ],
    ]
    assert rows(near_duplicates(documents(spark, texts))) == brute_force_near_dedup(
        texts
    )


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_words = words(5, 120)
    texts = [edited(original_words, seed, 2 + seed % 2) for seed in range(200)]
    expected = brute_force_near_dedup(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 190
    assert (
        rows(near_duplicates(documents(spark, texts), SimilarityConfig(tile_rows=16)))
        == expected
    )


def test_large_exact_and_near_duplicate_groups_keep_one_row_each(spark):
    original_words = words(6, 200)
    texts = [
        *(edited(original_words, seed, 1) for seed in range(1500)),
        *["the very same words"] * 1500,
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(0,), (1500,)]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicates(documents(spark, []))) == []
