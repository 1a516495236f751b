"""Near-duplicate detection with MinHash LSH. Odd sketches filter the candidates and full shingle sets verify them.

Documents with identical shingle sets are deduplicated first. Documents that share a band are then linked in two
passes, neither of which materializes all pairs in a bucket:

1. Each is compared with the bucket's smallest id (the pivot). This connects typical groups of any size at linear cost.
2. If a bucket still has multiple components, the documents outside the largest one (outliers) are compared with all
   others, in tiles of bounded size. Every candidate pair is therefore either compared or transitively connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm import odd_sketch
from chronolake.llm.components import (
    find_connected_components,
    relabel_by_min_node,
    union_sets,
)
from chronolake.llm.corpus import select_texts_with_ids
from chronolake.llm.joins import prefilter_by_ids, filter_kept_documents, salted_join
from chronolake.llm.staging import staged
from chronolake.llm.tasks import Rows, map_chunks, map_groups
from chronolake.scratch import materialize

# When comparing full shingle sets, a long document counts as multiple rows toward the tile size.
_SHINGLES_PER_ROW = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the probability that a pair shares no band is 2e-6 at 75% similarity and 5e-9 at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    samples_per_band: int = 5
    tile_rows: int = 512

    @property
    def samples(self) -> int:
        """The number of MinHash samples per document."""
        return self.bands * self.samples_per_band

    @property
    def most_differing_bits(self) -> int:
        """The maximum Hamming distance allowed between the odd sketches of a candidate pair."""
        return odd_sketch.most_differing_bits(self.percent / 100, self.samples)

    def holds(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold from intersection sizes and summed set sizes, using integer arithmetic."""
        return 100 * overlaps >= self.percent * (size_sums - overlaps)


@staged
def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` flag.

    Documents are linked if the Jaccard similarity of their full texts' word shingles is at or above the threshold.
    Null texts and texts without words have no shingles and no links. Repeated rows each produce an output row.
    Rows with a null id are dropped, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts_with_ids(docs)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    equal_sets = sketches.filter("n_shingles > 0").groupBy("digest")
    equal_sets = materialize(
        equal_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("size")),
        "equal-sets",
    )
    distinct_sketches = sketches.join(
        equal_sets.selectExpr("node as doc_id"), "doc_id", "left_semi"
    )

    members = _find_bucket_members(distinct_sketches)
    candidates = sketches.drop("digest", "buckets").join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    candidates = (
        prefilter_by_ids(texts, members)
        .join(candidates, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    candidates = materialize(candidates, "contenders")

    components = find_connected_components(
        _find_pivot_edges(members, candidates, similarity)
    )
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id")),
        "labelled-members",
    )
    cross_edges = materialize(
        _find_cross_component_edges(labelled, candidates, similarity), "bridges"
    )
    if not cross_edges.isEmpty():
        components = find_connected_components(
            components.toDF("left", "right").union(cross_edges)
        )

    set_components = equal_sets.join(relabel_by_min_node(components), "node", "left")
    results = salted_join(sketches, set_components, "digest", "doc_id", "left")
    results = results.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, node, doc_id) as component_id"
    )
    return results.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``near_duplicates`` group with all its columns, even if the input repeats that row."""
    return filter_kept_documents(docs, near_duplicates(docs, similarity))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> tuple:
        shingle_sets = odd_sketch.build_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        hashes = odd_sketch.minhash(shingle_sets, similarity.samples)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        buckets = odd_sketch.compute_band_keys(hashes, similarity.bands)
        sketches = odd_sketch.odd_sketches(hashes)
        return (
            chunk["doc_id"],
            list(map(len, shingle_sets)),
            digests,
            list(buckets),
            list(sketches),
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
    return map_chunks(texts, schema, sketch_chunk)


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in every multi-document ``bucket``, with the bucket's smallest id as ``pivot``."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    buckets = materialize(buckets.filter("size > 1"), "buckets")
    members = salted_join(
        prefilter_by_ids(entries, buckets, "bucket"),
        buckets,
        "bucket",
        "doc_id",
        sizes=buckets,
    )
    return materialize(members.drop("size"), "members")


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pivots = candidates.selectExpr(
        "doc_id as pivot", "sketch as pivot_sketch", "text as pivot_text"
    )
    pairs = members.filter("doc_id != pivot").select("pivot", "doc_id").distinct()
    pairs = pairs.join(candidates.select("doc_id", "sketch"), "doc_id")
    pairs = salted_join(
        pairs, pivots.select("pivot", "pivot_sketch"), "pivot", "doc_id"
    )
    differing_bits = F.zip_with(
        "sketch",
        "pivot_sketch",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    distance = F.aggregate(differing_bits, F.lit(0), lambda acc, bits: acc + bits)
    pairs = materialize(
        pairs.filter(distance <= similarity.most_differing_bits).select(
            "pivot", "doc_id"
        ),
        "plausible",
    )
    pairs = salted_join(pairs.join(candidates, "doc_id"), pivots, "pivot", "doc_id")

    def verify_pairs(chunk: pa.RecordBatch) -> list[pa.Array]:
        sides = [
            odd_sketch.build_shingle_sets(chunk[name], similarity.shingle_words)
            for name in ("text", "pivot_text")
        ]
        overlaps = np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in zip(*sides)
            ]
        )
        size_sums = np.array([len(left) + len(right) for left, right in zip(*sides)])
        return (
            chunk.select(["pivot", "doc_id"])
            .filter(similarity.holds(overlaps, size_sums))
            .columns
        )

    return map_chunks(
        pairs.select("pivot", "doc_id", "text", "pivot_text"),
        "left bigint, right bigint",
        verify_pairs,
    )


def _find_cross_component_edges(
    labelled: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    max_distance = similarity.most_differing_bits

    def filter_tile(tile: Rows) -> Iterator[tuple]:
        """Yield the documents in a tile whose sketch is close to one from a different component."""
        outliers, members = _split_tile_sides(tile)
        if outliers and members:
            sketches = (
                np.array([row.sketch for row in side]) for side in (outliers, members)
            )
            is_candidate = _cross_component_mask(outliers, members) & (
                odd_sketch.hamming_distances(*sketches) <= max_distance
            )
            for row in compress(
                outliers + members,
                [*is_candidate.any(axis=1), *is_candidate.any(axis=0)],
            ):
                yield row.pivot, row.doc_id, row.component, row.is_stray, 1 + row.n_shingles // _SHINGLES_PER_ROW

    def verify_tile(tile: Rows) -> Iterable[tuple]:
        outliers, members = _split_tile_sides(tile)
        if not (outliers and members):
            return ()
        texts = (pa.array([row.text for row in side]) for side in (outliers, members))
        left, right = (
            odd_sketch.build_shingle_sets(side, similarity.shingle_words)
            for side in texts
        )
        size_sums = np.add.outer(list(map(len, left)), list(map(len, right)))
        left_idx, right_idx = np.nonzero(
            similarity.holds(odd_sketch.intersection_sizes(left, right), size_sums)
        )
        labels, inverse = np.unique(
            [row.component for row in outliers + members], return_inverse=True
        )
        roots = labels[
            union_sets(
                np.arange(len(labels)),
                inverse[left_idx],
                inverse[len(outliers) + right_idx],
            )
        ]
        return zip(roots[roots != labels].tolist(), labels[roots != labels].tolist())

    tiles = _assign_tiles(
        _find_mixed_buckets(labelled).join(candidates.drop("text"), "doc_id"),
        similarity.tile_rows,
    )
    schema = (
        "pivot bigint, doc_id bigint, component bigint, is_stray boolean, load bigint"
    )
    # Buckets with the same pivot overlap heavily, so group their remaining candidates by pivot before joining the text.
    filtered = materialize(
        map_groups(tiles, ["bucket", "row", "column"], schema, filter_tile).distinct(),
        "suspects",
    )
    load_exprs = (
        "sum(if(is_stray, load, 0)) as strays",
        "sum(if(is_stray, 0, load)) as size",
    )
    pivot_sizes = filtered.groupBy("pivot").agg(*map(F.expr, load_exprs))
    with_sizes = salted_join(
        filtered, pivot_sizes, "pivot", "doc_id", sizes=pivot_sizes
    )
    with_texts = salted_join(
        with_sizes,
        prefilter_by_ids(candidates.select("doc_id", "text"), filtered),
        "doc_id",
        "pivot",
    )
    tiles = _assign_tiles(with_texts, similarity.tile_rows)
    return map_groups(
        tiles, ["pivot", "row", "column"], "left bigint, right bigint", verify_tile
    )


def _find_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, plus an ``is_stray`` copy of those outside the largest component."""
    sizes = labelled.groupBy("bucket", "component").count()
    largest = F.max(F.struct("count", "component")).alias("largest")
    buckets = sizes.groupBy("bucket").agg(F.sum("count").alias("size"), largest)
    buckets = buckets.selectExpr(
        "bucket",
        "size",
        "size - largest.count as strays",
        "largest.component as largest",
    )
    mixed = materialize(buckets.filter("strays > 0"), "mixed-buckets")
    flags = F.explode(F.expr("array_distinct(array(false, component != largest))"))
    return (
        salted_join(labelled, mixed, "bucket", "doc_id", sizes=mixed)
        .withColumn("is_stray", flags)
        .drop("largest")
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each group's outliers to tile rows and its other entries to tile columns, so every pair shares a tile."""
    num_rows, num_columns = (
        F.ceil(F.col(size_col) / tile_rows) for size_col in ("strays", "size")
    )

    def explode_indices(count: Column, use_hash: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("doc_id"), count))
        return F.explode(
            F.when(use_hash, hashed_index).otherwise(F.sequence(F.lit(0), count - 1))
        )

    with_rows = entries.withColumn("row", explode_indices(num_rows, F.col("is_stray")))
    return with_rows.withColumn(
        "column", explode_indices(num_columns, ~F.col("is_stray"))
    ).drop("strays", "size")


def _split_tile_sides(tile: Rows) -> tuple[list, list]:
    rows = list(tile)
    return [row for row in rows if row.is_stray], [
        row for row in rows if not row.is_stray
    ]


def _cross_component_mask(left: list, right: list) -> np.ndarray:
    return np.not_equal.outer(
        [row.component for row in left], [row.component for row in right]
    )
