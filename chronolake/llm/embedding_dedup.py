"""Find near-duplicate embeddings using tiled int8 matrix products, with an error bound that keeps the search exact.

A unit vector ``u`` is stored as ``scale * codes``, where ``error`` is the norm of the quantisation residual. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds their quantised dot product by at most
``error_u + error_v + error_u * error_v``. Only the codes are shuffled to the tiles; full vectors are joined in only
where that bound reaches the threshold. Each tile emits a count and one edge per vector instead of every matching pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.arrays import split_bytes, lengths_to_offsets
from chronolake.llm.components import (
    find_connected_components,
    relabel_by_min_node,
    union_sets,
)
from chronolake.llm.joins import prefilter_by_ids, salted_join
from chronolake.llm.staging import staged
from chronolake.llm.tasks import Rows, map_chunks, map_groups
from chronolake.scratch import materialize

THRESHOLD = 0.98
BLOCK_ROWS = 4096
_MAX_CODE = 127
_ROUNDING_MARGIN = 1e-9
_CELLS_PER_CHUNK = 2**20
_TILE_KEYS = ["space", "low", "high"]
_MEMBER_SCHEMA = "space string, low int, high int, block int, vec_id bigint, size bigint, codes binary, scale double, error double"


@staged
def embedding_duplicates(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns, per row, ``vec_id``, the match count ``n_links``, the minimum id in its component as ``component_id``,
    and ``kept``. Identical vectors are compared once but counted individually. A vector has no matches if its label is
    null, if it is null, empty or zero, or if any element is null or non-finite. Vectors of different dimensions never
    match. Duplicate rows count as one vector and each get the same result. Rows with a null id are dropped, other
    columns are ignored, and empty input gives an empty result. The cost is quadratic in the distinct vectors per label.
    """
    if not -1 <= threshold < 1:
        raise ValueError(f"the threshold must be a cosine below 1, not {threshold}")
    input_df = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", "embedding"
    ).filter(F.isnotnull("vec_id"))
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = input_df.filter(
        F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = valid_df.select(
        "vec_id",
        F.to_json(F.struct("label", F.size("embedding"))).alias("space"),
        "embedding",
    )

    quantised = materialize(
        _quantise_vectors(valid_df).dropDuplicates(["vec_id"]), "codes"
    )
    exact_groups = quantised.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size")
    )
    exact_groups = materialize(exact_groups, "equal-vectors")
    distinct_vectors = quantised.join(
        exact_groups.selectExpr("node as vec_id", "size"), "vec_id"
    )

    def filter_candidates(tile: Rows) -> Iterator[tuple]:
        members = list(tile)
        is_candidate = np.zeros(len(members), bool)
        for left, right in _find_candidate_pairs(members, threshold):
            is_candidate[left] = is_candidate[right] = True
        return (members[idx] for idx in np.flatnonzero(is_candidate))

    candidates = materialize(
        map_groups(
            _assign_tiles(distinct_vectors, block_rows),
            _TILE_KEYS,
            _MEMBER_SCHEMA,
            filter_candidates,
        ),
        "suspects",
    )
    vectors = prefilter_by_ids(
        valid_df.select("vec_id", "embedding"), candidates, "vec_id"
    ).dropDuplicates(["vec_id"])
    candidates = candidates.withColumn("tile", F.hash(*_TILE_KEYS))
    edges = map_groups(
        salted_join(candidates, vectors, "vec_id", "tile"),
        _TILE_KEYS,
        "node bigint, root bigint, links bigint",
        lambda tile: _find_verified_edges(list(tile), threshold),
    )
    edges = materialize(edges, "links")

    components = find_connected_components(
        edges.filter("node != root").selectExpr("node as left", "root as right")
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    group_stats = exact_groups.join(degrees, "node", "left").join(
        relabel_by_min_node(components), "node", "left"
    )
    vector_stats = salted_join(
        quantised.select("vec_id", "digest"),
        group_stats,
        "digest",
        "vec_id",
        sizes=exact_groups,
    )
    result = input_df.join(vector_stats, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(size - 1, 0) + coalesce(links, 0) as n_links",
        "coalesce(component, node, vec_id) as component_id",
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quantise(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the int8 codes of concatenated vectors, and each vector's scale and quantisation error."""
    starts = offsets[:-1]
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), starts), np.diff(offsets))
        * _MAX_CODE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, starts))
    return (
        codes.astype(np.int8),
        scale,
        scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, starts)),
    )


def _quantise_vectors(vectors: DataFrame) -> DataFrame:
    def quantise_chunk(chunk: pa.RecordBatch) -> tuple:
        values = chunk["embedding"].flatten().to_numpy().astype(np.float64)
        offsets = lengths_to_offsets(
            pc.list_value_length(chunk["embedding"]).to_numpy()
        )
        codes, scale, error = quantise(values, offsets)
        keyed_vectors = zip(chunk["space"].to_pylist(), np.split(values, offsets[1:-1]))
        digests = [
            hashlib.sha256(space.encode() + vector.tobytes()).digest()[:16]
            for space, vector in keyed_vectors
        ]
        return (
            chunk["vec_id"],
            chunk["space"],
            digests,
            split_bytes(codes, offsets),
            scale,
            error,
        )

    schema = "vec_id bigint, space string, digest binary, codes binary, scale double, error double"
    return map_chunks(
        vectors, schema, quantise_chunk, by="embedding", size=_CELLS_PER_CHUNK
    )


def _assign_tiles(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each space's vectors into blocks, and replicate them to one tile per block pair in that space."""
    space_sizes = materialize(
        distinct_vectors.groupBy("space").agg(F.count("*").alias("size")), "spaces"
    )
    block_counts = space_sizes.select(
        "space", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")
    )
    return (
        salted_join(
            distinct_vectors, block_counts, "space", "vec_id", sizes=space_sizes
        )
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*(column.split()[0] for column in _MEMBER_SCHEMA.split(",")))
    )


def _find_candidate_pairs(
    members: list, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose similarity upper bound reaches the threshold, one chunk of tile rows at a time."""
    codes = np.frombuffer(
        b"".join(member.codes for member in members), np.int8
    ).reshape(len(members), -1)
    # BLAS routines require floats, so use a float type in which these integer sums remain exact.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    )
    block, scale, error = np.array(
        [(member.block, member.scale, member.error) for member in members]
    ).T
    low, high = members[0].low, members[0].high
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    column_codes = codes[columns].T
    rows_per_chunk = _CELLS_PER_CHUNK // (len(columns) + 1) + 1
    for chunk_rows in np.split(rows, range(rows_per_chunk, len(rows), rows_per_chunk)):
        dot_products = (codes[chunk_rows] @ column_codes) * np.outer(
            scale[chunk_rows], scale[columns]
        )
        upper_bound = (
            dot_products + np.outer(1 + error[chunk_rows], 1 + error[columns]) - 1
        )
        row, column = np.nonzero(upper_bound >= threshold - _ROUNDING_MARGIN)
        is_unique_pair = (low != high) | (chunk_rows[row] < columns[column])
        yield chunk_rows[row[is_unique_pair]], columns[column[is_unique_pair]]


def _find_verified_edges(members: list, threshold: float) -> Iterator[tuple]:
    """Yield each matched vector's id, its union-find root and its number of matches in this tile."""
    vectors = np.array([member.embedding for member in members], np.float64)
    # Scaling by a power of two preserves cosine similarity and prevents the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    ids, group_sizes = np.array([(member.vec_id, member.size) for member in members]).T
    degrees, roots = np.zeros_like(ids), np.arange(len(ids))
    pairs_per_chunk = _CELLS_PER_CHUNK // vectors.shape[1] + 1
    for pairs in map(np.stack, _find_candidate_pairs(members, threshold)):
        for left, right in np.split(
            pairs, range(pairs_per_chunk, pairs.shape[1], pairs_per_chunk), axis=1
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(degrees, left, group_sizes[right])
            np.add.at(degrees, right, group_sizes[left])
            roots = union_sets(roots, left, right)
    return zip(*(column[degrees > 0].tolist() for column in (ids, ids[roots], degrees)))
