"""Cluster duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.joins import salted_join
from chronolake.operators.graph import connected_components
from chronolake.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Materialize each ``node`` of undirected ``left, right`` edges with a representative node as its ``component``."""
    return materialize(connected_components(edges), "components")


def relabel_by_min_node(components: DataFrame) -> DataFrame:
    """Relabel each ``component`` with its minimum ``node``."""
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    joined = salted_join(
        components, component_stats, "component", "node", sizes=component_stats
    )
    return joined.select("node", F.col("smallest").alias("component"))


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run task-local union-find over pairs of indices. ``roots`` maps each index to the root of its set.

    This lets a task with many edges among few nodes emit one edge per node while preserving connectivity.
    """
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
