"""Join-based graph algorithms with a logarithmic number of iterations, each materialized to shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.operators import skew
from chronolake.scratch import materialize, observe_metrics

LINKS_IN_ONE_ROW = 2_000


def follow_links(
    starts: DataFrame, links: DataFrame, group: Sequence[str], steps: int
) -> DataFrame:
    """Traverse ``node -> next`` links from each group's start ``node``, returning each ``step`` and ``node`` visited.

    A node has at most one outgoing link. Traversal begins at step 0 and ends at a node without a link or after
    ``steps`` steps; cycles are followed at least to the first repeated node. A group's links are collected into one row
    only if no group has more than ``LINKS_IN_ONE_ROW``.
    """
    fits_in_row = (
        links.groupBy(*group)
        .count()
        .filter(F.col("count") > LINKS_IN_ONE_ROW)
        .isEmpty()
    )
    return (_walk_within_rows if fits_in_row else _walk_by_pointer_doubling)(
        starts, links, group, steps
    )


def _walk_within_rows(
    starts: DataFrame, links: DataFrame, group: Sequence[str], steps: int
) -> DataFrame:
    link_maps = links.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("node", "next"))).alias("links")
    )
    path = F.aggregate(
        F.sequence(
            F.lit(1), F.least(F.greatest(F.size("links"), F.lit(1)), F.lit(steps))
        ),
        F.array("node").cast("array<string>"),
        lambda acc, _: F.array_append(
            acc, F.try_element_at("links", F.element_at(acc, -1))
        ),
    )
    walks = starts.join(link_maps, list(group), "left")
    return walks.select(
        *group, F.posexplode(F.array_compact(path)).alias("step", "node")
    )


def _walk_by_pointer_doubling(
    starts: DataFrame, links: DataFrame, group: Sequence[str], steps: int
) -> DataFrame:
    """Traverse links by pointer doubling: each iteration doubles the jump distance and the known path length."""
    visited = starts.select(*group, "node", F.lit(0).alias("step"))
    pointers = links.select(
        *group, F.col("node").alias("origin"), F.col("next").alias("node")
    )
    state = visited.unionByName(pointers, allowMissingColumns=True)
    for power in range(steps.bit_length()):
        jumps = (
            state.filter("origin is not null")
            .select(*group, "origin", "node")
            .toDF(*group, "node", "to")
        )
        # Many links may point to one node, so combine the group and node into a single join key that can be salted.
        join_key = F.to_json(F.struct(*group, "node")).alias("stop")
        keyed_state = state.select("*", join_key)
        jumps = jumps.select(join_key, "to")
        advanced = (
            skew.lookup(
                keyed_state,
                jumps,
                "stop",
                hot=skew.find_hot_keys(keyed_state, "stop")["stop"],
            )
            .filter(F.isnotnull("to"))
            .select(
                *group,
                F.col("to").alias("node"),
                (F.col("step") + 2**power).alias("step"),
                "origin",
            )
            .filter(F.isnull("step") | (F.col("step") <= steps))
        )
        state = materialize(
            state.filter("origin is null").unionByName(advanced).hint("rebalance"),
            "link-walk",
        )
    return state.filter("origin is null").select(*group, "step", "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of undirected ``left, right`` edges with its ``component``, identified by a member node.

    In each iteration every node merges into the node with the lowest hash among itself and its neighbours, and the
    edges are contracted. Reseeding the hash per iteration shrinks even a long chain by a constant factor, joins on hubs
    are salted, and converged components drop out. Labels are then propagated through the merges in reverse order.
    """
    iterations = []
    edges, edge_count = _materialize_edges(edges.select("left", "right"))
    while edge_count or not iterations:
        node_mapping, hubs = _find_min_neighbours(
            edges, edge_count, seed=len(iterations)
        )
        iterations.append((node_mapping, hubs))
        edges, edge_count = _materialize_edges(
            _contract_edges(edges, node_mapping, hubs)
        )

    labels, _ = iterations.pop()
    for node_mapping, hubs in reversed(iterations):
        joined = skew.lookup(
            node_mapping, labels.toDF("component", "final"), "component", hot=hubs
        )
        labels = joined.selectExpr("node", "coalesce(final, component) as component")
    return labels


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    edges, observation = observe_metrics(edges, edges=F.count("*"))
    return materialize(edges, "edges"), observation.get["edges"]


def _find_min_neighbours(
    edges: DataFrame, edge_count: int, seed: int
) -> tuple[DataFrame, skew.Hot]:
    """Return the ``component`` that each node merges into, and up to ``MAX_HOT_KEYS`` hubs (high-degree nodes)."""
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("id"))
        for side in edges.columns
    )
    is_hub = F.col("degree") >= max(
        skew.HOT_KEY_ROWS, 2 * edge_count / skew.MAX_HOT_KEYS
    )
    node_mapping, observation = observe_metrics(
        edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            F.least(*endpoints).alias("candidate"),
        )
        .groupBy("node")
        .agg(
            F.min("candidate").getField("id").alias("component"),
            F.count("*").alias("degree"),
        ),
        hubs=F.count_if(is_hub),
    )
    node_mapping = materialize(node_mapping, "merges")
    hubs = node_mapping.filter(is_hub).collect() if observation.get["hubs"] else []
    return node_mapping.drop("degree"), {
        hub.node: hub.degree / edge_count for hub in hubs
    }


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, hubs: skew.Hot
) -> DataFrame:
    for side in ("left", "right"):
        edges = skew.lookup(
            edges, node_mapping.toDF(side, f"new_{side}"), side, hot=hubs
        )
    endpoints = (
        "least(new_left, new_right) as left",
        "greatest(new_left, new_right) as right",
    )
    return edges.filter("new_left != new_right").selectExpr(*endpoints).distinct()
