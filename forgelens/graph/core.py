"""Bipartite k-core: the subgraph left after pruning low-degree actors and repositories."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import (
    ACTOR,
    OTHER_SIDE,
    REPO,
    compute_degrees,
    build_member_edges,
)
from forgelens.operators.joins import size_aware_join, lookup_join
from forgelens.scratch import Scratch, materialize

_NODE_ID_COLUMNS = {"actor": ACTOR, "repo": REPO}


def collaboration_core(
    events: DataFrame, repos_per_actor: int = 2, actors_per_repo: int = 3
) -> DataFrame:
    """Find the largest subgraph in which every actor and repository meets its minimum degree.

    Prunes one side at a time until no node is below its minimum. Each step only decrements the
    degrees of the removed nodes' neighbours; the edges are rewritten once over half are stale.
    Returns one row per core node, with its degree in the core and in the full graph.
    """
    min_degrees = {ACTOR: repos_per_actor, REPO: actors_per_repo}
    should_prune = {
        side: F.col("core_links") < min_degree
        for side, min_degree in min_degrees.items()
    }
    nodes = {}
    prune_counts = {}
    active_edge_counts = {}

    def save_nodes(side: str, degrees: DataFrame) -> None:
        nodes[side], (prune_counts[side], active_edge_counts[side]) = (
            scratch.save_and_measure(
                degrees,
                F.count_if(should_prune[side]),
                F.zeroifnull(F.sum("core_links")),
            )
        )

    with Scratch(events.sparkSession) as scratch:
        edges, edge_count = scratch.save_and_count(build_member_edges(events))
        for side in min_degrees:
            degrees = compute_degrees(edges, side, "core_links")
            save_nodes(side, degrees.withColumn("all_links", F.col("core_links")))

        while any(prune_counts.values()):
            side = max(prune_counts, key=prune_counts.get)
            other_side, pruned_nodes = OTHER_SIDE[side], nodes[side].filter(
                should_prune[side]
            )
            pruned_edges = size_aware_join(
                edges, pruned_nodes, prune_counts[side], [side], "left_semi"
            )
            nodes[side], prune_counts[side] = nodes[side].filter(~should_prune[side]), 0
            degree_updates = nodes[other_side].join(
                compute_degrees(pruned_edges, other_side, "lost"), other_side, "left"
            )
            remaining_degree = F.col("core_links") - F.zeroifnull("lost")
            save_nodes(
                other_side,
                degree_updates.withColumn("core_links", remaining_degree).drop("lost"),
            )
            if 2 * active_edge_counts[other_side] < edge_count:
                for endpoint, active_nodes in nodes.items():
                    edges = lookup_join(edges, active_nodes, [endpoint], "left_semi")
                edges, edge_count = scratch.save_and_count(edges)

        node_dfs = [
            nodes[side].select(F.lit(kind), "*")
            for kind, side in _NODE_ID_COLUMNS.items()
        ]
        core = reduce(DataFrame.union, node_dfs)
        return materialize(core.toDF("node_kind", "node_id", "core_links", "all_links"))
