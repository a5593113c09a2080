"""Shortest-path distances, in shared-member hops, from the repository with the most members."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import ACTOR, REPO, compute_degrees, build_member_edges
from forgelens.operators.joins import size_aware_join, lookup_join
from forgelens.schema import LONG
from forgelens.scratch import Scratch, materialize

_VIA_REPO_COLUMN = "via_repo_id"


def collaboration_distance(events: DataFrame) -> DataFrame:
    """Run a breadth-first search from the repository with the most members (lowest id on ties).

    ``via_repo_id`` is the lowest-id predecessor on a shortest path. Both it and ``hops`` are null for
    unreachable repositories. Traversed edges are dropped whenever they exceed half of the remaining
    edges, which keeps iterations along a sparse branch cheap.
    """
    with Scratch(events.sparkSession) as scratch:
        edges, edge_count = scratch.save_and_count(build_member_edges(events))
        repos = compute_degrees(edges, REPO)
        source = repos.orderBy(F.desc("degree"), REPO).limit(1)
        source = source.select(
            REPO, F.lit(0).alias("hops"), F.lit(None).cast(LONG).alias(_VIA_REPO_COLUMN)
        )
        levels, frontier_size, traversed_count = [scratch.save(source)], 1, 0
        while frontier_size:
            members, (member_count, frontier_edge_count) = scratch.save_and_measure(
                _get_frontier_members(levels[-1], frontier_size, edges),
                F.count("*"),
                F.zeroifnull(F.sum("links")),
            )
            traversed_count += frontier_edge_count
            if 2 * traversed_count > edge_count:
                unvisited_edges = lookup_join(
                    edges, scratch.together(levels), [REPO], "left_anti"
                )
                (edges, edge_count), traversed_count = (
                    scratch.save_and_count(unvisited_edges),
                    0,
                )
            candidates = size_aware_join(edges, members, member_count, [ACTOR])
            frontier, frontier_size = scratch.save_and_count(
                _get_next_frontier(candidates, levels)
            )
            levels.append(frontier)
        return materialize(
            repos.select(REPO).join(scratch.together(levels), REPO, "left")
        )


def _get_frontier_members(
    frontier: DataFrame, frontier_size: int, edges: DataFrame
) -> DataFrame:
    """Return one row per frontier member, so a bot's edges are traversed once, not per repository."""
    memberships = size_aware_join(edges, frontier, frontier_size, [REPO], "left_semi")
    return memberships.groupBy(ACTOR).agg(
        F.min(REPO).alias(_VIA_REPO_COLUMN), F.count("*").alias("links")
    )


def _get_next_frontier(candidates: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the unvisited candidates. A visited candidate can only be in the last two levels."""
    candidates = candidates.select(
        REPO, F.lit(len(levels)).alias("hops"), _VIA_REPO_COLUMN
    )
    return (
        reduce(DataFrame.unionByName, levels[-2:], candidates)
        .groupBy(REPO)
        .agg(
            F.min("hops").alias("hops"), F.min(_VIA_REPO_COLUMN).alias(_VIA_REPO_COLUMN)
        )
        .filter(F.col("hops") == len(levels))
    )
