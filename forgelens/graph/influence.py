"""PageRank over actors and repositories: activity from well-connected developers has more weight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import (
    ACTOR,
    OTHER_SIDE,
    REPO,
    build_activity_edges,
    compute_degrees,
)
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch, materialize

# Iterations within one query plan reuse the edge shuffles, but larger plans increase planning time.
_ITERATIONS_PER_PLAN = 5


def repo_influence_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each repository's actor count and PageRank score, with all scores initialized to 1.

    Each side's scores depend only on the other side's previous scores, so each iteration computes
    only the side that contributes to the final repository scores. This halves the work.
    """
    with Scratch(events.sparkSession) as scratch:
        edges = scratch.save(build_activity_edges(events))
        side = ACTOR if iterations % 2 else REPO
        scores = compute_degrees(edges, side).withColumn("score", F.lit(1.0))
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
                scores = scratch.save(scores)
            scores = _propagate_scores(edges, scores, side, damping)
            side = OTHER_SIDE[side]
        return materialize(scores.toDF(REPO, "actor_count", "influence"))


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, side: str, damping: float
) -> DataFrame:
    contributions = scores.select(
        side, (F.col("score") / F.col("degree")).alias("share")
    )
    return (
        lookup_join(edges, contributions, [side])
        .groupBy(OTHER_SIDE[side])
        .agg(
            F.count("*").alias("degree"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )
    )
