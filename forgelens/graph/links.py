"""Edges between actors and repositories. Events with an unknown actor or repository are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.events import has_actor, has_repo
from forgelens.functions.times import event_day
from forgelens.plans.metrics import pushes

ACTOR = "actor_id"
REPO = "repo_id"
OTHER_SIDE = {ACTOR: REPO, REPO: ACTOR}


def build_activity_edges(events: DataFrame) -> DataFrame:
    """Return the distinct (actor, repository) pairs with at least one event of any type."""
    return events.filter(has_actor() & has_repo()).select(ACTOR, REPO).distinct()


def build_member_edges(events: DataFrame) -> DataFrame:
    """Return the distinct (actor, repository) pairs with at least one push."""
    return build_activity_edges(pushes(events))


def build_edges_with_active_days(events: DataFrame) -> DataFrame:
    """Return the same edges as ``build_activity_edges``, each with its number of active ``days``."""
    return (
        events.filter(has_actor() & has_repo())
        .groupBy(ACTOR, REPO)
        .agg(F.count_distinct(event_day()).alias("days"))
    )


def compute_degrees(
    edges: DataFrame, side: str, output_col: str = "degree"
) -> DataFrame:
    """Return the degree of each node on one side of the bipartite graph."""
    return edges.groupBy(side).agg(F.count("*").alias(output_col))
