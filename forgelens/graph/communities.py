"""Detect communities of developers who mostly push to the same repositories.

Actors and repositories are clustered to optimize bipartite modularity (Barber, "Modularity and
community detection in bipartite networks", 2007): the intra-community edge weight minus its expected
value under a null model. With plain label propagation, a few bots and popular projects would
collapse the whole graph into one community; the null model term prevents that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import (
    ACTOR,
    OTHER_SIDE,
    REPO,
    compute_degrees,
    build_edges_with_active_days,
)
from forgelens.operators.joins import shuffled_join
from forgelens.plans.metrics import pushes
from forgelens.scratch import Scratch, materialize

_STRENGTH_COLUMNS = {ACTOR: "actor_strength", REPO: "repo_strength"}


def developer_communities(events: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each developer who pushed to a community, identified by its lowest actor id.

    ``inside_share`` is the fraction of the developer's edge weight on shared repositories that falls
    within the community. A developer with no shared repositories forms a singleton community and has
    a null share. Communities merge until no merge improves modularity; a lower ``resolution`` gives
    fewer, larger communities.
    """
    with Scratch(events.sparkSession) as scratch:
        all_edges = scratch.save(build_edges_with_active_days(pushes(events)))
        edges = scratch.save(_build_weighted_shared_edges(all_edges))
        (total_weight,) = edges.agg(F.sum("weight")).first()
        null_model_scale = resolution / (total_weight or 1)

        initial_labels = edges.select(
            REPO, F.col(REPO).alias("label"), "repo_strength"
        ).distinct()
        actors = scratch.save(
            _find_best_labels(edges, ACTOR, initial_labels, null_model_scale)
        )
        repos = scratch.save(_find_best_labels(edges, REPO, actors, null_model_scale))
        while True:
            candidates, candidate_count = scratch.save_and_count(
                _find_merge_partners(edges, actors, repos, null_model_scale)
            )
            if not candidate_count:
                break
            repos = scratch.save(
                shuffled_join(repos, _moves(candidates), ["label"], "left").select(
                    REPO, F.coalesce("partner", "label").alias("label"), "repo_strength"
                )
            )
            actors = scratch.save(
                _find_best_labels(edges, ACTOR, repos, null_model_scale)
            )
        return materialize(_add_community_metrics(all_edges, actors, repos))


def _build_weighted_shared_edges(edges: DataFrame) -> DataFrame:
    """Build weighted edges to multi-member repositories; the rest carry no collaboration signal.

    Weight grows logarithmically with the number of push days. It is an integer so that sums, and
    therefore ties, do not depend on row order. A node's strength is the sum of its edge weights.
    """
    weight = F.round(4 * (1 + F.ln("days"))).cast("long")
    weighted_edges = edges.select(ACTOR, REPO, weight.alias("weight"))
    repos = (
        weighted_edges.groupBy(REPO)
        .agg(F.sum("weight").alias("repo_strength"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    shared_edges = shuffled_join(weighted_edges, repos, [REPO])
    actors = shared_edges.groupBy(ACTOR).agg(F.sum("weight").alias("actor_strength"))
    return shuffled_join(shared_edges, actors, [ACTOR])


def _find_best_labels(
    edges: DataFrame, side: str, other_labels: DataFrame, null_model_scale: float
) -> DataFrame:
    """Find the highest-gain community for each node on one side, given the other side's labels.

    Nodes on the same side are never adjacent, so they can all be updated at once without conflicts.
    """
    other_side = OTHER_SIDE[side]
    strength_col = _STRENGTH_COLUMNS[side]
    sizes = other_labels.groupBy("label").agg(
        F.sum(_STRENGTH_COLUMNS[other_side]).alias("size")
    )
    label_weights = (
        shuffled_join(edges, other_labels.select(other_side, "label"), [other_side])
        .groupBy(side, strength_col, "label")
        .agg(F.sum("weight").alias("inside"))
    )
    gain = F.col("inside") - null_model_scale * F.col(strength_col) * F.col("size")
    return (
        shuffled_join(label_weights, sizes, ["label"])
        .groupBy(side, strength_col)
        .agg(F.max(F.struct(gain, "label", "inside")).alias("best"))
        .select(side, "best.label", strength_col, "best.inside")
    )


def _find_merge_partners(
    edges: DataFrame, actors: DataFrame, repos: DataFrame, null_model_scale: float
) -> DataFrame:
    """Return each community's best merge ``partner``, if it is larger and the gain is positive."""
    labelled_edges = shuffled_join(
        edges, actors.select(ACTOR, F.col("label").alias("one")), [ACTOR]
    )
    labelled_edges = shuffled_join(
        labelled_edges, repos.select(REPO, F.col("label").alias("other")), [REPO]
    )
    directions = [
        F.struct(F.col(src).alias("label"), F.col(dst).alias("partner"))
        for src, dst in (("one", "other"), ("other", "one"))
    ]
    community_edges = (
        labelled_edges.filter(F.col("one") != F.col("other"))
        .select("weight", F.inline(F.array(*directions)))
        .groupBy("label", "partner")
        .agg(F.sum("weight").alias("weight"))
    )
    sizes = (
        actors.unionByName(repos, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.sum("actor_strength").alias("actors"),
            F.sum("repo_strength").alias("repos"),
        )
        .fillna(0)
    )
    edges_with_sizes = shuffled_join(community_edges, sizes, ["label"])
    edges_with_sizes = shuffled_join(
        edges_with_sizes, sizes.toDF("partner", "its_actors", "its_repos"), ["partner"]
    )

    expected_weight = null_model_scale * F.col("actors") * F.col("its_repos")
    expected_weight += null_model_scale * F.col("its_actors") * F.col("repos")
    size_diff = (
        F.col("its_actors") + F.col("its_repos") - F.col("actors") - F.col("repos")
    )
    is_larger = (size_diff > 0) | (
        (size_diff == 0) & (F.col("partner") > F.col("label"))
    )
    gain = F.col("weight") - expected_weight
    candidate = F.struct(gain.alias("gain"), "partner", is_larger.alias("larger"))
    return (
        edges_with_sizes.groupBy("label")
        .agg(F.max(candidate).alias("best"))
        .filter((F.col("best.gain") > 0) & F.col("best.larger"))
        .select("label", "best.partner")
    )


def _moves(candidates: DataFrame) -> DataFrame:
    """Drop merges whose target is itself a merge source, to prevent chained merges."""
    merge_sources = candidates.select(F.col("label").alias("partner"))
    return shuffled_join(candidates, merge_sources, ["partner"], "left_anti")


def _add_community_metrics(
    all_edges: DataFrame, actors: DataFrame, repos: DataFrame
) -> DataFrame:
    communities = (
        actors.unionByName(repos, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min(ACTOR).alias("community_id"),
            F.count(ACTOR).alias("community_devs"),
            F.count(REPO).alias("community_repos"),
        )
    )
    actor_communities = shuffled_join(actors, communities, ["label"])
    return (
        compute_degrees(all_edges, ACTOR, "repo_count")
        .join(actor_communities.hint("shuffle_hash"), ACTOR, "left")
        .select(
            ACTOR,
            F.coalesce("community_id", ACTOR).alias("community_id"),
            F.coalesce("community_devs", F.lit(1)).alias("community_devs"),
            F.zeroifnull("community_repos").alias("community_repos"),
            "repo_count",
            (F.col("inside") / F.col("actor_strength")).alias("inside_share"),
        )
    )
