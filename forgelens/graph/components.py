"""Connected components of repositories linked by shared members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import ACTOR, REPO, build_member_edges
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch, materialize


def collaboration_components(events: DataFrame) -> DataFrame:
    """Return the component id (lowest repository id) and size for each repository with pushes."""
    with Scratch(events.sparkSession) as scratch:
        member_edges = build_member_edges(events)
        # Linking an actor's repositories to one anchor gives the same connectivity as all pairs.
        anchors = member_edges.groupBy(ACTOR).agg(F.min(REPO).alias("anchor"))
        anchor_edges = scratch.save(
            lookup_join(member_edges, anchors, [ACTOR]).select(REPO, "anchor")
        )
        repos = (
            anchor_edges.groupBy(REPO)
            .agg(F.count_if(F.col(REPO) == F.col("anchor")).alias("anchored_actors"))
            .join(
                label_components(anchor_edges, scratch).toDF(REPO, "label"),
                REPO,
                "left",
            )
            .withColumn("label", F.coalesce("label", REPO))
        )
        repos = scratch.save(repos)
        components = repos.groupBy("label").agg(
            F.min(REPO).alias("component_id"),
            F.count("*").alias("component_repos"),
            F.sum("anchored_actors").alias("component_actors"),
        )
        repo_components = lookup_join(
            repos.select(REPO, "label"), components, ["label"]
        )
        return materialize(repo_components.drop("label"))


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each non-isolated ``node`` a ``label``: a representative node of its component.

    Uses the local contraction of Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
    via Local Contractions" (2018). Each phase puts the nodes in a new random order and merges each
    into the first node within two hops. The graph shrinks by at least a constant factor, so even a
    long chain takes a logarithmic number of phases.
    """
    edges, edge_count = scratch.save_and_count(_symmetrize_edges(edges))
    phase_leaders = []
    while edge_count:
        leaders = scratch.save(_select_leaders(edges, seed=len(phase_leaders)))
        phase_leaders.append(leaders)
        edges, edge_count = scratch.save_and_count(
            _symmetrize_edges(_contract_edges(edges, leaders))
        )

    labels = edges.toDF("node", "label") if not phase_leaders else phase_leaders.pop()
    for leaders in reversed(phase_leaders):
        final_labels = labels.toDF("label", "final")
        labels = lookup_join(leaders, final_labels, ["label"], "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    left_col, right_col = edges.columns
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ((left_col, right_col), (right_col, left_col))
    ]
    return (
        edges.filter(F.col(left_col) != F.col(right_col))
        .select(F.inline(F.array(*directions)))
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        label_hash = F.xxhash64("label", F.lit(seed))
        return candidates.groupBy("node").agg(
            F.min_by("label", label_hash).alias("label")
        )

    one_hop_leaders = select_min_hash_label(
        edges.withColumn("label", F.explode(F.array("node", "neighbour")))
    )
    return select_min_hash_label(
        lookup_join(edges, one_hop_leaders.toDF("neighbour", "label"), ["neighbour"])
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    pairs = edges.filter(F.col("node") < F.col("neighbour"))
    for endpoint in ("node", "neighbour"):
        pairs = lookup_join(
            pairs, leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint]
        )
    return pairs.select("node_leader", "neighbour_leader")
