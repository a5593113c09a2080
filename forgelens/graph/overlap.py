"""Exact overlap join that finds repositories with shared actors without comparing all pairs.

Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
If a pair requires n shared actors, a repository's n - 1 highest-degree actors cannot meet the
threshold on their own. They are excluded from candidate generation and only checked during
verification, so a bot that is active in every repository generates no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelens.graph.links import ACTOR, REPO, compute_degrees, build_member_edges
from forgelens.operators.joins import lookup_join
from forgelens.plans.metrics import MEMBERS_THRESHOLD
from forgelens.scratch import Scratch, materialize

# Target block size when pairing an actor's repositories. Each block pair runs in its own task.
_BLOCK_REPOS = 1_000


def shared_member_repo_pairs(events: DataFrame, min_shared: int = 5) -> DataFrame:
    """Return repository pairs with over ten members each and at least ``min_shared`` in common."""
    with Scratch(events.sparkSession) as scratch:
        links = scratch.save(build_member_edges(events))
        degree_links = scratch.save(add_node_degrees(links, MEMBERS_THRESHOLD + 1))
        cutoff_links = scratch.save(
            lookup_join(
                degree_links, _compute_degree_cutoffs(degree_links, min_shared), [REPO]
            )
        )
        is_above_cutoff = F.col("reach") > F.col("cutoff")

        pair_cols = [REPO, "other_repo", "size", "other_size"]
        candidates = scratch.save(
            _pair_repos_by_actor(cutoff_links.filter(~is_above_cutoff))
            .groupBy(*pair_cols, "held_back")
            .agg(F.count("*").alias("shared"))
            .filter(F.col("shared") + F.col("held_back") >= min_shared)
            .drop("held_back")
        )
        memberships = cutoff_links.select(F.col(REPO).alias("other_repo"), ACTOR)
        suffix_matches = (
            lookup_join(
                candidates,
                cutoff_links.filter(is_above_cutoff).select(REPO, ACTOR),
                [REPO],
            )
            .join(memberships, ["other_repo", ACTOR], "left_semi")
            .select(*pair_cols, F.lit(1).alias("shared"))
        )
        partial_counts = candidates.unionByName(suffix_matches)
        totals = partial_counts.groupBy(*pair_cols).agg(F.sum("shared").alias("shared"))
        return materialize(
            _canonicalize_pairs(totals.filter(F.col("shared") >= min_shared))
        )


def add_node_degrees(links: DataFrame, min_size: int) -> DataFrame:
    """Add the repository degree (``size``) and actor degree (``reach``) to each edge.

    Drops repositories smaller than ``min_size``, then actors left with only one repository.
    """
    repo_degrees = compute_degrees(links, REPO, "size").filter(
        F.col("size") >= min_size
    )
    links_with_size = lookup_join(links, repo_degrees, [REPO])
    return lookup_join(
        links_with_size,
        compute_degrees(links_with_size, ACTOR, "reach").filter(F.col("reach") > 1),
        [ACTOR],
    )


def build_actor_degree_histogram(degree_links: DataFrame) -> DataFrame:
    """Count ``actors`` per repository and actor degree, with a running total in ``so_far``.

    The total accumulates in descending degree order, which ranks a repository's actors without
    sorting them individually.
    """
    degree_desc_window = Window.partitionBy(REPO).orderBy(F.desc("reach"))
    counts = degree_links.groupBy(REPO, "size", "reach").agg(
        F.count("*").alias("actors")
    )
    return counts.withColumn("so_far", F.sum("actors").over(degree_desc_window))


def join_in_blocks(
    repos: DataFrame, other_repos: DataFrame, keys: list[str]
) -> DataFrame:
    """Join ``repo_id`` rows to ``other_repo`` rows, splitting skewed keys across tasks."""

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        block_counts = df.groupBy(*keys).agg(
            F.ceil(F.count("*") / _BLOCK_REPOS).alias(block_col)
        )
        return block_counts.filter(F.col(block_col) > 1)

    def salt_and_replicate(
        df: DataFrame, repo_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        with_counts = lookup_join(df, skewed_keys, keys, "left").fillna(
            1, [block_col, other_block_col]
        )
        salted = with_counts.withColumn(
            block_col, F.pmod(F.xxhash64(repo_col), F.col(block_col))
        )
        return salted.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )

    skewed_keys = count_blocks(repos, "block").join(
        count_blocks(other_repos, "other_block"), keys, "full"
    )
    return salt_and_replicate(repos, REPO, "block", "other_block").join(
        salt_and_replicate(other_repos, "other_repo", "other_block", "block"),
        [*keys, "block", "other_block"],
    )


def _compute_degree_cutoffs(degree_links: DataFrame, min_shared: int) -> DataFrame:
    """Compute each repository's actor degree cutoff and the number of actors above it.

    Repositories with fewer than ``min_shared`` actors are omitted.
    """
    eligible_degrees = build_actor_degree_histogram(degree_links).filter(
        F.col("so_far") >= min_shared
    )
    return eligible_degrees.groupBy(REPO).agg(
        F.max("reach").alias("cutoff"),
        F.min(F.col("so_far") - F.col("actors")).alias("held_back"),
    )


def _pair_repos_by_actor(links: DataFrame) -> DataFrame:
    """Return one row per actor and repository pair, with the lower-cutoff repository first.

    Every shared actor up to the lower cutoff produces a row, so only the first repository's
    actors above that cutoff still need to be verified.
    """
    other_links = links.select(ACTOR, REPO, "size", "cutoff")
    other_links = other_links.toDF(ACTOR, "other_repo", "other_size", "other_cutoff")
    cutoff = F.col("cutoff")
    other_cutoff = F.col("other_cutoff")
    is_ordered = (cutoff < other_cutoff) | (
        (cutoff == other_cutoff) & (F.col(REPO) < F.col("other_repo"))
    )
    return join_in_blocks(links, other_links, [ACTOR]).filter(is_ordered)


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    repo_structs = [
        F.struct(F.col(repo_col).alias("repo"), F.col(size_col).alias("size"))
        for repo_col, size_col in ((REPO, "size"), ("other_repo", "other_size"))
    ]
    first = F.least(*repo_structs)
    second = F.greatest(*repo_structs)
    shared = F.col("shared")
    return pairs.select(
        first["repo"].alias("repo_a"),
        second["repo"].alias("repo_b"),
        shared.alias("shared_members"),
        first["size"].alias("members_a"),
        second["size"].alias("members_b"),
        (shared / (F.col("size") + F.col("other_size") - shared)).alias("jaccard"),
    )
