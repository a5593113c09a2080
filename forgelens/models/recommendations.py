"""Recommend repositories to developers based on their peers' activity.

Each developer is assigned a *home*: the shared repository they have the highest affinity for. A
repository's score is the fraction of developers with that home who are active in it, smoothed
towards its global popularity. The model has no more rows than there are actor-repository edges.

The top-k results are exact without scoring every pair: for an actor who has seen n repositories,
the top ten unseen ones are within the first n + 10 entries of their home's ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import (
    ACTOR,
    REPO,
    build_activity_edges,
    compute_degrees,
    build_edges_with_active_days,
)
from forgelens.models.fitting import (
    ModelResult,
    days_before_cutoff,
    cutoff_before_last_load,
    log_and_build_result,
)
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import rank_all, top_per_group
from forgelens.scratch import Scratch, materialize

HORIZON_DAYS = 28

# Weight of the global popularity prior, as a number of developers with the same home.
_PRIOR_DEVELOPERS = 30

# Rankings are joined to actors in pages of this many entries. Most actors need only the first.
_PAGE_SIZE = 32
_BROADCAST_PAGES = 256


def recommend_repos(
    events: DataFrame, top_k: int = 10, cutoff: date | None = None
) -> ModelResult:
    """Recommend the ``top_k`` unseen repositories for each actor active up to the cutoff.

    Training uses only events up to the cutoff, which defaults to four weeks before the latest
    load. A hit is an actor who is active in a recommended repository after the cutoff. The hit
    count is compared with a popularity baseline.
    """
    age = days_before_cutoff(cutoff or cutoff_before_last_load(events, HORIZON_DAYS))
    with Scratch(events.sparkSession) as scratch:
        edges = scratch.save(build_edges_with_active_days(events.filter(age >= 0)))
        popularity = F.col("audience") / edges.select(ACTOR).distinct().count()
        repos = rank_all(
            compute_degrees(edges, REPO, "audience"),
            [],
            [F.desc("audience"), REPO],
            scratch,
        )
        repos = repos.withColumn("popularity", popularity)
        train_edges = scratch.save(lookup_join(edges, repos, [REPO]))
        actors = scratch.save(_select_home_repos(train_edges, top_k))
        seen_repos = lookup_join(train_edges, actors, [ACTOR])

        order_by = [F.desc("score"), REPO]
        rankings = rank_all(
            _scores(seen_repos, actors, repos), ["home"], order_by, scratch
        )
        recommendations = materialize(
            _top_unseen_repos(actors, rankings, seen_repos, top_k)
        )

        test_edges = build_activity_edges(events.filter(age < 0))
        return log_and_build_result(
            "recommender",
            recommendations,
            hits=recommendations.join(test_edges, [ACTOR, REPO])
            .select(ACTOR)
            .distinct()
            .count(),
            baseline_hits=_count_popularity_baseline_hits(
                train_edges, repos, test_edges, top_k
            ),
        )


def join_popular_repos(homes: DataFrame, repos: DataFrame) -> DataFrame:
    """Join each home to the repositories whose rank (``place``) is at most its ``depth``.

    Nearly every home needs the first pages, so those are broadcast. The few homes that need later
    pages use a lookup join. Homes are first repartitioned across all cores: they are so small that
    adaptive query execution (AQE), which ignores join fan-out, would coalesce them into one task.
    """
    parallelism = homes.sparkSession.sparkContext.defaultParallelism
    home_pages = _explode_pages(homes)
    paged_repos = repos.withColumn("page", _page_index("place"))
    is_top_page = F.col("page") < _BROADCAST_PAGES
    top_matches = home_pages.repartition(parallelism).join(
        F.broadcast(paged_repos.filter(is_top_page)), "page"
    )
    tail_matches = lookup_join(
        home_pages.filter(~is_top_page), paged_repos.filter(~is_top_page), ["page"]
    )
    return top_matches.unionByName(tail_matches).filter(
        F.col("place") <= F.col("depth")
    )


def _openness_score() -> Column:
    """Return a weight that is 0 for a single-actor repository and approaches 1 for large ones."""
    return 1 - 1 / F.col("audience")


def _page_index(rank_col: str) -> Column:
    return F.floor((F.col(rank_col) - 1) / _PAGE_SIZE)


def _explode_pages(df: DataFrame) -> DataFrame:
    return df.withColumn("page", F.explode(F.sequence(F.lit(0), _page_index("depth"))))


def _select_home_repos(train_edges: DataFrame, top_k: int) -> DataFrame:
    """Select each actor's home repository and the maximum ranking ``depth`` to search.

    Affinity increases with active days and penalizes single-actor and very popular repositories.
    """
    affinity = F.col("days") * -F.ln("popularity") * _openness_score()
    return train_edges.groupBy(ACTOR).agg(
        F.max(F.struct(affinity, REPO))[REPO].alias("home"),
        (F.count("*") + top_k).alias("depth"),
    )


def _scores(seen_repos: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Score the candidate repositories that could rank within each home's maximum depth.

    A repository with no peer activity is scored on popularity alone, so it is a candidate only if
    its popularity rank is within that depth. These pairs are the majority and already distinct, so
    they are joined to the peer counts; an aggregation would hold them all in memory.
    """
    homes = actors.groupBy("home").agg(
        F.count("*").alias("developers"), F.max("depth").alias("depth")
    )
    pair_cols = ["home", REPO, "audience", "popularity"]
    peer_counts = (
        seen_repos.filter(F.col("audience") > 1)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("peers"))
    )
    peer_candidates = lookup_join(peer_counts, homes, ["home"]).drop("depth")
    popular_candidates = join_popular_repos(homes, repos).select(
        *pair_cols, "developers"
    )
    smoothed_count = F.zeroifnull(
        "peers"
    ) * _openness_score() + _PRIOR_DEVELOPERS * F.col("popularity")
    return popular_candidates.join(
        peer_candidates, popular_candidates.columns, "full"
    ).select(
        "home",
        REPO,
        (smoothed_count / (F.col("developers") + _PRIOR_DEVELOPERS)).alias("score"),
    )


def _top_unseen_repos(
    actors: DataFrame, rankings: DataFrame, seen_repos: DataFrame, top_k: int
) -> DataFrame:
    """Return each actor's ``top_k`` repositories, excluding those they are already active in.

    Every collected array is bounded by the page size.
    """
    paged_rankings = rankings.withColumn("page", _page_index("place"))
    pages = paged_rankings.groupBy("home", "page").agg(
        F.sort_array(F.collect_list(F.struct("place", REPO, "score"))).alias("entries")
    )
    seen_by_page = (
        lookup_join(
            seen_repos.select(ACTOR, "home", REPO), paged_rankings, ["home", REPO]
        )
        .groupBy(ACTOR, "page")
        .agg(F.collect_list(REPO).alias("known"))
    )
    unseen_entries = F.filter(
        "entries",
        lambda entry: ~F.array_contains("known", entry[REPO]).eqNullSafe(True),
    )
    candidates = (
        lookup_join(_explode_pages(actors), pages, ["home", "page"])
        .join(seen_by_page, [ACTOR, "page"], "left")
        .select(ACTOR, F.inline(F.slice(unseen_entries, 1, top_k)))
    )
    return top_per_group(candidates, [ACTOR], ["place"], top_k)


def _count_popularity_baseline_hits(
    train_edges: DataFrame, repos: DataFrame, test_edges: DataFrame, top_k: int
) -> int:
    """Count actors later active in one of their ``top_k`` most popular unseen repositories."""
    best_unseen_ranks = (
        lookup_join(
            test_edges.join(train_edges, [ACTOR, REPO], "left_anti"), repos, [REPO]
        )
        .groupBy(ACTOR)
        .agg(F.min("place").alias("new_place"))
    )
    return (
        lookup_join(train_edges, best_unseen_ranks, [ACTOR])
        .groupBy(ACTOR, "new_place")
        .agg(F.count_if(F.col("place") < F.col("new_place")).alias("known_above"))
        .filter(F.col("new_place") - F.col("known_above") <= top_k)
        .count()
    )
