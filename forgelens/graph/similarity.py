"""Exact Jaccard similarity join on repository actor sets, without comparing all pairs.

Each repository's actors are ordered by ascending degree. The overlap of two repositories is bounded
by the number of actors each has from their first shared actor onward. This limits the size of a
matching repository (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Size bands are part of the join key, so pairs in bands beyond the limit are never
generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.graph.links import ACTOR, REPO, build_activity_edges
from forgelens.graph.overlap import (
    join_in_blocks,
    build_actor_degree_histogram,
    add_node_degrees,
)
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch, materialize

# The sizes in one band differ by less than this factor.
_BAND_WIDTH = 1.1

# Prevents floating-point error from shifting an integer bound by one.
_TOLERANCE = 1e-9


def similar_repos(
    events: DataFrame, min_jaccard: float = 0.5, min_actors: int = 5
) -> DataFrame:
    """Return repository pairs whose actor sets, across all event types, meet ``min_jaccard``."""
    with Scratch(events.sparkSession) as scratch:
        links = add_node_degrees(scratch.save(build_activity_edges(events)), min_actors)
        links = scratch.save(links)
        candidates = scratch.save(
            generate_candidate_pairs(links, min_jaccard, scratch).distinct()
        )
        overlaps = (
            lookup_join(candidates, links.select(REPO, ACTOR), [REPO])
            .join(
                links.withColumnRenamed(REPO, "other_repo"),
                ["other_repo", ACTOR],
                "left_semi",
            )
            .groupBy(*candidates.columns)
            .agg(F.count("*").alias("shared_actors"))
        )
        shared = F.col("shared_actors")
        scored = overlaps.select(
            F.least(REPO, "other_repo").alias("repo_a"),
            F.greatest(REPO, "other_repo").alias("repo_b"),
            shared,
            (shared / (F.col("size") + F.col("other_size") - shared)).alias("jaccard"),
        )
        return materialize(scored.filter(F.col("jaccard") >= min_jaccard))


def generate_candidate_pairs(
    links: DataFrame, min_jaccard: float, scratch: Scratch
) -> DataFrame:
    """Return candidate pairs with their sizes, smaller first, once per shared prefix actor."""
    size = F.col("size")
    max_match_size = (
        F.floor(F.col("so_far") * (1 + min_jaccard) / min_jaccard + _TOLERANCE) - size
    )
    min_match_size = F.ceil(size * min_jaccard - _TOLERANCE)
    size_bounds = build_actor_degree_histogram(links).filter(
        max_match_size >= min_match_size
    )
    size_bounds = size_bounds.select(REPO, "reach", max_match_size.alias("largest"))
    prefix_links = scratch.save(lookup_join(links, size_bounds, [REPO, "reach"]))

    # Key each side by its own size band and replicate it for every band a match could fall in.
    smaller_side = (
        prefix_links.filter(F.col("largest") >= size)
        .withColumn("band", _size_band(size))
        .withColumn(
            "other_band",
            F.explode(F.sequence(_size_band(size), _size_band(F.col("largest")))),
        )
    )
    larger_side = prefix_links.select(
        ACTOR,
        F.explode(
            F.sequence(_size_band(min_match_size), _size_band(F.least(size, "largest")))
        ).alias("band"),
        _size_band(size).alias("other_band"),
        F.col(REPO).alias("other_repo"),
        size.alias("other_size"),
        F.col("largest").alias("other_largest"),
    )
    pairs = join_in_blocks(smaller_side, larger_side, [ACTOR, "band", "other_band"])
    other_size = F.col("other_size")
    is_ordered = (size < other_size) | (size == other_size) & (
        F.col(REPO) < F.col("other_repo")
    )
    is_within_bounds = (other_size <= F.col("largest")) & (
        size <= F.col("other_largest")
    )
    return pairs.filter(is_ordered & is_within_bounds).select(
        REPO, "size", "other_repo", "other_size"
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_WIDTH, size))
