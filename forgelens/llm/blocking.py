"""Blocking and candidate block-pair generation for ``incidence.build_shared_shingle_matrix``.

Rows with the same anchor are likely to overlap, so they are grouped together. Each group becomes
one block, or is hash-partitioned into several blocks of bounded size. Each candidate pair of blocks
is one tile of the matrix product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.steps import broadcast_if_small
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch

_BLOCK_ENTRIES = 1 << 19

# Each block is replicated once per block it is paired with. To limit replication, blocks grow up
# to 4x in size once a group reaches this many.
_FEW_BLOCKS, _GROWTH = 16, 4


def find_cliques(
    rows: DataFrame, threshold_pct: int, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id`` and ``anchor`` for rows guaranteed to match each other within an anchor.

    For each group too large for one block, the centroid is the set of shingles found in most of its
    rows. Jaccard distance satisfies the triangle inequality, so rows within half the maximum
    allowed distance of the centroid need no pairwise comparison.
    """
    large_groups = rows.groupBy("anchor").agg(F.count("*").alias("rows"))
    large_groups = scratch.save(large_groups.filter(F.col("rows") > block_rows))
    large_group_rows = lookup_join(rows, broadcast_if_small(large_groups), ["anchor"])
    centroids = (
        large_group_rows.select(
            "anchor", "rows", F.explode("shingles").alias("shingle")
        )
        .groupBy("anchor", "rows", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("rows"))
        .groupBy("anchor")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    # Equivalent to overlap / union >= (100 + threshold_pct) / 200.
    is_near_centroid = overlap * (300 + threshold_pct) >= (
        F.col("size") + F.size("centre")
    ) * (100 + threshold_pct)
    clique_members = lookup_join(large_group_rows, centroids, ["anchor"]).filter(
        is_near_centroid
    )
    return scratch.save(clique_members.select("doc_id", "anchor"))


def assign_blocks(
    rows: DataFrame, cliques: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Add each row's ``block``, its pairing ``unit``, and that unit's block count (``parts``).

    A clique is a single unit, so its blocks are never paired with each other. Every other block is
    its own unit.
    """
    clique_members = broadcast_if_small(
        cliques.select("doc_id", F.lit(True).alias("in_clique"))
    )
    rows = rows.join(clique_members, "doc_id", "left").fillna(False)
    group_keys = ["anchor", "in_clique"]
    blocks_needed = F.count("*") / block_rows
    num_parts = F.greatest(
        F.least(blocks_needed, F.lit(_FEW_BLOCKS)), blocks_needed / _GROWTH
    )
    num_parts = F.ceil(F.greatest(num_parts, F.sum("size") / _BLOCK_ENTRIES))
    split_groups = scratch.save(
        rows.groupBy(*group_keys)
        .agg(num_parts.alias("parts"))
        .filter(F.col("parts") > 1)
    )
    with_part_counts = lookup_join(
        rows, broadcast_if_small(split_groups), group_keys, "left"
    ).fillna({"parts": 1})

    part_id = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    in_clique = F.col("in_clique")
    unit_id = F.xxhash64("anchor", F.when(in_clique, -1).otherwise(part_id))
    block_id = F.xxhash64(unit_id, F.when(in_clique, part_id).otherwise(0))
    parts_per_unit = F.when(in_clique, F.col("parts")).otherwise(1)
    return with_part_counts.withColumns(
        {"unit": unit_id, "block": block_id, "parts": parts_per_unit}
    )


def find_candidate_block_pairs(rows: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``left`` and ``right`` block pairs that may hold a match not covered by a clique.

    Uses prefix and positional filtering: starting at their first shared shingle, two rows can
    overlap by at most the number of shingles either has left. This gives an upper bound on the size
    of a matching row, called the row's ``reach`` at that shingle.
    """

    def explode_block_ids(side: str) -> Column:
        part_ids = F.sequence(F.lit(0), F.col(f"{side}_parts") - 1)
        return F.explode(
            F.transform(part_ids, lambda part_id: F.xxhash64(side, part_id))
        )

    prefix = F.posexplode(F.slice("shingles", 1, F.col("prefix").cast("int")))
    entries = rows.withColumn("shared", F.size("shingles").cast("long"))
    entries = entries.select("*", prefix.alias("at", "shingle"))
    reach = F.floor(
        (F.col("shared") - F.col("at")) * (100 + threshold_pct) / threshold_pct
    ) - F.col("size")
    bounds = entries.groupBy("shingle", "unit", "parts").agg(
        F.min("size"), F.max(reach)
    )
    left = bounds.toDF("shingle", "left", "left_parts", "left_size", "left_reach")
    right = bounds.toDF("shingle", "right", "right_parts", "right_size", "right_reach")
    candidates = lookup_join(left, right, ["shingle"]).filter(
        (F.col("left") < F.col("right"))
        & (F.col("left_size") <= F.col("right_reach"))
        & (F.col("right_size") <= F.col("left_reach"))
    )
    unit_pairs = candidates.select(
        "left", "left_parts", "right", "right_parts"
    ).distinct()
    cross_pairs = unit_pairs.withColumn("left", explode_block_ids("left")).select(
        "left", explode_block_ids("right")
    )
    self_pairs = (
        rows.filter(~F.col("in_clique"))
        .select("block")
        .distinct()
        .select("block", "block")
    )
    return cross_pairs.union(self_pairs).toDF("left", "right")


def tiles(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Collect the rows of each block pair into ``members``, flagged as left, right or both."""
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    side_flags = [
        (F.col("block") == F.col(side)).alias(side) for side in ("left", "right")
    ]
    member = F.struct("doc_id", "size", "copies", *side_flags, "shingles")
    tile_rows = lookup_join(rows, pair_blocks, ["block"])
    return tile_rows.groupBy("left", "right").agg(
        F.collect_list(member).alias("members")
    )
