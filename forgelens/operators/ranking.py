"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, with a 1-based rank in ``place``.

    Because the filter directly follows the row number, Spark limits each group to ``top_k`` rows
    per input partition before the shuffle. This optimization applies for ``top_k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= top_k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, without a rank column."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def rank_all(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Scratch,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``, for groups of any size.

    A distributed sort splits the groups into partitions that are numbered independently. Only the
    per-partition row counts pass through a window, to compute each partition's starting offset.
    """
    sorted_df = scratch.save(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    row_count = F.count("*")
    preceding_rows = (
        F.sum(row_count).over(Window.partitionBy(*keys).orderBy("slice")) - row_count
    )
    offsets = sorted_df.groupBy(*keys, "slice").agg(
        (preceding_rows - F.min("position")).alias("shift")
    )
    rank = F.col("position") + F.col("shift") + 1
    return lookup_join(sorted_df, offsets, [*keys, "slice"]).select(
        *df.columns, rank.alias("place")
    )
