"""DataFrame helpers shared by several corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.columns import use_small_batches
from forgelens.scratch import Scratch
from forgelens.session import default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Assumes a few numeric columns per row, which caps the broadcast table at about 50 MB.
_BROADCAST_ROWS = 500_000
_NUM_SALTS = 1_024


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory for a job that materialises each step.

    Shuffle file cleanup is enabled by default, as a completed step's shuffle is no longer needed.
    """
    use_small_batches(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
        yield scratch


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and broadcast it if small to avoid shuffling text."""
    return F.broadcast(df) if df.count() <= _BROADCAST_ROWS else df


def find_duplicate_groups(df: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Return id and key of each row with a duplicate key, plus its ``first_id`` and ``copies``.

    The join is salted to handle skew. Each group is replicated only for the salts its members use,
    so a hot key spreads over many tasks while a group of two needs at most two rows.
    """
    salt = F.pmod(F.xxhash64(id_column), F.lit(_NUM_SALTS))
    salted = df.select(id_column, key_column, salt.alias("salt"))
    groups = salted.groupBy(key_column).agg(
        F.min(id_column).alias("first_id"),
        F.count("*").alias("copies"),
        F.collect_set("salt").alias("salt"),
    )
    duplicate_groups = groups.filter(F.col("copies") > 1).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(duplicate_groups, [key_column, "salt"]).drop("salt")
