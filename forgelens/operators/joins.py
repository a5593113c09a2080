"""Join strategies for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTING_COLUMN = "key_bit"

# With a few IDs and timestamps per row, this limits a broadcast table to about 100 MB.
_BROADCAST_ROWS = 1_000_000

# Any key outside the 500 most frequent accounts for less than 1/500 of the rows.
_MAX_HOT_KEYS = 500
_NUM_SALTS = 1_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. However, it skips the split if an adjacent aggregation on the
    same keys shares the join's shuffle, which is the usual case here. Adding one bit of the key
    hash to the join keys forces separate shuffles without changing the result.
    """
    hash_bit = F.hash(*keys) > 0
    keyed_df = df.withColumn(_ROUTING_COLUMN, hash_bit)
    return keyed_df.join(
        lookup.withColumn(_ROUTING_COLUMN, hash_bit), [*keys, _ROUTING_COLUMN], how
    ).drop(_ROUTING_COLUMN)


def shuffled_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` as a shuffle hash join, for loops whose lookup grows with the input.

    ID tables compress so well that Spark broadcasts them even with millions of rows, collecting
    the whole table on the driver in every iteration. Here each task hashes only its own partition.
    """
    return lookup_join(df, lookup.hint("shuffle_hash"), keys, how)


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a narrow lookup table if it has few rows, otherwise use ``lookup_join``."""
    if lookup_row_count <= _BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(df, lookup, keys, how)


def join_events(
    events: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join unaggregated events to a narrow lookup table that is materialized or cheap to read.

    Duplicate events compress so well that AQE, which measures partitions in bytes, would miss the
    skew. Instead, count the lookup table and broadcast it if it is small. Otherwise, use a salted
    join.
    """
    if lookup.count() <= _BROADCAST_ROWS:
        return events.join(F.broadcast(lookup), list(keys), how)
    return salted_join(events, lookup, keys, how)


def salted_join(
    events: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys with a top-k sketch and join with their events salted by partition ID."""
    key_hash = F.xxhash64(*keys)
    (top_keys,) = events.agg(
        F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    ).first()
    is_hot = key_hash.isin([item for item, count in top_keys if count >= _NUM_SALTS])
    salt = F.when(is_hot, F.spark_partition_id() % _NUM_SALTS).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))
    )
    salted = events.withColumn("salt", salt)
    return salted.join(
        lookup.withColumn("salt", exploded_salts), [*keys, "salt"], how
    ).drop("salt")


def shared_by_joins(aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Enable shuffle reuse for an aggregate used several times in a plan. Keys must be non-null.

    Spark reuses a shuffle only between branches with the same columns and filters, and a join adds
    a not-null filter on its keys. Applying that filter up front keeps all branches identical.
    """
    return aggregate.filter(reduce(and_, map(F.isnotnull, keys)))
