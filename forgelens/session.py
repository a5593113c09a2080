"""Spark settings tuned for the library's jobs. They affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Late events make a small write touch many partitions; avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Streaming state never expires here, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark launches one task per directory during partition discovery.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the Spark UI disabled and any extra ``settings`` applied."""
    builder = SparkSession.builder.appName("forgelens")
    return builder.config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    ).getOrCreate()


def job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return the ``default_settings`` context used for the library's own writes and streams."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {**_JOB_SETTINGS, _LISTING_TASKS: parallelism})


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
