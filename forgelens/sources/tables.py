"""Readers for the tables at ``<data_dir>/<table>.parquet``, each a file or a directory of files.

A warehouse uses the same layout, so its location can be passed as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forgelens.schema import ACTOR_LABEL, ARCHIVE_LINE, FETCHED_EVENT, STORED_EVENT

TABLES = {
    "archive_events": STORED_EVENT,
    "archive_lines": ARCHIVE_LINE,
    "refetched_lines": ARCHIVE_LINE,
    "fetched_events": FETCHED_EVENT,
    "actor_labels": ACTOR_LABEL,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table: the eight flat columns and ``load_date``."""
    return _read(spark, data_dir, "archive_events")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the hourly archive files as originally downloaded."""
    return _repartition_across_cores(_read(spark, data_dir, "archive_lines"))


def refetched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the archive days that were downloaded a second time."""
    return _repartition_across_cores(_read(spark, data_dir, "refetched_lines"))


def fetched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily batches of nested events that a fetcher has already decoded."""
    return _read(spark, data_dir, "fetched_events")


def actor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually assigned labels that indicate whether an account is a bot."""
    return _read(spark, data_dir, "actor_labels")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a directory."""
    return file_stream_reader(spark, schema, files_per_batch).parquet(str(path))


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes every new file, regardless of its age.

    By default Spark ignores files over a week older than the newest, which can drop late arrivals.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = TABLES[table]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table))
        .select(*schema.names)
    )


def _repartition_across_cores(lines: DataFrame) -> DataFrame:
    """Repartition the lines if the scan would use fewer than half of the cores.

    JSON compresses so well that a scan, which is split by bytes, can leave most cores idle.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() < parallelism:
        return lines.repartition(parallelism, "file_name", "line_no")
    return lines
