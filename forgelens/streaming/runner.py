"""Run streaming queries that resume after a restart without losing or double-counting rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forgelens.schema import LONG
from forgelens.scratch import Scratch
from forgelens.session import job_settings
from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.table import Table

_HANDLED = "handled_batch"
_ADDED = "added_batch"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and a scratch directory that exists while the batch is processed."""

    rows: DataFrame
    number: int
    scratch: Scratch

    @property
    def receipt(self) -> dict[str, int]:
        """Commit marker for this batch. Pass it as a write's ``progress`` to skip replays."""
        return {_HANDLED: self.number}

    def add_to(self, table: Table, df: DataFrame) -> Partitions:
        """Append rows to a table with a ``batch`` column, and return the affected partitions.

        On replay, the append is skipped if the previous attempt committed it.
        """
        df = table.conform(df.withColumn("batch", F.lit(self.number).cast(LONG)))
        partitions = table.partitions_of(df)
        if partitions and table.progress().get(_ADDED) != self.number:
            table.append(df, undo=partitions, progress={_ADDED: self.number})
        return partitions

    def added(self) -> Column:
        """Return a predicate matching the rows written by this batch."""
        return F.col("batch") == self.number


def for_each_batch(
    stream: DataFrame,
    target: Table,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> None:
    """Pass each batch of new or updated rows to ``process_batch``, which writes to ``target``.

    The checkpoint is stored in the target's directory. Spark replays the last batch on restart, so
    ``process_batch`` must either be idempotent or commit ``batch.receipt`` with its write.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > target.progress().get(_HANDLED, -1):
            with Scratch(target.spark) as scratch:
                process_batch(MicroBatch(batch_df, batch_id, scratch))

    writer = stream.writeStream.outputMode("update").foreachBatch(
        process_if_uncommitted
    )
    with _managed_query(
        target.spark, writer, target.control_path("checkpoint"), interval
    ) as query:
        query.awaitTermination()


@contextmanager
def appending_to(
    stream: DataFrame, folder: str, interval: str | None = None
) -> Iterator[None]:
    """Append a stream to a Parquet directory while the block runs, and drain the stream on exit.

    Spark's file sink logs the files of each batch, so a reader sees every row exactly once.
    """
    writer = stream.writeStream.format("parquet").option("path", folder)
    with _managed_query(
        stream.sparkSession, writer, f"{folder}/_control/checkpoint", interval
    ) as query:
        yield
        if interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> Iterator[StreamingQuery]:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with job_settings(spark):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    try:
        yield query
    finally:
        query.stop()
