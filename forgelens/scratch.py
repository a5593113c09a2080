"""Materialize intermediate results to shared storage so that they survive executor loss.

Results are written as Parquet, which truncates the lineage like a checkpoint and also gives Spark
accurate size statistics, so it broadcasts a result only when it is small.
"""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgelens.session import job_settings
from forgelens.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, a local session falls back to a temporary directory; any other session raises.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
    return sc.getCheckpointDir()


class Scratch:
    """A new, uniquely named directory for one job's intermediate results.

    When used as a context manager, it deletes only that directory on exit.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = Folder(
            spark, f"{parent or get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        with job_settings(df.sparkSession):
            df.write.option(_SUCCESS_MARKER, False).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_and_count(self, df: DataFrame, column: str = "*") -> tuple[DataFrame, int]:
        """Save ``df`` and count its rows, or the non-null values of a column, in the same pass."""
        saved_df, (count,) = self.save_and_measure(df, F.count(column))
        return saved_df, count

    def save_and_measure(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Save ``df`` and compute global aggregates in the same pass."""
        observation = Observation()
        aliased = [
            aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
        ]
        saved_df = self.save(df.observe(observation, *aliased))
        return saved_df, [observation.get[str(index)] for index in range(len(aliased))]

    def together(self, saved_dfs: Sequence[DataFrame]) -> DataFrame:
        """Read saved DataFrames that share a schema in one scan, avoiding a union branch each."""
        files = [file for df in saved_dfs for file in df.inputFiles()]
        return self._spark.read.schema(saved_dfs[0].schema).parquet(
            *map(unquote, files)
        )

    def discard(self) -> None:
        """Delete the directory. DataFrames returned by ``save`` cannot be read afterwards."""
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize an intermediate DataFrame that a returned result still depends on.

    The files remain until the cluster cleans up its checkpoint directory.
    """
    return Scratch(df.sparkSession).save(df)
