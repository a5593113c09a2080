"""Compact the small files that appends leave in a table's partitions."""

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.table import Table

TARGET_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> Partitions:
    """Rewrite the partitions that have more files than their size requires, and return them.

    A partition under the target size becomes one sorted file. Merged files compress better, so a
    larger partition may need a second pass. Rerunning after compaction is a no-op.
    """
    rewritten = Partitions(table.layout.partition_by, frozenset())
    while sizes := _find_fragmented_partitions(table, target_bytes):
        scope = Partitions(rewritten.columns, frozenset(sizes))
        size_ratios = {key: size / target_bytes for key, size in sizes.items()}
        table.replace(
            table.read(scope),
            scope,
            arrange=partial(_repartition_by_output_file, scope, size_ratios),
        )
        rewritten = Partitions(scope.columns, rewritten.keys | scope.keys)
    return rewritten


def _find_fragmented_partitions(table: Table, target_bytes: int) -> dict[str, int]:
    partitions = table.partitions_where(lambda partition: True)
    data_files = table.files().filter(partitions.condition())
    stats = (
        data_files.groupBy(partitions.key())
        .agg(F.sum("length"), F.count("*"))
        .collect()
    )
    return {
        key: size
        for key, size, file_count in stats
        if file_count > math.ceil(size / target_bytes)
    }


def _repartition_by_output_file(
    scope: Partitions, shares: dict[str, float], rows: DataFrame
) -> DataFrame:
    """Distribute each table partition across consecutive tasks, one per output file.

    ``shares`` maps each partition key to the ratio of its size to the target file size.
    """
    spark = rows.sparkSession
    file_counts = [math.ceil(ratio) for ratio in shares.values()]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(sum(shares.values()))
    )
    task_ranges = spark.createDataFrame(
        list(zip(shares, accumulate(file_counts), file_counts)),
        "_key string, _task long, _files long",
    )
    file_index = F.pmod(
        F.xxhash64(*rows.columns, F.spark_partition_id()), F.col("_files")
    )
    joined = rows.join(F.broadcast(task_ranges), scope.key() == F.col("_key"))
    with_task_id = joined.withColumn(
        "_task", ((F.col("_task") + file_index) % num_tasks).cast("int")
    )
    return with_task_id.repartitionById(num_tasks, "_task").select(*rows.columns)
