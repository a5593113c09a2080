"""Column expressions backed by Arrow UDFs that process text in size-bounded chunks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.arrays import bounded_slices

# Intermediate arrays use tens of bytes per byte of text, plus a few hundred bytes per row.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 16

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MiB to 4 MiB, unless the user has configured it.

    Each task holds several off-heap copies of a batch. The setting is not restored afterwards,
    because the columns that depend on it are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 * CHUNK_BYTES)


def utf8(text_col: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into size-bounded chunks without splitting any individual text."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it arrays of complete, non-null UTF-8 texts."""

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    use_small_batches(SparkSession.active())
    return process_batches(utf8(text_col))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    with_struct = df.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: with_struct[temp_name][name] for name in field_names}
    ).drop(temp_name)
