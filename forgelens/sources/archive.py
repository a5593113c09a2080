"""Readers for the event archive, a directory of gzip JSON Lines files (``YYYY-MM-DD-H.json.gz``).

Files are read as lines of text and parsed by ``operators.decode``. Spark's JSON reader is too
lenient for an import that must reject invalid input: it skips empty lines and coerces numbers to
strings in string fields.

A byte-order mark at the start of a file indicates its encoding and is not part of any line. A
byte-order mark within a line, whether in a file or in a table of lines, makes that line malformed.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from forgelens.operators.joins import lookup_join
from forgelens.schema import BINARY, LONG, TEXT, build_schema
from forgelens.sources.files import Folder
from forgelens.sources.tables import file_stream_reader

_ANY_DAY = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_ANY_HOUR = "{[0-9],1[0-9],2[0-3]}"
_SMALL_FILE_BYTES = 2**20
_TEXT_LINE = build_schema(line=TEXT)
_BINARY_FILE = build_schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BINARY
)
_READ_FAILURE = re.compile(rf"\[FAILED_READ_FILE.*?/({_ANY_DAY}-\d+\.json\.gz)")


class HourlyFile(NamedTuple):
    """An hourly archive file, with its size in bytes."""

    day: date
    path: str
    size: int

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.path.rpartition("/")[2]

    @property
    def hour(self) -> int:
        """The hour parsed from the file name."""
        return int(self.name[11:].partition(".")[0])


class UnreadableFileError(OSError):
    """Raised when an hourly file cannot be fully read, for example after a truncated download."""

    def __init__(self, file_name: str):
        super().__init__(f"unreadable file {file_name}")
        self.file_name = file_name
        self.day = day_of(file_name)


def day_of(file_name: str) -> date:
    """Parse the archive day from an hourly file name."""
    return date.fromisoformat(file_name[:10])


def archive_day(file_name: str = "file_name") -> Column:
    """Extract the archive day from a file name column."""
    return F.substring(file_name, 1, 10).cast("date")


def archive_hour(file_name: str = "file_name") -> Column:
    """Extract the hour from a file name column, as an integer because it is not zero-padded."""
    return F.substring_index(F.substring(file_name, 12, 2), ".", 1).cast("int")


def list_files(
    spark: SparkSession, path: str, days: Iterable[date]
) -> list[HourlyFile]:
    """List the existing hourly files for the given days, using a single directory listing."""
    archive = Folder(spark, path)
    days_pattern = "{" + ",".join(map(str, days)) + "}"
    sizes = archive.sizes(_day_glob(days_pattern))
    return [
        HourlyFile(day_of(name), f"{archive.path}/{name}", sizes[name])
        for name in sizes
    ]


def archive_span(spark: SparkSession, path: str) -> tuple[date, date] | None:
    """Return the first and last days that have a file, or ``None`` if the archive is empty."""
    archive = Folder(spark, path)
    pattern = _day_glob(_ANY_DAY)
    first_file = archive.first_name(pattern)
    last_file = archive.last_name(pattern)
    return (day_of(first_file), day_of(last_file)) if first_file else None


def read_files(spark: SparkSession, files: Collection[HourlyFile]) -> DataFrame:
    """Read hourly files into ``file_name``, ``line`` and ``position`` columns.

    Lines are repartitioned (see ``repartition_lines``) only if one file is much larger than the
    average input per core. A long backfill already has enough files to keep every core busy.

    A zero-byte file is rejected as invalid gzip; Spark would read it as an hour with no events.
    """
    if empty_files := [file.name for file in files if not file.size]:
        raise UnreadableFileError(min(empty_files))
    lines = _with_file_name(
        spark.read.schema(_TEXT_LINE).text([file.path for file in files])
    )
    bytes_per_core = (
        sum(file.size for file in files) / spark.sparkContext.defaultParallelism
    )
    if any(file.size > max(2 * bytes_per_core, _SMALL_FILE_BYTES) for file in files):
        return repartition_lines(lines)
    return _with_position(lines)


def read_days(spark: SparkSession, path: str, days: Collection[date]) -> DataFrame:
    """Read all lines for the given days. Raise ``FileNotFoundError`` if a day has no files."""
    files = list_files(spark, path, days)
    if missing_days := set(days) - {file.day for file in files}:
        raise FileNotFoundError(f"{path} has no hourly file of {min(missing_days)}.")
    return read_files(spark, files)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of hourly files as they arrive. Each file must appear atomically."""
    reader = file_stream_reader(spark, _TEXT_LINE, files_per_batch)
    return _with_file_name(reader.text(str(path), pathGlobFilter=_day_glob(_ANY_DAY)))


def stream_file_names(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` of each new hourly file, for jobs that read the files themselves."""
    reader = file_stream_reader(spark, _BINARY_FILE, files_per_batch).format(
        "binaryFile"
    )
    files = reader.load(str(path), pathGlobFilter=_day_glob(_ANY_DAY))
    return files.select(F.substring_index("path", "/", -1).alias("file_name"))


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Add a ``position`` to lines read directly from their files, and repartition them evenly.

    Gzip is not splittable, so a single task reads each file. Parsing is several times more
    expensive than reading, and repartitioning distributes that work across the cluster.
    """
    return _with_position(lines).repartition("position")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``position`` with ``line_no``, which starts at 1 in every file."""
    lines = lines.withColumn("file", F.col("position.file"))
    file_offsets = lines.groupBy("file").agg(F.min("position.number").alias("start"))
    return (
        lookup_join(lines, file_offsets, ["file"], "left")
        .withColumn("line_no", F.col("position.number") - F.col("start") + 1)
        .drop("position", "file", "start")
    )


@contextmanager
def naming_unreadable_file() -> Iterator[None]:
    """Re-raise a Spark failure to read an hourly file as ``UnreadableFileError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := _READ_FAILURE.search(str(error)):
            raise UnreadableFileError(match[1]) from error
        raise


def _day_glob(day: date | str) -> str:
    return f"{day}-{_ANY_HOUR}.json.gz"


def _with_file_name(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``file``, a path hash that distinguishes files with the same name."""
    path_hash = F.xxhash64("_metadata.file_path").alias("file")
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"), "line", path_hash
    )


def _with_position(lines: DataFrame) -> DataFrame:
    """Add ``position``. A single task reads each file in order, so its line ids are consecutive."""
    position = F.struct("file", F.monotonically_increasing_id().alias("number"))
    return lines.withColumn("position", position).drop("file")
