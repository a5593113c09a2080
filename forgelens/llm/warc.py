"""Read and write Zstandard-compressed web archives (``.warc.zst``).

I/O uses Spark's built-in data sources, so any file system that Spark supports works and task
retries do not create duplicate files. Only large files use range reads, through PyArrow.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forgelens.llm import warc_records, warc_segments
from forgelens.llm.columns import iter_text_chunks, utf8
from forgelens.llm.steps import broadcast_if_small, find_duplicate_groups, saved_steps
from forgelens.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

_SUFFIX = ".warc.zst"
_PAGE_URN = "urn:forgelens:page:"

# The WARC 1.1 profile for a record that refers to an earlier record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20
_BATCH_BYTES = 8 << 20

_RECORD_TYPE = pa.struct(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    segment_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are the frame's ``path``, ``offset`` and ``length``, the WARC ``headers`` keyed by
    lowercase name, the ``http_head`` if present, and the ``payload``. The version, required fields,
    length, digests and frame checksum are validated. An invalid or oversized record fails the read
    if ``strict``; otherwise its row has an ``error`` and no content, and reading continues.

    Files larger than ``segment_bytes`` on local disk, HDFS, S3 or GCS are split at frame boundaries
    and read in parallel; an unusable dictionary then produces one error per segment. Other files
    are each read by a single task. Records are decompressed in batches of a few megabytes. An empty
    file or directory produces no rows.
    """

    def read_whole_files(
        batches: Batches,
    ) -> Iterator[tuple[str, warc_records.WarcRecord]]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in warc_records.read_records(
                    content.as_py(), max_record_bytes
                ):
                    yield file_path, record

    def read_segments(
        batches: Batches,
    ) -> Iterator[tuple[str, warc_records.WarcRecord]]:
        limits = {"segment_bytes": segment_bytes, "max_record_bytes": max_record_bytes}
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in warc_segments.read_segment(**segment, **limits):
                yield segment["path"], record

    def apply_reader(df: DataFrame, reader: Callable[[Batches], Iterator]) -> DataFrame:
        schema = from_arrow_type(_RECORD_TYPE)
        return df.mapInArrow(
            lambda batches: _to_record_batches(reader(batches), strict), schema
        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(path)
    )
    is_splittable = warc_segments.supports_range_reads(Folder(spark, path).path)
    should_split = F.lit(is_splittable) & (F.col("length") > segment_bytes)
    records = apply_reader(
        files.where(~should_split).select("path", "content"), read_whole_files
    )
    num_files, total_bytes = (
        files.where(should_split).agg(F.count("*"), F.sum("length")).first()
    )
    if not num_files:
        return records
    segments = _split_into_segments(
        files.where(should_split).select("path").repartition(num_files), segment_bytes
    )
    return records.union(
        apply_reader(segments.repartition(total_bytes // segment_bytes), read_segments)
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record, and its duplicates become revisit records with only their HTTP headers. Each
    task trains a dictionary on its first records and starts a new archive after ``archive_bytes``.

    Payloads are never truncated. Null html is treated as empty, and a null url becomes
    ``about:blank``. Rows with a duplicate id each get a record with that id. A row with a null id
    becomes a response identified by its digest and is never the target of a revisit. Empty input
    produces no records. Other columns are ignored.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    url = utf8("url").alias("url")
    payload = utf8("html").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), url, payload)

    def build_archives(batches: Batches) -> Batches:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["payload"])
        )
        records = (
            _build_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in _compress_archives(records, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    with saved_steps(pages.sparkSession) as scratch:
        # Deduplicate on SHA-256, because the records' SHA-1 digests are not collision-resistant.
        hashed_pages = pages.withColumn("key", F.unhex(F.sha2("payload", 256)))
        candidates = hashed_pages.where(
            (F.length("payload") >= min_revisit_bytes) & F.isnotnull("page_id")
        )
        keys = scratch.save(candidates.select("page_id", "key"))
        duplicates = find_duplicate_groups(keys, "page_id", "key").where(
            F.col("page_id") > F.col("first_id")
        )
        revisits = scratch.save(
            duplicates.select("page_id", "key", "first_id").distinct()
        )
        joined = hashed_pages.join(
            broadcast_if_small(revisits), ["page_id", "key"], "left"
        ).drop("key")
        _write_files(joined.mapInArrow(build_archives, "archive binary"), output_dir)


def describe_archived_pages(records: DataFrame) -> DataFrame:
    """Extract the metadata of each page using only the records written by ``write_warc``."""
    headers = F.col("headers")
    declared_length = F.regexp_extract(
        F.col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    is_revisit = headers["warc-type"] == "revisit"
    length = F.when(is_revisit, declared_length.cast("long")).otherwise(
        F.length("payload")
    )
    return records.select(
        _extract_page_id(headers["warc-record-id"]).alias("page_id"),
        length.alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        _extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def _extract_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(.*)>$", 1).try_cast("long")


def _build_page_record(
    date: str, page_id: int | None, url: bytes, payload: bytes, first_id: int | None
) -> bytes:
    digest = warc_records.format_digest(payload)
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN}{digest if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if first_id is None:
        return warc_records.format_record(fields, http_head + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}{first_id}>",
    }
    return warc_records.format_record(fields, http_head)


def _compress_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield complete compressed archives, with no dictionary if there is too little training data."""
    samples = _take_bytes(records, _TRAINING_BYTES)
    try:
        dict_size = min(_DICTIONARY_BYTES, max(256, sum(map(len, samples)) // 16))
        dictionary = zstandard.train_dictionary(dict_size, samples, k=200, d=8, f=16)
        dict_frame = warc_records.build_dictionary_frame(dictionary)
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(samples, records))
    while archive_frames := _take_bytes(frames, archive_bytes):
        yield b"".join([dict_frame, *archive_frames])


def _take_bytes(chunks: Iterator[bytes], num_bytes: int) -> list[bytes]:
    """Take whole chunks until their total size reaches ``num_bytes`` or the iterator is exhausted."""
    batch = []
    for chunk in chunks:
        batch.append(chunk)
        if (num_bytes := num_bytes - len(chunk)) <= 0:
            break
    return batch


def _write_files(archives: DataFrame, output_dir: str) -> None:
    """Write one file per row, using a skippable frame as the text sink's line separator."""
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_records.EMPTY_FRAME.decode()
    )
    folder = Folder(archives.sparkSession, output_dir)
    for name in folder.sizes("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + _SUFFIX)


def _split_into_segments(files: DataFrame, segment_bytes: int) -> DataFrame:
    def split_files(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for start, end in warc_segments.find_segments(path, segment_bytes):
                yield pa.record_batch({"path": [path], "start": [start], "end": [end]})

    return files.mapInArrow(split_files, "path string, start long, end long")


def _to_record_batches(
    records: Iterable[tuple[str, warc_records.WarcRecord]], strict: bool
) -> Batches:
    rows, buffered_bytes = [], 0
    for path, record in records:
        if strict and record.error:
            raise ValueError(f"{path}, byte {record.offset}: {record.error}")
        rows.append((path, *record))
        buffered_bytes += len(record.payload or b"") + 2_048
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
