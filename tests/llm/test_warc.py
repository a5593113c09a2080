"""Tests for reading and writing WARC archives. All archives and corrupt inputs are synthetic."""

import base64
import hashlib
import random
import struct
from operator import itemgetter

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from forgelens.llm import queries
from forgelens.llm.warc import describe_archived_pages, read_warc, write_warc
from forgelens.llm.warc_records import format_record, read_records
from forgelens.llm.warc_segments import find_segments, read_segment
from forgelens.statements import sql_text
from tests.llm.support import prose, table
from tests.support import assert_matches_sql, to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x:1>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_payloads_or_errors(archive):
    return [record.error or record.payload for record in read_records(archive, 1 << 20)]


def read_in_segments(file, segment_bytes):
    path = f"file:{file}"
    segments = find_segments(path, segment_bytes)
    return [
        list(read_segment(path, *segment, segment_bytes, 1 << 20))
        for segment in segments
    ]


def make_expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


@pytest.mark.parametrize("pack", [bytes, frame])
def test_loads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    samples = [SAMPLE_RECORD.replace(b"x:1", b"x:%d" % n) for n in range(300)]
    dictionary = zstandard.train_dictionary(1_024, samples)
    dict_frame = make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
    record_frame = frame(SAMPLE_RECORD, dict_data=dictionary, write_content_size=False)
    archive = (
        dict_frame
        + record_frame
        + make_skippable_frame(0x184D2A51, b"index")
        + record_frame
    )
    first, second = read_records(archive, 1 << 20)
    assert (first.offset, first.length, first.payload) == (
        len(dict_frame),
        len(record_frame),
        b"hello",
    )
    assert (
        archive[second.offset :] == record_frame
        and second.headers["note"] == "folded line"
    )
    assert "ictionary" in read_payloads_or_errors(record_frame)[0]
    assert (
        "unusable dictionary"
        in read_payloads_or_errors(
            make_skippable_frame(0x184D2A5D, b"rubbish") + record_frame
        )[0]
    )


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(SAMPLE_RECORD.replace(b"WARC/1.0", b"WARC/7")), "version"),
        (frame(SAMPLE_RECORD.replace(b"WARC-Date", b"Date")), "missing warc-date"),
        (frame(SAMPLE_RECORD.replace(b"Note:", b"Note")), "malformed"),
        (frame(SAMPLE_RECORD.replace(b"Length: 5", b"Length: 4")), "Content-Length"),
        (frame(SAMPLE_RECORD.replace(b"Length: 5", b"Length: -5")), "Content-Length"),
        (frame(SAMPLE_RECORD[:-4]), "Content-Length"),
        (frame(SAMPLE_RECORD + SAMPLE_RECORD), "Content-Length"),
        (frame(SAMPLE_RECORD.replace(b"hello", b"jello")), "digest"),
        (frame(SAMPLE_RECORD[:30]), "does not end"),
        (frame(SAMPLE_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (frame(bytes(5 << 20)), "holds over"),
        (b"not a frame", "frame descriptor"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(
    tmp_path, damaged, complaint
):
    archive = frame(SAMPLE_RECORD) + damaged + frame(SAMPLE_RECORD)
    before, error, after = read_payloads_or_errors(archive)
    assert before == after == b"hello" and complaint in error
    (tmp_path / "bad").write_bytes(archive)
    assert sum(read_in_segments(tmp_path / "bad", 1), []) == list(
        read_records(archive, 1 << 20)
    )


@pytest.mark.parametrize("segment_bytes", [1, 300, 200_000])
def test_segmented_read_matches_whole_file_read(tmp_path, segment_bytes):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:2>",
        "WARC-Date": "2024",
    }
    rng = random.Random(1)
    valid_frame = frame(SAMPLE_RECORD)
    nested = frame(
        format_record(
            headers, rng.randbytes(200_000) + valid_frame + rng.randbytes(99_000)
        )
    )
    repetitive = frame(format_record(headers, bytes(500_000)))
    oversized = frame(rng.randbytes(8 << 20))
    parts = [
        nested,
        repetitive,
        make_skippable_frame(0x184D2A51, valid_frame),
        oversized,
        valid_frame[:40],
        bytes(70_000),
    ]
    archive = valid_frame.join([*parts, valid_frame[:-2]])
    (tmp_path / "a b%20.warc.zst").write_bytes(archive)
    segments = read_in_segments(tmp_path / "a b%20.warc.zst", segment_bytes)
    assert valid_frame in nested and len(segments) > 2
    assert sum(segments, []) == list(read_records(archive, 1 << 20))
    assert read_payloads_or_errors(archive).count(b"hello") == len(parts)


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "out")
    pages_df = table(
        spark, [(n, "u", prose(rng, 100)) for n in range(300)], PAGES_SCHEMA
    )
    write_warc(pages_df.coalesce(1), output_dir)
    (tmp_path / "out" / "small.warc.zst").write_bytes(frame(SAMPLE_RECORD))
    segmented_df = read_warc(spark, output_dir, segment_bytes=20_000)
    sort_key = itemgetter("path", "offset")
    assert sorted(segmented_df.collect(), key=sort_key) == sorted(
        read_warc(spark, output_dir).collect(), key=sort_key
    )
    partition_counts = to_multiset(segmented_df.selectExpr("spark_partition_id()"))
    assert partition_counts.total() == 301 and max(partition_counts.values()) < 150


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        frame(SAMPLE_RECORD) + frame(SAMPLE_RECORD)[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    lenient_df = read_warc(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert to_multiset(lenient_df) == to_multiset(
        [(b"hello", None), (None, "the file ends inside a frame")]
    )
    with pytest.raises(PythonException, match="cut.warc.zst"):
        read_warc(spark, str(tmp_path)).collect()


def test_written_archives_have_dictionary_and_one_frame_per_record(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, f"https://example.org/{n}", f"<p>{prose(rng, 100)}</p>") for n in range(300)
    ]
    write_warc(
        table(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        archive_bytes=50_000,
    )
    archives_by_name = {
        path.name: path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")
    }
    records = read_warc(spark, str(tmp_path / "out")).collect()
    assert len(archives_by_name) > 1
    html_by_url = {
        record.headers["warc-target-uri"]: record.payload.decode() for record in records
    }
    assert html_by_url == {url: html for _, url, html in rows}
    for record in records[::40]:
        archive = archives_by_name[record.path.rpartition("/")[2]]
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        record_frame = archive[record.offset :][: record.length]
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(record_frame)
        assert (
            magic == 0x184D2A5D
            and decompressed.startswith(b"WARC/1.1\r\n")
            and record.payload in decompressed
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"))


def test_round_trips_edge_case_pages_and_heavily_duplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    large_html = "long " * 1_000_000
    rows = [
        (3, None, None),
        (-2, "a\r\nWARC-Type: x", ""),
        (5, "u", warc_like_html),
        (5, "u", warc_like_html),
    ]
    rows += [
        (6, "u", warc_like_html),
        (6, "u", "other"),
        (None, "u", warc_like_html),
        (7, "u", large_html),
    ]
    rows += [(n, "u", "crowd") for n in range(100, 3_000)]
    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS first_id", "3 AS payload"
    )
    write_warc(pages_df.coalesce(3), str(tmp_path / "out"))
    expected = [
        (3, None, -2),
        (-2, ""),
        (5, warc_like_html),
        (5, warc_like_html),
        (6, warc_like_html, 5),
        (6, "other"),
    ]
    expected += [(None, warc_like_html), (7, large_html), (100, "crowd")]
    expected += [(n, "crowd", 100) for n in range(101, 3_000)]
    actual_df = describe_archived_pages(read_warc(spark, str(tmp_path / "out")))
    assert to_multiset(actual_df) == to_multiset(
        make_expected_record(*page) for page in expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    write_warc(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=3
    )
    actual_df = describe_archived_pages(read_warc(spark, str(tmp_path / "out")))
    assert dict(actual_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_round_trips_empty_table(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_archive_round_trip_matches_reference_sql(spark, data_dir):
    statement = sql_text("forgelens.llm", "archive_round_trip")
    assert_matches_sql(queries.archive_round_trip(spark, data_dir), statement, data_dir)
