"""Split a large ``.warc.zst`` file into frame-aligned segments that tasks can read independently.

Frame boundaries are derived from the lengths in block headers (RFC 8878), so splitting needs no
decompression, and an archive nested in a record's payload is not mistaken for top-level records.
"""

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs

from forgelens.llm import warc_records
from forgelens.llm.warc_records import FRAME_MAGIC, WarcRecord

# Maps Hadoop URI schemes to PyArrow schemes for the file systems that support range reads.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_LONGEST_FRAME_HEADER = 18
_BLOCK_HEADER = 3
_CHECKSUM = 4
_REPEATED_BYTE_BLOCK, _RESERVED_BLOCK = 1, 3
_BUFFER_BYTES, _SEARCH_BYTES = 4 << 20, 64 << 10


def supports_range_reads(path: str) -> bool:
    """Return whether range reads are supported for ``path``, which must include its URI scheme."""
    return path.partition(":")[0] in _SCHEMES


def find_segments(path: str, segment_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets. Each segment ends with the frame that reaches ``segment_bytes``."""
    with _open(path) as file:
        scanner, start, offset = _FrameScanner(file), 0, 0
        while offset < scanner.size:
            offset = scanner.first_from(scanner.end_of(offset) or offset + 1)
            if offset - start >= segment_bytes or offset == scanner.size:
                yield start, offset
                start = offset


def read_segment(
    path: str, start: int, end: int, segment_bytes: int, max_record_bytes: int
) -> Iterator[WarcRecord]:
    """Yield a segment's records, reading only enough of an oversized final frame to reject it."""
    max_frame_bytes = 2 * max_record_bytes + _BUFFER_BYTES
    with _open(path) as file:
        dict_length = warc_records.dictionary_frame_length(
            file.read_at(_LONGEST_FRAME_HEADER, 0)
        )
        dict_length = min(dict_length, start, max_frame_bytes)
        length = min(end - start, segment_bytes + max_frame_bytes)
        archive = file.read_at(dict_length, 0) + file.read_at(length, start)
    for record in warc_records.read_records(archive, max_record_bytes):
        offset = start + max(0, record.offset - dict_length)
        is_last = record.offset + record.length == len(archive)
        yield record._replace(
            offset=offset, length=end - offset if is_last else record.length
        )


def _open(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    file_system, file_path = fs.FileSystem.from_uri(
        f"{_SCHEMES[scheme]}:{quote(rest, '/:@')}"
    )
    return file_system.open_input_file(file_path)


class _FrameScanner:
    """Scans a file for frame boundaries using a fixed-size buffer."""

    def __init__(self, file: pa.NativeFile):
        self.size: int = file.size()
        self._file = io.BufferedReader(file, _BUFFER_BYTES)

    def end_of(self, offset: int) -> int | None:
        """Return the end offset of the frame at ``offset``, or None if its headers are corrupt."""
        frame_header = self._read(offset, _LONGEST_FRAME_HEADER)
        if length := warc_records.skippable_frame_length(frame_header):
            return offset + length if offset + length <= self.size else None
        try:
            checksum_bytes = (
                _CHECKSUM * zstandard.get_frame_parameters(frame_header).has_checksum
            )
            offset += zstandard.frame_header_size(frame_header)
        except zstandard.ZstdError:
            return None
        while offset < self.size:
            block_header = int.from_bytes(self._read(offset, _BLOCK_HEADER), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            length = block_header >> 3
            if block_type == _RESERVED_BLOCK or length > zstandard.BLOCKSIZE_MAX:
                break
            offset += _BLOCK_HEADER + (
                1 if block_type == _REPEATED_BYTE_BLOCK else length
            )
            if is_last:
                return offset + checksum_bytes
        return None

    def first_from(self, offset: int) -> int:
        """Return the offset of the next frame or of EOF. In a valid file, this is ``offset`` itself."""
        frame_header = self._read(offset, _LONGEST_FRAME_HEADER)
        if frame_header.startswith(FRAME_MAGIC) or warc_records.skippable_frame_length(
            frame_header
        ):
            return offset
        for start in range(offset, self.size, _SEARCH_BYTES - len(FRAME_MAGIC)):
            if (magic_index := self._read(start, _SEARCH_BYTES).find(FRAME_MAGIC)) >= 0:
                return start + magic_index
        return self.size

    def _read(self, offset: int, num_bytes: int) -> bytes:
        self._file.seek(min(offset, self.size))
        return self._file.read(num_bytes)
