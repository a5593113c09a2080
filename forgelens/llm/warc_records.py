"""Encode and decode ``.warc.zst`` files: a dictionary frame, then one Zstandard frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers. Skippable frames have sixteen, of which WARC reserves one for the dictionary.
_SKIPPABLE = 0x184D2A50
_DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"

# A skippable frame header contains the magic number and the content length.
_HEADER_FORMAT, _HEADER_BYTES = "<II", 8
EMPTY_FRAME = struct.pack(_HEADER_FORMAT, _SKIPPABLE, 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

# A few bytes can decompress to 128 KiB, so this also bounds how far a frame can exceed its size limit.
_FEED_BYTES = 2_048


class InvalidRecordError(ValueError):
    """Raised when a frame does not contain exactly one valid WARC record."""


class WarcRecord(NamedTuple):
    """The byte range of an archive frame, with either its parsed content or an ``error``."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record, adding the block digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack(_HEADER_FORMAT, _DICTIONARY_FRAME, len(compressed)) + compressed


def skippable_frame_length(header: bytes) -> int:
    """Return the length of the frame starting with ``header``, or 0 if it is not skippable."""
    if len(header) < _HEADER_BYTES:
        return 0
    magic, size = struct.unpack_from(_HEADER_FORMAT, header)
    return _HEADER_BYTES + size if magic & ~0xF == _SKIPPABLE else 0


def dictionary_frame_length(header: bytes) -> int:
    """Return the dictionary frame length from an archive's leading bytes, or 0 if it has none."""
    return (
        skippable_frame_length(header)
        if header.startswith(_DICTIONARY_FRAME.to_bytes(4, "little"))
        else 0
    )


def read_records(archive: bytes, max_record_bytes: int) -> Iterator[WarcRecord]:
    """Yield every record in an archive, resuming at the next frame after a decompression error."""
    try:
        decompressor, offset = _init_decompressor(archive, max_record_bytes)
    except (InvalidRecordError, zstandard.ZstdError) as error:
        yield WarcRecord(0, len(archive), error=f"unusable dictionary: {error}")
        return

    while offset < len(archive):
        end = None
        try:
            if (end := _find_skippable_frame_end(archive, offset)) is None:
                content, end = _decompress_frame(
                    decompressor, archive, offset, max_record_bytes
                )
                yield WarcRecord(offset, end - offset, *parse_record(content))
        except (InvalidRecordError, zstandard.ZstdError) as error:
            if end is None:
                next_offset = archive.find(FRAME_MAGIC, offset + 1)
                end = next_offset if next_offset >= 0 else len(archive)
            yield WarcRecord(offset, end - offset, error=str(error))
        offset = end


def parse_record(content: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    """Validate a record and return its WARC headers, HTTP headers (if any) and payload."""
    raw_header, separator, rest = content.partition(_BLANK_LINE)
    if not separator:
        raise InvalidRecordError("the header does not end")
    headers = _parse_header_fields(raw_header.decode(errors="replace"))
    block = rest.removesuffix(_BLANK_LINE)
    declared_length = headers["content-length"]
    if len(block) == len(rest) or declared_length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise InvalidRecordError(
            f"Content-Length is {declared_length}, but {len(rest)} bytes follow the header"
        )

    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _check_digest(headers, "warc-block-digest", block)
    is_partial = {"warc-truncated", "warc-segment-number"} & headers.keys()
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, http_head, payload


def _parse_header_fields(raw_header: str) -> dict[str, str]:
    """Parse headers, lowercasing names, unfolding lines and joining repeated fields with commas."""
    version, *lines = (
        raw_header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if version not in _VERSIONS:
        raise InvalidRecordError(f"unknown version {version[:20]!r}")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise InvalidRecordError(f"malformed header line {line[:40]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise InvalidRecordError(f"missing {', '.join(missing)}")
    return headers


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (base32_digest.rstrip("="), digest.hex()):
            raise InvalidRecordError(f"{field} does not match")


def _init_decompressor(
    archive: bytes, max_bytes: int
) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor using the archive's dictionary (if any) and the first record's offset."""
    if not dictionary_frame_length(archive):
        return zstandard.ZstdDecompressor(), 0
    end = _find_skippable_frame_end(archive, 0)
    dictionary = archive[_HEADER_BYTES:end]
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, 0, max_bytes
        )
    if not dictionary.startswith(_DICTIONARY_MAGIC):
        raise InvalidRecordError("it is not in Zstandard's format")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)), end


def _find_skippable_frame_end(archive: bytes, offset: int) -> int | None:
    """Return the end offset of the frame at ``offset``, or None if it is not skippable."""
    length = skippable_frame_length(archive[offset : offset + _HEADER_BYTES])
    if offset + max(length, _HEADER_BYTES) > len(archive):
        raise InvalidRecordError("the file ends inside a frame")
    return offset + length if length else None


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: bytes,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        chunk = archive[offset : offset + _FEED_BYTES]
        if not chunk:
            raise InvalidRecordError("the file ends inside a frame")
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise InvalidRecordError(f"the frame holds over {max_bytes} bytes")
    return bytes(content), offset - len(stream.unused_data)
