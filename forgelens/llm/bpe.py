"""Byte-level BPE encoding and decoding using a tiktoken-format rank file."""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import apply_text_udf, expand_struct
from forgelens.llm.pretokenize import PreTokenizer

Ranks = Mapping[bytes, int]

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32
_DECODE_BATCH_TOKENS = 1 << 19


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


def encode(
    docs: DataFrame, ranks: Ranks, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and the tokens' starting byte ``offsets``.

    Special tokens are treated as ordinary text. Null or empty text yields no tokens, and invalid
    UTF-8 is encoded as U+FFFD. Rows are encoded independently, including duplicates, with no
    shuffle. Empty input gives empty output. Existing columns are preserved unless an output column
    has the same name.

    With ``round_trip``, also add the bytes ``decoded`` from the ids. This uses one Python worker
    per task, whereas a separate ``decode`` call would start a second.
    """
    encoder = _Encoder(ranks)
    result_type = "token_ids array<int>, offsets array<int>"
    encode_fn = encoder.encode
    if round_trip:
        encode_fn = encoder.round_trip
        result_type = f"{result_type}, decoded binary"
    return expand_struct(
        docs, apply_text_udf(encode_fn, F.make_valid_utf8(text_col), result_type)
    )


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; an unknown id raises an error."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _tokens_by_id(ranks)
        for batch in batches:
            token_counts = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in arrays.bounded_slices(token_counts, _DECODE_BATCH_TOKENS):
                yield _concat_tokens(batch[chunk], vocabulary)

    return decode_batches(token_ids)


def decode_span(start: Column, end: Column, ranks: Ranks) -> Column:
    """Decode the tokens in the output of ``encode`` that start in byte range ``[start, end)``."""
    num_before = F.size(F.filter("offsets", lambda offset: offset < start))
    num_in_span = F.size(
        F.filter("offsets", lambda offset: (offset >= start) & (offset < end))
    )
    return decode(F.slice("token_ids", num_before + 1, num_in_span), ranks)


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode one piece to token ids by repeatedly merging the lowest-ranked adjacent pair.

    Ties go to the leftmost pair, and merging stops when no pair has a rank. Candidate merges are
    kept in a heap, so this scales to pieces of a million bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list of segments, indexed by start byte. An end of 0 marks a segment merged away.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    merge_heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _Encoder:
    """Encodes chunks of texts. Each task has its own copy, and therefore its own piece cache."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._tokens = _tokens_by_id(ranks)
        self._token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._finder = PreTokenizer()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = arrays.flat_bytes(texts)
        piece_offsets = np.append(
            self._finder.piece_starts(data, text_offsets), len(data)
        )
        pieces = arrays.to_arrow_strings(data, piece_offsets).dictionary_encode()
        get_cached = self._cache.get
        unique_pieces = arrays.to_bytes_list(pieces.dictionary)
        packed_ids = pa.array(
            [get_cached(piece) or self._merge(piece) for piece in unique_pieces],
            pa.binary(),
        )
        ids = arrays.flat_bytes(packed_ids.take(pieces.indices))[0].view(np.int32)

        token_starts = arrays.lengths_to_offsets(self._token_lengths[ids])
        list_offsets = np.searchsorted(token_starts, text_offsets)
        token_starts = token_starts[:-1] - np.repeat(
            text_offsets[:-1], np.diff(list_offsets)
        )
        return arrays.structs(
            token_ids=arrays.lists(ids, list_offsets),
            offsets=arrays.lists(token_starts.astype(np.int32), list_offsets),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode(texts).flatten()
        return arrays.structs(
            token_ids=ids, offsets=offsets, decoded=_concat_tokens(ids, self._tokens)
        )

    def _merge(self, piece: bytes) -> bytes:
        """Return the piece's token ids packed as 32-bit integers, caching short pieces."""
        packed_ids = array("i", merge_pairs(piece, self._ranks)).tobytes()
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._cache[piece] = packed_ids
        return packed_ids


def _concat_tokens(id_lists: pa.Array, vocabulary: pa.Array) -> pa.Array:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("A token id is null or not in the vocabulary.")
    data, offsets = arrays.flat_bytes(tokens)
    return arrays.to_arrow_strings(data, offsets[arrays.flat_values(id_lists)[1]]).cast(
        pa.binary()
    )


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
