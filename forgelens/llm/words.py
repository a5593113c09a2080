"""Vectorised word tokenization and n-gram hashing."""

from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from forgelens.llm.arrays import (
    to_arrow_strings,
    flat_bytes,
    lengths_to_offsets,
    to_bytes_list,
    offsets_to_row_indices,
)

# Token separators: either ASCII whitespace or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()
_SPARK_HASH_SEED = 42
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The dictionary-encoded words of a batch of UTF-8 texts, in order, with ASCII lowercased.

    ``distinct`` holds the unique words, and ``codes`` holds each word's index into ``distinct``.
    ``offsets`` holds the index of each text's first word, and ``starts`` each word's byte offset.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, text_offsets = flat_bytes(texts)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True

        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)
        word_bytes = raw.translate(_LOWER_CASE, separators)
        encoded = to_arrow_strings(
            word_bytes, lengths_to_offsets(self.lengths)
        ).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_row_indices(self.offsets)

    def ids(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return each word's vocabulary id, or -1 for out-of-vocabulary words."""
        distinct_ids = map(vocabulary.get, to_bytes_list(self.distinct), repeat(-1))
        return np.fromiter(distinct_ids, np.int32, len(self.distinct))[self.codes]

    def vocabulary(self) -> dict[bytes, int]:
        """Return a mapping from each distinct word to its code."""
        return {word: code for code, word in enumerate(to_bytes_list(self.distinct))}

    def distinct_hashes(self) -> np.ndarray:
        """Return the hash of each distinct word, matching Spark's ``xxhash64``."""
        words = to_bytes_list(self.distinct)
        hashes = map(xxhash.xxh64_intdigest, words, repeat(_SPARK_HASH_SEED))
        return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``length`` values, indexed by start position."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    hashes = np.ones(max(0, len(values) - length + 1), np.uint64)
    for offset in range(length):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
