"""Language-independent, document-level text features for quality scoring."""

import string

import numpy as np
import pyarrow as pa

from forgelens.llm import arrays
from forgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Byte classes whose frequencies are measured. All other bytes are lowercase letters or non-ASCII.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "\"'():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "".join(chr(code) for code in [*range(32), 127] if chr(code) not in "\t\r\n"),
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

_SHORT_WORD, _LONG_WORD = 3, 20

# Smoothing terms added to the denominators, so that short texts do not produce extreme ratios.
_EXTRA_BYTES, _EXTRA_WORDS = 30, 5

NUM_STATISTICS = len(_BYTE_CLASSES) + 8


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text of byte class, word length, repetition and word count features."""
    data, offsets = arrays.flat_bytes(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        _count_flags_per_row(class_ids == class_id, offsets)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]

    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    text_indices = words.texts()
    is_short = words.lengths <= _SHORT_WORD
    prev_indices = _previous_occurrences(text_indices, words.codes)
    is_repeated = prev_indices >= 0
    word_counts = [
        _count_flags_per_row(is_short, words.offsets),
        _count_flags_per_row(words.lengths >= _LONG_WORD, words.offsets),
        _count_flags_per_row(is_repeated, words.offsets),
        _count_flags_per_row(is_repeated & is_short, words.offsets),
        _count_flags_per_row(
            is_repeated & (prev_indices == np.arange(len(prev_indices)) - 1),
            words.offsets,
        ),
        _count_flags_per_row(_is_repeated_bigram(prev_indices), words.offsets),
        _count_flags_per_row(~is_short & ~is_repeated, words.offsets),
    ]
    ratios = [count / (np.diff(offsets) + _EXTRA_BYTES) for count in class_counts]
    ratios += [count / (words.counts() + _EXTRA_WORDS) for count in word_counts]
    return np.column_stack([*np.sqrt(ratios), np.log1p(words.counts()) / 10])


def _count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _previous_occurrences(text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the index of each word's previous occurrence in the same text, or -1."""
    order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    prev_indices = np.empty(len(codes), np.int64)
    prev_indices[order] = np.where(
        arrays.key_change_mask(codes[order], text_indices[order]), -1, np.roll(order, 1)
    )
    return prev_indices


def _is_repeated_bigram(prev_indices: np.ndarray) -> np.ndarray:
    """Return whether each word follows the same word as at its previous occurrence."""
    shifted = np.roll(prev_indices, 1)
    return (shifted >= 0) & (prev_indices == shifted + 1)
