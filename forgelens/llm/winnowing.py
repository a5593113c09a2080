"""Compute winnowing fingerprints and use them to join a corpus to a benchmark of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import iter_text_chunks
from forgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, rolling_hashes
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# Size of the bitmap sent to every task: bits per benchmark window, capped at 16 MiB in total.
_BITS_PER_WINDOW, _MOST_BITS = 256, 1 << 27


def winnow(
    tokens: np.ndarray, text_ids: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, taking each window's leftmost minimum k-gram hash.

    ``text_ids`` maps each token to its text; windows never cross text boundaries.
    """
    _, positions, hashes = _select_min_kgrams(tokens, text_ids, window, gram)
    is_new = arrays.key_change_mask(positions)
    return positions[is_new], hashes[is_new]


def find_matching_shards(
    texts: DataFrame, items: DataFrame, window: int, gram: int, scratch: Scratch
) -> DataFrame:
    """Return the distinct pairs of text ``key`` and item ``shard`` that share a token window.

    A bitmap of the item fingerprints filters out most text fingerprints before any shuffle. The
    rest are expanded to their full windows and joined on the window hash, so a common k-gram alone
    does not produce a match. Hash collisions can cause false positives but never false negatives.
    """

    def hash_item_windows(batches: Batches) -> Batches:
        for batch, tokens, text_ids in _tokenize_batches(batches):
            lengths = np.minimum(np.bincount(text_ids), window)[text_ids]
            for length in np.unique(lengths).tolist():
                item_tokens = tokens[lengths == length]
                item_ids = text_ids[lengths == length]
                starts, _, hashes = _select_min_kgrams(
                    item_tokens, item_ids, length, min(gram, length)
                )
                columns = {
                    "shard": batch["shard"].take(item_ids[starts]),
                    "length": np.full(len(starts), length),
                    "fingerprint": hashes,
                    "run": rolling_hashes(item_tokens, length)[starts],
                }
                yield pa.record_batch(columns)

    schema = "shard long, length long, fingerprint long, run long"
    item_windows, (num_windows, window_lengths) = scratch.save_and_measure(
        items.mapInArrow(hash_item_windows, schema),
        F.count("*"),
        F.collect_set("length"),
    )
    bitmap = _build_fingerprint_bitmap(
        item_windows, min(_BITS_PER_WINDOW * (num_windows + 1), _MOST_BITS)
    )

    def find_candidate_windows(batches: Batches) -> Batches:
        for batch, tokens, text_ids in _tokenize_batches(batches):
            for length in window_lengths:
                starts, _, hashes = _select_min_kgrams(
                    tokens, text_ids, length, min(gram, length)
                )
                cell_indices, bit_offsets = np.divmod(hashes % (64 * len(bitmap)), 64)
                starts = starts[bitmap[cell_indices] >> bit_offsets & 1 == 1]
                keys = batch["key"].to_numpy()[text_ids[starts]]
                window_hashes = rolling_hashes(tokens, length)[starts]
                order = np.lexsort((keys, window_hashes))
                order = order[arrays.key_change_mask(keys[order], window_hashes[order])]
                yield pa.record_batch({"key": keys[order], "run": window_hashes[order]})

    candidates = texts.mapInArrow(find_candidate_windows, "key long, run long")
    matches = lookup_join(
        candidates, item_windows.select("run", "shard").distinct(), ["run"]
    )
    return matches.select("key", "shard").distinct()


def _select_min_kgrams(
    tokens: np.ndarray, text_ids: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start and the position and value of its leftmost minimum k-gram hash."""
    hashes = rolling_hashes(tokens, gram)
    num_windows = max(0, len(tokens) - window + 1)
    min_hashes = hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, window - gram + 1):
        candidates = hashes[offset : offset + num_windows]
        np.maximum(min_offsets, (candidates < min_hashes) * offset, out=min_offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(text_ids[:num_windows] == text_ids[window - 1 :])
    return starts, starts + min_offsets[starts], min_hashes[starts]


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows along with the hash and row index of each token."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk], NOT_ALPHANUMERIC)
            yield batch[chunk], words.distinct_hashes()[words.codes], words.texts()


def _build_fingerprint_bitmap(windows: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitmap of ``num_bits`` bits, packed as int64, with each ``fingerprint``'s bit set."""
    slots = windows.select(F.pmod("fingerprint", F.lit(num_bits)).alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    cells = slots.groupBy(F.expr("slot DIV 64").alias("cell")).agg(bits).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap
