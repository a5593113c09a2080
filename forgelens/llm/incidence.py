"""Build the sparse document-shingle incidence matrix and compute its column sums.

Entries are shuffled as arrays, with one row per source and column block. Each source emits a
shingle at most twice, so even a shingle found in a third of all documents does not cause skew.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import CHUNK_BYTES, apply_text_udf, iter_text_chunks
from forgelens.llm.steps import get_shuffle_partitions
from forgelens.llm.words import WHITE_SPACE, TokenizedTexts, rolling_hashes
from forgelens.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

_COLUMN_BLOCK_ENTRIES = 1 << 21
_PANEL_BYTES = 4 * CHUNK_BYTES


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    A text with at least one word but fewer than ``shingle_size`` is padded to form one shingle.
    """
    words = TokenizedTexts(texts, WHITE_SPACE)
    word_counts = words.counts()
    starts = arrays.lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1], np.int64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = words.distinct_hashes()[
        words.codes
    ]

    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = rolling_hashes(padded, shingle_size)[
        arrays.concat_ranges(starts[:-1], shingle_counts)
    ]
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_idx = np.flatnonzero(
        arrays.key_change_mask(arrays.offsets_to_row_indices(offsets), hashes)
    )
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


def shingle_set_summary(text: Column | str, shingle_size: int) -> Column:
    """Return a struct column with the ``size`` and 128-bit ``digest`` of a text's shingle set."""

    def summarise(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        return arrays.structs(
            size=np.diff(offsets), digest=pa.array(digests, pa.binary())
        )

    return apply_text_udf(summarise, text, "size long, digest binary")


def count_unshared_shingles(
    texts: DataFrame, shingle_size: int, num_entries: int
) -> DataFrame:
    """Count the shingles unique to each ``doc_id, text`` row, returned as ``private``.

    The count is a lower bound: only 32 bits of each hash are shuffled to its column block, so
    colliding shingles are treated as shared.
    """
    num_blocks = _num_column_blocks(texts, num_entries)

    def emit_shingles(batches: Batches) -> Batches:
        emitted_twice = np.empty(0, np.int64)
        for ids, hashes, offsets in _iter_shingle_set_chunks(
            batches, shingle_size, CHUNK_BYTES
        ):
            order = np.argsort(hashes)
            hashes = hashes[order]
            doc_ids = np.repeat(ids, np.diff(offsets))[order]
            emit_mask = arrays.find(emitted_twice, hashes) < 0
            emit_mask[2:] &= hashes[2:] != hashes[:-2]
            emitted_twice = np.unique(hashes[~emit_mask])
            hashes = hashes[emit_mask]
            doc_ids = doc_ids[emit_mask]
            yield _pack_by_destination(
                _hash_to_block(hashes, num_blocks),
                key=hashes.astype(np.int32),
                doc_id=doc_ids,
            )

    def count_singletons(batches: Batches) -> Batches:
        for keys, doc_ids in _unpack_entries(batches, "key", "doc_id"):
            packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
            is_first = arrays.key_change_mask(packed_keys >> 32)
            singleton_idx = (
                packed_keys[is_first & np.append(is_first[1:], True)] & 0xFFFFFFFF
            )
            ids, counts = np.unique(doc_ids[singleton_idx], return_counts=True)
            yield _pack_by_destination(
                _hash_to_block(rolling_hashes(ids, 1), num_blocks),
                doc_id=ids,
                n=counts.astype("i4"),
            )

    def sum_counts_by_doc(batches: Batches) -> Batches:
        for doc_ids, counts in _unpack_entries(batches, "doc_id", "n"):
            ids, codes = np.unique(doc_ids, return_inverse=True)
            totals = np.bincount(codes, counts).astype(np.int64)
            yield pa.record_batch({"doc_id": ids, "private": totals})

    shuffled = _shuffle_to_blocks(
        texts.mapInArrow(emit_shingles, "to long, key array<int>, doc_id array<long>"),
        num_blocks,
    )
    partial_counts = shuffled.mapInArrow(
        count_singletons, "to long, doc_id array<long>, n array<int>"
    )
    return _shuffle_to_blocks(partial_counts, num_blocks).mapInArrow(
        sum_counts_by_doc, "doc_id long, private long"
    )


def build_shared_shingle_matrix(
    texts: DataFrame,
    shingle_size: int,
    num_entries: int,
    threshold_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Build the incidence matrix for ``doc_id, text``, dropping shingles unique to one document.

    Those shingles cannot contribute to an overlap. Each row has ``doc_id``, the full set ``size``
    and the shared ``shingles`` in ascending frequency order. Rows whose shared shingles make up
    less than ``threshold_pct`` percent of their size are dropped. Any matching document must
    contain one of the row's first ``prefix`` shingles; ``anchor`` is the smallest id among the
    documents that contain any of them.

    Rows are grouped into panels, each of which looks up its shingle counts in the column blocks.
    """
    num_blocks = _num_column_blocks(texts, num_entries)

    def build_panels(batches: Batches) -> Batches:
        for ids, hashes, offsets in _iter_shingle_set_chunks(
            batches, shingle_size, _PANEL_BYTES
        ):
            panel = np.full(len(ids), ids.min())
            shingles = arrays.lists(hashes, offsets)
            yield pa.record_batch({"panel": panel, "doc_id": ids, "shingles": shingles})

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            panel_ids = batch["panel"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(arrays.key_change_mask(panel_ids)), len(panel_ids)]
            ):
                hashes, offsets = arrays.flat_values(batch["shingles"][start:end])
                doc_ids = np.repeat(
                    batch["doc_id"][start:end].to_numpy(), np.diff(offsets)
                )
                hashes, _, counts, min_ids = _column_sums(hashes, None, doc_ids)
                sums = {"shingle": hashes, "n": counts, "first": min_ids}
                panel = np.full(len(hashes), panel_ids[start])
                yield _pack_by_destination(
                    _hash_to_block(hashes, num_blocks), **sums, panel=panel
                )

    def merge_partial_sums(batches: Batches) -> Batches:
        for hashes, counts, min_ids, panel_ids in _unpack_entries(
            batches, "shingle", "n", "first", "panel"
        ):
            _, codes, counts, min_ids = _column_sums(hashes, counts, min_ids)
            is_shared = counts[codes] > 1
            counts = counts[codes[is_shared]]
            min_ids = min_ids[codes[is_shared]]
            yield _pack_by_destination(
                panel_ids[is_shared], shingle=hashes[is_shared], n=counts, first=min_ids
            )

    sums_schema = "to long, shingle array<long>, n array<long>, first array<long>"
    rows = texts.mapInArrow(
        build_panels, "panel long, doc_id long, shingles array<long>"
    )
    rows = scratch.save(rows)
    partial_sums = rows.mapInArrow(
        compute_partial_sums, f"{sums_schema}, panel array<long>"
    )
    global_sums = _shuffle_to_blocks(partial_sums, num_blocks).mapInArrow(
        merge_partial_sums, sums_schema
    )
    cogrouped = rows.groupBy("panel").cogroup(global_sums.groupBy("to"))
    return cogrouped.applyInArrow(
        lambda panel, sums: _sort_shingles_by_frequency(panel, sums, threshold_pct),
        "doc_id long, size long, prefix long, anchor long, shingles array<long>",
    )


def _sort_shingles_by_frequency(
    panel: pa.Table, sums: pa.Table, threshold_pct: int
) -> pa.Table:
    shared_hashes, counts, min_ids = (
        _flatten_to_numpy(sums[name]) for name in ("shingle", "n", "first")
    )
    shared_hashes, unique_idx = np.unique(shared_hashes, return_index=True)
    frequency_order = np.argsort(counts[unique_idx], kind="stable")
    hashes, offsets = arrays.flat_values(panel["shingles"].combine_chunks())
    col_idx = arrays.find(shared_hashes, hashes)
    row_idx = arrays.offsets_to_row_indices(offsets)

    sizes = np.diff(offsets)
    shared_counts = np.bincount(row_idx[col_idx >= 0], minlength=len(sizes))
    prefix_lengths = shared_counts - (threshold_pct * sizes + 99) // 100 + 1
    is_candidate = prefix_lengths > 0
    keep_mask = (col_idx >= 0) & is_candidate[row_idx]
    entries = np.sort(
        row_idx[keep_mask] << 32 | np.argsort(frequency_order)[col_idx[keep_mask]]
    )
    col_idx = frequency_order[entries & 0xFFFFFFFF]
    offsets = arrays.lengths_to_offsets(shared_counts[is_candidate])
    prefix_lengths = prefix_lengths[is_candidate]
    prefix_min_ids = min_ids[unique_idx][
        col_idx[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    ]
    return pa.table(
        {
            "doc_id": panel["doc_id"].to_numpy()[is_candidate],
            "size": sizes[is_candidate],
            "prefix": prefix_lengths,
            "anchor": np.minimum.reduceat(
                prefix_min_ids, arrays.lengths_to_offsets(prefix_lengths)[:-1]
            ),
            "shingles": arrays.lists(shared_hashes[col_idx], offsets),
        }
    )


def _column_sums(
    hashes: np.ndarray, counts: np.ndarray | None, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, inverse indices, and each shingle's count and minimum doc id."""
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    min_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    return unique_hashes, codes, np.bincount(codes, counts).astype(np.int64), min_ids


def _iter_shingle_set_chunks(
    batches: Batches, shingle_size: int, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch["doc_id"][chunk].to_numpy(), *compute_shingle_sets(
                batch["text"][chunk], shingle_size
            )


def _num_column_blocks(df: DataFrame, num_entries: int) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(num_entries / _COLUMN_BLOCK_ENTRIES),
    )


def _hash_to_block(hashes: np.ndarray, num_blocks: int) -> np.ndarray:
    """Assign blocks by the upper 32 bits, leaving the lower 32 to distinguish hashes in a block."""
    return ((hashes >> 32) + (1 << 31)) * num_blocks >> 32


def _pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into list columns, with one row per destination, keyed by ``to``."""
    order = np.argsort(destinations, kind="stable")
    starts = np.flatnonzero(arrays.key_change_mask(destinations[order]))
    offsets = np.append(starts, len(order))
    packed = {
        name: arrays.lists(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"to": destinations[order[starts]], **packed})


def _shuffle_to_blocks(packed: DataFrame, num_blocks: int) -> DataFrame:
    return packed.repartitionById(num_blocks, F.col("to").cast("int"))


def _unpack_entries(batches: Batches, *column_names: str) -> Iterator[list[np.ndarray]]:
    """Yield all of a block's entries as one flat array per column, or nothing if it is empty."""
    if batch_list := list(batches):
        table = pa.Table.from_batches(batch_list)
        yield [_flatten_to_numpy(table[name]) for name in column_names]


def _flatten_to_numpy(packed: pa.ChunkedArray) -> np.ndarray:
    return packed.combine_chunks().flatten().to_numpy()
