"""Per-tile product of an incidence matrix with its transpose, and its connected components."""

from typing import NamedTuple

import numpy as np

from forgelens.llm import arrays

# If a column contributes to more than this fraction of a tile's cells, dense matrix
# multiplication is cheaper than a scatter-add.
_DENSITY_THRESHOLD = 1 / 256
_MAX_BATCH_CELLS = 1 << 21


class SparseBlock(NamedTuple):
    """Binary matrix block with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def overlap_counts(left: SparseBlock, right: SparseBlock, width: int) -> np.ndarray:
    """Count the non-zero columns shared by each pair of left and right rows."""
    left_counts, right_counts = (
        np.bincount(block.columns, minlength=width) for block in (left, right)
    )
    is_dense = (
        left_counts * right_counts > _DENSITY_THRESHOLD * left.height * right.height
    )
    overlaps = _count_sparse_overlaps(left, right, right_counts, ~is_dense)

    dense_columns = np.flatnonzero(is_dense)
    batch_size = max(1, _MAX_BATCH_CELLS // max(left.height, right.height))
    for start in range(0, len(dense_columns), batch_size):
        batch_columns = dense_columns[start : start + batch_size]
        overlaps += (
            _to_dense_panel(left, batch_columns, width)
            @ _to_dense_panel(right, batch_columns, width).T
        ).astype(np.int64)
    return overlaps


def find_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels


def _count_sparse_overlaps(
    left: SparseBlock,
    right: SparseBlock,
    right_counts: np.ndarray,
    column_mask: np.ndarray,
) -> np.ndarray:
    """Count overlaps in the selected columns, using an inverted index of the right block."""
    postings = right.rows[np.argsort(right.columns)]
    offsets = arrays.lengths_to_offsets(right_counts)
    rows = left.rows[column_mask[left.columns]]
    columns = left.columns[column_mask[left.columns]]
    overlaps = np.zeros(left.height * right.height, np.int64)
    for chunk in arrays.bounded_slices(right_counts[columns], _MAX_BATCH_CELLS):
        counts = right_counts[columns[chunk]]
        matched_rows = postings[arrays.concat_ranges(offsets[columns[chunk]], counts)]
        cell_indices = np.repeat(rows[chunk], counts) * right.height + matched_rows
        overlaps += np.bincount(cell_indices, minlength=len(overlaps))
    return overlaps.reshape(left.height, right.height)


def _to_dense_panel(block: SparseBlock, columns: np.ndarray, width: int) -> np.ndarray:
    panel_columns = np.full(width, -1)
    panel_columns[columns] = np.arange(len(columns))
    panel_columns = panel_columns[block.columns]
    panel = np.zeros((block.height, len(columns)), np.float32)
    panel[block.rows[panel_columns >= 0], panel_columns[panel_columns >= 0]] = 1
    return panel
