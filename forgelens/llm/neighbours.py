"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each block pair is processed by one
task. Within each tile, an int8 matrix product approximates the distances with a bounded error. Only
pairs that these bounds cannot prune are rescored on the original vectors, so the result is exact.
Heaps track each query's top k within a task and merge the results across tasks.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2_048
_MAX_BATCH_VALUES = 1 << 21

# Up to this many dimensions, float32 represents an int8 dot product exactly.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

# Allows for floating-point error in the bounds themselves, relative to the vector norms.
_TOLERANCE = 1e-6

_NEIGHBOUR_TYPE = pa.struct({"distance": pa.float64(), "vec_id": pa.int64()})
_RANKED_NEIGHBOUR_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "distance": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 1 << 22
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id, rank, vec_id, distance``.

    Both inputs need ``vec_id, embedding`` columns. Distances are Euclidean, in double precision,
    with ties broken by the smaller id. A query never matches its own id, and gets all other
    candidates if there are fewer than ``k``. Each block holds about ``block_values`` values.
    Nothing is broadcast, so both inputs may be large.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. If either input is empty, so is the result. Other
    columns are ignored.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    # Each query also needs memory for its heap, where one entry costs as much as 16 values.
    num_query_blocks = _block_count(queries, block_values, 16 * k)
    num_candidate_blocks = max(
        _block_count(candidates, block_values, 1), parallelism // num_query_blocks
    )

    group_keys = ["query_block", "candidate_block", "dimensions"]
    left = _replicate_to_block_pairs(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = _replicate_to_block_pairs(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    block_pairs = left.groupBy(*group_keys).cogroup(right.groupBy(*group_keys))
    partial_top_k = block_pairs.applyInArrow(
        lambda query_block, candidate_block: _search_blocks(
            query_block, candidate_block, k
        ),
        "query_id long, found array<struct<distance: double, vec_id: long>>",
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge(batches, k),
        "query_id long, rank int, vec_id long, distance double",
    )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``, with L2 norms of the approximation and error."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Quantise each vector to 255 symmetric levels, scaled by its largest absolute value."""
        scales = (np.abs(vectors).max(axis=1) / 127).clip(min=np.finfo(float).tiny)
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        return cls(
            codes, scales, _l2_norms(dequantised), _l2_norms(vectors - dequantised)
        )

    def distance_bounds(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise distances, by the triangle inequality."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        dot_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        squared_distances = np.add.outer(self.lengths**2, other.lengths**2)
        squared_distances -= 2 * np.outer(self.scales, other.scales) * dot_products
        distances = np.sqrt(squared_distances.clip(min=0))
        margins = np.add.outer(
            *(side.errors + _TOLERANCE * side.lengths for side in (self, other))
        )
        return distances - margins, distances + margins


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return vectors.filter(F.isnotnull("vec_id") & is_finite & is_non_zero)


def _block_count(vectors: DataFrame, block_values: int, overhead_per_row: int) -> int:
    (total_values,) = vectors.agg(F.sum(F.size("embedding") + overhead_per_row)).first()
    return math.ceil((total_values or 1) / block_values)


def _replicate_to_block_pairs(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Deduplicate by id, hash each vector to a block, and copy it per block of the other side."""
    deduplicated = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int").alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
        F.size("embedding").alias("dimensions"),
    )


def _search_blocks(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates within one block pair, nearest first."""
    query_ids, heaps = np.empty(0, np.int64), []
    if query_block.num_rows and candidate_block.num_rows:
        (query_ids, queries), (candidate_ids, candidates) = _to_ids_and_matrix(
            query_block
        ), _to_ids_and_matrix(candidate_block)
        heaps = [[] for _ in query_ids]
        for col_slice in _iter_slices(len(candidate_ids), _TILE_CANDIDATES):
            # Mean-centring gives tightly clustered vectors a finer quantisation step.
            centroid = candidates[col_slice].mean(axis=0)
            quantised = QuantisedVectors.of(candidates[col_slice] - centroid)
            for row_slice in _iter_slices(len(query_ids), _TILE_QUERIES):
                bounds = QuantisedVectors.of(
                    queries[row_slice] - centroid
                ).distance_bounds(quantised)
                is_self_match = query_ids[row_slice, None] == candidate_ids[col_slice]
                rows, columns = _prune_candidates(
                    *bounds, is_self_match, heaps[row_slice], k
                )
                rows = rows + row_slice.start
                columns = columns + col_slice.start
                _update_top_k(
                    heaps,
                    rows,
                    candidate_ids[columns],
                    _distances(queries, rows, candidates, columns),
                    k,
                )
    neighbours = [
        sorted((-distance, -vec_id) for distance, vec_id in heap) for heap in heaps
    ]
    return pa.table(
        {
            "query_id": query_ids,
            "found": pa.array(neighbours, pa.list_(_NEIGHBOUR_TYPE)),
        }
    )


def _prune_candidates(
    lower: np.ndarray,
    upper: np.ndarray,
    is_self_match: np.ndarray,
    heaps: list[list],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs in a tile that could still be in the top ``k``."""
    thresholds = np.array(
        [-heap[0][0] if len(heap) == k else math.inf for heap in heaps]
    )
    if upper.shape[1] >= k:
        upper[is_self_match] = math.inf
        thresholds = np.minimum(
            thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1]
        )
    return np.nonzero(~(lower > thresholds[:, None]) & ~is_self_match)


def _distances(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    for chunk in _iter_slices(len(rows), max(1, _MAX_BATCH_VALUES // queries.shape[1])):
        distances[chunk] = _l2_norms(queries[rows[chunk]] - candidates[columns[chunk]])
    return distances


def _update_top_k(
    heaps: list[list],
    rows: np.ndarray,
    candidate_ids: np.ndarray,
    distances: np.ndarray,
    k: int,
) -> None:
    """Update the heaps, negating entries to keep the farthest on top. ``rows`` must be sorted."""
    order = np.lexsort((candidate_ids, distances, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    fields = (values[order].tolist() for values in (rows, distances, candidate_ids))
    for row, distance, vec_id in zip(*fields, strict=True):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (-distance, -vec_id))


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge partial results into each query's top ``k``. A query's rows must be contiguous."""
    neighbour_lists = chain.from_iterable(map(_iter_neighbour_lists, batches))
    ranked = (
        (query_id, rank, vec_id, distance)
        for query_id, group in groupby(neighbour_lists, itemgetter(0))
        for rank, (distance, vec_id) in enumerate(
            heapq.nsmallest(
                k, chain.from_iterable(neighbours for _, neighbours in group)
            ),
            1,
        )
    )
    while rows := list(islice(ranked, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _RANKED_NEIGHBOUR_TYPE))


def _iter_neighbour_lists(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    fields = (field.to_numpy().tolist() for field in batch["found"].flatten().flatten())
    pairs = list(zip(*fields, strict=True))
    offsets = arrays.lengths_to_offsets(
        batch["found"].value_lengths().to_numpy()
    ).tolist()
    for row, query_id in enumerate(batch["query_id"].to_pylist()):
        yield query_id, pairs[offsets[row] : offsets[row + 1]]


def _to_ids_and_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, _ = arrays.flat_values(vectors["embedding"].combine_chunks())
    return vectors["vec_id"].to_numpy(), values.astype(float).reshape(
        vectors.num_rows, -1
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))
