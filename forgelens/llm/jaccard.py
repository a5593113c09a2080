"""Exact Jaccard similarity join on word shingles, using blocked sparse matrix multiplication.

With documents as rows and shingles as columns, multiplying the matrix by its transpose gives the
overlap of every pair. Bounds derived from the set sizes prune most of that computation:

1. Identical sets are deduplicated, and rows with too few shared shingles are dropped.
2. Rows that are likely to overlap are assigned to the same bounded-size block.
3. Prefix filtering: two blocks form a tile only if they share a shingle early enough in ascending
   frequency order for rows of their sizes to still reach the threshold.
4. In a cluster of near-duplicates, rows close to the centre are guaranteed to match each other,
   so their products are skipped.

Instead of pairs, a tile returns only each row's link count and one row that it is connected to.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.graph.components import label_components
from forgelens.llm import arrays, blocking, incidence
from forgelens.llm.columns import utf8
from forgelens.llm.steps import broadcast_if_small, find_duplicate_groups, saved_steps
from forgelens.llm.tile_product import (
    SparseBlock,
    find_connected_components,
    overlap_counts,
)
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch, materialize


def jaccard_components(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows into connected components by Jaccard similarity.

    Returns one row of ``doc_id, n_shingles, component_id, n_links`` per id.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_size`` words, or a single shingle if it has fewer words. Shingles
    are compared by 64-bit hash. Two documents are linked if their Jaccard similarity is at least
    ``threshold_pct`` percent. ``component_id`` is the smallest id in the component, and ``n_links``
    counts all linked documents, including exact duplicates. The cost is linear in the number of
    exact and highly similar duplicates. Less similar variants of a text are compared in tiles of
    blocks, each block holding ``block_rows`` rows or up to four times as many.

    Null texts and texts without words have an empty set and no links. Rows with a null id are
    ignored. For duplicate ids, the text with the smallest hash is used. Other columns are ignored.
    """
    with saved_steps(docs.sparkSession) as scratch:
        components = _compute_components(
            docs, shingle_size, threshold_pct, block_rows, scratch
        )
        return materialize(
            components.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_rows: int = 256,
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` component.

    All columns are preserved. Rows with a null id or no words are kept. At most one row is kept
    for each duplicate id.
    """
    with saved_steps(docs.sparkSession) as scratch:
        components = _compute_components(
            docs, shingle_size, threshold_pct, block_rows, scratch
        )
        is_canonical = F.col("doc_id") == F.col("component_id")
        affected = components.filter(~is_canonical | F.col("is_repeated"))
        affected = materialize(
            affected.select("doc_id", "text_hash", is_canonical.alias("stays"))
        )
    unaffected = docs.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected.filter("stays")
    if duplicate_ids.isEmpty():
        return unaffected.select(docs["*"])
    text_hash = F.xxhash64(utf8("text")).alias("text_hash")
    rows = docs.select("doc_id", text_hash, F.struct("*").alias("row"))
    matched = rows.join(
        broadcast_if_small(duplicate_ids), ["doc_id", "text_hash"], "left_semi"
    )
    deduplicated = matched.groupBy("doc_id").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unaffected.select(docs["*"]).union(deduplicated.select("row.*"))


def _compute_components(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    if shingle_size < 1 or not 1 <= threshold_pct <= 100:
        raise ValueError(
            "The width must be positive, and the percentage between 1 and 100."
        )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")
    )
    texts = texts.filter(F.isnotnull("doc_id"))
    summaries = _summarise_sets(texts, shingle_size, scratch)
    candidates = scratch.save(
        _filter_candidate_docs(texts, summaries, shingle_size, threshold_pct)
    )
    candidate_texts = texts.withColumn("text_hash", F.xxhash64("text")).join(
        broadcast_if_small(candidates), ["doc_id", "text_hash"], "left_semi"
    )
    candidate_texts = candidate_texts.select("doc_id", "text").dropDuplicates(
        ["doc_id"]
    )
    matrix = scratch.save(
        incidence.build_shared_shingle_matrix(
            candidate_texts,
            shingle_size,
            _count_entries(candidates),
            threshold_pct,
            scratch,
        )
    )
    copy_counts = broadcast_if_small(candidates.select("doc_id", "copies"))
    edges = _find_similarity_edges(
        matrix, copy_counts, threshold_pct, block_rows, scratch
    )
    return lookup_join(
        summaries, _label_set_components(edges, scratch), ["first_id"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "text_hash",
        "is_repeated",
    )


def _summarise_sets(texts: DataFrame, shingle_size: int, scratch: Scratch) -> DataFrame:
    """Return each id's set ``size``, and the ``first_id`` and number of ``copies`` of that set."""
    summary = incidence.shingle_set_summary("text", shingle_size).alias("set")
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), summary)
    deduplicated = rows.groupBy("doc_id").agg(
        F.min(F.struct("text_hash", "set.size", "set.digest")).alias("least"),
        (F.count("*") > 1).alias("is_repeated"),
    )
    summaries = scratch.save(deduplicated.select("doc_id", "least.*", "is_repeated"))
    duplicate_groups = find_duplicate_groups(
        summaries.filter(F.col("size") > 0), "doc_id", "digest"
    ).drop("digest")
    joined = (
        summaries.drop("digest")
        .join(duplicate_groups, "doc_id", "left")
        .fillna({"copies": 1})
    )
    return scratch.save(joined.withColumn("first_id", F.coalesce("first_id", "doc_id")))


def _filter_candidate_docs(
    texts: DataFrame, summaries: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return the first document of each distinct set, unless it has too few shared shingles."""
    unshared_counts = incidence.count_unshared_shingles(
        texts, shingle_size, _count_entries(summaries)
    )
    representatives = summaries.filter(
        (F.col("doc_id") == F.col("first_id")) & (F.col("size") > 0)
    )
    shared_count = F.col("size") - F.coalesce("private", F.lit(0))
    is_candidate = F.col("is_repeated") | (
        100 * shared_count >= threshold_pct * F.col("size")
    )
    candidates = representatives.join(unshared_counts, "doc_id", "left").filter(
        is_candidate
    )
    return candidates.select("doc_id", "text_hash", "size", "copies")


def _count_entries(summaries: DataFrame) -> int:
    return summaries.agg(F.sum("size")).first()[0] or 0


def _find_similarity_edges(
    matrix: DataFrame,
    copy_counts: DataFrame,
    threshold_pct: int,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each row's ``links`` count and component root (``leader``) per tile and clique."""
    cliques = blocking.find_cliques(matrix, threshold_pct, block_rows, scratch)
    matrix = blocking.assign_blocks(matrix, cliques, block_rows, scratch)
    tiles = blocking.tiles(
        matrix.join(copy_counts, "doc_id"),
        blocking.find_candidate_block_pairs(matrix, threshold_pct),
    )
    tile_edges = tiles.mapInArrow(
        lambda batches: _multiply_tiles(batches, threshold_pct),
        "first_id long, leader long, links long",
    )
    members = cliques.join(copy_counts, "doc_id")
    totals = members.groupBy("anchor").agg(F.min("doc_id"), F.sum("copies"))
    clique_edges = lookup_join(
        members, totals.toDF("anchor", "leader", "total"), ["anchor"]
    )
    return scratch.save(
        tile_edges.union(clique_edges.selectExpr("doc_id", "leader", "total - copies"))
    )


def _multiply_tiles(
    tiles: Iterator[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    for batch in tiles:
        *fields, shingles = batch["members"].flatten().flatten()
        ids, sizes, copy_counts, is_left, is_right = map(np.asarray, fields)
        root_ids = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for start, end in pairwise(
            arrays.lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            tile = slice(start, end)
            pairs = _links(
                shingles[tile],
                sizes[tile],
                is_left[tile],
                is_right[tile],
                threshold_pct,
            )
            root_ids[tile] = ids[tile][find_connected_components(end - start, *pairs)]
            for src, dst in (pairs, pairs[::-1]):
                np.add.at(link_counts[tile], src, copy_counts[tile][dst])
        edges = pa.record_batch(
            {"first_id": ids, "leader": root_ids, "links": link_counts}
        )
        yield edges.filter(link_counts > 0)


def _links(
    shingles: pa.Array,
    sizes: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in a tile that meet the Jaccard threshold, listing each pair once."""
    encoded = shingles.flatten().dictionary_encode()
    col_idx = encoded.indices.to_numpy()
    lengths = shingles.value_lengths().to_numpy()

    def build_block(mask: np.ndarray) -> SparseBlock:
        row_idx = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(lengths[mask])
        )
        return SparseBlock(int(mask.sum()), row_idx, col_idx[np.repeat(mask, lengths)])

    overlaps = overlap_counts(
        build_block(is_left), build_block(is_right), len(encoded.dictionary)
    )
    union_sizes = np.add.outer(sizes[is_left], sizes[is_right]) - overlaps
    is_match = 100 * overlaps >= threshold_pct * union_sizes
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if is_left.all() else is_match
    )
    return np.flatnonzero(is_left)[left_idx], np.flatnonzero(is_right)[right_idx]


def _label_set_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component_id`` and total ``links`` to other sets for each linked ``first_id``."""
    labels = label_components(edges.select("first_id", "leader"), scratch)
    labels = scratch.save(labels.toDF("first_id", "label"))
    component_ids = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    link_counts = edges.groupBy("first_id").agg(F.sum("links").alias("links"))
    return (
        lookup_join(labels, component_ids, ["label"])
        .drop("label")
        .join(link_counts, "first_id")
    )
