"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Selection
depends only on the window, so a document and a benchmark item that share a window also share its
fingerprint. Fingerprints are joined, and each hit is extended word by word in both directions.
There are no false negatives, and comparing the actual words rules out hash collisions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import apply_text_udf, iter_text_chunks, utf8, expand_struct
from forgelens.llm.steps import broadcast_if_small, saved_steps
from forgelens.llm.winnowing import find_matching_shards, winnow
from forgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from forgelens.operators.joins import lookup_join
from forgelens.scratch import Scratch, materialize

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HIT_BATCH_SIZE = 1 << 18

# Padding word ids for positions outside a document or an item. Neither matches any id on the
# other side of the comparison.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = -1, -2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Find overlaps between each document's full ``text`` and a benchmark of ``item_id, text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is any
    ``window`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``,
    the word ``spans`` covered by matching windows (``start`` inclusive, ``end`` exclusive), their
    total length ``n_hit``, and the sorted ``item_ids`` of those windows.

    The benchmark's size is computed first. If it fits in ``shard_bytes``, it is sent to every task
    and the corpus is not shuffled. Otherwise it stays on the executors in shards of that size, and
    a fingerprint join routes texts to shards, so the corpus is scanned three times regardless of
    the number of shards.

    Null or empty text, on either side, has no words and matches nothing. Duplicate item ids are
    listed once, and an item with a null id contributes spans but is not listed. Every document row
    is returned, including duplicates; with an empty benchmark, all are clean. Existing columns are
    preserved unless an output column has the same name.
    """
    if not 1 <= gram <= window:
        raise ValueError("The k-gram length must lie between 1 and the window.")
    items = benchmark.select("item_id", utf8("text").alias("text")).distinct()
    (total_bytes,) = items.agg(F.sum(F.length("text") + 16)).first()
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    if num_shards == 1:
        annotated = expand_struct(docs, _search_benchmark(items, window, gram))
    else:
        annotated = _search_in_shards(
            docs, items, num_shards, shard_bytes, window, gram
        )
    span_lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    n_hit = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return annotated.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input schema."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, **options)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _search_benchmark(items: DataFrame, window: int, gram: int) -> Column:
    index = _BenchmarkIndex(items.toArrow(), window, gram)
    return apply_text_udf(index.search, "text", _findings_type(items))


def _findings_type(items: DataFrame) -> str:
    id_type = items.schema["item_id"].dataType.simpleString()
    return f"n_words long, spans {_SPANS_TYPE}, item_ids array<{id_type}>"


def _search_in_shards(
    docs: DataFrame,
    items: DataFrame,
    num_shards: int,
    shard_bytes: int,
    window: int,
    gram: int,
) -> DataFrame:
    """Search a sharded benchmark, keyed by text digest since ids may be missing or duplicated."""
    digest = F.sha2(utf8("text"), 256)
    texts = docs.select(utf8("text").alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    with saved_steps(docs.sparkSession) as scratch:
        sharded_items = scratch.save(items.withColumn("shard", shard_id))
        routes = scratch.save(
            find_matching_shards(texts, sharded_items, window, gram, scratch)
        )
        candidates = lookup_join(texts, broadcast_if_small(routes), ["key"]).distinct()
        candidates = scratch.save(candidates.withColumn("digest", digest))
        shard_results = _search_candidates(
            candidates, sharded_items, 4 * shard_bytes, window, gram, scratch
        )
        spans = _merge_spans(F.array_sort(F.flatten(F.collect_list("spans"))))
        item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids"))))
        merged = shard_results.groupBy("digest").agg(
            spans.alias("spans"), item_ids.alias("item_ids")
        )
        hits = materialize(merged)

    defaults = expand_struct(docs, _search_benchmark(items.limit(0), window, gram))
    result_cols = [
        F.coalesce(hits[name], defaults[name]).alias(name)
        for name in ("spans", "item_ids")
    ]
    joined = defaults.join(hits, digest == hits["digest"], "left").select(
        defaults["*"], *result_cols
    )
    return joined.drop(defaults["spans"], defaults["item_ids"])


def _search_candidates(
    candidates: DataFrame,
    items: DataFrame,
    partition_bytes: int,
    window: int,
    gram: int,
    scratch: Scratch,
) -> DataFrame:
    """Search each candidate text for the items in its shard.

    To handle skew, a hot shard's texts are salted into partitions and its items replicated to each.
    """

    def search_partition(texts: pa.Table, shard_items: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({})
        index = _BenchmarkIndex(shard_items, window, gram)
        text_array = texts["text"].combine_chunks()
        results = pa.chunked_array(
            [index.search(text_array[chunk]) for chunk in iter_text_chunks(text_array)]
        )
        return pa.Table.from_struct_array(results).append_column(
            "digest", texts["digest"]
        )

    num_parts = F.ceil(F.sum(F.length("text") + 16) / partition_bytes).alias("parts")
    part_counts = broadcast_if_small(
        scratch.save(candidates.groupBy("shard").agg(num_parts))
    )
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    salted_texts = (
        candidates.join(part_counts, "shard")
        .withColumn("part", F.pmod("key", "parts"))
        .drop("parts")
    )
    replicated_items = (
        items.join(part_counts, "shard").withColumn("part", part_ids).drop("parts")
    )
    cogrouped = salted_texts.groupBy("shard", "part").cogroup(
        replicated_items.groupBy("shard", "part")
    )
    return cogrouped.applyInArrow(
        search_partition, f"{_findings_type(items)}, digest string"
    )


def _merge_spans(sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_or_append)


class _BenchmarkIndex:
    """Fingerprint index over benchmark items, with one table per distinct window length."""

    def __init__(self, items: pa.Table, window: int, gram: int):
        items = items.sort_by("item_id")
        ids = items["item_id"].combine_chunks().dictionary_encode()
        words = TokenizedTexts(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._item_ids = ids.dictionary
        self._id_codes = ids.indices.fill_null(-1).to_numpy()
        self._vocabulary = words.vocabulary()
        item_indices = words.texts()
        window_sizes = np.minimum(words.counts(), window)[item_indices]
        self._tables = [
            _FingerprintTable(
                words.codes[window_sizes == n],
                item_indices[window_sizes == n],
                n,
                min(gram, n),
            )
            for n in np.unique(window_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        tokens = words.ids(self._vocabulary)
        text_indices = words.texts()
        covered = np.zeros(len(tokens), bool)
        stride = len(self._item_ids) + 1
        text_item_pairs = [np.empty(0, np.int64)]
        for table in self._tables:
            for starts, lengths, item_indices in table.shared_runs(
                tokens, text_indices
            ):
                covered[arrays.concat_ranges(starts, lengths)] = True
                id_codes = self._id_codes[item_indices]
                text_item_pairs.append(
                    np.unique((text_indices[starts] * stride + id_codes)[id_codes >= 0])
                )
        matched_text_indices, id_codes = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), stride
        )

        boundaries = np.append(
            np.flatnonzero(arrays.key_change_mask(covered, text_indices)), len(tokens)
        )
        is_span = covered[boundaries[:-1]]
        starts = boundaries[:-1][is_span]
        ends = boundaries[1:][is_span]
        text_starts = words.offsets[text_indices[starts]]
        spans = arrays.structs(start=starts - text_starts, end=ends - text_starts)
        item_offsets = np.searchsorted(matched_text_indices, np.arange(len(texts) + 1))
        return arrays.structs(
            n_words=words.counts(),
            spans=arrays.lists(spans, np.searchsorted(starts, words.offsets)),
            item_ids=arrays.lists(self._item_ids.take(id_codes), item_offsets),
        )


class _FingerprintTable:
    """Item fingerprints keyed by hash, each stored with the context words its windows can span."""

    def __init__(
        self, tokens: np.ndarray, item_indices: np.ndarray, window: int, gram: int
    ):
        self._window = window
        self._gram = gram
        self._margin = window - gram
        positions, hashes = winnow(tokens, item_indices, window, gram)
        contexts = self._around(positions, tokens, item_indices, _OUTSIDE_ITEM)
        # Deduplicate contexts within each item, so repetitive items don't multiply their hits.
        order = np.lexsort((*contexts.T, item_indices[positions], hashes))
        order = order[
            arrays.key_change_mask(item_indices[positions[order]], *contexts[order].T)
        ]
        self._contexts = contexts[order]
        self._items = item_indices[positions[order]]
        self._hashes, self._firsts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )

    def shared_runs(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, lengths and items of fingerprint hits that extend to a full window."""
        positions, hashes = winnow(tokens, text_indices, self._window, self._gram)
        hash_indices = arrays.find(self._hashes, hashes)
        positions = positions[hash_indices >= 0]
        hash_indices = hash_indices[hash_indices >= 0]
        for batch in arrays.bounded_slices(self._counts[hash_indices], _HIT_BATCH_SIZE):
            counts = self._counts[hash_indices[batch]]
            entries = arrays.concat_ranges(self._firsts[hash_indices[batch]], counts)
            contexts = self._around(
                positions[batch], tokens, text_indices, _OUTSIDE_DOCUMENT
            )
            is_equal = np.repeat(contexts, counts, axis=0) == self._contexts[entries]
            left_len = np.logical_and.accumulate(
                is_equal[:, : self._margin][:, ::-1], 1
            ).sum(1)
            right_len = np.logical_and.accumulate(is_equal[:, self._margin :], 1).sum(1)
            is_match = left_len + right_len >= self._window
            starts = np.repeat(positions[batch], counts) - left_len
            yield starts[is_match], (left_len + right_len)[is_match], self._items[
                entries[is_match]
            ]

    def _around(
        self,
        positions: np.ndarray,
        tokens: np.ndarray,
        text_indices: np.ndarray,
        pad_id: int,
    ) -> np.ndarray:
        contexts = np.empty((len(positions), self._margin + self._window), np.int32)
        for column, shift in enumerate(range(-self._margin, self._window)):
            indices = (positions + shift).clip(0, len(tokens) - 1)
            in_bounds = (indices == positions + shift) & (
                text_indices[indices] == text_indices[positions]
            )
            contexts[:, column] = np.where(in_bounds, tokens[indices], pad_id)
        return contexts
