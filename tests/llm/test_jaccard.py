import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from forgelens.llm import blocking, queries, recipe
from forgelens.llm.jaccard import drop_near_duplicates, jaccard_components
from forgelens.llm.tile_product import SparseBlock, overlap_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    tokenize_on_whitespace,
    table,
)
from tests.support import to_multiset


def brute_force_components(texts, shingle_size=5, threshold_percent=75):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = tokenize_on_whitespace(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for (left_id, right_id), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            degrees.update((left_id, right_id))
            if components[left_id] is not components[right_id]:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (n, len(shingles[n]), min(components[n]), degrees[n]) for n in shingles
    )


def run_with_tile_count(docs_df):
    tile_counts, original_tiles = [], blocking.tiles

    def record_tile_count(rows, pairs):
        tile_counts.append(pairs.count())
        return original_tiles(rows, pairs)

    with mock.patch.object(blocking, "tiles", record_tile_count):
        return to_multiset(jaccard_components(docs_df, block_rows=4)), tile_counts[0]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = generate_random_words(
            rng, rng.randint(0, 2), 30
        )
    return words


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(5, 75, 256), (5, 75, 6), (2, 40, 9)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, block_rows):
    rng = random.Random(block_rows)
    word_lists = [
        generate_random_words(rng, rng.choice([3, 6, 12, 40, 150])) for _ in range(25)
    ]
    for _ in range(150):
        word_lists.append(
            apply_random_edits(rng, rng.choice(word_lists), rng.randint(0, 3))
        )
    base_words, shared_prefix, window_source = (
        generate_random_words(rng, size) for size in (90, 45, 300)
    )
    word_lists += [
        apply_random_edits(rng, base_words, rng.randint(1, 2)) for _ in range(50)
    ] + [base_words] * 60
    word_lists += [
        shared_prefix + generate_random_words(rng, rng.randint(0, 15))
        for _ in range(30)
    ]
    word_lists += [window_source[start : start + 60] for start in range(0, 240, 6)]
    word_lists += [generate_random_words(rng, rng.randint(4, 9), 2) for _ in range(40)]
    texts = (
        [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
        + ["X"]
    )
    rng.shuffle(texts)
    components_df = jaccard_components(
        create_documents_df(spark, texts), width, percent, block_rows
    )
    assert to_multiset(components_df) == brute_force_components(
        dict(enumerate(texts)), width, percent
    )


def test_similarity_threshold_is_exact_for_short_and_very_long_texts(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    cases = [
        ("a", 4),
        ("a", 3),
        ("b", 3),
        ("b", 2),
        ("c", 160_000),
        ("c", 120_000),
        ("c", 89_999),
    ]
    components_df = jaccard_components(
        create_documents_df(spark, [make_text(*case) for case in cases])
    ).orderBy("doc_id")
    assert [row.component_id for row in components_df.collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_shared_prefix_creates_no_tiles_between_dissimilar_documents(spark):
    rng = random.Random(5)
    shared_prefix = generate_random_words(rng, 80)
    word_lists = [shared_prefix + generate_random_words(rng, 20) for _ in range(200)]
    texts = [
        " ".join([*words, suffix])
        for words in word_lists
        for suffix in ("one", "other")
    ]
    actual, tile_count = run_with_tile_count(create_documents_df(spark, texts))
    assert (
        actual == to_multiset((n, 97, n - n % 2, 1) for n in range(400))
        and tile_count <= 400
    )


def test_dense_near_duplicate_cluster_is_compared_only_with_outliers(spark):
    words = generate_random_words(random.Random(7), 100)
    texts = [
        " ".join([*words[: n % 99], f"own{n}", *words[n % 99 + 1 :]])
        for n in range(3_000)
    ]
    texts += [texts[0], " ".join(words[:88])]
    actual, tile_count = run_with_tile_count(create_documents_df(spark, texts))
    assert actual == to_multiset(
        (n, 84 if n == 3_001 else 96, 0, 3_001) for n in range(3_002)
    )
    assert tile_count < 200


def test_sparse_tile_product_matches_dense_product():
    rng = np.random.default_rng(0)
    densities = rng.choice([0.0, 0.01, 0.03, 0.9], 700)
    left, right = (rng.random((num_rows, 700)) < densities for num_rows in (90, 120))
    blocks = (SparseBlock(len(matrix), *np.nonzero(matrix)) for matrix in (left, right))
    assert (
        overlap_counts(*blocks, 700) == left.astype(int) @ right.astype(int).T
    ).all()


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    long_text = " ".join(generate_random_words(random.Random(6), 50))
    rows = [
        (long_text, None, 0, 0),
        (long_text, 4, 1, 1),
        (long_text, 4, 1, 1),
        (long_text + " more", 9, 2, 2),
    ]
    rows += [("one", 5, 3, 3), ("other", 5, 4, 4), (None, 6, 5, 5), (None, 7, 6, 6)]
    docs_df = table(
        spark, rows, "text string, doc_id long, size int, text_hash int"
    ).coalesce(2)
    expected = [(4, 46, 4, 1), (9, 47, 4, 1), (5, 1, 5, 0), (6, 0, 6, 0), (7, 0, 7, 0)]
    assert to_multiset(jaccard_components(docs_df)) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(rows)
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(None,), (4,), (5,), (6,), (7,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    texts = dict(
        recipe.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_components(texts)
