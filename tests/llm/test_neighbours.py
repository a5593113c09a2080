import math

import numpy as np
import pytest

from forgelens.llm import queries, recipe
from forgelens.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.llm.support import table
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows, query_ids, k=10):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        top_k_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[i], float(distances[i]))
            for rank, i in enumerate(top_k_indices, 1)
        ]
    return to_multiset(neighbours)


@pytest.mark.parametrize("dimensions", [1, 16, 1_500])
def test_distance_bounds_contain_exact_distances(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(-30, 30, (60, 1))
    vectors[:20] = vectors[20:40] * (1 + 1e-9 * rng.integers(2, size=(20, 1)))
    vectors[-1] = 0
    lower, upper = QuantisedVectors.of(vectors).distance_bounds(
        QuantisedVectors.of(vectors)
    )
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()


def test_distance_bounds_prune_most_pairs():
    vectors = QuantisedVectors.of(np.random.default_rng(0).normal(size=(1_000, 64)))
    lower, upper = vectors.distance_bounds(vectors)
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.03


@pytest.mark.parametrize(("count", "block_values"), [(20_000, 1 << 22), (900, 600)])
def test_neighbours_match_brute_force_with_duplicates_clusters_and_ties(
    spark, count, block_values
):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 8))
    vectors[::3] = vectors[0]
    vectors[1::7] = 1_000 + 1e-3 * vectors[1::7]
    vectors[2::7] = rng.integers(1, 3, vectors[2::7].shape)
    rows = list(enumerate(vectors.tolist()))
    candidates_df = table(spark, rows, EMBEDDINGS_SCHEMA)
    queries_df = candidates_df.filter("vec_id % 50 = 0")
    neighbours_df = nearest_neighbours(
        queries_df, candidates_df, block_values=block_values
    )
    assert to_multiset(neighbours_df) == brute_force_neighbours(
        rows, range(0, count, 50)
    )


def test_handles_invalid_vectors_duplicate_rows_column_name_collisions_and_empty_inputs(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 3.0]),
        (3, [5.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = table(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "7 AS query_block", "'x' AS distance"
    )
    assert to_multiset(nearest_neighbours(vectors_df, vectors_df)) == to_multiset(
        [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    )
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []


def test_nearest_embeddings_query_has_perfect_recall(spark, data_dir):
    rows = (
        recipe.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    assert to_multiset(queries.nearest_embeddings(spark, data_dir)) == expected
