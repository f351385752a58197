"""Test approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from shopsignals.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shopsignals.llm.neighbours import find_nearest_neighbours
from shopsignals.llm.queries import embedding_neighbours, read_table
from tests.builders import make_df
from tests.checking import assert_rows_equal, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result, matrix, k=20):
    """Return recall@k and validate each query's ranking and scores. IDs are matrix row indices."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], abs=1e-12)
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(range(0, len(matrix), 20))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(neighbours_by_query)


def search(spark, matrix, **options):
    vectors = make_df(spark, VECTOR_SCHEMA, list(enumerate(matrix.tolist())))
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), **options
    )


def random_vectors(*shape):
    return np.random.default_rng(3).normal(size=shape).astype(np.float32).astype(float)


def test_transform_matches_hadamard_matrix():
    expected = np.kron([[1, 1], [1, -1]], np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]))
    assert np.allclose(hadamard_transform(np.eye(8)), expected / 8**0.5)


def test_probe_sequence_starts_at_primary_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(4, 3, 100, seed=0)
    vectors = random_vectors(9, 4)
    all_probes = hasher.cells(vectors, hasher.buckets)
    assert (all_probes[:, :, :1] == hasher.cells(5 * vectors)).all()
    assert (all_probes[:, :, :7] == hasher.cells(vectors, 7)).all()
    assert (np.sort(all_probes.reshape(9, -1)) == np.arange(3 * 128)).all()


def test_recall_with_varying_norms_and_held_out_queries(spark):
    matrix = random_vectors(6000, 12) * 2.0 ** (np.arange(6000) % 3)[:, None]
    result = search(spark, matrix, bucket_rows=64, tuning_queries=60)
    assert compute_recall(result, matrix) >= 0.9


def test_recall_and_tie_breaking_with_many_duplicate_vectors(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr("shopsignals.llm.neighbours.BLOCK_ROWS", 24)
    matrix = random_vectors(1500, 8)
    matrix[::3] = 4 * matrix[0]
    result = search(spark, matrix)
    assert compute_recall(result, matrix) >= 0.9
    assert_rows_equal(
        result.filter("query_id = 600").select("rank", "vec_id"),
        enumerate(range(0, 60, 3), 1),
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 0]), (2, [-2, 1]), (2, [-2, 1]), (3, [-2]), (4, [0, 0, 5])]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [-np.inf, 1],
    ]
    rows = [
        (*row, "x", "x")
        for row in [*valid_rows, *enumerate(invalid_embeddings, 5), (None, [1, 1])]
    ]
    vectors = make_df(spark, f"{VECTOR_SCHEMA}, id string, score string", rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT IN (3, 4) OR vec_id IS NULL")
    )
    first_query_rows = [(1, 1, 4, 0.0), (1, 2, 2, -2.0), (1, 3, 3, -2.0)]
    assert_rows_equal(
        result, [*first_query_rows, (2, 1, 3, 4.0), (2, 2, 4, 0.0), (2, 3, 1, -2.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_df(spark, VECTOR_SCHEMA, rows)
    assert_rows_equal(find_nearest_neighbours(vectors, vectors), [])


def test_sample_embeddings(spark, sample_corpus):
    embeddings_df = read_table(spark, sample_corpus, "embeddings").orderBy("vec_id")
    matrix = np.array(
        [vector for (vector,) in collect_rows(embeddings_df.select("embedding"))]
    )
    assert compute_recall(embedding_neighbours(spark, sample_corpus), matrix) >= 0.9
