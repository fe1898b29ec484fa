from itertools import product

import numpy as np
import pytest

from aerolag.llm import queries
from aerolag.llm.hilbert import hilbert_keys
from aerolag.llm.neighbours import CurveConfig, find_nearest_neighbours
from aerolag.sources.inputs import read_input
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>"


def inner_product(left, right):
    total = 0.0
    for x, y in zip(left, right):
        total += x * y
    return total


def brute_force_knn(vectors, query_vectors, k):
    for query_id, query in query_vectors.items():
        scored = sorted(
            (-inner_product(query, vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with their exact score."""
    actual, expected = (
        {(query_id, *hit) for query_id, _, *hit in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_embeddings_table(spark, small_dir):
    vectors = dict(
        read_input(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert (
        recall(
            queries.embedding_neighbours(spark, small_dir).collect(),
            brute_force_knn(vectors, query_vectors, 20),
        )
        >= 0.9
    )


def test_narrow_windows_give_high_recall_on_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 12))[rng.integers(60, size=6000)] + 0.15 * rng.normal(
        size=(6000, 12)
    )
    matrix *= rng.uniform(0.9, 1.1, (6000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 40 = 0"), 10, CurveConfig(sample=50)
    )
    expected = brute_force_knn(
        vectors, {vec_id: vectors[vec_id] for vec_id in range(0, 6000, 40)}, 10
    )
    assert recall(result.neighbours.collect(), expected) == pytest.approx(
        result.recall, abs=0.04
    )
    assert result.recall >= 0.95 and result.window_share < 0.2


def test_handles_invalid_rows_ties_and_heavily_duplicated_vector(spark):
    valid = {
        0: [1.0, 0.0],
        1: [1.0, 5.0],
        2: [1.0, -5.0],
        3: [-2.0],
        **dict.fromkeys(range(100, 400), [1.0, 1.0]),
    }
    invalid = [
        (4, None),
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [np.inf, 1.0]),
    ]
    invalid += [(9, []), (None, [9.0])]
    vectors_df = table(
        spark, [*valid.items(), *invalid, (1, valid[1]), (2, [0.5, 7.0])], SCHEMA
    )
    assert sorted(
        find_nearest_neighbours(vectors_df, vectors_df, 4).neighbours.collect()
    ) == sorted(brute_force_knn(valid, valid, 4))


def test_returns_all_vectors_when_queries_far_outnumber_them(spark):
    rng = np.random.default_rng(1)
    vectors, query_vectors = (
        dict(enumerate(rng.normal(size=(count, 3)).tolist(), count))
        for count in (3, 900)
    )
    dfs = (
        table(spark, list(vectors_by_id.items()), SCHEMA)
        for vectors_by_id in (vectors, query_vectors)
    )
    neighbours_df = find_nearest_neighbours(
        *dfs, 5, CurveConfig(count=1, recall=0.1)
    ).neighbours
    assert sorted(neighbours_df.collect()) == sorted(
        brute_force_knn(vectors, query_vectors, 5)
    )


def test_empty_tables_return_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(0, [1.0])], SCHEMA)
    assert find_nearest_neighbours(empty_df, single_row_df).neighbours.count() == 0
    assert find_nearest_neighbours(empty_df, empty_df).neighbours.count() == 0
