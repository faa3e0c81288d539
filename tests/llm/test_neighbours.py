import numpy as np
import pytest

from lanemart.llm.neighbours import QuantisedVectors, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).coalesce(2)


@pytest.mark.parametrize("dimensions", [1, 64, 1_500])
def test_dot_product_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    left, right = (
        rng.normal(size=(60, dimensions)) * rng.lognormal(0, 5, (60, 1)) for _ in "lr"
    )
    lower, upper = QuantisedVectors.of(left).product_bounds(QuantisedVectors.of(right))
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    assert ((upper - lower) / norm_products).max() < 0.06


def test_blockwise_search_matches_brute_force_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(600, 16)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    matrix[::3] = 4 * matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k=7, block_rows=70
    ).collect()

    matrix_f64, expected = matrix.astype(float), []
    for query_id in range(0, 600, 4):
        scores = (matrix_f64 * matrix_f64[query_id]).sum(axis=1)
        ranked_ids = sorted(
            (vec_id for vec_id in range(600) if vec_id != query_id),
            key=lambda i: -scores[i],
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:7], 1)
        ]
    assert sorted(map(tuple, actual)) == expected


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            (1, [1.0, 0.0]),
            (1, [1.0, 0.0]),
            (2, [-1.0, 0.0]),
            (3, [0.5, 9.0]),
            (3, [2.0, 0.0]),
            (4, [1.0, 1.0, 1.0]),
            (None, [5.0, 5.0]),
            (5, None),
            (6, []),
            (7, [0.0, -0.0]),
            (8, [1.0, None]),
            (9, [1.0, float("nan")]),
            (10, [float("-inf"), 1.0]),
        ],
    )
    assert sorted(map(tuple, nearest_neighbours(vectors_df, vectors_df).collect())) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, -2.0),
    ]


def test_empty_candidates_return_no_rows(spark):
    queries_df = make_vectors_df(spark, [(1, [1.0])])
    assert nearest_neighbours(queries_df, queries_df.limit(0)).collect() == []
