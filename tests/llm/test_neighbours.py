import math

import numpy as np
import pytest

from clickrefine.llm.neighbours import find_nearest_neighbours
from tests.builders import make_df
from tests.comparison import assert_rows, assert_scalable_plan

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], n)
            for n, vector in candidates.items()
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, -negated_score)
            for rank, (negated_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def spread(generator):
    return generator.normal(size=(5000, 16))


def of_all_sizes(generator):
    return generator.normal(size=(600, 16)) * np.exp(generator.normal(0, 9, (600, 1)))


def alike_when_quantised(generator):
    return np.array([1000.0] + [0.0] * 15) + generator.normal(0, 1e-3, (600, 16))


def mostly_copies(generator):
    return generator.integers(1, 3, (600, 3)).astype(float)


@pytest.mark.parametrize("block_values", [200, 10**6])
@pytest.mark.parametrize(
    "make", [spread, of_all_sizes, alike_when_quantised, mostly_copies]
)
def test_nearest_neighbours_match_brute_force(spark, make, block_values):
    vectors = dict(enumerate(make(np.random.default_rng(6)).tolist(), -40))
    queries = dict(list(vectors.items())[:: len(vectors) // 30])
    input_dfs = (
        make_df(spark, VECTOR_SCHEMA, embeddings.items())
        for embeddings in (queries, vectors)
    )
    neighbours_df = find_nearest_neighbours(*input_dfs, k=7, block_values=block_values)
    assert_scalable_plan(neighbours_df)
    assert_rows(neighbours_df, brute_force_neighbours(queries, vectors, 7))


def test_handles_invalid_vectors_duplicate_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = make_df(
        spark,
        f"{VECTOR_SCHEMA}, length string",
        [(*row, "x") for row in [*rows, *enumerate(invalid_vectors, 10)]],
    )
    assert_rows(
        find_nearest_neighbours(vectors_df, vectors_df, k=5),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    for input_dfs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(*input_dfs, k=3).collect() == []
