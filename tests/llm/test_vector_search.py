import math
import random

import duckdb
import numpy as np
import pytest

from stormledger.llm.queries import top_inner_products
from stormledger.llm.vector_search import find_nearest_neighbours, segment_statistics
from stormledger.plans import get_reference_sql
from tests.compare import assert_rows, assert_same_table, physical_plan
from tests.llm.corpora import with_clashing_columns


@pytest.fixture
def vectors(table):
    return lambda *rows: with_clashing_columns(
        table("vec_id long, vector array<long>", *rows)
    )


def test_top_inner_products_matches_reference_sql(spark, data_dir, corpus_folder):
    rng = random.Random(1)
    rows = [
        (i, [rng.gauss(0, 0.3) for _ in range(10)] if i % 3 else [0.5] * 10)
        for i in range(700)
    ]
    edge_cases = [
        (800, None),
        (900, [math.nan] * 10),
        (901, [None] * 10),
        (902, [math.inf] * 10),
        (-100, [0.0] * 10),
    ]
    for input_dir in (data_dir, corpus_folder(embeddings=rows + edge_cases)):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW embeddings AS FROM '{input_dir}/embeddings.parquet'"
            )
            expected = connection.sql(
                get_reference_sql(top_inner_products)
            ).to_arrow_table()
        assert_same_table(top_inner_products(spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_blocked_search_matches_brute_force(vectors, metric):
    matrix = (
        np.random.default_rng(2).integers(-3, 4, (900, 21)).cumsum(axis=1) * 1_000_003
    )
    matrix[::3] = matrix[0]
    scores = matrix @ matrix.T
    if metric == "euclidean":
        scores = 2 * scores - np.add.outer(scores.diagonal(), scores.diagonal())
    vectors_df = vectors(*enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id < 500"), vectors_df, 5, metric, block_rows=400
    )
    top_k = [
        [i for i in np.argsort(-row, kind="stable")[:6] if i != query][:5]
        for query, row in enumerate(scores)
    ]
    assert_rows(
        result_df,
        [
            (q, r, int(i), int(scores[q, i]))
            for q in range(500)
            for r, i in enumerate(top_k[q], 1)
        ],
    )
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "Broadcast" not in physical_plan(result_df)


def test_breaks_ties_by_smallest_id_and_excludes_self_matches(vectors):
    vectors_df = vectors(*((i, [7, -2, 5]) for i in range(400)), (400, [1, 1, 1]))
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id IN (1, 399)"), vectors_df, 3
    )
    top_k = {1: (0, 2, 3), 399: (0, 1, 2)}
    assert_rows(
        result_df,
        [
            (query, rank, i, 78)
            for query in top_k
            for rank, i in enumerate(top_k[query], 1)
        ],
    )


def test_finer_segments_give_tighter_lower_bounds():
    left, right = np.random.default_rng(3).normal(size=(2, 200, 32))
    bounds = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (32, 16, 4, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert bounds[-1] == pytest.approx(((left - right) ** 2).sum(axis=1))


def test_handles_ragged_duplicate_and_invalid_vectors(vectors):
    valid_rows = [(1, [2, 3]), (2, [5]), (2, [5]), (3, [9, 9]), (3, [1, 1, 7]), (4, [])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**40, 0])]
    result_df = find_nearest_neighbours(
        vectors((1, [2, 3]), (8, None)), vectors(*valid_rows, *invalid_rows)
    )
    assert_rows(result_df, [(1, 1, 2, 10), (1, 2, 3, 5), (1, 3, 4, 0)])


def test_returns_no_rows_when_either_input_is_empty(vectors):
    assert find_nearest_neighbours(vectors(), vectors((1, [1]))).isEmpty()
    assert find_nearest_neighbours(vectors((1, [1])), vectors()).isEmpty()
