import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import embeddings, collect_sorted_tuples, with_clashing_columns
from tickloom.llm.queries import top_inner_products
from tickloom.llm.queries_sql import TOP_INNER_PRODUCTS
from tickloom.llm.top_k import exact_top_k, nra_top_k


@settings(deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([1, 3, 300, 10**8]),
)
def test_nra_top_k_matches_brute_force(seed, num_candidates, k, magnitude):
    rng = np.random.default_rng(seed)
    candidates, queries = (
        rng.integers(-magnitude, magnitude + 1, (num_rows, 5))
        for num_rows in (num_candidates, 7)
    )
    top_indices, _ = nra_top_k(candidates, queries, k)
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :k]
    assert (np.sort(top_indices) == np.sort(expected)).all()


def test_nra_stops_early_when_remaining_candidates_cannot_enter_top_k():
    candidates = np.random.default_rng(0).integers(-5, 5, (1000, 4))
    candidates[[3, 700]] = 100
    top_indices, depths = nra_top_k(candidates, np.ones((1, 4), int), 2)
    assert top_indices.tolist() == [[3, 700]] and depths.tolist() == [250]


def test_exact_top_k_breaks_ties_across_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(120, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    quantized = np.floor(256 * vectors).astype(int)
    expected = []
    for query_id in range(0, 120, 4):
        top_k = sorted(
            (-int(quantized[query_id] @ quantized[vec_id]), vec_id)
            for vec_id in range(120)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            collect_sorted_tuples(
                exact_top_k(df, df.filter("vec_id % 4 = 0"), 5, block_size=25)
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (1, [2.0]),
        (1, [3.0]),
        (2, []),
        (3, [-0.001, 0.0, 4.0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, valid_rows + invalid_rows), "vector", "score"
    )
    neighbours = exact_top_k(
        df, df.filter("vec_id IN (0, 4, 6)"), 5, scale=2, block_size=1
    )
    assert collect_sorted_tuples(neighbours) == [
        (0, 1, 1, 8),
        (0, 2, 2, 0),
        (0, 3, 3, -2),
    ]


@pytest.mark.parametrize(
    "candidates, queries",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, candidates, queries):
    assert (
        exact_top_k(
            embeddings(spark, candidates), embeddings(spark, queries), 3
        ).collect()
        == []
    )


def test_top_inner_products_match_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view("embeddings")
    assert collect_sorted_tuples(top_inner_products(spark, small_dir)) == sorted(
        connection.sql(TOP_INNER_PRODUCTS).fetchall(), key=repr
    )
