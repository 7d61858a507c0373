import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.rows import embeddings, collect_sorted_tuples, with_clashing_columns
from tickloom.llm.permutation_index import InvertedIndex, PermutationIndex
from tickloom.llm.queries import nearest_neighbours


def compute_recall(
    results: list, vectors: np.ndarray, query_stride: int, k: int
) -> float:
    """Verify every score, then return recall@k against the brute-force nearest neighbours."""
    assert [row.score for row in results] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in results]
    )
    ground_truth = set()
    for query_id in range(0, len(vectors), query_stride):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_inverted_index_footrule_matches_definition():
    rng = np.random.default_rng(0)
    prefixes = np.array([rng.permutation(12)[:4] for _ in range(30)], np.uint16)
    positions = np.full((30, 12), 4)
    np.put_along_axis(positions, prefixes.astype(int), np.arange(4), axis=1)
    assert (
        InvertedIndex.of(prefixes, 12).footrule(prefixes[7])
        == np.abs(positions - positions[7]).sum(axis=1)
    ).all()


@pytest.mark.parametrize(
    "shape", ["unit", "uneven lengths", "off centre", "a third are copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 48)) + (shape == "off centre")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(9000, 1))
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours = PermutationIndex.build(df, block_size=5000).search(
        df.filter("vec_id % 100 = 0"), 20
    )
    assert compute_recall(neighbours.collect(), vectors, 100, 20) >= 0.95


def test_handles_edge_case_rows_and_ties(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [0.0, 0.0]),
        (8, []),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.5]),
        (0, [1.0, -0.5]),
        (2, [2.0]),
        (1, [2.0, 0.0]),
        (1, [3.0]),
        (3, [-1.0, 0.0, 4.0]),
    ]
    zero_vector_with_duplicate_id = [(2, [0.0, 0.0])]
    df = with_clashing_columns(
        embeddings(spark, valid_rows + invalid_rows + zero_vector_with_duplicate_id),
        "vector",
        "score",
    )
    neighbours = PermutationIndex.build(df, block_size=2).search(
        df.filter("vec_id IN (0, 4, 6, 7)"), 20
    )
    assert collect_sorted_tuples(neighbours) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize(
    "candidates, queries",
    [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_empty_input_or_self_match_returns_no_rows(spark, candidates, queries):
    assert (
        PermutationIndex.build(embeddings(spark, candidates))
        .search(embeddings(spark, queries), 3)
        .collect()
        == []
    )


def test_nearest_neighbours_recall_on_sample_data(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(nearest_neighbours(spark, small_dir).collect(), vectors, 20, 20)
        >= 0.95
    )
