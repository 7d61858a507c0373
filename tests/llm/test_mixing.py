import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.rows import create_df, collect_sorted_tuples, with_clashing_columns
from tickloom.llm.mixing import (
    Mixture,
    cyclic_weights,
    run_flight_phase,
    run_landing_phase,
    word_count,
)
from tickloom.llm.queries import source_mixture

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


@pytest.mark.parametrize("spread", [1, 5000])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(spread):
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(40)
    balancing_matrix = np.stack([np.ones(40), 1.0 + rng.integers(spread, size=40)])
    results = np.array(
        [run_flight_phase(inclusion_probs, balancing_matrix, rng) for _ in range(600)]
    )
    assert np.allclose(results @ balancing_matrix.T, balancing_matrix @ inclusion_probs)
    assert ((results > 0) & (results < 1)).sum(axis=1).max() <= 8
    assert np.abs(results.mean(axis=0) - inclusion_probs).max() < 0.08


def test_landing_phase_minimizes_word_count_error_and_preserves_sample_size():
    balancing_matrix = np.array([[1.0, 1, 1, 1, 1], [10, 20, 32, 62, 7]])
    assert run_landing_phase(
        np.array([0.5, 0.5, 0.6, 0.4, 1]), balancing_matrix
    ).tolist() == [0, 1, 1, 0, 1]


def test_skewed_source_is_balanced_across_cells_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 3 else "cold", rng.randint(1, 1000))
        for doc_id in range(3000)
    ]
    docs = create_df(spark, rows, "doc_id BIGINT, source STRING, words INT").withColumn(
        "text", lit("the same")
    )
    mixture = Mixture(cyclic_weights(docs, [3, 2]), cell_size=100)
    plan = mixture.plan(docs, col("words"))
    assert collect_sorted_tuples(plan) == collect_sorted_tuples(
        mixture.plan(docs.repartition(5), col("words"))
    )
    tolerance_checks = plan.groupBy("source").agg(
        expr("abs(sum(size * copies) - max(target)) < 100"),
        expr("abs(sum(copies - target / source_size)) < 1"),
    )
    assert collect_sorted_tuples(tolerance_checks) == [
        ("cold", True, True),
        ("hot", True, True),
    ]


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"B": 100, "a": 2, "b": 11, "é": 0, None: 7}
    docs = create_df(
        spark,
        [(0, source, "w\t" * size) for source, size in sizes.items()],
        DOCUMENT_SCHEMA,
    )
    weights = cyclic_weights(docs, [1, 2, 3])
    assert dict(weights.collect()) == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}
    plan = Mixture(weights).plan(docs, word_count()).collect()
    expected = {"B": (60, 1), "a": (6, 3), "b": (33, 3), "é": (0, 0), None: (21, 3)}
    assert {row.source: (row.target, row.copies) for row in plan} == expected


def test_samples_edge_case_rows_unchanged(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (None, "a", ""),
        (2, "a", "w " * 300_000),
    ]
    docs = with_clashing_columns(
        create_df(spark, [*rows, (3, "unweighted", "z")], DOCUMENT_SCHEMA),
        "size",
        "copies",
        "col",
    )
    weights = create_df(
        spark,
        [("a", 1.0), ("a", None), ("absent", 5.0)],
        "source STRING, weight DOUBLE",
    )
    mixed = Mixture(weights, share=10, most_repeats=2).sample(docs, word_count())
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted_tuples(mixed)) == Counter(
        collect_sorted_tuples(docs.filter("source = 'a'")) * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], DOCUMENT_SCHEMA)
    assert Mixture(cyclic_weights(docs, [1])).plan(docs, word_count()).collect() == []


def test_source_mixture_allocates_full_budget(spark, medium_dir):
    agg_exprs = [
        "max(target) AS target",
        "sum(size) AS size",
        "sum(taken) AS taken",
        "max(size) AS largest",
    ]
    source_stats = (
        source_mixture(spark, medium_dir)
        .groupBy("source")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.size for row in source_stats)
    )
    assert all(abs(row.taken - row.target) < row.largest for row in source_stats)
