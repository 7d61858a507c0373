import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import (
    documents,
    create_df,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tickloom.llm.queries import read_table, shard_assignment
from tickloom.llm.sharding import (
    CommunicationMatrix,
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sizes = (3, 0, 2, 5)
    trials = 8000
    observed = Counter(
        tuple(draw_without_replacement(rng, np.array(sizes), 4).tolist())
        for _ in range(trials)
    )
    for outcome, count in observed.items():
        expected = trials * math.prod(map(math.comb, sizes, outcome)) / math.comb(10, 4)
        assert abs(count - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("factor", [1, 10**11])
def test_independently_computed_matrix_rows_have_exact_marginals(factor):
    sent = factor * np.array([7, 0, 30, 1, 12])
    received = factor * np.array([17, 17, 16, 0])
    matrix = np.array(
        [CommunicationMatrix(sent, received, seed=3).row(sender) for sender in range(5)]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == sent).all()
        and (matrix.sum(axis=0) == received).all()
    )


def test_multipart_shards_are_balanced_shuffled_and_deterministic(spark):
    skewed_df = spark.range(0, 2000, numPartitions=1).union(
        spark.range(2000, 5003, numPartitions=5)
    )
    result, same_seed, other_seed = (
        collect_sorted_tuples(
            shuffle_into_shards(skewed_df, 4, seed, rows_per_part=300)
        )
        for seed in (1, 1, 2)
    )
    assert result == same_seed != other_seed
    ids, shards, slots = np.array(result).T
    assert sorted(ids) == list(range(5003))
    assert [sorted(slots[shards == shard]) for shard in range(4)] == [
        list(range(n)) for n in (1251, 1251, 1251, 1250)
    ]
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    adjacent_same_shard_rate = (np.diff(shards[np.argsort(ids)]) == 0).mean()
    assert adjacent_same_shard_rate == pytest.approx(0.25, abs=0.03)


def test_writes_edge_case_rows_unchanged(spark, output):
    rows = [(None, None), (1, ""), (2, "same"), (2, "same"), (3, "long " * 500_000)]
    docs = with_clashing_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING"), "first_slot", "shard"
    )
    write_shards(shuffle_into_shards(docs, 8), output)
    output_df = spark.read.parquet(output)
    assert collect_sorted_tuples(
        output_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs.drop("shard"))
    assert collect_sorted_tuples(output_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_shard_assignment_reports_sizes_and_contiguous_slots(spark, small_dir):
    rows = shard_assignment(spark, small_dir).collect()
    sizes = {
        row.doc_id: len(row.text.encode()) + 16
        for row in read_table(spark, small_dir, "documents").collect()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert {row.slot * 40 + row.shard for row in rows} == set(range(len(sizes)))
