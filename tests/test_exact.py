"""Tests for exact sums, using Python's Decimal and Fraction as the reference."""

import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import desc, struct
from tickloom.functions import exact
from tickloom.functions.exact import Amount


def micros_of(value: float) -> int:
    return int((Decimal(repr(value)) * 10**6).to_integral_value(ROUND_HALF_UP))


@pytest.fixture(scope="module")
def values() -> list[float]:
    rng = random.Random(5)
    rounding_cases = [
        0.0000005,
        -0.0000005,
        1.2345675,
        2.5e-6,
        0.9999995,
        -0.9999996,
        123456.0000005,
    ]
    float_edge_cases = [0.1 + 0.2, -6370.7300000000005, 1e-300, -0.0, 1e12 + 0.1, 9e15]
    random_values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(13), rng.randrange(10))
        for _ in range(5000)
    ]
    return rounding_cases + float_edge_cases + random_values


def test_each_value_is_rounded_half_up_to_six_decimals(spark, values):
    df = spark.createDataFrame(
        [(value,) for value in values], "value DOUBLE"
    ).selectExpr(Amount.of("value").micros)
    assert [row[0] for row in df.collect()] == [micros_of(value) for value in values]


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_under_any_partitioning(spark, values, partitions):
    df = spark.createDataFrame(
        [(value,) for value in values], "value DOUBLE"
    ).repartition(partitions)
    assert df.agg(*exact.totals("value", "sum")).first() == (
        sum(map(micros_of, values)),
        0,
    )


def test_totals_beyond_64_bits_stay_exact_and_mean_of_huge_doubles_does_not_overflow(
    spark,
):
    df = spark.range(21).selectExpr(
        "IF(id = 0, 1e-6, 9.9e17) AS large", "IF(id < 2, 1.7e308, NULL) AS vast"
    )
    agg_df = df.agg(*exact.totals("large", "sum"), exact.total("vast").mean("2"))
    assert agg_df.first() == (20 * 99 * 10**22 + 1, 0, 1.7e308)


def test_mean_of_constant_price_is_exact(spark):
    prices_df = spark.range(3000).selectExpr("(id % 1000 * 7919 + 1) / 1e4 AS price")
    means_df = prices_df.groupBy("price").agg(
        exact.total("price").mean("3").alias("mean")
    )
    assert means_df.filter("mean <> price").isEmpty()


def test_means_are_ordered_as_fractions(spark):
    cases = product((0, 10**17, 10**23), (1, 2, 3, 7), range(8), (1, -1))
    near_ties = [(sign * (base * n + offset), n) for base, n, offset, sign in cases]
    df = spark.createDataFrame(
        [(Decimal(amount), n) for amount, n in near_ties],
        "amount DECIMAL(38, 0), n BIGINT",
    )
    ordered = [
        (int(row.amount), row.n)
        for row in df.orderBy(*Amount("amount", "0D").order("n"), "n").collect()
    ]
    assert ordered == sorted(near_ties, key=lambda pair: (Fraction(*pair), pair[1]))


def test_means_are_ordered_correctly_across_magnitudes(spark):
    groups = [
        [-1e300],
        [-2e18, 1.0],
        [1e19, -1e19, 3.0],
        [2.0],
        [1e18, 0.0, 0.0],
        [4e17],
    ]
    groups += [[1e18, 1.0], [1e18, 2.0], [1e25], [9e29], [1e31]]
    df = spark.createDataFrame(
        [(g, value) for g, group in enumerate(groups) for value in group],
        "g INT, x DOUBLE",
    )
    sort_key = struct(*exact.total("x").order("count(*)")).alias("key")
    ordered_df = df.groupBy("g").agg(sort_key).orderBy("key", desc("g"))
    assert [row.g for row in ordered_df.collect()] == list(range(len(groups)))
