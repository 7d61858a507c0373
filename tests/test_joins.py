"""Tests that broadcast and salted lookup joins return the same rows, and that broadcasting depends on measured size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tickloom.operators.joins import (
    BROADCAST_SETTING,
    ROWS_PER_SALT_SETTING,
    can_broadcast,
    join_lookup,
)
from tickloom.session import settings

SALTED_JOIN_CONF = {
    BROADCAST_SETTING: "0",
    ROWS_PER_SALT_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SKEWED_KEYS = ["hot"] * 900 + [None] * 60 + ["cold", "", "unknown"]
LOOKUP_ROWS = [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("", 5), ("unused", 6)]


@pytest.fixture
def sides(spark):
    skewed_df = spark.createDataFrame(
        list(enumerate(SKEWED_KEYS)), "id INT, key STRING"
    )
    return skewed_df, spark.createDataFrame(LOOKUP_ROWS, "key STRING, value INT")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("chosen", [{}, SALTED_JOIN_CONF], ids=["broadcast", "salted"])
def test_join_returns_each_match_exactly_once(spark, sides, chosen, how):
    expected = [
        (row_id, key, value)
        for row_id, key in enumerate(SKEWED_KEYS)
        for lookup_key, value in LOOKUP_ROWS
        if lookup_key == key
    ]
    if how == "left":
        expected.append((SKEWED_KEYS.index("unknown"), "unknown", None))
    with settings(spark, chosen):
        assert sorted(join_lookup(*sides, ["key"], "id", how).collect()) == expected


def test_salting_spreads_hot_key_across_partitions(spark, sides):
    with settings(spark, SALTED_JOIN_CONF):
        joined_df = join_lookup(*sides, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in joined_df.groupBy("task").count().collect()
        ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_can_broadcast_accounts_for_string_length_and_row_count(spark):
    with settings(spark, {BROADCAST_SETTING: "10000"}):
        assert can_broadcast(
            spark.range(3).selectExpr("id", "IF(id = 0, NULL, 'short') AS text")
        )
        assert not can_broadcast(
            spark.range(3).selectExpr("id", "repeat('long', 1000) AS text")
        )
        assert not can_broadcast(spark.range(1000))
