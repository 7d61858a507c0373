"""Helpers for building small DataFrames in the corpus tests. All data is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row",
    "id",
    "unit",
    "block",
    "label",
    "features",
    "node",
    "place",
    "digest",
    "count",
    "odd.name",
)


def create_df(spark, rows, schema: str, num_partitions: int = 2) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), num_partitions), schema
    )


def documents(spark, texts) -> DataFrame:
    return create_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def embeddings(spark, rows) -> DataFrame:
    return create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def prose(generator: random.Random, words: int) -> str:
    syllables = "ka lo mi nu pe ra si to vu we an er".split()
    return " ".join(
        "".join(generator.choices(syllables, k=generator.randint(1, 3)))
        for _ in range(words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
