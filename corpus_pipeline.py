"""Build a tokenized training mix from raw documents: toxicity filtering, deduplication, source mixing, tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. Its output is written
to Parquet and read back by the next stage, so losing an executor never recomputes an earlier stage.

Every stage processes text of any length without truncation, treats null text as empty, returns empty output for
empty input, and passes extra columns through regardless of name. Only the last stage overwrites existing columns
that share a name with its output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.mixing import Mixture, cyclic_weights, word_count
from tickloom.llm.queries import (
    NEAR_DUPLICATE_SIMHASH,
    SOURCE_WEIGHTS,
    read_table,
    train_toxicity_model,
    with_tokens,
)
from tickloom.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Rows are scored on text alone, so duplicates get the same result and null ids or sources have no effect.
    Empty text is non-toxic. A score of exactly 0.5 is toxic. If there are no labels, all rows are kept.
    """
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).keep_clean(
        docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each SimHash group.

    Null ids sort last, ties on id are broken by text hash, and exact duplicates collapse to one row. All
    texts with no words belong to the same group.
    """
    return NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that per-source word counts follow the source weights.

    Null counts as its own source and sorts last. Within a source, rows with the same id and text (including nulls)
    are sampled equally often. Empty text is sampled like any other, unless its entire source has no words.
    """
    return Mixture(cyclic_weights(docs, SOURCE_WEIGHTS)).sample(docs, word_count())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, and add digests of the ids and of the decoded text.

    Duplicate rows are preserved, and empty text produces no tokens.
    """
    return with_tokens(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Their results are kept under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
