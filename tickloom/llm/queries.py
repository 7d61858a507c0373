"""Predefined corpus queries over a directory of Parquet tables, and the settings they share with the pipeline.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). The queries
return digests instead of long outputs, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    explode,
    expr,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
)

from tickloom.llm.bpe import BytePairCodec
from tickloom.llm.chat import ChatTemplate, format_conversations
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.mixing import Mixture, cyclic_weights, word_count
from tickloom.llm.permutation_index import PermutationIndex
from tickloom.llm.sharding import shuffle_into_shards
from tickloom.llm.simhash import SimHash
from tickloom.llm.top_k import exact_top_k
from tickloom.llm.toxicity import ToxicityModel
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, most_bits=3)

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the exact top k neighbours by integer inner product for each id divisible by `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return k approximate nearest neighbours from a permutation index for each id divisible by `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on `labelled_urls` (url, blocked)."""
    return (
        UrlFilter.train(labelled_urls)
        .judge(pages.select("page_id", "url"), URL_RULES)
        .drop("url")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id among its near-duplicates."""
    groups = NEAR_DUPLICATE_SIMHASH.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation and return digests of the turns and loss-span text parsed back from it."""
    template = ChatTemplate()
    parsed = format_conversations(conversations, template).select(
        col("tree_id").alias("conv_id"),
        template.read_turns(col("text")).alias("turns"),
        array_join(template.read_loss(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of one fifth of the ids for evaluation."""
    return ToxicityModel.train(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, license labels and fraction of license text."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "phrases", expr("filter(licenses, found -> found.kind = 'phrase')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "license_share AS score",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle into shards of equal row count."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), num_shards
    ).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document when mixing by `SOURCE_WEIGHTS` to the original corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = Mixture(cyclic_weights(docs, SOURCE_WEIGHTS)).plan(docs, word_count())
    exploded = plan.withColumn("repeat", explode(sequence(lit(1), "n")))
    return exploded.selectExpr(
        "id AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
    )


def with_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add token ids, the token count, and digests of the ids and the decoded text.

    The tokenizer defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    codec = BytePairCodec(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    digests = {
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return codec.tokenize(docs, decode=True).withColumns(digests).drop("decoded")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
