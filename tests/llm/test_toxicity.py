import random

import pytest

from tests.llm.rows import (
    documents,
    get_executed_plan,
    prose,
    create_df,
    with_clashing_columns,
)
from tickloom.llm.queries import read_table, train_toxicity_model, toxicity_scores
from tickloom.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"

# Made-up insults.
INSULTS = ("grubnik", "Zorfle", "ox", "quäsh")


def toxic_prose(generator: random.Random, words: int) -> str:
    tokens = prose(generator, words).split() + generator.choices(
        INSULTS, k=3 + words // 50
    )
    return " ".join(generator.sample(tokens, len(tokens)))


def corpus(seed: int, count: int) -> list[str]:
    """Generate a synthetic corpus in which every fourth text is toxic."""
    generator = random.Random(seed)
    return [
        (prose if i % 4 else toxic_prose)(generator, generator.randint(10, 300))
        for i in range(count)
    ]


def score_texts(spark, model: ToxicityModel, texts) -> list[float]:
    return [
        score
        for _, score in sorted(
            documents(spark, texts).select("doc_id", model.score()).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on data with many duplicates of one toxic text, whose benign words must not be learned as toxic."""
    texts = (
        corpus(0, 200)
        + ["harmless gentle flowers grubnik zorfle"] * 100
        + [None, "unlabelled"]
    )
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(300)]
    labels += [(0, 0), (1, 0), (300, 0), (301, None), (None, 1), (999, 1)]
    docs_df = with_clashing_columns(documents(spark, texts), "toxic")
    return ToxicityModel.train(
        docs_df, with_clashing_columns(create_df(spark, labels, LABEL_SCHEMA))
    )


def test_held_out_accuracy(spark, model):
    assert [score >= 0.5 for score in score_texts(spark, model, corpus(1, 200))] == [
        n % 4 == 0 for n in range(200)
    ]


def test_scores_edge_case_texts(spark, model):
    generator = random.Random(2)
    long_text = prose(generator, 300_000)
    texts = [
        None,
        "",
        "...",
        "harmless gentle flowers",
        long_text,
        f"{long_text} {toxic_prose(generator, 200)}",
    ]
    null, empty, punctuation_only, harmless, long_clean, toxic_suffix = score_texts(
        spark, model, texts
    )
    assert 0 < null == empty == punctuation_only < 0.1
    assert max(harmless, long_clean) < 0.5 < toxic_suffix <= 1


def test_keep_clean_preserves_clean_rows_without_shuffle(spark, model):
    rows = [
        (1, "ka lo"),
        (1, "ka lo"),
        (None, None),
        (2, "ka GRUBNIK, lo zorfle! quäsh"),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING"), "score"
    )
    clean_df = model.keep_clean(docs_df)
    assert clean_df.collect() == docs_df.collect()[:3]
    assert "Exchange" not in get_executed_plan(clean_df)
    assert model.keep_clean(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0), ([(0, 0), (1, 1)], 0.5)],
)
def test_degenerate_training_data_gives_constant_score(spark, labels, score):
    constant_model = ToxicityModel.train(
        documents(spark, ["", None]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_texts(spark, constant_model, ["some text", None]) == [score, score]


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    assert train_toxicity_model(docs_df, labels_df) == train_toxicity_model(
        docs_df.repartition(3), flipped_df
    )


def test_toxicity_scores_query_held_out_accuracy(spark, medium_dir):
    scored_df = toxicity_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in held_out) >= 0.95 * len(held_out)
