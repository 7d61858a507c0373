import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import prose, create_df, with_clashing_columns
from tests.llm.test_toxicity import corpus
from tickloom.operators.joins import BROADCAST_SETTING, ROWS_PER_SALT_SETTING
from tickloom.session import materialize, settings

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def write_input(spark, input_dir, rows, labels) -> str:
    with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "size"
    ).write.parquet(f"{input_dir}/documents.parquet")
    create_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    texts = corpus(3, 200)
    rows = [(doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    rows += [(200 + i, texts[1].upper(), None, "b") for i in range(100)] + [
        rows[2],
        rows[4],
    ]
    rows += [(300, None, None, None), (301, "", "en", "a"), (None, "no id", "en", None)]
    rows += [(302, prose(random.Random(4), 250_000), "en", "long")]
    return write_input(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(n, int(n % 4 == 0)) for n in range(200)],
    )


@pytest.fixture(scope="module")
def stages(spark, data_dir) -> list:
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_outputs_expected_documents(stages):
    raw, non_toxic, deduplicated, mixed, encoded = map(ids, stages)
    assert raw - non_toxic == Counter([*range(0, 200, 4), 4])
    assert non_toxic - deduplicated == Counter([*range(200, 300), 2, 301])
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 3
    assert encoded == mixed
    assert all(stage.dtypes == stages[0].dtypes for stage in stages[:-1])


def test_output_is_unchanged_with_broadcast_joins_disabled(spark, data_dir, stages):
    with settings(spark, {BROADCAST_SETTING: "-1", ROWS_PER_SALT_SETTING: "20"}):
        assert Counter(
            corpus_pipeline.run(spark, data_dir).drop("token_ids").collect()
        ) == Counter(stages[-1].drop("token_ids").collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input(spark, tmp_path, [], [])).collect() == []
    )
