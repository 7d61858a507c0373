import random

import pytest

from tests.llm.rows import get_executed_plan, prose, create_df, with_clashing_columns
from tickloom.llm.queries import URL_RULES
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter

LABELLED_URL_SCHEMA = "url STRING, blocked INT"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate synthetic (url, blocked) pairs with a topic keyword in either the host or the path."""
    generator, urls = random.Random(seed), []
    for i in range(count):
        topic = generator.choice(
            [("library", "garden", "weather"), ("casino", "pills", "jackpot")][i % 2]
        )
        parts = generator.sample([topic + prose(generator, 1), prose(generator, 1)], 2)
        urls.append((f"https://{parts[0]}.example.org/{parts[1]}/{i}", i % 2))
    return urls


@pytest.fixture(scope="module")
def trained(spark) -> UrlFilter:
    null_rows = [(None, 0), ("https://unlabelled.example.org/", None)]
    return UrlFilter.train(
        with_clashing_columns(
            create_df(
                spark, generate_labelled_urls(0, 120) + null_rows, LABELLED_URL_SCHEMA
            )
        )
    )


def test_held_out_accuracy(spark, trained):
    classified_df = trained.judge(
        create_df(spark, generate_labelled_urls(1, 200), LABELLED_URL_SCHEMA)
    )
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
        >= 196
    )
    assert "Exchange" not in get_executed_plan(classified_df)


def test_parses_urls_and_applies_longest_matching_rule(spark, trained):
    cases = {
        "https://WWW.Example.COM/en/Casino?x=/y#z": (
            "www.example.com",
            "/en/Casino",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/://garden": ("net", "/fr/://garden", "net/fr/", BLOCK),
        "http://casino.example.com?next=/en/": ("casino.example.com", "", None, BLOCK),
        "http://Ä-Garden.example.net:80/es/\n": (
            "Ä-garden.example.net:80",
            "/es/\n",
            None,
            ALLOW,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    results = trained.judge(
        create_df(spark, zip(cases), "url STRING"), URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == cases


def test_handles_long_duplicate_urls_tied_rules_and_column_collisions(spark, trained):
    path = "/" + "é" * 200_000
    urls_df = with_clashing_columns(
        create_df(spark, [(f"http://a.example{path}",)] * 2, "url STRING"),
        "probability",
        "HOST",
    )
    results = trained.judge(
        urls_df, [Rule(ALLOW, "example"), Rule(BLOCK, "example")]
    ).collect()
    assert [(row.host, row.path, row.verdict) for row in results] == [
        ("a.example", path, BLOCK)
    ] * 2
    assert (
        results[0]["odd.name"]
        == results[0].features
        == results[0].probability
        == "extra"
    )


@pytest.mark.parametrize(
    "labelled, verdict", [([], ALLOW), ([("a://b", 0)], ALLOW), ([("a://b", 1)], BLOCK)]
)
def test_too_few_labels_give_constant_verdict(spark, labelled, verdict):
    url_filter = UrlFilter.train(create_df(spark, labelled, LABELLED_URL_SCHEMA))
    assert (
        url_filter.judge(create_df(spark, [("c://d",)], "url STRING")).first().verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark, trained):
    assert trained.judge(create_df(spark, [], "url STRING"), URL_RULES).collect() == []
