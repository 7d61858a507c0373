"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from tickloom.plans.catalog import QUERIES


def capture_plan(spark, data_dir: str, query_name: str, capsys) -> str:
    QUERIES[query_name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_payload_is_parsed_once(spark, small_dir, capsys):
    assert (
        capture_plan(spark, small_dir, "tick_json_decode", capsys).count(
            "from_json(StructField(items"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["bollinger_bands", "crossover_sweep", "relative_strength_index"],
)
def test_series_is_aggregated_before_single_shuffle_by_symbol(
    spark, small_dir, capsys, name
):
    plan = capture_plan(spark, small_dir, name, capsys)
    agg_keys, series_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert (
        agg_keys.count("#"),
        series_keys.partition("#")[0],
        series_keys.count("#"),
    ) == (2, "symbol", 1)


@pytest.mark.parametrize("name", ["profit_ranked", "volume_ranked", "buy_candidates"])
def test_rankings_scan_once_and_shuffle_only_aggregates(spark, small_dir, capsys, name):
    plan = capture_plan(spark, small_dir, name, capsys)
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 2)


def test_small_watchlists_are_grouped_without_shuffle(spark, small_dir, capsys):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        capture_plan(spark, small_dir, "watchlist_picks", capsys),
    )
    assert shuffle_keys and not any("watchlist_id" in keys for keys in shuffle_keys)


def test_message_filters_are_pushed_down(spark, small_dir, capsys):
    assert "In(topic, [quotes_alt,quotes_main,quotes_manual])" in capture_plan(
        spark, small_dir, "tick_scan_multi", capsys
    )
    assert "StringStartsWith(payload,()" in capture_plan(
        spark, small_dir, "tick_pair_decode", capsys
    )
