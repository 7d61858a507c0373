"""Tests for models against brute-force NumPy references, held-out data and synthetic ground truth."""

import random

import numpy as np
import pandas as pd
import pytest

from tests.builders import at_minute
from tests.series import frame
from tickloom.models import clusters, regimes
from tickloom.operators.components import component_roots
from tickloom.operators.windows import WINDOW_BOUNDS_SCHEMA


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, node) for node in range(200, 300)),
        (400, 400),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a INT, b INT")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 300), 200
    )


def assert_near_best(
    matches: pd.DataFrame, vectors: pd.DataFrame, approx_factor: float
) -> None:
    """Assert that each match is within a factor of `approx_factor` of the nearest vector of another symbol.

    `vectors` must be indexed by symbol and hour.
    """
    assert sorted(zip(matches["symbol"], matches["hour_start"])) == sorted(
        vectors.index
    )
    for match in matches.itertuples():
        offsets = vectors - vectors.loc[match.symbol, match.hour_start]
        distances = np.sqrt((offsets**2).sum(axis=1)).drop(match.symbol)
        assert match.distance == pytest.approx(
            distances[match.match_symbol, match.match_hour], abs=1e-7
        )
        assert match.distance <= approx_factor * distances.min() + 1e-7


def test_no_empty_clusters_when_most_symbols_have_identical_features(spark):
    rows = [(f"S{i}", 1.0, float(max(i - 200, 0)), 0.0) for i in range(220)]
    features_df = spark.createDataFrame(rows, ["symbol", *clusters.FEATURES])
    assert {
        row.cluster_id for row in clusters.cluster_symbols(features_df).collect()
    } == set(range(5))
    assert clusters.cluster_symbols(features_df.where("liquidity > 17")).count() == 2


def next_window_examples(ticks: pd.DataFrame, amount: pd.Series) -> pd.DataFrame:
    """Pair each window's sum with the next window's and assign a train/test split, sorted by symbol and time."""
    sums = amount.groupby(
        [ticks["symbol"], ticks["event_time"].dt.floor("10min").rename("window_start")]
    ).sum()
    next_sums = sums.rename(lambda start: start - pd.Timedelta(minutes=10), level=1)
    examples = (
        pd.concat({"now": sums, "next": next_sums}, axis=1)
        .dropna()
        .sort_index()
        .reset_index()
    )
    cutoff = sorted(examples["window_start"])[(4 * len(examples) + 4) // 5 - 1]
    return examples.assign(
        split=np.where(examples["window_start"] < cutoff, "train", "test")
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["symbol", "window_start"], ignore_index=True)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


def test_regimes_form_single_markov_chain_across_midnight_and_gaps(spark):
    window_indices = [4, 5, 6, 9, 300]
    agitation = np.array([0.9, 1.2, 0.5, 0.4, 0.6])
    rows = [
        (at_minute(10 * n), at_minute(10 * n + 10), 1, float(value), 0.0)
        for n, value in zip(window_indices, agitation)
    ]
    windows_df = spark.createDataFrame(
        rows,
        f"{WINDOW_BOUNDS_SCHEMA}, symbols BIGINT, agitation DOUBLE, volume_surge DOUBLE",
    )
    initial_probs = np.array([0.7, 0.3])
    transitions = np.array([[0.9, 0.1], [0.2, 0.8]])
    model = regimes.RegimeModel(
        initial_probs, transitions, np.array([[0.0, 0], [1, 0]]), np.array([0.3, 1]), 1
    )
    paths = np.array(list(np.ndindex(*[2] * 5)))
    weights = initial_probs[paths[:, 0]] * np.exp(
        -((agitation - paths) ** 2).sum(axis=1) / 0.6
    )
    for step, gap in enumerate(np.diff(window_indices)):
        weights *= np.linalg.matrix_power(transitions, gap)[
            paths[:, step], paths[:, step + 1]
        ]
    posteriors = (
        regimes.label_windows(windows_df, model)
        .orderBy("window_start")
        .toPandas()["turbulent_chance"]
    )
    np.testing.assert_allclose(posteriors, weights @ paths / weights.sum())
    with pytest.raises(RuntimeError, match="did not converge"):
        regimes.fit_regimes(windows_df, most_steps=1)
