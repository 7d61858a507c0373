"""Detect calm and turbulent market regimes using a two-state hidden Markov model with Gaussian emissions.

The full history is a single Markov chain, which also transitions through windows without ticks. Days are
still processed in parallel: each is evaluated for every combination of entry and exit state. Only these
small per-day summaries are collected and combined on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    percentile_approx,
    to_date,
    zeroifnull,
)

from tickloom.files import HadoopPath
from tickloom.functions.clock import period_number
from tickloom.kernels import register_pickle_by_value
from tickloom.operators.measures import log_volume
from tickloom.operators.running import (
    RunningAggregate,
    FrameEnd,
    with_running_aggregates_by_block,
)
from tickloom.operators.ticks import tradable
from tickloom.operators.windows import (
    WINDOW_BOUNDS,
    WINDOW_BOUNDS_SCHEMA,
    TEN_MINUTES,
    aggregate_windows,
)
from tickloom.session import checkpoint
from tickloom.sinks.tables import get_current_version, next_version

register_pickle_by_value(__name__)

FEATURES = ("agitation", "volume_surge")
_MODEL_FILE = "model.json"

# Within-state variance floor per feature. Volume also drifts independently of the regime, so a change
# below 0.25 is never strong evidence.
_MIN_VARIANCES = (1e-6, 0.25**2)

# Minimum number of standard deviations by which the turbulent mean must exceed the calm mean, per feature.
# Without this separation, a history with no turbulence would still be split into two regimes.
_MIN_CONTRAST = (3.0, 0.0)

# Floor on the relative log density, so that the less likely state's probability never underflows a double.
_MIN_LOG_DENSITY = -300.0

# All (entry state, exit state) combinations for a day.
_TRANSITIONS = tuple(product(range(2), repeat=2))

# Number of windows on either side (three hours) that form a symbol's volume baseline.
_SURROUNDING_WINDOWS = 18


def market_windows(ticks: DataFrame) -> DataFrame:
    """Compute the mean log excess of absolute returns and volumes over each symbol's baseline, per ten-minute window.

    Per-symbol baselines keep the features independent of the symbol mix. The volume baseline is a centered
    rolling mean; otherwise the model would learn intraday seasonality instead of regimes.
    """
    aggregates = [
        expr("avg(log1p(1e4 * abs(close_price / open_price - 1))) AS profit_size"),
        log_volume(avg("volume")).alias("volume_size"),
    ]
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    full_frame = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centered_frame = symbol_window.rowsBetween(
        -_SURROUNDING_WINDOWS, _SURROUNDING_WINDOWS
    )
    deviations = {
        "agitation": col("profit_size") - avg("profit_size").over(full_frame),
        "volume_surge": col("volume_size") - avg("volume_size").over(centered_frame),
    }
    return (
        aggregate_windows(tradable(ticks), TEN_MINUTES, aggregates)
        .withColumns(deviations)
        .groupBy(*WINDOW_BOUNDS)
        .agg(count("*").alias("symbols"), *(avg(name).alias(name) for name in FEATURES))
    )


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters, indexed by state (calm first) and by feature.

    Windows with fewer than `full_market` symbols are down-weighted.
    """

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    full_market: float

    def _evidence(self, day: pd.DataFrame) -> np.ndarray:
        return np.minimum(day[["symbols"]].to_numpy() / self.full_market, 1)

    def smooth(
        self, day: pd.DataFrame, entry_state: int, exit_state: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the forward-backward algorithm over one day's windows, which must be sorted by time.

        Return the state posteriors, expected one-step transition counts and log likelihood. All three are
        conditioned on `entry_state`, the state of the last window before the day, and cover only paths
        that end the day in `exit_state`.
        """
        deviations = day[list(FEATURES)].to_numpy()[:, None, :] - self.means
        log_density = (
            -0.5
            * (deviations**2 / self.variances + np.log(self.variances)).sum(axis=2)
            * self._evidence(day)
        )
        max_log_density = log_density.max(axis=1, keepdims=True)
        density = np.exp(np.maximum(log_density - max_log_density, _MIN_LOG_DENSITY))
        density[-1, 1 - exit_state] = 0
        transition_matrices = [self._across(gap) for gap in day["gap"]]
        forward = np.empty((len(day) + 1, 2))
        backward = np.ones_like(density)
        scales = np.empty(len(day))
        forward[0] = np.eye(2)[entry_state]
        for t in range(len(day)):
            joint = density[t] * (forward[t] @ transition_matrices[t])
            scales[t] = joint.sum()
            forward[t + 1] = joint / scales[t]
        for t in range(len(day) - 1, 0, -1):
            backward[t - 1] = (
                transition_matrices[t] @ (density[t] * backward[t]) / scales[t]
            )
        is_adjacent = day["gap"].to_numpy() == 1
        transition_counts = self.transitions * (
            forward[:-1][is_adjacent].T
            @ (density * backward / scales[:, None])[is_adjacent]
        )
        return (
            forward[1:] * backward,
            transition_counts,
            np.log(scales).sum() + max_log_density.sum(),
        )

    def _across(self, gap: int) -> np.ndarray:
        """Return the `gap`-step transition matrix. A gap of 0 marks the very first window, which uses the state priors."""
        return (
            np.linalg.matrix_power(self.transitions, gap)
            if gap
            else np.tile(self.shares, (2, 1))
        )

    def expected_counts(
        self, day: pd.DataFrame, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the day's sufficient statistics (E-step) as a flat array, with the log likelihood last.

        Each state contributes its transition counts, total weight, and weighted sums and sums of squares.
        """
        posteriors, transition_counts, log_likelihood = self.smooth(
            day, entry_state, exit_state
        )
        values = day[list(FEATURES)].to_numpy()
        moments = (posteriors * self._evidence(day)).T @ np.column_stack(
            [np.ones(len(day)), values, values**2]
        )
        return np.append(np.hstack([transition_counts, moments]), log_likelihood)

    def refitted(self, counts: np.ndarray) -> RegimeModel:
        """Re-estimate the model from summed counts (M-step), with add-one smoothing to avoid zero probabilities.

        Variances are tied across states, so that a more volatile window is never more likely to be calm.
        """
        transition_counts, weights, sums, sum_squares = np.split(
            counts.reshape(2, -1), [2, 3, 3 + len(FEATURES)], axis=1
        )
        calm_mean, turbulent_mean = sums / (weights + 1e-9)
        means = np.array(
            [
                calm_mean,
                np.maximum(
                    turbulent_mean, calm_mean + _MIN_CONTRAST * np.sqrt(self.variances)
                ),
            ]
        )
        squared_deviations = (
            sum_squares - 2 * means * sums + weights * means**2
        ).sum(axis=0)
        return RegimeModel(
            shares=(weights[:, 0] + 1) / (weights + 1).sum(),
            transitions=(transition_counts + 1)
            / (transition_counts + 1).sum(axis=1, keepdims=True),
            means=means,
            variances=np.maximum(squared_deviations / weights.sum(), _MIN_VARIANCES),
            full_market=self.full_market,
        )


def save_model(spark: SparkSession, model: RegimeModel, path: str) -> None:
    """Save the model as a new version under `path`."""
    model_json = json.dumps(
        {name: np.asarray(value).tolist() for name, value in asdict(model).items()}
    )
    with next_version(spark, path) as version_path:
        HadoopPath(spark, version_path).publish(_MODEL_FILE, model_json)


def load_model(spark: SparkSession, path: str) -> RegimeModel:
    """Load the latest model version under `path`."""
    model_json = (
        HadoopPath(spark, get_current_version(spark, path)) / _MODEL_FILE
    ).read_text()
    return RegimeModel(
        **{name: np.array(value) for name, value in json.loads(model_json).items()}
    )


def _apply_per_day(
    windows: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    by_day = windows.groupBy(to_date("window_start"))
    return by_day.applyInPandas(
        lambda day: func(day.sort_values("window_start")), schema
    )


def _with_gaps(windows: DataFrame) -> DataFrame:
    """Add ``gap``, the distance in windows to the previous non-empty window, or 0 if there is none."""
    window_index = period_number("window_start", TEN_MINUTES.length)
    prev_index = RunningAggregate(F.max, window_index, FrameEnd.PREVIOUS_ROW)
    with_prev_index = with_running_aggregates_by_block(
        windows, [], to_date("window_start"), ["window_start"], gap=prev_index
    )
    return with_prev_index.withColumn("gap", zeroifnull(window_index - col("gap")))


def _forward_backward_over_days(
    windows: DataFrame, model: RegimeModel
) -> tuple[dict[date, np.ndarray], np.ndarray, float]:
    """Return per-day posteriors over `_TRANSITIONS`, total expected counts and the log likelihood for the full history."""

    def compute_day_stats(day: pd.DataFrame) -> pd.DataFrame:
        stats = np.concatenate(
            [model.expected_counts(day, *transition) for transition in _TRANSITIONS]
        )
        return pd.DataFrame(
            {"day": [day["window_start"].iloc[0].date()], "outcomes": [stats]}
        )

    stats_by_day = dict(
        sorted(
            _apply_per_day(
                windows, compute_day_stats, "day DATE, outcomes ARRAY<DOUBLE>"
            ).collect()
        )
    )
    daily_stats = [
        np.reshape(flat_stats, (len(_TRANSITIONS), -1))
        for flat_stats in stats_by_day.values()
    ]
    daily_log_likelihoods = [stats[:, -1].reshape(2, 2) for stats in daily_stats]
    forward = [np.log(model.shares)]
    backward = [np.zeros(2)]
    for forward_day, backward_day in zip(
        daily_log_likelihoods, reversed(daily_log_likelihoods)
    ):
        forward.append(np.logaddexp.reduce(forward[-1][:, None] + forward_day, axis=0))
        backward.insert(0, np.logaddexp.reduce(backward_day + backward[0], axis=1))
    log_likelihood = np.logaddexp.reduce(forward[-1])
    posteriors = [
        np.exp(f[:, None] + day + b - log_likelihood).ravel()
        for f, day, b in zip(forward, daily_log_likelihoods, backward[1:])
    ]
    counts = sum(
        posterior @ stats[:, :-1] for posterior, stats in zip(posteriors, daily_stats)
    )
    return dict(zip(stats_by_day, posteriors)), counts, log_likelihood


def fit_regimes(
    windows: DataFrame, tolerance: float = 1e-3, most_steps: int = 200
) -> RegimeModel:
    """Fit the model to materialized `market_windows` output using Baum-Welch (EM).

    Iteration stops once the log likelihood per window improves by less than `tolerance`.
    """
    quartile_exprs = (percentile_approx(name, [0.25, 0.75]) for name in FEATURES)
    num_windows, median_symbols, *quartiles = windows.agg(
        count("*"), percentile_approx("symbols", 0.5), *quartile_exprs
    ).first()
    means = np.array(quartiles).T if num_windows else np.zeros((2, len(FEATURES)))
    variances = np.maximum((means[1] - means[0]) ** 2 / 4, _MIN_VARIANCES)
    model = RegimeModel(
        np.full(2, 0.5),
        np.array([[0.9, 0.1], [0.1, 0.9]]),
        means,
        variances,
        median_symbols or 1,
    )
    if not num_windows:
        return model
    windows = checkpoint(_with_gaps(windows))
    prev_log_likelihood = -np.inf
    for _ in range(most_steps):
        _, counts, log_likelihood = _forward_backward_over_days(windows, model)
        model = model.refitted(counts)
        if log_likelihood - prev_log_likelihood < tolerance * num_windows:
            return model
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"market regimes did not converge in {most_steps} steps")


def label_windows(windows: DataFrame, model: RegimeModel) -> DataFrame:
    """Add each materialized window's probability of turbulence given the full history, and its most likely ``regime``."""
    windows = _with_gaps(windows)
    posteriors_by_day, _, _ = _forward_backward_over_days(windows, model)

    def label_day(day: pd.DataFrame) -> pd.DataFrame:
        conditional_probs = np.array(
            [model.smooth(day, *transition)[0][:, 1] for transition in _TRANSITIONS]
        )
        turbulent_prob = (
            posteriors_by_day[day["window_start"].iloc[0].date()] @ conditional_probs
        )
        return day.drop(columns="gap").assign(
            turbulent_chance=turbulent_prob.clip(0, 1)
        )

    schema = f"{WINDOW_BOUNDS_SCHEMA}, symbols BIGINT, agitation DOUBLE, volume_surge DOUBLE, turbulent_chance DOUBLE"
    regime = expr("IF(turbulent_chance > 0.5, 'turbulent', 'calm')")
    return _apply_per_day(windows, label_day, schema).withColumn("regime", regime)
