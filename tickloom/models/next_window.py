"""Models that predict a symbol's next ten-minute window from its earlier windows.

Both use a chronological train/test split: they train on the first 80% of the examples, and every feature
comes from the example's own window or earlier ones to avoid look-ahead bias.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    expr,
    lag,
    lead,
    lit,
    signum,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.functions.clock import time_literal
from tickloom.operators.measures import AVG_OPEN, PROFIT, log_volume
from tickloom.operators.running import (
    RunningAggregate,
    FrameEnd,
    with_running_aggregates_by_block,
)
from tickloom.operators.ticks import deduplicate_ticks, quoted, tradable
from tickloom.operators.windows import TEN_MINUTES, aggregate_windows, window_sums
from tickloom.session import checkpoint
from tickloom.sinks.tables import next_version

log = logging.getLogger(__name__)


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("window_start")


def _rolling_mean(value: Column, num_windows: int | None = None) -> Column:
    """Average over the symbol's last `num_windows` non-empty windows (all by default), including the current one."""
    return avg(value).over(
        _symbol_window().rowsBetween(
            1 - num_windows if num_windows else Window.unboundedPreceding, 0
        )
    )


def _build_examples(windows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Keep windows directly followed by another, adding the given columns and ``split`` ('train' or 'test')."""
    has_next = lead("window_start").over(_symbol_window()) == col("window_end")
    examples = checkpoint(
        windows.withColumns({**columns, "has_next": has_next}).filter("has_next")
    )
    count = col("count")
    cumulative_counts = with_running_aggregates_by_block(
        examples.groupBy("window_start").count(),
        [],
        to_date("window_start"),
        ["window_start"],
        through=RunningAggregate(F.sum, count),
        total=RunningAggregate(F.sum, count, FrameEnd.WHOLE_GROUP),
    )
    cutoff = (
        cumulative_counts.filter("5 * through >= 4 * total")
        .agg(F.min("window_start"))
        .first()[0]
    )
    is_train = col("window_start") < time_literal(cutoff) if cutoff else lit(False)
    return examples.withColumn("split", when(is_train, "train").otherwise("test"))


def _fit_and_predict(
    examples: DataFrame,
    features: list[str],
    estimator: Estimator,
    path: str,
    output: Column,
    fallback: Column,
) -> DataFrame:
    """Fit on the training rows, save the pipeline under `path`, and add its `output` to all rows as ``estimate``.

    If there are no training rows, use `fallback` as the estimate and save no model.
    """
    train = examples.filter("split = 'train'")
    if train.isEmpty():
        log.warning("too short a history to train on; no model is saved at %s", path)
        return examples.withColumn("estimate", fallback)
    model = Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator]
    ).fit(train)
    with next_version(examples.sparkSession, path) as version_path:
        model.save(version_path)
    return model.transform(examples).withColumn("estimate", output)


def predict_profit_direction(ticks: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that a symbol closes above its open in the next window, using logistic regression.

    Price moves are in basis points and asinh-transformed, so that a few outlier prices cannot dominate the fit.
    """
    sums = window_sums(tradable(ticks), TEN_MINUTES, PROFIT.fields).withColumns(
        {
            "gains": expr(f"CAST({PROFIT.amount.sign} > 0 AS INT)"),
            "move": asinh(
                1e4
                * zeroifnull(try_divide(PROFIT.amount.mean(), AVG_OPEN.amount.mean()))
            ),
        }
    )
    move = col("move")
    features = {
        "move": move,
        "previous_move": lag(move, 1, 0.0).over(_symbol_window()),
        "activity": _rolling_mean(F.abs(signum(move))),
    }
    examples = _build_examples(
        sums, {**features, "label": lead("gains").over(_symbol_window())}
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    scored = _fit_and_predict(
        examples,
        list(features),
        estimator,
        model_path,
        vector_to_array("probability")[1],
        lit(0.5),
    )
    return scored.selectExpr(
        "symbol", "window_start", "split", "label", "estimate AS score"
    )


def forecast_volume(ticks: DataFrame, model_path: str) -> DataFrame:
    """Forecast each symbol's next log volume by linear regression on its current value and rolling and expanding means."""
    deduplicated = deduplicate_ticks(quoted(ticks), "symbol", "event_time", "volume")
    volumes = aggregate_windows(
        deduplicated, TEN_MINUTES, [log_volume(F.sum("volume")).alias("log_volume")]
    )
    level = col("log_volume")
    features = {
        "log_volume": level,
        "half_hour": _rolling_mean(level, 3),
        "two_hours": _rolling_mean(level, 12),
        "usual": _rolling_mean(level),
    }
    examples = _build_examples(
        volumes, {**features, "target": lead(level).over(_symbol_window())}
    )
    estimator = LinearRegression(labelCol="target", regParam=1e-3, solver="normal")
    scored = _fit_and_predict(
        examples, list(features), estimator, model_path, col("prediction"), level
    )
    return scored.selectExpr(
        "symbol",
        "window_start",
        "split",
        "log_volume",
        "target",
        "estimate AS forecast",
    )
