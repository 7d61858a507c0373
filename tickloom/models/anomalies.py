"""Tick anomaly detection based on deviation from per-symbol baseline profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    when,
)

from tickloom.operators.joins import join_lookup
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.session import checkpoint

# Maps each feature name to its SQL expression and the minimum deviation used for scoring.
FEATURES = {
    "move": ("ln(close_price / open_price)", 1e-4),
    "range": ("ln(high_price / low_price)", 1e-4),
    "volume": ("log1p(coalesce(abs(volume), 0))", 0.25),
}
_VALID_PRICES_CONDITION = (
    "open_price > 0 AND close_price > 0 AND low_price > 0 AND high_price >= low_price"
)

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563

# Weight of the prior (the median deviation across symbols), as an equivalent number of ticks.
_PRIOR_TICKS = 10


def tick_features(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and compute `FEATURES`, which are null for ticks with missing or invalid prices."""
    features = (
        expr(f"IF({_VALID_PRICES_CONDITION}, {formula}, NULL) AS {name}")
        for name, (formula, _) in FEATURES.items()
    )
    return deduplicate_ticks(
        ticks.select("*", "price_data.*"), "feed_id", "symbol", "event_time", *features
    )


def fit_profiles(features: DataFrame) -> DataFrame:
    """Estimate the median and deviation of each feature per symbol.

    The estimates use percentiles, so they are robust to outliers. Deviations are shrunk towards the median
    across symbols, more strongly for symbols with fewer ticks.
    """
    aggregates = []
    for name in FEATURES:
        deciles = percentile_approx(name, [0.1, 0.5, 0.9], 1000)
        deviation = (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE
        aggregates += [
            deciles[1].alias(f"{name}_centre"),
            deviation.alias(f"{name}_deviation"),
        ]
    stats = checkpoint(
        features.filter("move IS NOT NULL")
        .groupBy("symbol")
        .agg(count("*").alias("n"), *aggregates)
    )
    priors = stats.agg(
        *(percentile_approx(f"{name}_deviation", 0.5).alias(name) for name in FEATURES)
    ).first()

    def shrink_deviation(name: str, floor: float) -> Column:
        weighted_sum = col("n") * col(f"{name}_deviation") + _PRIOR_TICKS * (
            priors[name] or 0.0
        )
        return greatest(weighted_sum / (col("n") + _PRIOR_TICKS), lit(floor))

    return stats.withColumns(
        {
            f"{name}_deviation": shrink_deviation(name, floor)
            for name, (_, floor) in FEATURES.items()
        }
    )


def score_ticks(
    features: DataFrame, profiles: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Return each tick's largest absolute z-score against its symbol's profile, and the feature that produced it.

    Ticks scoring above `threshold` are flagged as anomalies. Ticks with a null score are also flagged, with
    cause 'bad_prices', or 'unknown_symbol' if the symbol has no profile.
    """
    z_scores = (
        expr(
            f"struct(abs({name} - {name}_centre) / {name}_deviation AS score, '{name}' AS cause)"
        )
        for name in FEATURES
    )
    cause = (
        when(col("move").isNull(), "bad_prices")
        .when(col("n").isNull(), "unknown_symbol")
        .otherwise(col("worst.cause"))
    )
    return (
        join_lookup(features, profiles, ["symbol"], spread_by="tick_id")
        .withColumn("worst", greatest(*z_scores))
        .select(
            "tick_id",
            "feed_id",
            "symbol",
            "event_time",
            "worst.score",
            cause.alias("cause"),
            coalesce(col("worst.score") > threshold, lit(True)).alias("is_anomaly"),
        )
    )
