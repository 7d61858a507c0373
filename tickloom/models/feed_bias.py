"""Estimate each feed's relative price bias, allowing for feeds that cover different symbols and minutes.

The model is ln(quote) = symbol-minute level + feed bias, a two-way fixed effects model fitted by least
squares. Eliminating the levels leaves one equation per feed, ``L bias = excess``, where a feed's excess is
the sum of its log quotes' deviations from their symbol-minute mean and L is the Laplacian of the feed
overlap graph. Biases sum to 0 within each connected component.

L depends only on which feeds quote together and how often. Quotes are therefore aggregated once into
panels (distinct sets of feeds quoting the same symbol and minute), and the conjugate gradient solver runs
on the panels with every vector stored in a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tickloom.operators.components import component_roots
from tickloom.operators.joins import join_lookup
from tickloom.operators.quotes import SYMBOL_MINUTE_KEYS, get_latest_feed_quotes
from tickloom.session import materialize


def _multi_feed_quotes(ticks: DataFrame) -> DataFrame:
    """Return the per-feed log ``quotes`` and their mean ``level`` for each symbol-minute with multiple feeds."""
    quotes = get_latest_feed_quotes(ticks).withColumn("log_quote", log("close_price"))
    feed_quotes = sort_array(collect_list(struct("feed_id", "log_quote"))).alias(
        "quotes"
    )
    return (
        quotes.groupBy(*SYMBOL_MINUTE_KEYS)
        .agg(feed_quotes, avg("log_quote").alias("level"))
        .filter("size(quotes) > 1")
        .drop(*SYMBOL_MINUTE_KEYS)
    )


def _apply_laplacian(state: DataFrame, panel_members: DataFrame) -> DataFrame:
    """Add ``image``, the matrix-vector product of L and ``direction``."""
    member_directions = join_lookup(
        panel_members,
        state.select("feed_id", "direction"),
        ["feed_id"],
        spread_by="panel",
    )
    panel_term = expr("avg(cells * direction) AS pull")
    panels = member_directions.groupBy("panel").agg(
        collect_list("feed_id").alias("feeds"), panel_term
    )
    feed_totals = (
        panels.selectExpr("explode(feeds) AS feed_id", "pull")
        .groupBy("feed_id")
        .agg(F.sum("pull").alias("pull"))
    )
    return state.join(feed_totals, "feed_id").selectExpr(
        *state.columns, "n * direction - pull AS image"
    )


def _solve_conjugate_gradient(
    feeds: DataFrame, panel_members: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for the biases by conjugate gradient, preconditioned with each feed's quote count.

    The solution is unique only up to a constant per connected component.
    """

    def compute_residual_norms(state: DataFrame) -> tuple[float, float]:
        return state.selectExpr(
            "sum(residual * residual / n)", "coalesce(max(abs(residual) / n), 0)"
        ).first()

    state = feeds.selectExpr(
        "feed_id", "n", "0D AS bias", "excess AS residual", "excess / n AS direction"
    )
    sq_norm, max_residual = compute_residual_norms(state)
    for _ in range(max_iterations):
        if max_residual <= tolerance:
            return state.select("feed_id", "n", "bias")
        state = materialize(_apply_laplacian(state, panel_members), "biases")
        step_size = sq_norm / state.selectExpr("sum(direction * image)").first()[0]
        state = state.withColumns(
            {
                "bias": col("bias") + step_size * col("direction"),
                "residual": col("residual") - step_size * col("image"),
            }
        ).drop("image")
        prev_sq_norm, (sq_norm, max_residual) = sq_norm, compute_residual_norms(state)
        state = state.withColumn(
            "direction",
            expr("residual / n") + sq_norm / prev_sq_norm * col("direction"),
        )
    raise RuntimeError(f"feed biases did not converge in {max_iterations} steps")


def price_factors(
    ticks: DataFrame, tolerance: float = 1e-11, max_iterations: int = 2000
) -> DataFrame:
    """Return each feed's count of quotes that overlap with another feed, and its multiplicative price bias."""
    symbol_minutes = materialize(_multi_feed_quotes(ticks), "cells")
    excess = expr("sum(log_quote - level) AS excess")
    feeds = (
        symbol_minutes.select("level", inline("quotes"))
        .groupBy("feed_id")
        .agg(count("*").alias("n"), excess)
    )
    panels = symbol_minutes.groupBy(col("quotes.feed_id").alias("feeds")).agg(
        count("*").alias("cells")
    )
    panels_with_id = panels.withColumn("panel", monotonically_increasing_id())
    panel_members = panels_with_id.selectExpr(
        "panel", "cells", "feeds[0] AS first_feed", "explode(feeds) AS feed_id"
    )
    panel_members = materialize(panel_members, "panels")
    biases = _solve_conjugate_gradient(
        materialize(feeds, "biases"), panel_members, tolerance, max_iterations
    )
    roots = component_roots(
        panel_members.select("feed_id", "first_feed").distinct()
    ).toDF("feed_id", "root")
    biases_with_root = biases.join(roots, "feed_id", "left").withColumn(
        "root", coalesce("root", "feed_id")
    )
    component_means = biases_with_root.groupBy("root").agg(avg("bias").alias("centre"))
    return biases_with_root.join(component_means, "root").selectExpr(
        "feed_id", "n", "exp(bias - centre) AS price_factor"
    )
