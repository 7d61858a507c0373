"""Market betas and first principal component loadings per symbol, both computed from minute returns."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, lit, sqrt, var_pop

from tickloom.operators.joins import join_lookup
from tickloom.session import cached, checkpoint, materialize


def compute_betas(returns: DataFrame, min_observations: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted market return."""
    returns = materialize(returns, "returns")
    market_returns = checkpoint(
        returns.groupBy("minute_start").agg(avg("log_return").alias("market"))
    )
    return (
        join_lookup(returns, market_returns, ["minute_start"], spread_by="symbol")
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            covar_pop("log_return", "market").alias("covariance"),
            var_pop("market").alias("market_variance"),
            var_pop("log_return").alias("own_variance"),
        )
        .filter(col("n") >= min_observations)
        .selectExpr(
            "symbol",
            "n",
            "try_divide(covariance, market_variance) AS beta",
            "try_divide(covariance, sqrt(market_variance * own_variance)) AS correlation",
        )
    )


# The LOBPCG search subspace (current estimate, previous update, residual) and its matrix-vector products.
_BASIS = ("loading", "move", "residual")
_IMAGES = tuple(f"{name}_image" for name in _BASIS)


def _gram_matrix(vectors: DataFrame, columns: Sequence[str]) -> np.ndarray:
    dot_products = ", ".join(
        f"coalesce(sum({a} * {b}), 0)" for a in columns for b in columns
    )
    return np.reshape(
        vectors.selectExpr(f"array({dot_products})").first()[0],
        (len(columns), len(columns)),
    )


def _maximize_rayleigh_quotient(gram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the maximum Rayleigh quotient over the span of the basis, and the weights of its unit vector."""
    size = len(_BASIS)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram[:size, :size])
    is_independent = gram_eigvals > 1e-14 * gram_eigvals[-1]
    orthonormal = gram_eigvecs[:, is_independent] / np.sqrt(
        gram_eigvals[is_independent]
    )
    eigvals, eigvecs = np.linalg.eigh(orthonormal.T @ gram[:size, size:] @ orthonormal)
    return float(eigvals[-1]), orthonormal @ eigvecs[:, -1]


def _linear_combination(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"{name} * {float(weight)!r}D" for name, weight in zip(columns, weights)
        )
    )


def leading_factor(
    returns: DataFrame,
    min_observations: int = 30,
    tolerance: float = 5e-4,
    max_iterations: int = 300,
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of the L2-normalized return vectors.

    The symbol-by-symbol matrix is never materialized: a matrix-vector product is a sum per minute followed
    by a sum per symbol. Each iteration of LOBPCG (Knyazev, 2001) needs one such product. All vectors stay
    in DataFrames; only their 6x6 Gram matrix is collected to the driver.
    """
    symbol_window = Window.partitionBy("symbol")
    symbol_stats = {
        "n": count("*").over(symbol_window),
        "length": sqrt(F.sum(col("log_return") ** 2).over(symbol_window)),
    }
    normalized_returns = materialize(
        returns.withColumns(symbol_stats)
        .filter((col("n") >= min_observations) & (col("log_return") != 0))
        .selectExpr("symbol", "n", "minute_start", "log_return / length AS entry"),
        "unit-returns",
    )

    def cache_partitioned_by(join_key: str) -> AbstractContextManager[DataFrame]:
        """Cache the returns partitioned and sorted by the join key, so each iteration shuffles only its vectors."""
        return cached(
            normalized_returns.repartition(join_key).sortWithinPartitions(join_key)
        )

    with cache_partitioned_by("symbol") as by_symbol, cache_partitioned_by(
        "minute_start"
    ) as by_minute:
        return _leading_eigenvector(by_symbol, by_minute, tolerance, max_iterations)


def _leading_eigenvector(
    by_symbol: DataFrame, by_minute: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    def with_residual_image(vectors: DataFrame) -> DataFrame:
        with_residual = by_symbol.join(vectors.select("symbol", "residual"), "symbol")
        factor = with_residual.groupBy("minute_start").agg(
            expr("sum(entry * residual) AS common")
        )
        with_factor = by_minute.join(materialize(factor, "factor"), "minute_start")
        image = with_factor.groupBy("symbol").agg(
            expr("sum(entry * common) AS residual_image")
        )
        return materialize(
            vectors.drop("residual_image").join(image, "symbol"), "loadings"
        )

    # Start near the all-ones vector, since symbols mostly move together. The jitter handles markets that
    # split into equal, anticorrelated halves.
    initial_guess = expr("1 + hash(symbol) / 8e9")
    vectors = (
        by_symbol.select("symbol", "n")
        .distinct()
        .withColumns(dict.fromkeys(_BASIS + _IMAGES, lit(0.0)))
    )
    vectors = materialize(vectors.withColumn("residual", initial_guess), "loadings")
    if vectors.isEmpty():
        return vectors.selectExpr("symbol", "n", "loading", "0D AS eigenvalue")
    for _ in range(max_iterations):
        vectors = with_residual_image(vectors)
        gram = _gram_matrix(vectors, _BASIS + _IMAGES)
        eigenvalue, weights = _maximize_rayleigh_quotient(gram)
        residual_weights = np.concatenate([-eigenvalue * weights, weights])
        vectors = vectors.withColumns(
            {
                "loading": _linear_combination(_BASIS, weights),
                "loading_image": _linear_combination(_IMAGES, weights),
                "move": _linear_combination(_BASIS[1:], weights[1:]),
                "move_image": _linear_combination(_IMAGES[1:], weights[1:]),
                "residual": _linear_combination(
                    _BASIS + _IMAGES, residual_weights / eigenvalue
                ),
            }
        )
        if residual_weights @ gram @ residual_weights <= (tolerance * eigenvalue) ** 2:
            sign = 1 if vectors.agg(F.sum("loading")).first()[0] >= 0 else -1
            loading = (sign * col("loading")).alias("loading")
            return vectors.select(
                "symbol", "n", loading, lit(eigenvalue).alias("eigenvalue")
            )
    raise RuntimeError(f"the leading factor did not converge in {max_iterations} steps")
