"""Per-symbol AR(3) models, fitted for all symbols at once using column expressions."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first

from tickloom.operators.series import in_time_order, with_returns

_LAGS = (1, 2, 3)

# Gaussian elimination on the normal equations g a = b. The ridge penalty keeps every pivot >= 1.
_ELIMINATION_STEPS = (
    {
        "g22": "g22 - g12 / g11 * g12",
        "g23": "g23 - g12 / g11 * g13",
        "g33": "g33 - g13 / g11 * g13",
        "b2": "b2 - g12 / g11 * b1",
        "b3": "b3 - g13 / g11 * b1",
    },
    {"a3": "(b3 - g23 / g22 * b2) / (g33 - g23 / g22 * g23)"},
    {"a2": "(b2 - g23 * a3) / g22"},
    {"a1": "(b1 - g12 * a2 - g13 * a3) / g11"},
)


def fit_autoregressions(closes: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit a ridge regression of each symbol's minute return, in basis points, on its first three lags."""
    symbol_window = in_time_order().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normal_equations = {
        f"b{i}": F.sum(expr(f"x{i} * y")).over(symbol_window) for i in _LAGS
    }
    for i, j in combinations_with_replacement(_LAGS, 2):
        normal_equations[f"g{i}{j}"] = F.sum(expr(f"x{i} * x{j}")).over(
            symbol_window
        ) + int(i == j)
    # A return is null after a gap, so four consecutive non-null returns come from adjacent minutes.
    examples = (
        with_returns(closes)
        .withColumn("y", 10000 * col("log_return"))
        .withColumns(
            {f"x{lag}": F.lag("y", lag).over(in_time_order()) for lag in _LAGS}
        )
        .filter("y + x1 + x2 + x3 IS NOT NULL")
        .withColumns(normal_equations)
    )
    for step in _ELIMINATION_STEPS:
        examples = examples.withColumns(
            {name: expr(formula) for name, formula in step.items()}
        )
    return (
        examples.groupBy("symbol")
        .agg(
            count("*").alias("n"),
            *(first(f"a{lag}").alias(f"a{lag}") for lag in _LAGS),
            expr("sqrt(avg(pow(y - a1 * x1 - a2 * x2 - a3 * x3, 2))) AS rmse"),
        )
        .filter(col("n") >= min_examples)
    )
