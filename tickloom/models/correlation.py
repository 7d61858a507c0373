"""Pairwise return correlations and groups of correlated symbols.

Each pair is correlated over its overlapping minutes only. Half an hour of overlap can make any pair
qualify, so no sketch or index can prune candidates and every pair has to be tested. To avoid materializing
pairs as rows, symbols that trade in the same period are grouped into tiles of bounded size. Each task
multiplies the return matrices of two tiles one day at a time, over their overlapping minutes, and emits
only the pairs that meet the threshold. A daily row is replicated only for tiles with data on that day.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    size,
    when,
)

from tickloom.functions.clock import MINUTES_PER_DAY, period_number
from tickloom.kernels import register_pickle_by_value
from tickloom.operators.components import component_roots
from tickloom.operators.joins import join_lookup
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.operators.series import with_returns
from tickloom.session import checkpoint, materialize, estimate_task_slots

register_pickle_by_value(__name__)

# A variance this small relative to the sum of squares is rounding error on a constant series.
_ZERO_VARIANCE_TOLERANCE = 1e-12

# Number of chunks in which sums are converted to coefficients, to keep intermediate matrices small.
_STRIPS = 32


@dataclass(frozen=True)
class LinkRule:
    """Overlap and correlation thresholds for linking two symbols, and the maximum number of symbols per tile."""

    least_minutes: int = 30
    least_correlation: float = 0.7
    tile_size: int = 2048


def _daily_returns(closes: DataFrame, rule: LinkRule) -> DataFrame:
    """Aggregate returns into arrays per symbol and day, and flag the symbols eligible for linking."""
    has_return = col("log_return").isNotNull()
    symbol_window = Window.partitionBy("symbol")
    has_variance = F.min(array_min("returns")).over(symbol_window) < F.max(
        array_max("returns")
    ).over(symbol_window)
    return (
        with_returns(closes)
        .withColumn("minute", period_number("minute_start", 1))
        .groupBy("symbol", floor(col("minute") / MINUTES_PER_DAY).alias("day"))
        .agg(
            collect_list(
                when(has_return, pmod("minute", lit(MINUTES_PER_DAY)).cast("smallint"))
            ).alias("minutes"),
            collect_list("log_return").alias("returns"),
        )
        .withColumn(
            "can_link",
            has_variance
            & (F.sum(size("returns")).over(symbol_window) >= rule.least_minutes),
        )
    )


def _replicate_to_tile_pairs(daily_returns: DataFrame, rule: LinkRule) -> DataFrame:
    """Replicate each daily row for every pairing of its tile with a tile that has data on that day.

    The output is partitioned by tile pair and sorted by pair and day. Even a small market is split into
    enough tiles to give every core a pair.
    """
    daily_returns = daily_returns.where("can_link AND size(returns) > 0").drop(
        "can_link"
    )
    num_cores = estimate_task_slots(daily_returns.sparkSession)
    periods = materialize(
        daily_returns.groupBy("symbol").agg(expr("min(day) + max(day) AS period")),
        "periods",
    )
    num_symbols = periods.count()
    num_tiles = max(math.ceil(num_symbols / rule.tile_size), math.isqrt(2 * num_cores))
    symbol_tiles = with_running_aggregates(
        periods, [], ["period", "symbol"], place=RunningAggregate(F.sum, lit(1))
    )
    symbol_tiles = materialize(
        symbol_tiles.selectExpr(
            "symbol", f"(place - 1) * {num_tiles} DIV {max(num_symbols, 1)} AS tile"
        ),
        "tiles",
    )
    tiled = join_lookup(daily_returns, symbol_tiles, ["symbol"], spread_by="day")
    tile_days = materialize(
        tiled.selectExpr("day", "tile AS partner").distinct(), "tile-days"
    )
    return (
        join_lookup(tiled, tile_days, ["day"], spread_by="symbol")
        .selectExpr(
            *daily_returns.columns,
            f"least(tile, partner) * {num_tiles} + greatest(tile, partner) AS pair",
            "tile <= partner AS on_left",
            "tile >= partner AS on_right",
        )
        .repartition(min(num_tiles * (num_tiles + 1) // 2, 4 * num_cores), "pair")
        .sortWithinPartitions("pair", "day")
    )


class _Tile:
    """One side of a tile pair. Maps each symbol to a matrix row index that is stable across days."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}

    def symbols(self) -> np.ndarray:
        return np.array(list(self.places), dtype=object)

    def matrices(
        self, day_rows: list, minutes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build one day's symbol-by-minute return matrix for the given minutes, and its 0/1 presence mask."""
        row_indices = [
            self.places.setdefault(row.symbol, len(self.places)) for row in day_rows
        ]
        # Map all other minutes to an extra last column, which is dropped.
        col_indices = np.full(MINUTES_PER_DAY, len(minutes))
        col_indices[minutes] = np.arange(len(minutes))
        indices = (
            np.repeat(row_indices, [len(row.minutes) for row in day_rows]),
            col_indices[_concat_minutes(day_rows)],
        )
        returns, mask = np.zeros((2, len(self.places), len(minutes) + 1))
        returns[indices], mask[indices] = (
            np.concatenate([row.returns for row in day_rows]),
            1,
        )
        return returns[:, :-1], mask[:, :-1]


def _concat_minutes(day_rows: list) -> np.ndarray:
    return np.concatenate([np.empty(0, int), *(row.minutes for row in day_rows)])


def _pairwise_sums(rows: Iterable, left: _Tile, right: _Tile) -> np.ndarray:
    """Sum 1, x, y, xx, yy and xy over the overlapping minutes of each (left, right) symbol pair, one day at a time."""
    sums = np.zeros((6, 0, 0))
    for _, day_group in groupby(rows, key=lambda row: row.day):
        day_rows = list(day_group)
        left_rows, right_rows = [row for row in day_rows if row.on_left], [
            row for row in day_rows if row.on_right
        ]
        counts = (
            np.bincount(_concat_minutes(side), minlength=MINUTES_PER_DAY)
            for side in (left_rows, right_rows)
        )
        common_minutes = np.flatnonzero(np.minimum(*counts))
        if not len(common_minutes):
            continue
        (x, has_x), (y, has_y) = left.matrices(
            left_rows, common_minutes
        ), right.matrices(right_rows, common_minutes)
        if sums.shape[1:] != (len(x), len(y)):
            sums = np.pad(
                sums, [(0, 0), (0, len(x) - sums.shape[1]), (0, len(y) - sums.shape[2])]
            )
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        for total, (a, b) in zip(sums, factors):
            total += a @ b.T
    return sums


def _correlations(sums: np.ndarray) -> np.ndarray:
    """Compute Pearson correlations from `_pairwise_sums`, with NaN where either series is constant."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    both_vary = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * n * sum_xx) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * n * sum_yy
    )
    var_product = np.where(both_vary, scaled_var_x * scaled_var_y, np.nan)
    return np.minimum((n * sum_xy - sum_x * sum_y) / np.sqrt(var_product), 1.0)


def _tile_pair_links(rows: Iterable, rule: LinkRule) -> pd.DataFrame:
    left, right = _Tile(), _Tile()
    sums = _pairwise_sums(rows, left, right)
    correlation = np.concatenate(
        [_correlations(chunk) for chunk in np.array_split(sums, _STRIPS, axis=1)]
    )
    n = sums[0].astype("int64")
    is_linked = (n >= rule.least_minutes) & (correlation >= rule.least_correlation)
    # For a tile paired with itself, keep the strict upper triangle to drop duplicates and self-pairs.
    i, j = np.nonzero(
        np.triu(is_linked, 1) if left.places == right.places else is_linked
    )
    endpoints = {"a": left.symbols()[i], "b": right.symbols()[j]}
    return pd.DataFrame(endpoints | {"n": n[i, j], "correlation": correlation[i, j]})


def _find_links(
    batches: Iterator[pd.DataFrame], rule: LinkRule
) -> Iterator[pd.DataFrame]:
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, pair_rows in groupby(rows, key=lambda row: row.pair):
        yield _tile_pair_links(pair_rows, rule)


def _summarize_links(links: pd.DataFrame) -> pd.DataFrame:
    """Reduce a tile pair's links to one row per symbol, with its link count and local connected component root."""
    endpoints, symbols = pd.factorize(pd.concat([links["a"], links["b"]]))
    neighbors = np.roll(endpoints, len(links))
    roots = np.arange(len(symbols))
    while (roots[endpoints] != roots[neighbors]).any():
        np.minimum.at(roots, endpoints, roots[neighbors])
        roots = roots[roots]
    return pd.DataFrame(
        {"symbol": symbols, "root": symbols[roots], "links": np.bincount(endpoints)}
    )


def correlated_pairs(closes: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Return all symbol pairs that satisfy the rule, with their overlapping minute count and Pearson correlation."""
    tiled = _replicate_to_tile_pairs(checkpoint(_daily_returns(closes, rule)), rule)
    links = tiled.mapInPandas(
        lambda batches: _find_links(batches, rule),
        "a STRING, b STRING, n BIGINT, correlation DOUBLE",
    )
    return links.selectExpr(
        "least(a, b) AS symbol_a", "greatest(a, b) AS symbol_b", "n", "correlation"
    )


def comovement_groups(closes: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Assign each symbol to its connected component of linked symbols, identified by the smallest symbol.

    Links are pre-aggregated inside the tasks that find them, so the row count for a large group scales
    with its number of members rather than its number of pairs.
    """
    daily_returns = checkpoint(_daily_returns(closes, rule))
    link_summaries = checkpoint(
        _replicate_to_tile_pairs(daily_returns, rule).mapInPandas(
            lambda batches: map(_summarize_links, _find_links(batches, rule)),
            "symbol STRING, root STRING, links BIGINT",
        )
    )
    roots = component_roots(link_summaries.select("symbol", "root")).toDF(
        "symbol", "group_symbol"
    )
    non_root_counts = roots.groupBy("group_symbol").count()
    return (
        daily_returns.selectExpr("symbol", "0 AS links")
        .unionByName(link_summaries.drop("root"))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(non_root_counts, "group_symbol", "left")
        .selectExpr(
            "symbol", "group_symbol", "coalesce(count, 0) + 1 AS group_size", "links"
        )
    )
