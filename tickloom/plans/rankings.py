"""Plans that rank symbols by profit and volume over the archive and evaluate how the leaders perform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtest, ranking, rollups, watchlists
from tickloom.operators.measures import PROFIT, VOLUME, compute_measure_sums
from tickloom.operators.ticks import timed, tradable
from tickloom.operators.windows import SLIDING, TEN_MINUTES
from tickloom.sources.tables import TICKS, WATCHLISTS


def _read_timed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(TICKS.read(spark, data_dir))


def profit_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols in each sliding window by profit (mean close minus mean open of timestamped ticks).

    Ranks are consecutive and unique. Profits are compared as exact fractions, so ranking is deterministic.
    """
    return ranking.rank_symbols(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), SLIDING, PROFIT),
        PROFIT,
    )


def volume_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols in each 10-minute window by the volume of their timestamped ticks.

    Each row includes its share of the window's volume and the cumulative share by rank, which measures
    market concentration. Shares are null if the window's total volume is zero.
    """
    return ranking.compute_volume_shares(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), TEN_MINUTES, VOLUME)
    )


def best_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two symbols by profit in each sliding window, to show the leader's margin.

    Returns one row per window with timestamped ticks, even if the leader made a loss or there is no runner-up.
    """
    return ranking.get_leaders_and_runners_up(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), SLIDING, PROFIT),
        PROFIT,
    )


def best_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top symbol by volume and the total market volume for each 10-minute window.

    Returns one row per window with timestamped ticks.
    """
    return ranking.get_volume_leaders(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), TEN_MINUTES, VOLUME)
    )


def buy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select profitable symbols that rank in a sliding window's top 20% by both profit and volume.

    Each row has both ranks and all three measures over timestamped ticks. A window may have no candidates.
    """
    return ranking.buy_candidates(
        compute_measure_sums(
            _read_timed_ticks(spark, data_dir), SLIDING, PROFIT, VOLUME
        )
    )


def watchlist_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top symbol by profit and the top symbol by volume on each watchlist.

    Returns one row per watchlist and sliding window in which a listed symbol has timestamped ticks. Null
    and duplicate watchlist entries are ignored.
    """
    sums_df = compute_measure_sums(
        _read_timed_ticks(spark, data_dir), SLIDING, PROFIT, VOLUME
    )
    return watchlists.watchlist_picks(sums_df, WATCHLISTS.read(spark, data_dir))


def leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive sliding windows with the same profit leader.

    A window without timestamped ticks ends a streak. Each non-empty window belongs to exactly one streak.
    """
    return ranking.find_leader_streaks(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), SLIDING, PROFIT),
        SLIDING,
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three symbols whose volume rank improved the most in each 10-minute window.

    A symbol must also have timestamped ticks in the previous window. Ties go to the better current rank.
    """
    return ranking.find_rank_movers(
        compute_measure_sums(_read_timed_ticks(spark, data_dir), TEN_MINUTES, VOLUME),
        TEN_MINUTES,
    )


def leader_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each leader's mean close from its 10-minute window to the next.

    Returns two rows per window with tradable ticks, one for the profit leader and one for the volume
    leader. Each includes the mean growth of all symbols as a benchmark.
    """
    return ranking.compute_leader_followup(
        compute_measure_sums(
            tradable(TICKS.read(spark, data_dir)), TEN_MINUTES, PROFIT, VOLUME
        )
    )


def ranking_backtest(
    spark: SparkSession, data_dir: str, picks: int = 3, cost_points: int = 5
) -> DataFrame:
    """Backtest holding the top `picks` symbols by profit or by volume, net of transaction costs.

    Returns one row per strategy and 10-minute window with tradable ticks, with the growth into the next
    window and the cumulative growth. Each purchase costs `cost_points` basis points.
    """
    sums_df = compute_measure_sums(
        tradable(TICKS.read(spark, data_dir)), TEN_MINUTES, PROFIT, VOLUME
    )
    return backtest.backtest_rankings(
        sums_df, PROFIT, VOLUME, picks, cost_points / 10_000
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the advancing, declining and unchanged symbols in each 10-minute window.

    Returns one row per window with timestamped ticks, including up and down volume and the
    advance-decline line (the running total of gainers minus losers).
    """
    return rollups.compute_market_breadth(
        compute_measure_sums(
            _read_timed_ticks(spark, data_dir), TEN_MINUTES, PROFIT, VOLUME
        )
    )
