"""Rankings of the symbols in each window. Every function takes window sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickloom.functions import exact
from tickloom.functions.clock import minutes, period_number
from tickloom.functions.exact import Amount
from tickloom.operators.measures import AVG_CLOSE, PROFIT, VOLUME, Measure
from tickloom.operators.running import (
    RunningAggregate,
    FrameEnd,
    with_running_aggregates,
)
from tickloom.operators.windows import WINDOW_BOUNDS, TimeWindows

# Number of hash shards per window, used when a full ranking of its symbols is not needed.
_NUM_SHARDS = 64


def ranked(
    sums: DataFrame, measure: Measure, rank_col: str = "rank", **aggs: RunningAggregate
) -> DataFrame:
    """Add each symbol's rank in its window (1 is highest) and any running aggregates in rank order."""
    ranked_sums = with_running_aggregates(
        sums,
        ["window_start"],
        measure.best_first(),
        **{rank_col: RunningAggregate(F.sum, lit(1))},
        **aggs,
    )
    return ranked_sums.withColumn(rank_col, col(rank_col).cast("int"))


def rank_symbols(sums: DataFrame, measure: Measure) -> DataFrame:
    """Return the tick count, measure and rank of every symbol in each window."""
    return ranked(sums, measure).select(
        *WINDOW_BOUNDS, "symbol", "n", measure.value(), "rank"
    )


def get_top_n(sums: DataFrame, measure: Measure, top_n: int) -> DataFrame:
    """Return the `top_n` symbols of each window. Each task keeps only its local top rows before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("window_start").orderBy(*measure.best_first())
    )
    return sums.withColumn("rank", rank).filter(col("rank") <= top_n)


def top_symbol_agg(measure: Measure, *extra_cols: str | Column) -> Column:
    """Build an aggregate that returns the top-ranked row's symbol, measure and `extra_cols` as a struct."""
    return min_by(
        struct("symbol", measure.value(), *extra_cols), struct(*measure.best_first())
    )


def leaders(sums: DataFrame, measure: Measure) -> DataFrame:
    """Return each window's top symbol, its measure value and the window's symbol count."""
    window_leaders = sums.groupBy(*WINDOW_BOUNDS).agg(
        top_symbol_agg(measure).alias("leader"), count("*").alias("symbol_count")
    )
    return window_leaders.select(*WINDOW_BOUNDS, "leader.*", "symbol_count")


def get_volume_leaders(sums: DataFrame) -> DataFrame:
    """Return each window's most traded symbol and total market volume."""
    window_leaders = sums.groupBy(*WINDOW_BOUNDS).agg(
        top_symbol_agg(VOLUME, "n").alias("leader"),
        VOLUME.amount.summed().to_double().alias("market_volume"),
    )
    return window_leaders.select(*WINDOW_BOUNDS, "leader.*", "market_volume")


def get_leaders_and_runners_up(sums: DataFrame, measure: Measure) -> DataFrame:
    """Return the top two symbols of each window by merging the top two of each shard."""
    by_shard = Window.partitionBy(
        "window_start", pmod(F.hash("entry.symbol"), lit(_NUM_SHARDS))
    ).orderBy("entry")
    full_frame = by_shard.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        sums.select(
            *WINDOW_BOUNDS,
            struct(*measure.best_first(), measure.value()).alias("entry"),
        )
        .withColumns(
            {
                "place": row_number().over(by_shard),
                "shard_size": count("*").over(full_frame),
            }
        )
        .filter("place <= 2")
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            expr("sum(shard_size) FILTER (WHERE place = 1)").alias("symbol_count"),
        )
    )
    leader = get("entries", 0)
    runner_up = get("entries", 1)
    return candidates.select(
        *WINDOW_BOUNDS,
        leader["symbol"].alias("symbol"),
        leader[measure.name].alias(measure.name),
        runner_up["symbol"].alias("second_symbol"),
        runner_up[measure.name].alias(f"second_{measure.name}"),
        "symbol_count",
    )


def compute_volume_shares(sums: DataFrame) -> DataFrame:
    """Rank symbols by volume, adding each one's share of window volume and the cumulative share in rank order."""
    aggs = {
        output_col: RunningAggregate(F.sum, col(input_col), frame_end)
        for name, frame_end in (
            ("so_far", FrameEnd.THIS_ROW),
            ("market", FrameEnd.WHOLE_GROUP),
        )
        for output_col, input_col in zip(exact.columns(name), exact.columns("volume"))
    }
    cumulative_volume, market_volume = (
        Amount.named(name).to_double() for name in ("so_far", "market")
    )
    return ranked(sums, VOLUME, **aggs).select(
        *WINDOW_BOUNDS,
        "symbol",
        VOLUME.value(),
        "rank",
        try_divide(VOLUME.amount.to_double(), market_volume).alias("share"),
        try_divide(cumulative_volume, market_volume).alias("running_share"),
    )


def buy_candidates(sums: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Return profitable symbols in the top 1/`num_quantiles` of their window by both profit and volume."""
    by_profit = ranked(
        sums,
        PROFIT,
        "profit_rank",
        symbols=RunningAggregate(F.sum, lit(1), FrameEnd.WHOLE_GROUP),
    )
    return (
        ranked(by_profit, VOLUME, "volume_rank")
        .filter(
            f"{PROFIT.amount.sign} > 0 AND greatest(profit_rank, volume_rank) <= ceil(symbols / {num_quantiles})"
        )
        .select(
            *WINDOW_BOUNDS,
            "symbol",
            AVG_CLOSE.value(),
            PROFIT.value(),
            VOLUME.value(),
            "profit_rank",
            "volume_rank",
        )
    )


def find_leader_streaks(sums: DataFrame, windows: TimeWindows) -> DataFrame:
    """Find streaks of consecutive windows with the same profit leader.

    Uses gaps and islands: within a streak, the window index and the leader's win count both increase by
    one per window, so their difference identifies the streak.
    """
    win_count = row_number().over(Window.partitionBy("symbol").orderBy("window_start"))
    return (
        leaders(sums, PROFIT)
        .withColumn("run", period_number("window_start", windows.slide) - win_count)
        .groupBy("symbol", "run")
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            count("*").alias("window_count"),
            F.max("profit").alias("peak_profit"),
        )
        .select("streak_start", "streak_end", "symbol", "window_count", "peak_profit")
    )


def find_rank_movers(
    sums: DataFrame, windows: TimeWindows, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` symbols whose volume rank improved most since the immediately preceding window."""
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    is_adjacent = lag("window_start").over(by_symbol) == col("window_start") - minutes(
        windows.slide
    )
    by_rank_change = Window.partitionBy("window_start").orderBy(
        col("rank") - col("previous_rank"), "rank"
    )
    return (
        ranked(sums, VOLUME)
        .withColumn("previous_rank", when(is_adjacent, lag("rank").over(by_symbol)))
        .filter("previous_rank > rank")
        .withColumn("place", row_number().over(by_rank_change))
        .filter(col("place") <= top_n)
        .select(
            *WINDOW_BOUNDS, "place", "symbol", "rank", "previous_rank", VOLUME.value()
        )
    )


def with_growth(sums: DataFrame) -> DataFrame:
    """Add ``growth``: the symbol's mean close in the next tumbling window divided by the current one, or null if absent."""
    by_symbol = Window.partitionBy("symbol").orderBy("window_start")
    is_adjacent = lead("window_start").over(by_symbol) == col("window_end")
    growth = when(
        is_adjacent, try_divide(lead("avg_close").over(by_symbol), col("avg_close"))
    )
    return sums.select("*", AVG_CLOSE.value()).withColumn("growth", growth)


def compute_leader_followup(sums: DataFrame) -> DataFrame:
    """Compare the next-window close growth of each tumbling window's profit and volume leaders with the market average."""
    window_leaders = (
        with_growth(sums)
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            top_symbol_agg(PROFIT, "growth").alias("profit"),
            top_symbol_agg(VOLUME, "growth").alias("volume"),
            avg("growth").alias("field_growth"),
        )
    )
    unpivot_expr = "stack(2, 'profit', profit.symbol, profit.growth, 'volume', volume.symbol, volume.growth)"
    return window_leaders.selectExpr(
        *WINDOW_BOUNDS, f"{unpivot_expr} AS (pick_rule, symbol, growth)", "field_growth"
    )
