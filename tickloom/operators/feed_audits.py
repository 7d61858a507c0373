"""Audits of the tick archive: data quality, lateness, gaps and symbol aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    inline,
    lag,
    lit,
    regexp_replace,
    struct,
    to_date,
)

from tickloom.functions.clock import (
    floor_minutes,
    minutes,
    minutes_between,
    period_number,
    seconds_between,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.running import (
    RunningAggregate,
    FrameEnd,
    with_running_aggregates_by_block,
)
from tickloom.operators.ticks import (
    LATE_AFTER_MINUTES,
    is_on_time,
    deduplicate_ticks,
    timed,
)
from tickloom.operators.windows import TEN_MINUTES, aggregate_windows
from tickloom.session import checkpoint, materialize, run_concurrently

_PRICE_COLUMNS_SQL = "open_price, high_price, low_price, close_price"
_HAS_PRICES = " AND ".join(
    f"{price} IS NOT NULL" for price in _PRICE_COLUMNS_SQL.split(", ")
)

# SQL predicates matching stored values that would silently distort a measure.
QUALITY_CHECKS = {
    "no_time": "event_time IS NULL",
    "future_time": "event_time > arrival_time",
    "odd_symbol": r"symbol IS NULL OR symbol NOT RLIKE r'\A[A-Z0-9]+\z'",
    "no_price_data": "price_data IS NULL",
    "missing_field": f"price_data IS NOT NULL AND NOT ({_HAS_PRICES} AND volume IS NOT NULL)",
    "not_positive": f"least({_PRICE_COLUMNS_SQL}) <= 0",
    "out_of_range": f"""{_HAS_PRICES} AND (
        least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price)""",
    "negative_volume": "volume < 0",
}


def audit_data_quality(ticks: DataFrame) -> DataFrame:
    """Count distinct ticks, duplicates and the ticks failing each of the `QUALITY_CHECKS` per feed."""
    bitmask_sql = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(QUALITY_CHECKS.values())
    )
    flagged = ticks.select("*", "price_data.*").selectExpr(
        "tick_id", "feed_id", f"{bitmask_sql} AS faults"
    )
    return (
        flagged.groupBy("tick_id", "feed_id", "faults")
        .count()
        .groupBy("feed_id")
        .agg(
            count("*").alias("n"),
            expr("sum(count - 1) AS repeated"),
            *(
                expr(f"sum(getbit(faults, {bit})) AS {name}")
                for bit, name in enumerate(QUALITY_CHECKS)
            ),
        )
    )


def _delay_percentiles(delays: DataFrame) -> DataFrame:
    """Compute the exact median and 99th percentile delay per feed without a full sort.

    A histogram with one-second buckets locates the bucket containing each target rank. Only the distinct
    delays within that bucket are then sorted.
    """
    tick_count = F.sum("ticks")
    feed_window = Window.partitionBy("feed_id")
    bucket_window = Window.partitionBy("feed_id", "percent").orderBy("delay")
    contains_rank = "position BETWEEN through - ticks + 1 AND through"
    delays = delays.withColumn("second", col("delay").cast("bigint"))
    target_buckets = (
        delays.groupBy("feed_id", "second")
        .agg(count("*").alias("ticks"))
        .withColumns(
            {
                "n": tick_count.over(feed_window),
                "through": tick_count.over(feed_window.orderBy("second")),
            }
        )
        .selectExpr(
            "*",
            "stack(2, 50, (n + 1) DIV 2, 99, (99 * n + 99) DIV 100) AS (percent, position)",
        )
        .filter(contains_rank)
        .selectExpr(
            "feed_id", "second", "percent", "position - (through - ticks) AS position"
        )
    )
    return (
        join_lookup(
            delays,
            checkpoint(target_buckets),
            ["feed_id", "second"],
            spread_by="tick_id",
            how="inner",
        )
        .groupBy("feed_id", "percent", "position", "delay")
        .agg(count("*").alias("ticks"))
        .withColumn("through", tick_count.over(bucket_window))
        .filter(contains_rank)
        .selectExpr(
            "feed_id",
            "IF(percent = 50, delay, NULL) AS median_delay",
            "IF(percent = 99, delay, NULL) AS p99_delay",
        )
    )


def _first_newer_arrival_times(delays: DataFrame) -> DataFrame:
    """For each feed and event time, find the earliest arrival of a tick with a later event time."""
    first_arrivals = checkpoint(
        delays.groupBy("feed_id", "event_time").agg(
            F.min("arrival_time").alias("first")
        )
    )
    earliest_newer_arrival = RunningAggregate(
        F.min, col("first"), FrameEnd.PREVIOUS_ROW
    )
    hour_desc = -period_number("event_time", 60)
    return with_running_aggregates_by_block(
        first_arrivals,
        ["feed_id"],
        hour_desc,
        [desc("event_time")],
        overtaken_at=earliest_newer_arrival,
    ).drop("first")


def _delay_counts(delays: DataFrame) -> DataFrame:
    """Compute the maximum delay and the total, late and out-of-order tick counts per feed."""
    joined = join_lookup(
        delays,
        checkpoint(_first_newer_arrival_times(delays)),
        ["feed_id", "event_time"],
        spread_by="tick_id",
    )
    return joined.groupBy("feed_id").agg(
        count("*").alias("n"),
        F.max("delay").alias("max_delay"),
        count_if(col("delay") > 60 * LATE_AFTER_MINUTES).alias("late"),
        expr("count_if(arrival_time > overtaken_at) AS out_of_order"),
    )


def feed_lateness(ticks: DataFrame) -> DataFrame:
    """Report arrival delay statistics in seconds, and late and out-of-order tick counts, per feed."""
    valid_ticks = deduplicate_ticks(
        ticks.filter("event_time <= arrival_time"),
        "feed_id",
        "event_time",
        "arrival_time",
    )
    delay = seconds_between("event_time", "arrival_time").cast("double")
    delays = materialize(valid_ticks.withColumn("delay", delay), "delays")
    metric_columns = (
        "n",
        "median_delay",
        "p99_delay",
        "max_delay",
        "late",
        "out_of_order",
    )
    counts, percentiles = run_concurrently(
        ticks.sparkSession,
        lambda: _delay_counts(delays),
        lambda: _delay_percentiles(delays),
    )
    return (
        counts.unionByName(percentiles, allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )


def lateness_tradeoff(
    ticks: DataFrame, thresholds: Sequence[int] = (1, 2, 5, 10, 30, 60)
) -> DataFrame:
    """Count late ticks and the incomplete or lost results for each allowed-lateness threshold in minutes.

    A result is one symbol's aggregate over a ten-minute window. Future-dated ticks are excluded because
    no threshold would accept them.
    """
    thresholds = sorted(set(thresholds))
    late_counts = [
        count_if(~is_on_time(threshold)).alias(f"late_{threshold}")
        for threshold in thresholds
    ]
    valid_ticks = timed(ticks).filter("event_time <= arrival_time")
    threshold_metrics = (
        struct(
            lit(threshold).alias("wait_minutes"),
            F.sum("n").alias("n"),
            F.sum(f"late_{threshold}").alias("late"),
            count("*").alias("results"),
            expr(f"count_if(late_{threshold} BETWEEN 1 AND n - 1)").alias(
                "incomplete_results"
            ),
            expr(f"count_if(late_{threshold} = n)").alias("lost_results"),
        )
        for threshold in thresholds
    )
    return (
        aggregate_windows(
            valid_ticks, TEN_MINUTES, [count("*").alias("n"), *late_counts]
        )
        .agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .filter("results > 0")
    )


def gap_report(ticks: DataFrame, min_gap_minutes: int = 10) -> DataFrame:
    """Find gaps in each symbol's ticks and count the minutes in each gap when the market was active.

    Active market minutes are indexed once, so each count follows from the indexes of the gap's endpoints.
    """
    symbol_minutes = (
        timed(ticks)
        .filter("symbol IS NOT NULL")
        .select("symbol", floor_minutes("event_time").alias("minute"))
    )
    active_minutes = checkpoint(symbol_minutes.select("minute").distinct())
    indexed_minutes = with_running_aggregates_by_block(
        active_minutes,
        [],
        to_date("minute"),
        ["minute"],
        number=RunningAggregate(F.sum, lit(1)),
    )
    gaps = (
        symbol_minutes.distinct()
        .withColumn(
            "previous",
            lag("minute").over(Window.partitionBy("symbol").orderBy("minute")),
        )
        .withColumn("gap_minutes", minutes_between("previous", "minute") - 1)
        .filter(col("gap_minutes") >= min_gap_minutes)
    )
    return (
        gaps.join(indexed_minutes, "minute")
        .join(indexed_minutes.toDF("previous", "previous_number"), "previous")
        .select(
            "symbol",
            (col("previous") + minutes(1)).alias("gap_start"),
            col("minute").alias("gap_end"),
            "gap_minutes",
            expr("number - previous_number - 1 AS market_minutes"),
        )
    )


def symbol_aliases(ticks: DataFrame) -> DataFrame:
    """Find symbols that differ from a more common one only in case, padding, character width or Unicode form."""
    trimmed_symbol = regexp_replace("symbol", r"(?U)\A\s+|\s+\z", "")
    alias_window = Window.partitionBy("folded").orderBy(desc("n"), "symbol")
    return (
        ticks.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(count("*").alias("n"))
        .withColumn("folded", collate(trimmed_symbol, "UNICODE_CI"))
        .withColumns(
            {
                "usual_symbol": first("symbol").over(alias_window),
                "usual_n": first("n").over(alias_window),
            }
        )
        .filter("symbol <> usual_symbol")
        .drop("folded")
    )
