"""Streaming jobs that process all stored ticks or messages and then stop. Reuse ``output`` to resume a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.measures import PROFIT, VOLUME
from tickloom.operators.programs import PROGRAMS
from tickloom.operators.windows import SLIDING, TEN_MINUTES, TimeWindows
from tickloom.session import new_scratch_path
from tickloom.sources.streams import BacklogSource, ReplaySource
from tickloom.sources.tables import MESSAGES, TICKS, WATCHLISTS
from tickloom.streaming import (
    closing,
    forecast,
    heavy_hitters,
    ingest,
    monitoring,
    signals,
    upserts,
)
from tickloom.streaming.admission import claim_job_dir


def _folder(
    spark: SparkSession, output: str | None, job: str, **parameters: object
) -> str:
    """Claim and return the job directory, which cannot be reused by another job or with other parameters."""
    job_dir = output or new_scratch_path(spark, job)
    claim_job_dir(spark, job_dir, job, **parameters)
    return job_dir


def stream_sma_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert event-time moving averages on every micro-batch, accepting arbitrarily late ticks.

    Returns one row per sliding window and symbol with timestamped ticks; ``last_arrival`` indicates freshness.
    """
    job_dir = _folder(spark, output, "sma-upsert")
    return upserts.upsert_moving_averages(
        BacklogSource.of_table(spark, TICKS, data_dir), SLIDING, job_dir
    )


def stream_sma_append(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Append each final moving average once, for consumers that cannot handle updates or retractions.

    A window closes when an on-time tick's event time is `wait` minutes past its end; open windows emit no rows.
    Ticks that are not on time are written to ``OUTPUT/set_aside`` with a rejection reason.
    """
    job_dir = _folder(spark, output, "sma-append", wait=wait)
    return closing.append_final_reports(
        ReplaySource(spark, TICKS, data_dir, job_dir),
        PROGRAMS["sma"],
        SLIDING,
        job_dir,
        wait,
    )


def stream_profit_ranked(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Append the complete, final profit ranking of each sliding window when it closes.

    Window closing and tick rejection follow the same rules as `stream_sma_append`.
    """
    job_dir = _folder(spark, output, "profit-ranked", wait=wait)
    source = ReplaySource(spark, TICKS, data_dir, job_dir)
    return closing.append_final_reports(
        source, PROGRAMS["profit"], SLIDING, job_dir, wait
    ).drop("n")


def stream_volume_ranked(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Append the complete, final volume ranking of each 10-minute window when it closes.

    Window closing and tick rejection follow the same rules as `stream_sma_append`.
    """
    job_dir = _folder(spark, output, "volume-ranked", wait=wait)
    return closing.append_final_reports(
        ReplaySource(spark, TICKS, data_dir, job_dir),
        PROGRAMS["volume"],
        TEN_MINUTES,
        job_dir,
        wait,
    )


def stream_best_profit(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Append the top symbol by profit for each sliding window when it closes.

    Returns one row per closed window, including its symbol count, even if the leader made a loss.
    """
    job_dir = _folder(spark, output, "best-profit", wait=wait)
    return closing.append_final_leaders(
        ReplaySource(spark, TICKS, data_dir, job_dir), PROFIT, SLIDING, job_dir, wait
    )


def stream_best_volume(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Append the top symbol by volume for each 10-minute window when it closes."""
    job_dir = _folder(spark, output, "best-volume", wait=wait)
    return closing.append_final_leaders(
        ReplaySource(spark, TICKS, data_dir, job_dir),
        VOLUME,
        TEN_MINUTES,
        job_dir,
        wait,
    )


def stream_candles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wait: int = 10,
    length: int = 5,
) -> DataFrame:
    """Append an OHLCV candle per symbol as each bar closes, for live charts.

    Each on-time tick with a symbol and positive OHLC prices is counted once; all others are quarantined.
    """
    job_dir = _folder(spark, output, "candles", wait=wait, length=length)
    return closing.append_final_candles(
        ReplaySource(spark, TICKS, data_dir, job_dir), length, job_dir, wait
    )


def stream_volume_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None, places: int = 5
) -> DataFrame:
    """Maintain a leaderboard of the top `places` symbols by volume in each 10-minute window.

    All timestamped ticks count, so late data can change the ranking. A symbol entering the leaderboard
    retains its earlier volume and evicts the lowest-ranked symbol.
    """
    job_dir = _folder(spark, output, "leaderboard", places=places)
    return upserts.upsert_volume_leaderboard(
        BacklogSource.of_table(spark, TICKS, data_dir), TEN_MINUTES, job_dir, places
    )


def stream_tick_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, wait: int = 10
) -> DataFrame:
    """Deduplicate ticks by feed, symbol and event time for downstream jobs.

    The first on-time tick to arrive is kept, even if the feed later sends different prices for the bar.
    """
    job_dir = _folder(spark, output, "dedup", wait=wait)
    return ingest.deduplicate_bars(
        ReplaySource(spark, TICKS, data_dir, job_dir, batch_share=0.25), job_dir, wait
    )


def stream_latest_quote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest timestamped tick, along with the time of its first tick.

    Ticks are ordered by event time, so a late arrival never overwrites a newer quote. Future-dated ticks
    are ignored because they would block subsequent updates.
    """
    return upserts.upsert_latest_quotes(
        BacklogSource.of_table(spark, TICKS, data_dir), _folder(spark, output, "quotes")
    )


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None, silence: int = 3
) -> DataFrame:
    """Sessionize each feed's arrivals, starting a new session after a gap of more than `silence` minutes.

    All rows with a known feed count. Outages appear as gaps between sessions, and stalls as sessions with
    many late ticks. Sessions still open at the end of the input are included.
    """
    job_dir = _folder(spark, output, "sessions", silence=silence)
    return monitoring.compute_feed_sessions(
        ReplaySource(spark, TICKS, data_dir, job_dir), job_dir, silence
    )


def stream_sma_crossover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit 'buy' when the 10-minute SMA crosses above the 30-minute SMA, and 'sell' when it crosses below.

    The SMAs average the close of on-time ticks with a symbol and a positive close, and are compared every
    five minutes. Equal averages leave the state unchanged, so a symbol's signals alternate.
    """
    job_dir = _folder(spark, output, "crossover")
    return signals.detect_crossovers(
        ReplaySource(spark, TICKS, data_dir, job_dir), job_dir
    )


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, output: str | None = None, factor: int = 3
) -> DataFrame:
    """Alert when a symbol's 10-minute volume exceeds `factor` times its mean over the preceding hour.

    Only on-time ticks count. All six preceding windows must have ticks, which suppresses alerts for
    thinly traded symbols.
    """
    job_dir = _folder(spark, output, "spikes", factor=factor)
    return signals.detect_volume_spikes(
        ReplaySource(spark, TICKS, data_dir, job_dir),
        signals.SpikeRule(factor=factor),
        job_dir,
    )


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, factor: int = 3
) -> DataFrame:
    """Fan out `stream_volume_spikes` alerts to every watchlist that contains the symbol.

    Returns one row per watchlist and spike. Watchlist changes apply from the next window, without a restart.
    """
    job_dir = _folder(spark, output, "list-alerts", factor=factor)
    source = ReplaySource(spark, TICKS, data_dir, job_dir)
    rule = signals.SpikeRule(factor=factor)
    return signals.append_watchlist_alerts(
        source, rule, lambda: WATCHLISTS.read(spark, data_dir), job_dir
    )


def stream_topic_spread(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    main: str = "quotes_main",
    alt: str = "quotes_alt",
) -> DataFrame:
    """Cross-check two topics by computing the spread between their mean closes per symbol and minute.

    Uses on-time ticks with a symbol and a positive close. A minute missing from one topic produces a row
    with a null spread.
    """
    job_dir = _folder(spark, output, "spread", main=main, alt=alt)
    return signals.compute_topic_spread(
        ReplaySource(spark, MESSAGES, data_dir, job_dir), main, alt, job_dir
    )


def stream_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a one-hour moving average over the message stream without an hour-long warm-up.

    History before the stream starts is backfilled once from the archive's timestamped ticks. Returns one
    row per window and symbol with at least one live tick.
    """
    source = BacklogSource.of_table(spark, MESSAGES, data_dir)
    archive_df = TICKS.read(spark, data_dir)
    return upserts.upsert_warm_start_averages(
        source, archive_df, TimeWindows(60, 5), _folder(spark, output, "warm-start")
    )


def stream_heavy_symbols(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find symbols with at least 1% of total volume, using a heavy-hitters sketch with 1,000 counters.

    There are no false negatives. Estimates exceed the true value by at most 0.1% of total volume, so
    symbols just below the threshold may also be reported.
    """
    return heavy_hitters.find_heavy_hitters(
        BacklogSource.of_table(spark, TICKS, data_dir), _folder(spark, output, "heavy")
    )


def stream_online_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each symbol's log volume for the next 10-minute window using online learning.

    Returns one row per symbol and window with on-time ticks. Forecasts never use data from later windows,
    and are null until the model has seen two distinct volumes.
    """
    job_dir = _folder(spark, output, "online-forecast")
    return forecast.forecast_volume_online(
        ReplaySource(spark, TICKS, data_dir, job_dir), job_dir
    )
