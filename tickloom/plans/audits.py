"""Data quality audits of the archive's source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feed_audits, quotes
from tickloom.sources.tables import TICKS


def tick_sanity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per feed with data quality issues that pass job validation but distort results.

    Checks run on the raw stored values. Duplicates are counted separately, and a tick may fail several
    checks; see `tickloom.operators.feed_audits.QUALITY_CHECKS`.
    """
    return feed_audits.audit_data_quality(TICKS.read(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's arrival latency in seconds and its counts of late and out-of-order ticks.

    Ticks are deduplicated, and those with a null or future event time are excluded. Percentiles are exact.
    """
    return feed_audits.feed_lateness(TICKS.read(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that windowed streams would lose at lateness thresholds from a minute to an hour.

    Returns one row per threshold, counting the timed ticks that would be late and the ten-minute results
    that would be incomplete or missing. Pass the chosen threshold as ``wait`` to those streams.
    """
    return feed_audits.lateness_tradeoff(TICKS.read(spark, data_dir))


def tick_gap_report(
    spark: SparkSession, data_dir: str, least_minutes: int = 10
) -> DataFrame:
    """Find gaps in each symbol's ticks that are long enough to leave a whole window empty.

    Returns one row per run of minutes with no timed tick, excluding leading and trailing gaps.
    ``market_minutes`` counts the minutes in which other symbols had ticks, which distinguishes an illiquid
    symbol from an outage.
    """
    return feed_audits.gap_report(TICKS.read(spark, data_dir), least_minutes)


def feed_price_outliers(
    spark: SparkSession, data_dir: str, percent: int = 1
) -> DataFrame:
    """Find quotes more than `percent` (default 1%) from the cross-feed median for their symbol and minute.

    A feed's quote is its latest quoted tick by arrival time. At least three feeds are needed to flag an outlier.
    """
    return quotes.find_price_outliers(TICKS.read(spark, data_dir), percent=percent)


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's coverage, including the symbols and minutes that no other feed quotes.

    Returns one row per feed with quoted ticks, to show which feeds need a backup and which are redundant.
    """
    return quotes.compute_feed_coverage(TICKS.read(spark, data_dir))


def symbol_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variant spellings of a symbol, which get aggregated and ranked as separate symbols.

    Returns one row per symbol that differs from a more common one only in case, padding, character width or
    Unicode form, with row counts for both.
    """
    return feed_audits.symbol_aliases(TICKS.read(spark, data_dir))
