"""Tick archive maintenance: revision upserts and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_date, when

from tickloom.functions import exact
from tickloom.session import run_concurrently
from tickloom.sinks.merged import MergedTable, time_partition_id
from tickloom.sinks.tables import write_table
from tickloom.sources.tables import TICKS

_CONTENT_COLUMNS = ("feed_id", "symbol", "tick_count", "event_time", "price_data")
_BAR_KEYS = ("event_time", "feed_id", "symbol")


class RevisedArchive(MergedTable):
    """The tick archive with revisions applied, holding the latest version of each tick.

    Withdrawals are kept as tombstones, so merging revisions is idempotent and order-independent, and a
    stale revision never restores a withdrawn tick. The table is partitioned by the hour a tick was
    received, and each load rewrites only the partitions that contain affected ticks.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TICKS.schema}, revised_at TIMESTAMP_NTZ, revision_id BIGINT, withdrawn BOOLEAN"
        super().__init__(
            spark, path, schema, time_partition_id("coalesce(arrival_time, revised_at)")
        )

    def apply(self, ticks: DataFrame, revisions: DataFrame) -> None:
        """Upsert new original ticks and revisions; either may be empty."""
        versions = ticks.unionByName(revisions, allowMissingColumns=True)
        self.merge(None, versions, _get_latest_versions, find_by="tick_id")

    def ticks(self) -> DataFrame:
        """Return the active ticks with an ``origin`` of kept, updated or inserted. Inserted ticks have no arrival time."""
        origin = (
            when(col("revision_id").isNull(), "kept")
            .when(col("arrival_time").isNull(), "inserted")
            .otherwise("updated")
        )
        return (
            self.read()
            .filter("withdrawn IS NOT TRUE")
            .withColumn("origin", origin)
            .drop("withdrawn")
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each tick. Originals have a null revision time, so they sort before any revision."""
    latest = F.max(
        struct("revised_at", "revision_id", "withdrawn", *_CONTENT_COLUMNS)
    ).alias("newest")
    per_tick = versions.groupBy("tick_id").agg(
        F.max("arrival_time").alias("arrival_time"), latest
    )
    return per_tick.select("tick_id", "arrival_time", "newest.*")


def get_active_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each revised tick in the archive schema, excluding withdrawn ticks."""
    null_arrival_time = lit(None).cast("timestamp_ntz")
    return _get_latest_versions(
        revisions.withColumn("arrival_time", null_arrival_time)
    ).filter("NOT withdrawn")


def compact(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest version of each bar, partitioned by event date, and return deduplication statistics.

    A bar is a feed's tick for one symbol and event time. Each retained tick records how many duplicates and
    superseded versions were dropped. Ticks with no event time or price data go to ``quarantine`` instead of ``ticks``.
    """
    is_valid = expr("event_time IS NOT NULL AND price_data IS NOT NULL")
    reason = expr("IF(event_time IS NULL, 'no_time', 'no_price_data')")
    bars = (
        ticks.filter(is_valid)
        .groupBy(*ticks.columns)
        .count()
        .groupBy(*_BAR_KEYS)
        .agg(
            F.max(struct("arrival_time", "tick_id", "tick_count", "price_data")).alias(
                "kept"
            ),
            expr("sum(count - 1) AS copies"),
            expr("count(*) - 1 AS superseded"),
        )
        .select(
            *_BAR_KEYS,
            "kept.*",
            "copies",
            "superseded",
            to_date("event_time").alias("event_date"),
        )
    )
    compacted, _ = run_concurrently(
        ticks.sparkSession,
        lambda: write_table(bars, f"{output_dir}/ticks", "event_date"),
        lambda: write_table(
            ticks.filter(~is_valid).withColumn("reason", reason),
            f"{output_dir}/quarantine",
        ),
    )
    return compacted.groupBy("event_date", "symbol").agg(
        count("*").alias("kept"),
        F.sum("copies").alias("copies"),
        F.sum("superseded").alias("superseded"),
        exact.total("coalesce(abs(price_data.volume), 0)").to_double().alias("volume"),
    )
