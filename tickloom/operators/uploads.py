"""Backfill from uploaded text files with one payload per line, such as captured console output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, split, struct

from tickloom.functions import exact
from tickloom.functions.clock import MINUTES_PER_DAY
from tickloom.operators.decode import TICK_SCHEMA, decode, rejection_reason
from tickloom.session import materialize, run_concurrently
from tickloom.sinks.merged import MergedTable, time_partition_id

_UPLOAD_COLUMNS = ("file_name", "file_id", "landed_at")
_UPLOAD_SCHEMA = "file_name STRING, file_id BIGINT, landed_at TIMESTAMP_NTZ"


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    latest_uploads = uploads.groupBy("file_name").agg(
        F.max(struct("landed_at", "file_id")).alias("newest")
    )
    return latest_uploads.select("file_name", "newest.file_id", "newest.landed_at")


def _explode_lines(uploads: DataFrame) -> DataFrame:
    """Split uploads into numbered, non-blank lines, repartitioned so that large files are decoded in parallel."""
    indexed_lines = uploads.select(
        *_UPLOAD_COLUMNS,
        posexplode(split("file_text", r"\r?\n|\r\z")).alias("index", "payload"),
    )
    lines = indexed_lines.select(
        *_UPLOAD_COLUMNS, expr("index + 1 AS line_no"), "payload"
    )
    return lines.filter(col("payload").rlike(r"[^ \t]")).repartition(
        "file_id", "line_no"
    )


class UploadStore:
    """Stores the ticks and rejected lines of the latest upload per file name, with a ledger of those uploads.

    All three tables are partitioned by landing date, so a load rewrites only the partitions of its new
    uploads and of those they replace. The ledger is written last, so an interrupted load is redone on the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        day_partition = time_partition_id("landed_at", MINUTES_PER_DAY)
        line_schema = f"{_UPLOAD_SCHEMA}, line_no INT"
        self.ledger = MergedTable(
            spark, f"{folder}/ledger", _UPLOAD_SCHEMA, day_partition
        )
        self.ticks = MergedTable(
            spark, f"{folder}/ticks", f"{line_schema}, {TICK_SCHEMA}", day_partition
        )
        self.quarantine = MergedTable(
            spark,
            f"{folder}/quarantine",
            f"{line_schema}, reason STRING, payload STRING",
            day_partition,
        )

    def load(self, uploads: DataFrame) -> None:
        """Load the latest upload for each file name if it is newer than the stored version."""
        loaded_uploads = self.ledger.read()
        new_uploads = _get_latest_uploads(
            uploads.select(*_UPLOAD_COLUMNS).unionByName(loaded_uploads)
        ).join(loaded_uploads, "file_id", "left_anti")
        new_uploads = materialize(new_uploads, "uploads")
        if new_uploads.isEmpty():
            return
        decoded = decode(
            _explode_lines(uploads.join(new_uploads, "file_id", "left_semi"))
        ).withColumn("reason", rejection_reason())
        lines = materialize(
            decoded.withColumn("payload", expr("IF(reason IS NULL, NULL, payload)")),
            "lines",
        )
        affected_partitions = self.ledger.parts_of(
            loaded_uploads.join(new_uploads, "file_name", "left_semi").unionByName(
                new_uploads
            )
        )

        def upsert(table: MergedTable, new_rows: DataFrame) -> None:
            unchanged_rows = table.read(affected_partitions).join(
                new_uploads, "file_name", "left_anti"
            )
            table.replace(
                None,
                affected_partitions,
                unchanged_rows.unionByName(new_rows.select(*table.schema.names)),
            )

        run_concurrently(
            uploads.sparkSession,
            lambda: upsert(self.ticks, lines.filter("reason IS NULL")),
            lambda: upsert(self.quarantine, lines.filter("reason IS NOT NULL")),
        )
        upsert(self.ledger, new_uploads)

    def report(self) -> DataFrame:
        """Summarize each file's latest upload: loaded and rejected line counts, event time range and volume."""
        loaded_stats = (
            self.ticks.read()
            .groupBy("file_id")
            .agg(
                count("*").alias("loaded"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                exact.total("volume").to_double().alias("volume"),
            )
        )
        rejected_counts = (
            self.quarantine.read().groupBy("file_id").agg(count("*").alias("rejected"))
        )
        return (
            self.ledger.read()
            .join(loaded_stats, "file_id", "left")
            .join(rejected_counts, "file_id", "left")
            .fillna(0, ["loaded", "rejected"])
            .select(
                "file_name",
                "file_id",
                "loaded",
                "rejected",
                "first_time",
                "last_time",
                "volume",
            )
        )
