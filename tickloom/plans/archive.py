"""Table maintenance: incremental loads, revisions and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import archive
from tickloom.operators.measures import PROFIT, field_sum_columns, compute_measure_sums
from tickloom.operators.ticks import PRICE_FIELDS, deduplicate_ticks, timed
from tickloom.operators.window_tables import WindowSumsTable, compute_restatements
from tickloom.operators.windows import WINDOW_BOUNDS, SLIDING
from tickloom.session import new_scratch_path
from tickloom.sources.tables import REVISIONS, TICKS


def window_sums_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally update a window sums table with timed ticks from unprocessed archive files.

    Ticks are merged in `loads` arrival-time ranges, each atomically and at most once. Processed files
    are not reread, and the result matches a full recompute regardless of file arrival order.
    """
    table = WindowSumsTable(
        spark, output or new_scratch_path(spark, "window-sums"), SLIDING, PRICE_FIELDS
    )
    table.catch_up(TICKS.read(spark, data_dir), loads)
    return table.read().select(*WINDOW_BOUNDS, "symbol", "n", *field_sum_columns())


def revision_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a copy of the archive with all revisions (updates, late inserts and deletes) applied.

    Only the latest revision of each tick is used, so the merge is idempotent. Returns one row per active
    tick, with its stored values and whether it was kept, updated or inserted.
    """
    table = archive.RevisedArchive(spark, output or new_scratch_path(spark, "revised"))
    table.apply(TICKS.read(spark, data_dir), REVISIONS.read(spark, data_dir))
    data_cols = (
        "feed_id",
        "symbol",
        "event_time",
        "price_data.close_price",
        "price_data.volume",
    )
    return table.ticks().select("tick_id", "origin", "revision_id", *data_cols)


def revision_window_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply tick revisions to a stored table of window results, and report every changed row.

    The first run loads the archive's deduplicated timed ticks; later runs apply only the changes from new
    revisions. Rows with no remaining ticks are deleted. The report has the count, mean close and profit
    per sliding window and symbol, before and after revisions, to notify consumers of restatements.
    """
    ticks = TICKS.read(spark, data_dir)
    table = WindowSumsTable(
        spark,
        output or new_scratch_path(spark, "window-results"),
        SLIDING,
        PROFIT.fields,
    )
    table.add_sums(
        "archive",
        compute_measure_sums(
            deduplicate_ticks(timed(ticks), "symbol", "event_time", *PROFIT.fields),
            SLIDING,
            PROFIT,
        ),
    )
    return compute_restatements(
        table, table.revise(ticks, REVISIONS.read(spark, data_dir))
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted copy of the archive by event date, keeping the latest version of each feed's bar.

    Ticks missing an event time or price data go to ``OUTPUT/quarantine``. The report counts all other
    rows, per day and symbol, as kept, duplicate or superseded.
    """
    return archive.compact(
        TICKS.read(spark, data_dir), output or new_scratch_path(spark, "compacted")
    )
