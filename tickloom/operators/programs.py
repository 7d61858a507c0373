"""The three programs a user can run: sma, profit and volume."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct

from tickloom.operators.decode import decode, rejection_reason, with_rejected_record
from tickloom.operators.measures import (
    AVG_CLOSE,
    PROFIT,
    VOLUME,
    Measure,
    get_required_fields,
)
from tickloom.operators.ranking import rank_symbols
from tickloom.operators.windows import (
    WINDOW_BOUNDS,
    WINDOW_BOUNDS_SCHEMA,
    SLIDING,
    TEN_MINUTES,
    TimeWindows,
    merge_panes,
    window_sums,
)
from tickloom.session import checkpoint, run_concurrently
from tickloom.sinks.tables import write_table
from tickloom.sinks.text_folders import write_windows


@dataclass(frozen=True)
class Program:
    """A job's per-window report definition: one measure per symbol, optionally ranked.

    If `per_batch` is set, each batch interval is one window and the window and slide settings are ignored.
    """

    measure: Measure
    ranked: bool
    per_batch: bool = False

    @property
    def schema(self) -> str:
        base_schema = f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, n BIGINT, {self.measure.name} DOUBLE"
        return f"{base_schema}, rank INT" if self.ranked else base_schema

    def windows(
        self, batch_minutes: int, window_minutes: int, slide_minutes: int
    ) -> TimeWindows:
        """Build the time windows from the command-line batch, window and slide intervals."""
        return (
            TimeWindows.tumbling(batch_minutes)
            if self.per_batch
            else TimeWindows(window_minutes, slide_minutes, align_end=True)
        )

    def report(self, sums: DataFrame) -> DataFrame:
        """Convert window sums to report rows matching `schema`."""
        if self.ranked:
            return rank_symbols(sums, self.measure)
        return sums.select(*WINDOW_BOUNDS, "symbol", "n", self.measure.value())

    def write_text(self, sums: DataFrame, path: str) -> None:
        """Write the rows that `report` returns as text, with one directory per window."""
        write_windows(
            sums,
            path,
            self.measure.value(),
            self.measure.best_first() if self.ranked else ["symbol"],
        )


PROGRAMS = {
    "sma": Program(AVG_CLOSE, ranked=False),
    "profit": Program(PROFIT, ranked=True),
    "volume": Program(VOLUME, ranked=True, per_batch=True),
}

# The price fields required by at least one program.
PROGRAM_FIELDS = get_required_fields(
    *(program.measure for program in PROGRAMS.values())
)


def _values(sums: DataFrame, *program_names: str) -> DataFrame:
    """Unpivot each row of window sums into one result row per named program."""
    result_structs = (
        struct(lit(name).alias("job"), PROGRAMS[name].measure.value().alias("value"))
        for name in program_names
    )
    return sums.select("*", inline(array(*result_structs))).select(
        "job", *WINDOW_BOUNDS, "symbol", "value"
    )


def run_all_on_event_time(
    messages: DataFrame,
    output_dir: str,
    sliding_windows: TimeWindows = SLIDING,
    volume_windows: TimeWindows = TEN_MINUTES,
) -> DataFrame:
    """Run all three programs on event time and write (job, window, symbol, value) rows to ``results``.

    The log is decoded and aggregated into pane sums in a single pass. Each rejected message forms its own
    group and is written to ``quarantine``.
    """
    pane = TimeWindows.tumbling(
        math.gcd(sliding_windows.pane.length, volume_windows.pane.length)
    )
    decoded = with_rejected_record(decode(messages), PROGRAM_FIELDS, rejection_reason())
    decoded = decoded.withColumn(
        "time", coalesce("rejected.arrival_time", "event_time")
    )
    pane_sums = checkpoint(
        window_sums(decoded, pane, PROGRAM_FIELDS, "time", ("symbol", "rejected"))
    )
    valid_panes = pane_sums.filter("rejected IS NULL").drop("rejected")
    results = _values(merge_panes(valid_panes, sliding_windows), "sma", "profit")
    results = results.unionByName(
        _values(merge_panes(valid_panes, volume_windows), "volume")
    )
    written_results, _ = run_concurrently(
        messages.sparkSession,
        lambda: write_table(results, f"{output_dir}/results"),
        lambda: write_table(
            pane_sums.filter("rejected IS NOT NULL").select("rejected.*"),
            f"{output_dir}/quarantine",
        ),
    )
    return written_results
