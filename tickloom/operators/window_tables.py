"""Persisted window sums, updated incrementally from new ticks and revisions without a full recompute."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tickloom.files import HadoopPath, literal_path
from tickloom.functions import exact
from tickloom.functions.clock import time_literal
from tickloom.functions.exact import Amount
from tickloom.operators.archive import get_active_revisions
from tickloom.operators.measures import PROFIT
from tickloom.operators.ticks import timed
from tickloom.operators.windows import (
    WINDOW_BOUNDS,
    WINDOW_BOUNDS_SCHEMA,
    TimeWindows,
    add_up,
    window_sums,
)
from tickloom.sinks.merged import LoadId, MergedTable, time_partition_id
from tickloom.sinks.tables import iter_complete_versions, next_version

# Each `catch_up` stages its partial sums in a version of this table, with metadata on source files and load count.
_DELIVERIES = "deliveries"
_METADATA_FILE = "_note.json"

# A revision load's ID is the directory under this prefix that stores its deltas.
_REVISION_DELTAS_PREFIX = "revision-effects/"


class WindowSumsTable(MergedTable):
    """A table of tick counts and exact sums of the given fields, per window and symbol."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: TimeWindows,
        fields: Sequence[str],
    ):
        schema = (
            f"{WINDOW_BOUNDS_SCHEMA}, symbol STRING, n BIGINT, {exact.schema(*fields)}"
        )
        super().__init__(spark, path, schema, time_partition_id("window_start"))
        self.windows = windows
        self.fields = fields
        self.amounts = ("n", *exact.columns(*fields))

    def _loads_named(self, prefix: str) -> list[str]:
        return [
            load_id.removeprefix(prefix)
            for load_id in self.loads()
            if load_id.startswith(prefix)
        ]

    def _sums_of(self, ticks: DataFrame) -> DataFrame:
        return window_sums(timed(ticks), self.windows, self.fields)

    def _difference(self, left: DataFrame, right: DataFrame) -> DataFrame:
        negated = right.withColumns({name: -col(name) for name in self.amounts})
        return add_up(left.unionByName(negated)).filter(
            " OR ".join(f"{name} <> 0" for name in self.amounts)
        )

    def add_sums(self, load_id: LoadId, sums: DataFrame) -> None:
        """Merge partial sums, which may be negative, and delete rows with no remaining ticks."""
        self.merge(load_id, sums, lambda df: add_up(df).filter("n > 0"))

    def catch_up(self, ticks: DataFrame, num_loads: int = 1) -> None:
        """Incrementally load the unprocessed files of a tick table, regardless of their timestamps.

        New files are aggregated in one pass and merged in `num_loads` equal arrival-time ranges. Processed files
        are never reread, so source files must be immutable.
        """
        if num_loads < 1:
            raise ValueError("a catch-up takes at least one load")
        processed_files = {
            path
            for metadata in self._deliveries().values()
            for path in metadata["files"]
        }
        if new_files := sorted(set(ticks.inputFiles()) - processed_files):
            self._sum_files(
                self.spark.read.schema(ticks.schema).parquet(
                    *map(literal_path, new_files)
                ),
                new_files,
                num_loads,
            )
        applied_loads = set(self.loads())
        for version_dir, metadata in self._deliveries().items():
            for load_index in range(metadata["loads"]):
                if (
                    load_id := f"{_DELIVERIES}/{version_dir.rpartition('/')[2]}/{load_index}"
                ) not in applied_loads:
                    self.add_sums(
                        load_id,
                        self.spark.read.parquet(version_dir).filter(
                            col("load") == load_index
                        ),
                    )

    def _deliveries(self) -> dict[str, dict]:
        version_dirs = iter_complete_versions(self.spark, f"{self.path}/{_DELIVERIES}")
        return {
            path: json.loads(
                (HadoopPath(self.spark, path) / _METADATA_FILE).read_text()
            )
            for path in version_dirs
        }

    def _sum_files(
        self, ticks: DataFrame, files: Sequence[str], num_loads: int
    ) -> None:
        start, end = ticks.agg(F.min("arrival_time"), F.max("arrival_time")).first()
        boundaries = [
            time_literal(start + (end - start) * i / num_loads)
            for i in range(1, num_loads)
            if start
        ]
        load_index = sum(
            ((col("arrival_time") > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        sums = window_sums(
            timed(ticks).withColumn("load", load_index),
            self.windows,
            self.fields,
            keys=("symbol", "load"),
        )
        with next_version(self.spark, f"{self.path}/{_DELIVERIES}") as version_dir:
            sums.sortWithinPartitions("load").write.parquet(version_dir)
            HadoopPath(self.spark, version_dir).publish(
                _METADATA_FILE, json.dumps({"files": files, "loads": num_loads})
            )

    def revise(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply all revisions to date to a table built from deduplicated ticks, and return the cumulative delta.

        Only revised ticks are aggregated: the delta is their revised sums minus their original sums. It is
        persisted so that a later call, with the same or additional revisions, applies only the new changes.
        """
        revised_ids = revisions.select("tick_id").distinct()
        originals = ticks.dropDuplicates(["tick_id"]).join(
            revised_ids, "tick_id", "left_semi"
        )
        delta = self._difference(
            self._sums_of(get_active_revisions(revisions)), self._sums_of(originals)
        )
        deltas_dir = f"{self.path}/{_REVISION_DELTAS_PREFIX}"
        delta_id = uuid.uuid4().hex
        applied_ids = self._loads_named(_REVISION_DELTAS_PREFIX)
        delta.write.parquet(deltas_dir + delta_id)
        reader = self.spark.read.schema(delta.schema)
        delta = reader.parquet(deltas_dir + delta_id)
        pending_delta = (
            self._difference(delta, reader.parquet(deltas_dir + applied_ids[-1]))
            if applied_ids
            else delta
        )
        self.add_sums(_REVISION_DELTAS_PREFIX + delta_id, pending_delta)
        return delta


def compute_restatements(table: WindowSumsTable, delta: DataFrame) -> DataFrame:
    """Return the count, mean close and profit before and after a delta already applied to a profit sums table."""
    after = table.read(table.parts_of(delta)).alias("after")
    join_condition = expr(
        "effect.window_start = after.window_start AND effect.symbol <=> after.symbol"
    )
    joined = delta.alias("effect").join(after, join_condition, "left")
    comparison = joined.selectExpr(
        *(f"effect.{name}" for name in (*WINDOW_BOUNDS, "symbol")),
        *(
            f"coalesce(after.{name}, 0) - effect.{name} AS old_{name}"
            for name in table.amounts
        ),
        *(f"coalesce(after.{name}, 0) AS new_{name}" for name in table.amounts),
    )
    closes, opens = (
        {prefix: Amount.named(f"{prefix}_{field}") for prefix in ("old", "new")}
        for field in PROFIT.fields
    )
    return comparison.select(
        *WINDOW_BOUNDS,
        "symbol",
        "old_n",
        "new_n",
        *(
            closes[prefix].mean(f"{prefix}_n").alias(f"{prefix}_avg_close")
            for prefix in closes
        ),
        *(
            (closes[prefix] - opens[prefix])
            .mean(f"{prefix}_n")
            .alias(f"{prefix}_profit")
            for prefix in closes
        ),
    )
