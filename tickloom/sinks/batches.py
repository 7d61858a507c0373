"""Streaming sinks written once per micro-batch. A retried batch replaces its own output."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.files import HadoopPath
from tickloom.session import run_concurrently
from tickloom.sinks.tables import repartition_for_write

_BATCH_MARKER = "_batch"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from downstream plans."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


class AppendTable:
    """An append-only Parquet table partitioned by batch ID and, optionally, by the `divided_by` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, divided_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.divided_by = divided_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        df = conform_to_schema(df, self.schema)
        if self.divided_by is None:
            df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        else:
            df = repartition_for_write(df, self.divided_by).withColumn(
                "batch_id", lit(batch_id)
            )
            writer = df.write.partitionBy(self.divided_by, "batch_id")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)

    def read(self) -> DataFrame:
        if not HadoopPath(self.spark, self.path).exists():
            return empty(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_divisions(
        self, partition_values: Iterable[object], before: int
    ) -> DataFrame:
        """Read rows with a batch ID below `before` from the given partitions, without listing other partitions."""
        partition_dirs = (
            HadoopPath(self.spark, f"{self.path}/{self.divided_by}={value}")
            for value in partition_values
        )
        paths = [
            partition_dir.path
            for partition_dir in partition_dirs
            if partition_dir.exists()
        ]
        if not paths:
            return empty(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("batch_id", LongType())])
        stored_df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return stored_df.filter(col("batch_id") < before).select(*self.schema.names)


class BatchStateStore:
    """Versioned state carried across micro-batches, such as a model or a summary.

    Each write creates a new version directory and commits it with a marker file holding the batch ID. The
    previous batch's version is retained for retries. Older versions created by this writer are deleted,
    which keeps storage bounded as the stream runs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._root = HadoopPath(spark, path)
        self._own_names: set[str] = set()

    def _newest_before(self, batch_id: float) -> str | None:
        for version in reversed(self._root.names()):
            marker = self._root / version / _BATCH_MARKER
            if marker.exists() and int(marker.read_text()) < batch_id:
                return version
        return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        version = f"{max(map(int, self._root.names()), default=0) + 1:012d}"
        stale_versions = self._own_names - {self._newest_before(batch_id)}
        for stale_version in stale_versions:
            (self._root / stale_version).remove()
        self._own_names = (self._own_names - stale_versions) | {version}
        version_dir = self._root / version
        conform_to_schema(df, self.schema).write.parquet(version_dir.path)
        version_dir.publish(_BATCH_MARKER, str(batch_id))

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest state committed before the given batch, or an empty DataFrame if there is none."""
        version = self._newest_before(before)
        if version is None:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet((self._root / version).path)


def write_batch(
    batch_id: int, outputs: dict[AppendTable | BatchStateStore, DataFrame]
) -> None:
    """Write a micro-batch's outputs to their tables concurrently."""
    spark = next(iter(outputs)).spark
    run_concurrently(
        spark, *(partial(table.write, df, batch_id) for table, df in outputs.items())
    )
