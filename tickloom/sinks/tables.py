"""Batch sinks for tables and models, written either in full or by date partition.

Each full write goes to a new version directory (``v000001``, ``v000002``, ...) under the output path.
A rerun therefore never clears the directory it was given, and after a failed run the last successful
version remains current.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickloom.files import HadoopPath

_COMPLETION_MARKER = "_complete"
_SALT_BUCKETS_PER_PARTITION = 16


def _list_versions(root: HadoopPath) -> list[str]:
    return [name for name in root.names() if re.fullmatch(r"v[0-9]{6}", name)]


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path for a new version, and commit it as the current version if the block succeeds."""
    root = HadoopPath(spark, path)
    version_number = (
        max((int(name[1:]) for name in _list_versions(root)), default=0) + 1
    )
    version_dir = root / f"v{version_number:06d}"
    yield version_dir.path
    version_dir.publish(_COMPLETION_MARKER, "")


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the version directories that have a completion marker, newest first."""
    root = HadoopPath(spark, path)
    return (
        (root / name).path
        for name in reversed(_list_versions(root))
        if (root / name / _COMPLETION_MARKER).exists()
    )


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete version."""
    for version_path in iter_complete_versions(spark, path):
        return version_path
    raise FileNotFoundError(f"nothing has been written to {path}")


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by the partition column to avoid writing one file per task in each output partition.

    To handle skew, each value is salted into a few buckets, which Spark coalesces if small and splits if large.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS_PER_PARTITION))
    )
    return salted_df.hint("rebalance", partition_col, "salt").drop("salt")


def _partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    return repartition_for_write(df, partition_col).write.partitionBy(partition_col)


def _read_with_matching_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_col: str | None = None
) -> DataFrame:
    """Write `df` as the table's next version and return the stored data."""
    with next_version(df.sparkSession, path) as version_path:
        (_partitioned_writer(df, partition_col) if partition_col else df.write).parquet(
            version_path
        )
    return _read_with_matching_schema(df, version_path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by `write_table`."""
    return spark.read.parquet(get_current_version(spark, path))


def overwrite_date_partitions(
    df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Overwrite only the date partitions present in `df` and return the whole table."""
    _partitioned_writer(df, partition_col).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return _read_with_matching_schema(df, path)


def overwrite_date_partition(
    df: DataFrame, path: str, partition_col: str, partition_date: date
) -> DataFrame:
    """Overwrite one date partition, even if `df` has no rows for that date, and return the whole table."""
    partition_df = df.filter(col(partition_col) == partition_date).drop(partition_col)
    partition_df.write.mode("overwrite").parquet(
        f"{path}/{partition_col}={partition_date.isoformat()}"
    )
    return _read_with_matching_schema(df, path)
