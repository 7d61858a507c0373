"""A text sink with one directory per window, each holding a single file of ``(symbol,value)`` lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    rtrim,
    substring_index,
    translate,
)

from tickloom.files import HadoopPath
from tickloom.functions.wire import to_pair_text
from tickloom.session import estimate_task_slots

_LINE_SCHEMA = "window_start TIMESTAMP_NTZ, line_no INT, symbol STRING, value DOUBLE, file_path STRING"


def write_windows(
    df: DataFrame,
    path: str,
    value_col: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> None:
    """Write each window's sorted rows to a partition directory such as ``window=2024-03-31_07.25.00``.

    Output is partitioned by window start, so rewriting a window overwrites only its own partition. Windows
    are written in parallel, and each column in `within` adds a parent partition level. Line breaks in
    symbols are escaped as ``\\n`` or ``\\r`` to keep every row on one line.
    """
    escaped_symbol = expr(r"replace(replace(symbol, '\n', '\\n'), '\r', '\\r')")
    partition_cols = [*within, "window"]
    (
        df.withColumn(
            "window", translate(col("window_start").cast("string"), " :", "_.")
        )
        .repartition(estimate_task_slots(df.sparkSession), *partition_cols)
        .sortWithinPartitions(*partition_cols, *order_by)
        .select(to_pair_text(escaped_symbol, value_col).alias("line"), *partition_cols)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read all window partitions as (window_start, line_no, symbol, value, file_path).

    The symbol is parsed up to the line's last comma, which preserves any commas and parentheses in it.
    A null symbol is read back as the string 'null'.
    """
    if not HadoopPath(spark, path).has_match("window=*"):
        return spark.createDataFrame([], _LINE_SCHEMA)
    lines_df = spark.read.schema("line STRING, window STRING").text(path, lineSep="\n")
    indexed_df = lines_df.select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    file_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "position"
    )
    return indexed_df.select(
        translate("window", "_.", " :").cast("timestamp_ntz").alias("window_start"),
        row_number().over(file_window).alias("line_no"),
        regexp_extract("line", r"(?s)\A\((.*),", 1).alias("symbol"),
        rtrim(substring_index("line", ",", -1), lit(")")).cast("double").alias("value"),
        "file_path",
    )
