"""Tests that sinks are idempotent and tolerate interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, expr

from tests.builders import at_minute
from tickloom.operators.windows import add_up
from tickloom.session import settings
from tickloom.sinks.batches import AppendTable, BatchStateStore
from tickloom.sinks.merged import MergedTable
from tickloom.sinks.tables import read_table, write_table
from tickloom.sinks.text_folders import read_windows, write_windows

SCHEMA = "key INT, amount BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA)


@pytest.fixture
def failing(rows):
    return rows((1, 1), (25, 1)).withColumn(
        "amount", expr("IF(key = 25, raise_error('stopped'), amount)")
    )


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def summed(rows):
    return add_up(rows, ["key"]).filter("amount <> 0")


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, rows, output):
    table = MergedTable(spark, output, SCHEMA, expr("floor(key / 10)"))
    assert collect_sorted_tuples(table.read()) == []
    table.merge("first/load", rows((1, 5), (-11, 6), (21, 7)), summed)
    snapshot_df = table.read()
    for _ in range(2):
        table.merge("second", rows((1, 1), (2, 2), (21, -7)), summed)
    assert collect_sorted_tuples(table.read()) == [(-11, 6), (1, 6), (2, 2)]
    assert collect_sorted_tuples(snapshot_df) == [(-11, 6), (1, 5), (21, 7)]
    assert (table.loads(), table.last_changed(), table.unused_folders()) == (
        ["first/load", "second"],
        [0, 2],
        [],
    )
    assert set(table.read([-2]).inputFiles()) < set(snapshot_df.inputFiles())
    table.merge("third", rows((-11, 1)), summed)
    assert len(table.unused_folders()) == 1


def test_failed_merge_preserves_previous_version(spark, rows, failing, output):
    table = MergedTable(spark, output, SCHEMA, expr("key DIV 10"))
    table.merge("first", rows((1, 5)), summed)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace("second", [0, 2], failing)
    assert collect_sorted_tuples(table.read()) == [(1, 5)]
    table.merge("second", rows((1, 1)), summed)
    assert collect_sorted_tuples(table.read()) == [(1, 6)]


def test_retention_deletes_only_superseded_files_from_current_run(spark, rows, output):
    MergedTable(spark, output, SCHEMA, expr("key DIV 10")).merge(
        0, rows((1, 1)), summed
    )
    previous_run_paths = set(Path(output).rglob("*"))
    table = MergedTable(spark, output, SCHEMA, expr("key DIV 10"), kept_versions=1)
    table.merge(1, rows((1, 1), (11, 1)), summed)
    path_counts = []
    for batch_id in (2, 3, 4, 4, 2, 5):
        snapshot_df = table.read()
        table.merge(batch_id, rows((1, 1)), summed)
        path_counts.append(len(list(Path(output).rglob("*"))))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, 5), (11, 1)], [(1, 6), (11, 1)])
    assert len(set(path_counts[1:])) == 1
    assert all(path.exists() for path in previous_run_paths)


@pytest.mark.parametrize("divided_by", [None, "key"])
def test_table_overwrite_is_atomic_and_preserves_existing_files(
    spark, rows, failing, tmp_path, divided_by
):
    path = str(tmp_path)
    unrelated_file = tmp_path / "unrelated.txt"
    unrelated_file.write_text("mine")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    snapshot_df = write_table(rows((1, 5)), path, divided_by)
    with pytest.raises(PySparkException, match="stopped"):
        write_table(failing, path, divided_by)
    assert collect_sorted_tuples(read_table(spark, path).select("key", "amount")) == [
        (1, 5)
    ]
    write_table(rows((2, 6)), path, divided_by)
    assert collect_sorted_tuples(read_table(spark, path).select("key", "amount")) == [
        (2, 6)
    ]
    assert (collect_sorted_tuples(snapshot_df), unrelated_file.read_text()) == (
        [(1, 5)],
        "mine",
    )


@pytest.mark.parametrize("divided_by", [None, "key"])
def test_retried_batch_is_appended_once(spark, rows, output, divided_by):
    table = AppendTable(spark, output, SCHEMA, divided_by)
    assert collect_sorted_tuples(table.read()) == []
    table.write(rows(), 0)
    assert collect_sorted_tuples(table.read()) == []
    for batch_id in (1, 2, 2):
        table.write(rows((1, batch_id), (2, batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_retried_batch_reads_same_state_as_first_attempt(spark, rows, failing, output):
    state_store = BatchStateStore(spark, output, SCHEMA)
    for batch_id in (0, 0, 2, 4, 4, 5):
        state_store.write(
            summed(state_store.read(before=batch_id).union(rows((1, 1)))), batch_id
        )
    with pytest.raises(PySparkException, match="stopped"):
        state_store.write(failing, 6)
    assert collect_sorted_tuples(state_store.read()) == [(1, 4)]
    assert len(list(Path(output).iterdir())) == 2


def test_rewriting_window_overwrites_only_its_directory(spark, output):
    def write_rows(*rows):
        df = spark.createDataFrame(
            list(rows), "window_start TIMESTAMP_NTZ, symbol STRING, value DOUBLE"
        )
        write_windows(df, output, col("value"), [desc("value")])

    write_rows((at_minute(0), "OLD", 1.0), (at_minute(190), "KEPT", 2.0))
    write_rows(
        (at_minute(0), None, 1e-5),
        (at_minute(0), "A,(B)", 12345678.5),
        (at_minute(0), "two\nlines", -1.0),
    )
    assert {
        path.parent.name: path.read_text() for path in Path(output).glob("*/part-*")
    } == {
        "window=2024-03-30_23.00.00": "(A,(B),1.23456785E7)\n(null,1.0E-5)\n(two\\nlines,-1.0)\n",
        "window=2024-03-31_02.10.00": "(KEPT,2.0)\n",
    }


def test_line_numbers_are_correct_across_file_splits(spark, output):
    df = spark.range(1, 3001).selectExpr(
        "TIMESTAMP_NTZ '2024-03-31 02:10:00' AS window_start", "'S' AS symbol", "id"
    )
    write_windows(df.repartition(5), output, col("id"), ["id"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = (
            read_windows(spark, output)
            .select("window_start", "line_no", "value")
            .collect()
        )
    assert sorted(lines) == [(at_minute(190), n, n) for n in range(1, 3001)]
