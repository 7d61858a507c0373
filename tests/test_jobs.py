"""End-to-end tests for the three streaming jobs: output directories, recovery, Kafka source and CLI."""

import logging
import os
import time
from datetime import UTC
from pathlib import Path

import pytest

from tests.builders import at_minute
from tests.compare import assert_tables_equal, run_sql
from tickloom.cli import main
from tickloom.operators.programs import PROGRAMS
from tickloom.operators.windows import SLIDING
from tickloom.plans import jobs, jobs_sql
from tickloom.sources import broker
from tickloom.sources.streams import ReplaySource
from tickloom.sources.tables import MESSAGES
from tickloom.streaming.jobs import run_job


def texts(output_dir) -> dict[str, str]:
    """Return the contents of each window's single part file, keyed by window start (HH.mm)."""
    files = list(Path(output_dir).glob("window=*/part-*"))
    assert len(files) == len({path.parent for path in files})
    return {path.parent.name[-8:-3]: path.read_text() for path in files}


PROFIT_TEXTS = {
    "22.55": "(B,8.0)\n(A,1.0)\n",
    "23.00": "(B,8.0)\n(A,0.0)\n",
    "23.05": "(A,-1.0)\n",
    "23.35": "(null,0.0)\n",
    "23.40": "(null,0.0)\n",
}


def test_restart_writes_pending_windows_without_rewriting_closed_windows(
    spark, small_dir, output
):
    interrupted_source = ReplaySource(
        spark, MESSAGES, small_dir, output, least_slices=2, stop_after=1
    )
    run_job(interrupted_source, PROGRAMS["profit"], SLIDING, output)
    files_before_restart = set(Path(output).glob("text/*/part-*"))
    assert_tables_equal(
        jobs.profit_job(spark, small_dir, output),
        run_sql(jobs_sql.PROFIT_JOB, small_dir),
    )
    assert set() < files_before_restart < set(Path(output).glob("text/*/part-*"))


def test_converts_kafka_records_to_messages(spark):
    options = broker.build_kafka_options("broker.invalid:9092", ["b", "a", "b"])
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker.invalid:9092",
        "a,b",
    )
    record = (b"key", "É".encode(), "a", 3, 2**40, at_minute(190).replace(tzinfo=UTC))
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    messages_df = broker.kafka_records_to_messages(
        spark.createDataFrame([record], schema)
    )
    assert_tables_equal(
        messages_df,
        spark.createDataFrame(
            [("a", 3, 2**40, at_minute(190), "key", "É")], MESSAGES.schema
        ),
    )


@pytest.mark.parametrize(
    "line, status",
    [
        ("", "missing_args"),
        ("sma b t 5 ten 5 o", "bad_number"),
        ("ema b t 5 10 5 o", "unknown_program"),
    ],
)
def test_cli_rejects_invalid_arguments_with_reason(spark, capsys, line, status):
    assert main(["launch", *line.split()]) == 2
    assert status in capsys.readouterr().err
