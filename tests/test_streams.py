"""Tests for streaming guarantees beyond the final result: side tables, bounded state and idempotent batch replay."""

import logging
import random
from pathlib import Path

import pytest

from tests.builders import at_minute
from tests.compare import assert_tables_equal, run_sql, get_reference_sql
from tests.sweep import sweep
from tickloom.plans import streams
from tickloom.plans.catalog import QUERIES
from tickloom.session import new_scratch_path
from tickloom.streaming.closing import append_final_reports
from tickloom.streaming.heavy_hitters import find_heavy_hitters


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def after_a_repeat(request, spark, small_dir):
    def run_and_replay_last_batch(query, session, data_dir: str):
        output_dir = new_scratch_path(session, "repeat")
        query(session, data_dir, output_dir)
        delete_last_commit(output_dir)
        return query(session, data_dir, output_dir)

    with sweep(request, spark, small_dir, call=run_and_replay_last_batch) as results:
        yield results


@pytest.mark.parametrize(
    "name",
    [
        *(
            "sma_job",
            "profit_job",
            "volume_job",
            "event_time_job",
            "batch_preview",
            "tick_ingest",
        ),
        *(
            name
            for name in QUERIES
            if name.startswith("stream_") and get_reference_sql(name)
        ),
    ],
)
def test_replaying_last_batch_is_idempotent(after_a_repeat, small_dir, name):
    assert_tables_equal(
        after_a_repeat[name].result(), run_sql(get_reference_sql(name), small_dir)
    )
