"""Tests for cluster-specific session logic (using a fake session) and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from tickloom.session import get_shared_dir, run_concurrently, estimate_task_slots


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a fake YARN session with only two cores allocated so far."""
    context = SimpleNamespace(
        master="yarn",
        defaultParallelism=2,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda path: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_task_slot_estimate_is_not_limited_by_initial_executors():
    assert (
        estimate_task_slots(
            make_fake_cluster_session({"spark.sql.shuffle.partitions": "4000"})
        )
        == 4000
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.3)
        completed.append(True)

    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
