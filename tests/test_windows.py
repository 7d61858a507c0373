"""Tests for window assignment, the three window metrics and running aggregates."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.builders import at_minute
from tickloom.operators.running import (
    RunningAggregate,
    FrameEnd,
    with_running_aggregates,
    with_running_aggregates_by_block,
)
from tickloom.operators.windows import TimeWindows, merge_panes, window_sums

EPOCH = datetime(1970, 1, 1)


@pytest.mark.parametrize("align_end", [False, True])
@pytest.mark.parametrize(
    "length, slide", [(10, 5), (10, 4), (7, 7), (5, 15), (4, 7), (61, 6)]
)
def test_each_tick_is_assigned_to_exactly_the_windows_containing_it(
    spark, length, slide, align_end
):
    minutes = [index * 0.75 for index in range(-60, 60)]
    starts = [index * slide - (length if align_end else 0) for index in range(-40, 40)]
    expected = Counter(
        start
        for start in starts
        for minute in minutes
        if start <= minute < start + length
    )
    expected = {
        (EPOCH + timedelta(minutes=s), EPOCH + timedelta(minutes=s + length)): n
        for s, n in expected.items()
    }
    ticks_df = spark.createDataFrame(
        [(EPOCH + timedelta(minutes=m),) for m in minutes], "event_time TIMESTAMP_NTZ"
    )
    spec = TimeWindows(length, slide, align_end)
    panes_df = window_sums(ticks_df, TimeWindows.tumbling(1), [], keys=[])
    for sums_df in (
        window_sums(ticks_df, spec, [], keys=[]),
        merge_panes(panes_df, spec, keys=[]),
    ):
        assert {
            (row.window_start, row.window_end): row.n for row in sums_df.collect()
        } == expected


@pytest.mark.parametrize("length, slide", [(0, 5), (5, -5)])
def test_intervals_must_be_positive(length, slide):
    with pytest.raises(ValueError):
        TimeWindows(length, slide)


def test_running_aggregates_match_with_and_without_block_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randrange(-9, 99))
        for position in range(300)
    ]
    expected = set()
    for key in ("hot", "cold", None):
        group = [row for row in rows if row[0] == key]
        values = [value for _, _, value in group]
        preceding_mins = [None, *itertools.accumulate(values, min)]
        rows_with_aggs = zip(
            group,
            itertools.accumulate(values),
            itertools.accumulate(values, max),
            preceding_mins,
        )
        expected |= {
            (*row, *agg_values, sum(values)) for row, *agg_values in rows_with_aggs
        }
    df = spark.createDataFrame(rows, "key STRING, place INT, value INT")
    value = col("value")
    aggregates = {
        "total": RunningAggregate(F.sum, value),
        "peak": RunningAggregate(F.max, value),
        "earlier_low": RunningAggregate(F.min, value, FrameEnd.PREVIOUS_ROW),
        "overall": RunningAggregate(F.sum, value, FrameEnd.WHOLE_GROUP),
    }
    assert (
        set(
            with_running_aggregates_by_block(
                df, ["key"], expr("place DIV 7"), ["place"], **aggregates
            ).collect()
        )
        == expected
    )
    assert (
        set(with_running_aggregates(df, ["key"], ["place"], **aggregates).collect())
        == expected
    )
