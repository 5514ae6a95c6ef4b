"""Tests for window assignment and sessionization."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import SECOND
from rillway.operators.sessions import sessionize, tag_sessions
from rillway.operators.windows import (
    assign_windows,
    calendar_months,
    fixed_windows,
    result_time,
    sliding_windows,
    window_bounds,
)
from tests.comparing import assert_rows_equal, utc
from tests.sessions import table


@pytest.mark.parametrize(
    ("size", "period", "offset"),
    [(10, 10, 0), (10, 10, 3), (10, 5, 0), (10, 4, 1), (3, 10, 2)],
)
def test_row_is_assigned_to_every_window_containing_its_timestamp(
    spark, size, period, offset
):
    seconds = range(-12, 13)
    df = table(
        spark, "time timestamp", [(utc(second),) for second in seconds] + [(None,)]
    )
    expected = [
        (utc(second), utc(start), utc(start + size))
        for second in seconds
        for start in range(offset - 10 * period, 20, period)
        if start <= second < start + size
    ]
    assert_rows_equal(
        assign_windows(
            df, "time", sliding_windows(size * SECOND, period * SECOND, offset * SECOND)
        ),
        expected,
    )


def test_invalid_window_size_or_offset_is_rejected():
    for size, offset in ((0, 0), (5, 5), (5, -1)):
        with pytest.raises(ValueError):
            fixed_windows(size * SECOND, offset * SECOND)


def test_calendar_months_and_result_times(spark):
    february, march = 1706745600, 1709251200
    df = table(spark, "time timestamp", [(utc(february),), (utc(march - 1),)])
    result_times = [
        result_time("time", policy) for policy in ("earliest", "latest", "end")
    ]
    result = (
        assign_windows(df, "time", calendar_months)
        .groupBy("window_start")
        .agg(*result_times)
    )
    assert_rows_equal(
        result, [(utc(february), utc(february), utc(march - 1), utc(march - 0.001))]
    )


def test_custom_window_assigner_replaces_existing_windows(spark):
    def assign_window_from_epoch(time):
        return F.array(window_bounds(F.lit(utc(0)), time))

    windowed_df = assign_windows(
        table(spark, "time timestamp", [(utc(7),)]), "time", fixed_windows(5 * SECOND)
    )
    assert_rows_equal(
        assign_windows(windowed_df, "window_end", assign_window_from_epoch),
        [(utc(7), utc(0), utc(10))],
    )


def brute_force_sessions(events):
    """Sessionize events in plain Python, returning [key, start, end, events] for each session."""
    sessions = []
    for key, key_events in groupby(
        sorted(events, key=lambda event: (str(event[0]), event[1])),
        lambda event: event[0],
    ):
        end = None
        for event in key_events:
            if end is None or event[1] >= end:
                sessions.append([key, event[1], event[1], []])
            end = sessions[-1][2] = max(sessions[-1][2], event[1] + event[2])
            sessions[-1][3].append(event)
    return sessions


def test_sessions_with_dynamic_gaps(spark):
    rng = random.Random(1)
    keys, gaps = ["a", "a", "b", None], [1, 5, 5, 20]
    events = [
        (rng.choice(keys), rng.randint(-300, 300), rng.choice(gaps)) for _ in range(250)
    ]
    events += [
        ("touching", 0, 5),
        ("touching", 5, 5),
        ("covered", 0, 60),
        ("covered", 10, 1),
        ("covered", 59, 1),
    ]
    df = table(
        spark,
        "key string, time timestamp, gap long",
        [(k, utc(t), gap) for k, t, gap in events],
    )
    gap = F.col("gap") * 1_000_000
    sessions = brute_force_sessions(events)
    assert_rows_equal(
        sessionize(
            df,
            ["key"],
            "time",
            gap,
            events=MergeableAggregate("sum", F.lit(1)),
            widest=MergeableAggregate("max", "gap"),
        ),
        [
            (
                key,
                utc(start),
                utc(end),
                len(session_events),
                max(event[2] for event in session_events),
            )
            for key, start, end, session_events in sessions
        ],
    )
    assert_rows_equal(
        tag_sessions(df, ["key"], "time", gap),
        [
            (key, utc(t), gap, utc(start), utc(end))
            for key, start, end, session_events in sessions
            for _, t, gap in session_events
        ],
    )
