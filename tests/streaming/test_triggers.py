"""Tests for triggers in isolation and for the panes they emit on a stream."""

import pytest

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import MICROSECOND, SECOND
from rillway.operators.windows import SessionWindows, sliding_windows
from rillway.streaming.panes import WindowingStrategy, fire_panes
from rillway.streaming.sinks import append_to_files
from rillway.streaming.triggers import (
    AfterCount,
    AfterDelay,
    AfterWindowEnd,
    AfterAll,
    AfterAny,
    AfterEach,
    Never,
    Repeat,
    at_window_end,
)
from tests.comparing import assert_rows_equal, utc
from tests.sessions import make_arrow_table
from tests.waves import cut, run_with_crash, append_final_heartbeat

ARRIVALS = [1, 2, 3, 10, 11, 25, 26]
WINDOW_END = 20


def after(micros, aligned_to=None):
    return AfterDelay(micros * MICROSECOND, aligned_to and aligned_to * MICROSECOND)


@pytest.mark.parametrize(
    ("trigger", "expected"),
    [
        (Never(), []),
        (AfterWindowEnd(), [20]),
        (AfterCount(2), [2]),
        (Repeat(AfterCount(2)), [2, 10, 25]),
        (Repeat(after(4)), [5, 14, 29]),
        (Repeat(after(1, aligned_to=6)), [6, 12, 30]),
        (Repeat(AfterAny(AfterCount(3), after(4))), [3, 14, 29]),
        (Repeat(AfterAll(AfterCount(3), after(4))), [5, 25]),
        (AfterEach(AfterCount(1), after(3), AfterCount(2)), [1, 5, 11]),
        (AfterEach(AfterEach(AfterCount(1), after(3)), AfterCount(2)), [1, 5, 11]),
        (AfterEach(Repeat(AfterCount(3)), AfterCount(1)), [3, 25]),
        (Repeat(AfterCount(2)).until(AfterCount(5)), [2, 10, 11]),
        (at_window_end(), [20, 25, 26]),
        (at_window_end(early=AfterCount(3), late=after(2)), [3, 20, 27]),
    ],
)
def test_trigger_fires_at_expected_times(trigger, expected):
    state, fire_times = trigger.start(), []
    for now in range(1, 40):
        if now in ARRIVALS:
            trigger.observe(state, 1, now)
        if trigger.due(state, WINDOW_END) <= now:
            trigger.fire(state, WINDOW_END, now)
            fire_times.append(now)
    assert fire_times == expected


def test_subtrigger_lookups_are_cached_across_windows():
    calls = []

    class AfterEachSpy(AfterEach):
        def _running(self, *args):
            calls.append(args)
            return super()._running(*args)

    trigger = AfterEachSpy(AfterCount(1), Repeat(AfterAll(AfterCount(2), after(1))))
    call_counts = []
    for _ in range(3):
        state, fire_times = trigger.start(), []
        for now in ARRIVALS:
            trigger.observe(state, 1, now)
            if trigger.due(state, WINDOW_END) <= now:
                trigger.fire(state, WINDOW_END, now)
                fire_times.append(now)
        assert fire_times == [1, 3, 11, 26]
        call_counts.append(len(calls))
    assert 0 < call_counts[0] == call_counts[-1]


def run_trigger(spark, work_dir, strategy, rows, waves):
    """Stream ``rows`` of (key, event time, arrival time, value) and return the panes. All times are in seconds."""
    schema = "key long, time timestamp, arrival_time timestamp, value long"
    input_table = append_final_heartbeat(
        make_arrow_table(
            schema,
            [
                (key, utc(event_time), utc(arrival_time), value)
                for key, event_time, arrival_time, value in rows
            ],
        )
    )

    def start_job(stream, output):
        return append_to_files(
            fire_panes(
                stream,
                ["key"],
                "time",
                strategy,
                value=MergeableAggregate("sum", "value"),
            ),
            output,
        )

    return run_with_crash(
        spark, work_dir, start_job, cut(input_table, waves)
    ).selectExpr(
        "key",
        *[
            f"unix_seconds({time_col}) AS {time_col}"
            for time_col in ("window_start", "window_end", "fire_time")
        ],
        *["pane_index", "timing", "is_last", "pane_value", "total_value"],
    )


@pytest.mark.parametrize("waves", [2, 5])
def test_sessions_extend_merge_and_close_regardless_of_batch_boundaries(
    spark, tmp_path, waves
):
    key = 2**60 + 1
    rows = [
        (key, 0, 0, 1),
        (key, 1, 1, 2),
        (key, 18, 18, 4),
        (key, 9, 22, 8),
        (key, 2, 45, 16),
        (key, 28, 29, 32),
    ]
    strategy = WindowingStrategy(
        SessionWindows(10 * SECOND),
        at_window_end(early=AfterCount(2)),
        30 * SECOND,
        closing_pane=True,
    )
    expected = [
        (key, 0, 11, 2, 0, "EARLY", False, 3, 3),
        (key, 0, 11, 11, 1, "ON_TIME", False, None, 3),
        # The late row at 9 merges both sessions. With the row at 18, two rows are pending, so the early trigger fires.
        (key, 0, 28, 23, 2, "EARLY", False, 12, 15),
        (key, 0, 28, 28, 3, "ON_TIME", False, None, 15),
        (key, 0, 28, 58, 4, "LATE", True, None, 15),
        # This session adjoins the previous one without overlapping it. The row at 2 arrived after its window expired.
        (key, 28, 38, 38, 0, "ON_TIME", False, 32, 32),
        (key, 28, 38, 68, 1, "LATE", True, None, 32),
    ]
    assert_rows_equal(run_trigger(spark, tmp_path, strategy, rows, waves), expected)


def test_same_tick_rows_merge_into_session_together_across_batches(spark, tmp_path):
    rows = [(1, 15, 15, 1), (1, 1, 17, 2), (1, 8, 17, 4)]
    strategy = WindowingStrategy(
        SessionWindows(10 * SECOND),
        AfterEach(AfterCount(1), AfterCount(5)),
        30 * SECOND,
    )
    # Processed alone, the row at 1 would open a new session whose first count trigger has not fired yet.
    expected = [
        (1, 15, 25, 16, 0, "EARLY", False, 1, 1),
        (1, 1, 25, 55, 1, "LATE", True, 6, 7),
    ]
    assert_rows_equal(run_trigger(spark, tmp_path, strategy, rows, waves=4), expected)


def test_sliding_windows_with_null_key_and_watermark_delay(spark, tmp_path):
    rows = [(None, 7, 8, 1), (None, 7, 8, None), (None, 6, 13, 2), (None, 8, 16, 4)]
    strategy = WindowingStrategy(
        sliding_windows(10 * SECOND, 5 * SECOND),
        lateness=4 * SECOND,
        watermark_delay=2 * SECOND,
    )
    expected = [
        (None, 0, 10, 12, 0, "ON_TIME", False, 1, 1),
        (None, 0, 10, 14, 1, "LATE", False, 2, 3),
        (None, 5, 15, 17, 0, "ON_TIME", False, 7, 7),
    ]
    assert_rows_equal(run_trigger(spark, tmp_path, strategy, rows, waves=4), expected)
