"""Tests for windowed stream-stream joins."""

import pytest

from rillway.functions.times import SECOND
from rillway.operators.windows import fixed_windows
from rillway.streaming.joins import WindowedStream, WindowJoin
from rillway.streaming.output import StreamOutput
from tests.comparing import assert_rows_equal, utc
from tests.sessions import make_arrow_table, table
from tests.waves import Inbox

ROW_SCHEMA = "key long, name string, time timestamp, arrival_time timestamp"


def row(key, name, event_time, arrival_time):
    return key, name, utc(event_time), utc(arrival_time)


def joined(left, right, how, right_size=10 * SECOND):
    """Build a join over ten-second windows with five seconds of allowed lateness."""
    sides = WindowedStream(left, "time", fixed_windows(10 * SECOND)), WindowedStream(
        right, "time", fixed_windows(right_size)
    )
    columns = ["key", "left.name AS left_name", "right.name AS right_name"]
    return WindowJoin(
        *sides, ["key"], 5 * SECOND, lambda df: df.selectExpr(*columns), how
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_keeps_unmatched_rows_according_to_join_type(spark, how):
    left = table(
        spark,
        ROW_SCHEMA,
        [row(1, "a", 0, 14), row(2, "lonely", 9, 9), row(3, "too late", 9, 15)],
    )
    right = table(
        spark,
        ROW_SCHEMA,
        [
            *[row(1, "x", 9, 1)] * 2,
            row(2, "next window", 10, 10),
            row(None, "no key", 0, 0),
        ],
    )
    expected = [(1, "a", "x")] * 2 + [(2, "lonely", None)] * (how in ("left", "full"))
    expected += [(2, None, "next window"), (None, None, "no key")] * (
        how in ("right", "full")
    )
    assert_rows_equal(joined(left, right, how).compute(), expected)


def test_rejects_mismatched_windows(spark):
    with pytest.raises(ValueError, match="same windows"):
        joined(
            table(spark, ROW_SCHEMA, []),
            table(spark, ROW_SCHEMA, []),
            "left",
            right_size=SECOND,
        )


def test_emits_unmatched_row_once_after_window_closes_on_both_streams(spark, tmp_path):
    left, right = (
        Inbox(spark, tmp_path / side, make_arrow_table(ROW_SCHEMA, []).schema)
        for side in ("left", "right")
    )

    def deliver_and_run(inbox, *rows):
        inbox.deliver(make_arrow_table(ROW_SCHEMA, rows))
        job = joined(left.stream, right.stream, "left").publish(
            StreamOutput(str(tmp_path / "out"))
        )
        return job.wait(), job.counters()

    assert_rows_equal(
        deliver_and_run(
            left, row(1, "a", 0, 0), row(2, "lonely", 1, 1), row(9, "too late", 2, 99)
        )[0],
        [],
    )
    assert_rows_equal(deliver_and_run(right, row(1, "x", 3, 14))[0], [])
    expected = [(1, "a", "x"), (2, "lonely", None)]
    assert_rows_equal(deliver_and_run(right, row(2, "too late", 4, 15))[0], expected)
    result, counters = deliver_and_run(right, row(2, "later still", 5, 40))
    assert_rows_equal(result, expected)
    assert (counters["dropped_left"], counters["dropped_right"]) == (1, 2)
