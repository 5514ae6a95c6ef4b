"""Helpers for watermarking streams and dropping late data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.times import format_interval, shift_time
from rillway.streaming.feeds import ARRIVAL_COLUMN

DROPPED_LATE_METRIC = "dropped_as_late"


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, delay: timedelta | None
) -> DataFrame:
    """Set a watermark so Spark can evict state and drop rows more than ``delay`` behind the latest event time.

    If ``delay`` is None, rows are processed however late they arrive, and state is retained indefinitely.
    """
    return (
        stream
        if delay is None
        else stream.withWatermark(event_time_col, format_interval(delay))
    )


def is_expired(
    window_end: Column, allowed_lateness: timedelta, clock_col: str = ARRIVAL_COLUMN
) -> Column:
    """Return whether a row's ``clock_col`` is at least ``allowed_lateness`` past the end of its window.

    Unlike Spark's watermark, which advances between micro-batches, this is independent of batch boundaries.
    """
    return (F.col(clock_col) >= shift_time(window_end, allowed_lateness)).eqNullSafe(
        True
    )


def drop_expired(
    stream: DataFrame,
    window_end: Column,
    allowed_lateness: timedelta,
    clock_col: str = ARRIVAL_COLUMN,
) -> DataFrame:
    """Drop expired rows and report their count as ``DROPPED_LATE_METRIC``.

    The count is only reliable for sinks that read each batch once.
    """
    expired = is_expired(window_end, allowed_lateness, clock_col)
    return stream.observe(DROPPED_LATE_METRIC, F.count_if(expired)).filter(~expired)
