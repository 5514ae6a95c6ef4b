"""Event-time windows. Window starts are inclusive and window ends are exclusive.

A window rule is any function that maps a timestamp column to an array of ``(window_start, window_end)`` structs, so
custom rules can be used wherever the built-in ones can.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.functions.times import (
    MILLISECOND,
    ZERO_DURATION,
    floor_time,
    format_interval,
    shift_time,
    utc_date,
    utc_midnight,
)

WindowRule = Callable[[Column], Column]


def window_bounds(start: Column, end: Column) -> Column:
    """Build one ``(window_start, window_end)`` struct for the array that a window rule returns."""
    return F.struct(start.alias("window_start"), end.alias("window_end"))


@dataclass(frozen=True)
class WindowSpec:
    """Windows of length ``size`` that start every ``period``, aligned to the epoch plus ``offset``.

    They overlap if the period is shorter than the size and leave gaps if it is longer.
    """

    size: timedelta
    period: timedelta
    offset: timedelta = ZERO_DURATION

    def __post_init__(self) -> None:
        if self.size <= ZERO_DURATION or self.period <= ZERO_DURATION:
            raise ValueError("a window's size and period must be positive")
        if not ZERO_DURATION <= self.offset < self.period:
            raise ValueError(
                "a window's offset must be at least zero and less than its period"
            )

    def __call__(self, time: Column) -> Column:
        latest_start = self.start(time)
        shifts = [-step * self.period for step in range(-(-self.size // self.period))]
        windows = F.array(
            *[
                window_bounds(
                    shift_time(latest_start, shift),
                    shift_time(latest_start, shift + self.size),
                )
                for shift in shifts
            ]
        )
        return (
            F.filter(windows, lambda window: window["window_end"] > time)
            if self.size % self.period
            else windows
        )

    def start(self, time: ColumnOrName) -> Column:
        """Return the latest window start at or before ``time``. For fixed windows, that window contains ``time``."""
        return floor_time(time, self.period, self.offset)

    def end(self, time: ColumnOrName) -> Column:
        return shift_time(self.start(time), self.size)

    def grouping(self, time: ColumnOrName) -> Column:
        """Return the equivalent Spark ``window`` column, which lets a watermark evict streaming state."""
        return F.window(
            time,
            format_interval(self.size),
            format_interval(self.period),
            format_interval(self.offset),
        )


@dataclass(frozen=True)
class SessionWindows:
    """Session windows for streaming operators. Each row opens a window of length ``gap``; overlapping windows merge."""

    gap: timedelta


def fixed_windows(size: timedelta, offset: timedelta = ZERO_DURATION) -> WindowSpec:
    """Return contiguous, non-overlapping (tumbling) windows."""
    return WindowSpec(size, size, offset)


def sliding_windows(
    size: timedelta, period: timedelta, offset: timedelta = ZERO_DURATION
) -> WindowSpec:
    """Return windows of length ``size`` that start every ``period``."""
    return WindowSpec(size, period, offset)


def calendar_months(time: Column) -> Column:
    """Window rule that assigns each timestamp to its UTC calendar month."""
    first_day = F.trunc(utc_date(time), "month")
    return F.array(
        window_bounds(utc_midnight(first_day), utc_midnight(F.add_months(first_day, 1)))
    )


def assign_windows(df: DataFrame, time: ColumnOrName, rule: WindowRule) -> DataFrame:
    """Explode each row into one row per window, adding or replacing ``window_start`` and ``window_end``.

    Rows with a null timestamp are dropped.
    """
    time = as_column(time)
    passthrough_columns = [
        column for column in df.columns if column not in ("window_start", "window_end")
    ]
    return df.filter(time.isNotNull()).select(
        *passthrough_columns, F.inline(rule(time))
    )


def result_time(
    time: ColumnOrName, policy: Literal["earliest", "latest", "end"]
) -> Column:
    """Return an aggregate expression for the event time of a window's result, for use in downstream windowing."""
    if policy == "end":
        return shift_time(F.max("window_end"), -MILLISECOND)
    return {"earliest": F.min, "latest": F.max}[policy](time)
