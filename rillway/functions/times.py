"""Timestamp arithmetic, always in UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{micros(duration)} microseconds"


def shift_time(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp. A day is always 24 hours."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def floor_time(
    timestamp: ColumnOrName, step: timedelta, offset: timedelta = ZERO_DURATION
) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``, measured from the epoch plus ``offset``."""
    epoch_us = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_us
        - F.pmod(epoch_us - micros(offset) if offset else epoch_us, F.lit(micros(step)))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def ntz_to_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timestamp without time zone as UTC, so it can be used as event time."""
    since_epoch = as_column(timestamp_ntz) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))
