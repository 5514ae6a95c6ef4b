"""Event aggregations over offset or non-contiguous windows, and windowed SQL queries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.times import DAY, ZERO_DURATION, ntz_to_utc
from rillway.operators.sql import run_sql
from rillway.operators.windows import assign_windows, sliding_windows

ACTIVE_USERS = """
SELECT window.start AS window_start, event_type, count(DISTINCT user_id) AS users
FROM events
GROUP BY window(event_time, '1 day', '6 hours'), event_type
"""


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time`` by interpreting the timezone-naive ``ts`` as UTC."""
    return events.withColumn("event_time", ntz_to_utc("ts"))


def event_totals(
    events: DataFrame,
    size: timedelta = DAY,
    period: timedelta = DAY,
    offset: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Compute the event count and the mean, minimum and maximum value per event type and window."""
    windowed = assign_windows(
        with_event_time(events), "event_time", sliding_windows(size, period, offset)
    )
    return windowed.groupBy("window_start", "window_end", "event_type").agg(
        F.count("*").alias("events"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def query_events(events: DataFrame, sql: str = ACTIVE_USERS) -> DataFrame:
    """Run SQL over ``events``, with an ``event_time`` column added for windowing."""
    return run_sql(sql, {"events": with_event_time(events)})
