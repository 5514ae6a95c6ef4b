"""Event queries over the ``events`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.times import HOUR
from rillway.jobs.events import usage
from rillway.sources.tables import load_table

_TOTALS_SQL = "event_type, count(*) AS events, avg(value) AS mean_value, min(value) min_value, max(value) max_value"


def business_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events in daily windows that start at 05:00."""
    return usage.event_totals(load_table(spark, data_dir, "events"), offset=5 * HOUR)


BUSINESS_DAY_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, {_TOTALS_SQL}
FROM (SELECT *, time_bucket(INTERVAL 1 DAY, ts, INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS window_start FROM events)
WHERE ts IS NOT NULL
GROUP BY ALL
"""


def shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per shift, using ten-hour windows that slide every eight hours."""
    return usage.event_totals(
        load_table(spark, data_dir, "events"), 10 * HOUR, 8 * HOUR
    )


SHIFT_TOTALS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 HOUR AS window_end, {_TOTALS_SQL}
FROM (
    SELECT *, (time_bucket(INTERVAL 8 HOUR, ts) - to_hours(unnest([0, 8]))) AT TIME ZONE 'UTC' AS window_start
    FROM events
)
WHERE ts AT TIME ZONE 'UTC' < window_end
GROUP BY ALL
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per event type in one-day windows that slide every six hours, using SQL."""
    return usage.query_events(load_table(spark, data_dir, "events"))


ACTIVE_USERS_SQL = """
SELECT window_start AT TIME ZONE 'UTC' AS window_start, event_type, count(DISTINCT user_id) AS users
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(6 * unnest(range(4))) AS window_start FROM events)
WHERE ts IS NOT NULL
GROUP BY ALL
"""
