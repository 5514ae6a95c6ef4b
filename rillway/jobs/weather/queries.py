"""Queries that run the weather jobs on the ``weather_days`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.weather import monthly, series
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import load_table


def tornado_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tornado reports per month of the year."""
    return monthly.count_tornadoes(
        load_table(spark, data_dir, "weather_days"), new_temp_table(spark, "tornadoes")
    )


TORNADO_COUNTS_SQL = "SELECT obs_month, count(*) AS tornado_count FROM weather_days WHERE tornado GROUP BY ALL"


def max_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum daily mean temperature per month of the year."""
    return monthly.max_temperatures(
        load_table(spark, data_dir, "weather_days"),
        new_temp_table(spark, "max_temperatures"),
    )


MAX_TEMPERATURES_SQL = """
SELECT obs_month, max(mean_temp) AS max_mean_temp FROM weather_days WHERE isfinite(mean_temp) GROUP BY ALL
"""


def cold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the July reports with a temperature below the global mean."""
    return monthly.cold_days(
        load_table(spark, data_dir, "weather_days"), new_temp_table(spark, "cold_days")
    )


COLD_DAYS_SQL = """
SELECT obs_year, obs_month, obs_day, mean_temp
FROM weather_days
WHERE isfinite(mean_temp)
QUALIFY obs_month = 7 AND mean_temp < avg(mean_temp) OVER ()
"""


def cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the reports' labels, dates and readings using SQL."""
    return series.clean_reports(load_table(spark, data_dir, "weather_days"))


# DuckDB's case mapping is one-to-one, so replace the sharp s with "SS" before uppercasing.
CLEANED_REPORTS_SQL = """
SELECT station_id,
       coalesce(nullif(upper(replace(trim(station_name, ' ')[:8], 'ß', 'SS')), ''), 'UNKNOWN') AS label,
       try(make_date(obs_year, obs_month, obs_day)) AS obs_date,
       (obs_date + INTERVAL 1 MONTH)::DATE AS review_date,
       if(isfinite(mean_temp), floor(mean_temp), NULL) AS temp_floor,
       if(isfinite(mean_temp), ceil(mean_temp), NULL) AS temp_ceil,
       isnan(wind_speed) AS wind_is_nan,
       isinf(wind_speed) AS wind_is_infinite,
       if(isfinite(wind_speed) AND wind_speed <> 999.9, wind_speed, NULL) AS wind,
       coalesce(precipitation, 0) AS rain
FROM weather_days
"""


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series per station, forward-filling gaps."""
    return series.build_daily_series(load_table(spark, data_dir, "weather_days"))


DAILY_SERIES_SQL = """
WITH readings AS (
    SELECT station_id, try(make_date(obs_year, obs_month, obs_day)) AS read_on, max(mean_temp) AS mean_temp
    FROM weather_days
    WHERE isfinite(mean_temp) AND read_on IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT station_id, unnest(generate_series(min(read_on), max(read_on), INTERVAL 1 DAY))::DATE AS obs_date
    FROM readings
    GROUP BY station_id
)
SELECT d.station_id, obs_date, mean_temp, read_on < obs_date AS is_filled
FROM days d ASOF JOIN readings r ON r.station_id = d.station_id AND obs_date >= read_on
"""


def temperature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each station's temperatures into a list ordered by date."""
    return series.collect_temperature_lists(load_table(spark, data_dir, "weather_days"))


TEMPERATURE_LISTS_SQL = """
SELECT station_id, count(*) AS reports,
       list(mean_temp ORDER BY obs_year, obs_month, obs_day, mean_temp NULLS FIRST) AS temps
FROM weather_days
GROUP BY ALL
"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and value ranges for the measurement columns of ``weather_days`` and ``flights``."""
    columns_by_table = {
        "weather_days": ["mean_temp", "wind_speed", "precipitation"],
        "flights": ["departure_delay", "arrival_delay"],
    }
    tables = {
        name: load_table(spark, data_dir, name).select(*columns)
        for name, columns in columns_by_table.items()
    }
    return series.profile_missing_values(tables)


MISSING_VALUE_PROFILE_SQL = """
SELECT source, variable, count(*) AS cells, count(*) FILTER (value IS NULL OR isnan(value)) AS missing,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM (
    SELECT 'weather_days' AS source, mean_temp, wind_speed, precipitation FROM weather_days
    UNION ALL BY NAME SELECT 'flights' AS source, departure_delay, arrival_delay FROM flights
) UNPIVOT INCLUDE NULLS (value FOR variable IN (mean_temp, wind_speed, precipitation, departure_delay, arrival_delay))
GROUP BY ALL
"""


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median temperature and linear trend per station and year using a grouped pandas function."""
    return series.compute_yearly_trends(load_table(spark, data_dir, "weather_days"))


YEARLY_TRENDS_SQL = f"""
SELECT station_id, year(obs_date)::INT AS obs_year, median(mean_temp) AS median_temp,
       if(count(*) > 1, regr_slope(mean_temp, dayofyear(obs_date)), NULL) AS slope
FROM ({DAILY_SERIES_SQL})
GROUP BY ALL
"""
