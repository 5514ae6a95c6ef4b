"""Clean weather station readings and build per-station time series."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import finite_or_null, is_finite
from rillway.operators.frames import is_missing, union_with_label
from rillway.operators.gaps import fill_gaps
from rillway.operators.ordered import collect_sorted_values
from rillway.operators.sql import run_sql

_OBSERVATION_DATE_EXPR = (
    "date(try_make_timestamp_ntz(obs_year, obs_month, obs_day, 0, 0, 0))"
)

# 999.9 is the sentinel for a missing wind speed. The collation makes upper() independent of the JVM locale.
CLEANUP_SQL = f"""
SELECT station_id,
       coalesce(nullif(upper(left(trim(station_name), 8) COLLATE UNICODE) COLLATE UTF8_BINARY, ''), 'UNKNOWN') AS label,
       {_OBSERVATION_DATE_EXPR} AS obs_date,
       add_months(obs_date, 1) AS review_date,
       rint(temp) - if(rint(temp) > temp, 1, 0) AS temp_floor,
       rint(temp) + if(rint(temp) < temp, 1, 0) AS temp_ceil,
       wind_speed = double('NaN') AS wind_is_nan,
       abs(wind_speed) = double('Infinity') AS wind_is_infinite,
       CASE WHEN NOT (wind_is_nan OR wind_is_infinite) THEN nullif(wind_speed, 999.9D) END AS wind,
       ifnull(precipitation, 0) AS rain
FROM (SELECT *, if(abs(mean_temp) < double('Infinity'), mean_temp, NULL) AS temp FROM reports)
"""


def clean_reports(reports: DataFrame, sql: str = CLEANUP_SQL) -> DataFrame:
    """Clean raw readings by running ``sql`` against the ``reports`` table."""
    return run_sql(sql, {"reports": reports})


def build_daily_series(reports: DataFrame) -> DataFrame:
    """Return a daily temperature series from each station's first reading to its last, forward-filling gaps."""
    readings = (
        reports.where(is_finite("mean_temp"))
        .groupBy("station_id", F.expr(f"{_OBSERVATION_DATE_EXPR} AS obs_date"))
        .agg(F.max("mean_temp").alias("mean_temp"))
    )
    return fill_gaps(readings.where("obs_date IS NOT NULL"), ["station_id"], "obs_date")


def compute_yearly_trends(reports: DataFrame) -> DataFrame:
    """Compute the median temperature and daily trend slope per station and year using pandas.

    Reports are first aggregated to a daily series, which limits each pandas group to 366 rows.
    """

    def fit_trend(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        slope = np.polyfit(pdf["day"], pdf["mean_temp"], 1)[0] if len(pdf) > 1 else None
        return pd.DataFrame([(*key, pdf["mean_temp"].median(), slope)])

    daily_df = build_daily_series(reports).selectExpr(
        "*", "year(obs_date) AS obs_year", "dayofyear(obs_date) AS day"
    )
    by_station_year = daily_df.drop("obs_date", "is_filled").groupBy(
        "station_id", "obs_year"
    )
    return by_station_year.applyInPandas(
        fit_trend, "station_id bigint, obs_year int, median_temp double, slope double"
    )


def collect_temperature_lists(reports: DataFrame) -> DataFrame:
    """Collect each station's temperatures into an array sorted by date."""
    sort_cols = ["obs_year", "obs_month", "obs_day", "mean_temp"]
    temps_df = collect_sorted_values(
        reports.select("station_id", *sort_cols),
        ["station_id"],
        sort_cols,
        "mean_temp",
        "temps",
    )
    return temps_df.selectExpr("station_id", "bigint(size(temps)) AS reports", "temps")


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return missing-value counts and finite min/max per numeric table, for every column found in any of the tables."""
    unpivoted_df = union_with_label(tables, "source").unpivot(
        "source", None, "variable", "value"
    )
    return unpivoted_df.groupBy("source", "variable").agg(
        F.count("*").alias("cells"),
        F.count_if(is_missing(unpivoted_df, "value")).alias("missing"),
        F.min(finite_or_null("value")).alias("min_value"),
        F.max(finite_or_null("value")).alias("max_value"),
    )
