"""Table-to-table jobs for monthly weather statistics. Each run overwrites its output table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import is_finite
from rillway.operators.joins import side_value
from rillway.sources.catalog import CatalogTable, WriteMode


def count_tornadoes(reports: DataFrame, table: CatalogTable) -> DataFrame:
    """Count tornado reports per month of the year."""
    counts = (
        reports.filter("tornado")
        .groupBy("obs_month")
        .agg(F.count("*").alias("tornado_count"))
    )
    return table.load(counts, "obs_month int, tornado_count bigint", WriteMode.TRUNCATE)


def max_temperatures(reports: DataFrame, table: CatalogTable) -> DataFrame:
    """Compute the maximum daily mean temperature per month of the year."""
    max_temps = (
        reports.filter(is_finite("mean_temp"))
        .groupBy("obs_month")
        .agg(F.max("mean_temp").alias("max_mean_temp"))
    )
    return table.load(
        max_temps, "obs_month int, max_mean_temp double", WriteMode.TRUNCATE
    )


def cold_days(reports: DataFrame, table: CatalogTable, month: int = 7) -> DataFrame:
    """Select the reports in ``month`` with a temperature below the global mean."""
    valid_reports = reports.filter(is_finite("mean_temp")).select(
        "obs_year", "obs_month", "obs_day", "mean_temp"
    )
    # Cap the mean at the maximum: floating-point error could push the mean of identical readings above their value.
    global_mean = side_value(
        valid_reports, F.least(F.avg("mean_temp"), F.max("mean_temp"))
    )
    below_mean = valid_reports.filter(
        (F.col("obs_month") == month) & (F.col("mean_temp") < global_mean)
    )
    return table.load(
        below_mean,
        "obs_year int, obs_month int, obs_day int, mean_temp double",
        WriteMode.TRUNCATE,
    )
