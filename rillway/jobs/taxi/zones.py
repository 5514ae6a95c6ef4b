"""Zone-level taxi jobs: passenger drop-offs, fares, monthly trip counts and formatted trip descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.numbers import is_finite
from rillway.functions.times import utc_date
from rillway.operators.frames import join_on_index, pivot_table
from rillway.operators.joins import left_join_with_defaults
from rillway.operators.windows import (
    WindowRule,
    assign_windows,
    calendar_months,
    result_time,
)
from rillway.plans.sizing import broadcast_if_small
from rillway.sources.formats import export_rows, import_rows, read_csv
from rillway.sources.text import write_lines

TRIP_CSV_SCHEMA = (
    "trip_id bigint, pickup_time timestamp, dropoff_time timestamp, passenger_count int, trip_miles double, "
    "pu_location_id bigint, do_location_id bigint"
)
ZONE_CSV_SCHEMA = (
    "location_id bigint, borough string, zone_name string, service_zone string"
)
# Maps each pivoted payment type to its output column name.
PAYMENT_TYPE_COLUMNS = {"Card": "card", "Cash": "cash", "Mobile": "mobile"}
# Output line for a trip. The placeholders are zone code, zone name, date and company.
TRIP_LINE_FORMAT = "Zone code: %s, Zone name: %s, Event info: Date: %s, Company: %s"


def passengers_by_zone(spark: SparkSession, trip_files: str, output: str) -> DataFrame:
    """Read trips from CSV, sum passengers per drop-off zone, and write the result as CSV."""
    return _write_and_read_back(_sum_passengers_by_zone(spark, trip_files), output)


def passengers_by_borough(
    spark: SparkSession,
    trip_files: str,
    zone_file: str,
    output: str,
    null_text: str = "",
) -> DataFrame:
    """Sum passengers per drop-off borough. ``null_text`` is the string that represents null in the zone file."""
    zones = read_csv(
        spark, zone_file, ZONE_CSV_SCHEMA, multiLine="true", nullValue=null_text
    )
    boroughs = zones.where("borough IS NOT NULL").selectExpr(
        "location_id AS do_location_id", "borough"
    )
    per_zone = _sum_passengers_by_zone(spark, trip_files).join(
        broadcast_if_small(boroughs), "do_location_id"
    )
    return _write_and_read_back(
        per_zone.groupBy("borough").agg(F.sum("passengers").alias("passengers")), output
    )


def describe_trips(trips: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Write one line per trip with its pickup zone name, or 'none' if the zone code has no match."""
    zone_names = zones.selectExpr("location_id AS pu_location_id", "zone_name")
    events = trips.select("trip_id", "pu_location_id", "pickup_time", "company")
    date_str = F.replace(utc_date("pickup_time").cast("string"), F.lit("-"))
    lines = left_join_with_defaults(
        events, zone_names, ["pu_location_id"], {"zone_name": "none"}
    ).select(
        "trip_id",
        F.format_string(
            TRIP_LINE_FORMAT, "pu_location_id", "zone_name", date_str, "company"
        ).alias("line"),
    )
    write_lines(lines, "line", output)
    return lines


def count_trips_per_window(
    trips: DataFrame, rule: WindowRule = calendar_months
) -> DataFrame:
    """Count trips per pickup zone and ``rule`` window, with the earliest, latest and end-of-window timestamps."""
    timestamps = [
        result_time("pickup_time", policy).alias(f"{policy}_time")
        for policy in ("earliest", "latest", "end")
    ]
    per_window = assign_windows(trips, "pickup_time", rule).groupBy(
        "pu_location_id", "window_start", "window_end"
    )
    return per_window.agg(F.count("*").alias("trips"), *timestamps)


def fares_by_payment(trips: DataFrame) -> DataFrame:
    """Compute the mean fare per pickup zone and day, pivoted on the main payment types."""
    valid_trips = trips.where(F.isnotnull("pu_location_id") & is_finite("fare"))
    with_date = valid_trips.withColumn("pickup_day", utc_date("pickup_time"))
    return pivot_table(
        with_date,
        ["pu_location_id", "pickup_day"],
        "payment_type",
        PAYMENT_TYPE_COLUMNS,
        F.avg("fare"),
    )


def net_passenger_flow(trips: DataFrame) -> DataFrame:
    """Compute passengers dropped off minus passengers picked up per zone, or null if either total is missing."""
    totals = [
        trips.groupBy(F.col(zone_col).alias("zone_id")).agg(
            F.sum("passenger_count").alias(output_col)
        )
        for zone_col, output_col in (
            ("pu_location_id", "picked_up"),
            ("do_location_id", "dropped_off"),
        )
    ]
    return join_on_index(totals, ["zone_id"]).withColumn(
        "net_flow", F.expr("dropped_off - picked_up")
    )


def tips_by_company(trips: DataFrame) -> DataFrame:
    """Sum tips on card and mobile payments per company using the pandas API on Spark."""
    psdf = trips.select("trip_id", "company", "payment_type", "tips").pandas_api(
        index_col="trip_id"
    )
    cashless = psdf[
        psdf["payment_type"].isin(["Card", "Mobile"]) & psdf["tips"].notna()
    ]
    return (
        cashless.groupby("company")["tips"]
        .sum()
        .to_frame()
        .to_spark(index_col="company")
    )


def _sum_passengers_by_zone(spark: SparkSession, trip_files: str) -> DataFrame:
    trips = read_csv(spark, trip_files, TRIP_CSV_SCHEMA).where(
        "do_location_id IS NOT NULL"
    )
    return trips.groupBy("do_location_id").agg(
        F.expr("sum(coalesce(passenger_count, 0)) AS passengers")
    )


def _write_and_read_back(df: DataFrame, output: str) -> DataFrame:
    export_rows(df, output, "csv", compression="none")
    return import_rows(df.sparkSession, output, "csv", df.schema)
