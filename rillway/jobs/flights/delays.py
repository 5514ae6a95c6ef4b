"""Flight delays at each airline's busiest airports, and ingestion of flight reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillway.functions.numbers import is_finite
from rillway.operators.ranking import top_n_with_ties
from rillway.plans.skew import null_safe_join
from rillway.sources.files import encode_folder_name
from rillway.sources.formats import export_rows, import_rows
from rillway.streaming.feeds import watch_folder
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.sinks import append_to_files

FLIGHT_SCHEMA = (
    "flight_date date, airline string, departure_airport string, arrival_airport string, "
    "departure_delay double, arrival_delay double"
)
# The years for which on-time reports exist.
REPORTED_YEARS = range(2002, 2013)
_DELAY_COLUMNS = ("departure_delay", "arrival_delay")


def delays_at_top_airports(
    flights: DataFrame, output: str, start: date, end: date, airports: int = 10
) -> DataFrame:
    """Write each airline's mean delays for flights into its busiest airports (with ties) as CSV partitioned by date."""
    for day in (start, end):
        if day.year not in REPORTED_YEARS:
            raise ValueError(
                f"{day} is outside the years {REPORTED_YEARS[0]} to {REPORTED_YEARS[-1]}"
            )
    group_keys = ["flight_date", "airline"]
    routes = (
        flights.filter(F.col("flight_date").between(start, end))
        .filter(is_finite("departure_delay") & is_finite("arrival_delay"))
        .groupBy(*group_keys, "departure_airport", "arrival_airport")
        .agg(
            F.count("*").alias("flights"),
            *[F.sum(column).alias(column) for column in _DELAY_COLUMNS],
        )
    )
    unpivot_expr = "stack(2, departure_airport, false, arrival_airport, true) AS (airport, arrives)"
    top_airports = (
        routes.selectExpr(*group_keys, "flights", unpivot_expr)
        .groupBy(*group_keys, F.col("airport").alias("arrival_airport"))
        .agg(
            F.sum("flights").alias("traffic"),
            F.expr("bool_or(arrives) AND bool_or(NOT arrives) AS both_ways"),
        )
        .filter("both_ways AND arrival_airport IS NOT NULL")
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("traffic"))),
        )
        .filter(F.col("place") <= airports)
    )

    def mean_at_top_airports(sum_column: str) -> Column:
        is_top_airport = F.col("place").isNotNull()
        return F.sum(F.when(is_top_airport, F.col(sum_column))) / F.sum(
            F.when(is_top_airport, F.col("flights"))
        )

    grouped = null_safe_join(
        routes, top_airports, [*group_keys, "arrival_airport"], "left"
    ).groupBy(*group_keys)
    delays = grouped.agg(
        *[mean_at_top_airports(column).alias(column) for column in _DELAY_COLUMNS]
    )
    export_rows(delays, output, "csv", compression="none", partition_by=["flight_date"])
    return import_rows(flights.sparkSession, output, "csv", delays.schema)


def busiest_routes(flights: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` routes by number of flights, including ties."""
    routes = flights.groupBy("departure_airport", "arrival_airport").agg(
        F.count("*").alias("flights")
    )
    return top_n_with_ties(routes, "flights", count)


def ingest_flights(spark: SparkSession, inbox: str, out: StreamOutput) -> LiveResult:
    """Stream JSON Lines files from ``inbox`` and write the reports partitioned by airline."""
    partition_value = encode_folder_name(
        F.expr("coalesce(nullif(airline, ''), 'unknown')")
    )
    flights = watch_folder(spark, inbox, FLIGHT_SCHEMA, "json").withColumn(
        "destination", partition_value
    )
    ingested = append_to_files(flights, out, partition_by=["destination"])
    return ingested.view(
        lambda df: df.withColumn("destination", F.url_decode("destination"))
    )
