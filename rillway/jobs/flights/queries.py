"""Flight queries over the ``flights`` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.jobs.flights import delays
from rillway.operators.bags import bag_diff
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table


def holiday_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean delays at each airline's ten busiest airports around Christmas 2012."""
    flights = load_table(spark, data_dir, "flights")
    output_path = new_temp_path(spark, "delays")
    return delays.delays_at_top_airports(
        flights, output_path, date(2012, 12, 22), date(2012, 12, 26)
    )


HOLIDAY_DELAYS_SQL = """
WITH kept AS (
    SELECT * FROM flights
    WHERE flight_date BETWEEN '2012-12-22' AND '2012-12-26' AND isfinite(departure_delay) AND isfinite(arrival_delay)
), top AS (
    SELECT flight_date, airline, airport
    FROM (SELECT *, unnest([departure_airport, arrival_airport]) AS airport, unnest([0, 1]) AS side FROM kept)
    WHERE airport IS NOT NULL
    GROUP BY flight_date, airline, airport
    HAVING count(DISTINCT side) = 2
    QUALIFY rank() OVER (PARTITION BY flight_date, airline ORDER BY count(*) DESC) <= 10
)
SELECT k.flight_date, k.airline,
       avg(departure_delay) FILTER (airport IS NOT NULL) AS departure_delay,
       avg(arrival_delay) FILTER (airport IS NOT NULL) AS arrival_delay
FROM kept k
LEFT JOIN top t
    ON t.flight_date = k.flight_date AND t.airline IS NOT DISTINCT FROM k.airline AND t.airport = k.arrival_airport
GROUP BY ALL
"""


def route_changes(
    spark: SparkSession, data_dir: str, cutoff: date = date(2012, 12, 25)
) -> DataFrame:
    """Compare the routes flown before ``cutoff`` (left) with those flown on or after it (right)."""
    flights = load_table(spark, data_dir, "flights")
    is_before_cutoff = F.col("flight_date") < cutoff
    route_keys = ["airline", "departure_airport", "arrival_airport"]
    return bag_diff(
        flights.filter(is_before_cutoff).select(*route_keys),
        flights.filter(~is_before_cutoff).select(*route_keys),
    )


ROUTE_CHANGES_SQL = """
SELECT airline, departure_airport, arrival_airport,
       a - least(a, b) AS left_only, least(a, b) AS in_both, b - least(a, b) AS right_only
FROM (
    SELECT airline, departure_airport, arrival_airport,
           count(*) FILTER (flight_date < '2012-12-25') AS a, count(*) FILTER (flight_date >= '2012-12-25') AS b
    FROM flights
    GROUP BY ALL
)
"""


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by number of flights, including ties."""
    return delays.busiest_routes(load_table(spark, data_dir, "flights"))


BUSIEST_ROUTES_SQL = """
SELECT departure_airport, arrival_airport, count(*) AS flights
FROM flights
GROUP BY departure_airport, arrival_airport
QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 100
"""
