"""Queries that run the taxi jobs on the ``taxi_trips`` and ``taxi_zones`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.taxi import curation, models, zones
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each trip as a human-readable line that includes its pickup zone name."""
    tables = [
        load_table(spark, data_dir, name) for name in ("taxi_trips", "taxi_zones")
    ]
    return zones.describe_trips(*tables, new_temp_path(spark, "trip_lines"))


TRIP_LINES_SQL = """
SELECT trip_id,
       'Zone code: ' || coalesce(pu_location_id::VARCHAR, 'null')
       || ', Zone name: ' || if(location_id IS NULL, 'none', coalesce(zone_name, 'null'))
       || ', Event info: Date: ' || strftime(pickup_time AT TIME ZONE 'UTC', '%Y%m%d')
       || ', Company: ' || coalesce(company, 'null') AS line
FROM taxi_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
"""


def monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and calendar month."""
    return zones.count_trips_per_window(load_table(spark, data_dir, "taxi_trips"))


MONTHLY_TRIPS_SQL = """
SELECT pu_location_id, window_start, window_end, count(*) AS trips, min(pickup_time) AS earliest_time,
       max(pickup_time) AS latest_time, window_end - INTERVAL 1 MILLISECOND AS end_time
FROM (
    SELECT *, date_trunc('month', pickup_time) AS window_start, window_start + INTERVAL 1 MONTH AS window_end
    FROM taxi_trips
)
GROUP BY ALL
"""


def fares_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per pickup zone and day, pivoted by payment type."""
    return zones.fares_by_payment(load_table(spark, data_dir, "taxi_trips"))


FARES_BY_PAYMENT_SQL = """
SELECT pu_location_id, (pickup_time AT TIME ZONE 'UTC')::DATE AS pickup_day,
       avg(fare) FILTER (payment_type = 'Card') AS card,
       avg(fare) FILTER (payment_type = 'Cash') AS cash,
       avg(fare) FILTER (payment_type = 'Mobile') AS mobile
FROM taxi_trips
WHERE pu_location_id IS NOT NULL AND isfinite(fare) AND payment_type IN ('Card', 'Cash', 'Mobile')
GROUP BY ALL
"""


def trip_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10 random trips per zone, 1,000 random trips overall and 100 arbitrary trips."""
    return curation.sample_trips(load_table(spark, data_dir, "taxi_trips"))


def compact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast trips to a nested schema with narrower types, rejecting rows that don't fit."""
    return curation.compact_trips(
        load_table(spark, data_dir, "taxi_trips"), new_temp_path(spark, "rejects")
    )


COMPACT_TRIPS_SQL = """
SELECT trip_id::VARCHAR AS trip_key, company AS operator_name, try_cast(passenger_count AS TINYINT) AS riders,
       try_cast(t.fare::VARCHAR AS DECIMAL(4, 2)) AS fare,
       {'zone_id': pu_location_id, 'pickup_day': (pickup_time AT TIME ZONE 'UTC')::DATE} AS pickup
FROM taxi_trips t
WHERE (passenger_count IS NULL OR riders IS NOT NULL)
  AND (t.fare IS NULL OR try_cast(t.fare::VARCHAR AS DECIMAL(4, 2)) IS NOT NULL)
"""


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that violate each of six data quality rules."""
    return curation.validate_trips(
        *[load_table(spark, data_dir, name) for name in ("taxi_trips", "taxi_zones")]
    )


RULE_VIOLATIONS_SQL = """
SELECT rule_name, count(*) FILTER (NOT met) AS violations, min(trip_id) FILTER (NOT met) AS first_trip_id,
       bool_and(met) AS passed
FROM (
    UNPIVOT (
        SELECT trip_id,
               passenger_count IS NOT NULL AS passengers_present,
               (passenger_count BETWEEN 1 AND 6) IS NOT FALSE AS passengers_in_bounds,
               (isfinite(fare) AND fare > 0) IS TRUE AS fare_positive,
               (dropoff_time > pickup_time) IS TRUE AS ends_after_start,
               (do_location_id IN (SELECT location_id FROM taxi_zones)) IS TRUE AS zone_known,
               (abs(total_amount - (fare + tips + coalesce(tolls, 0))) <= 0.015) IS TRUE AS total_adds_up
        FROM taxi_trips
    ) ON COLUMNS(* EXCLUDE trip_id) INTO NAME rule_name VALUE met
)
GROUP BY ALL
"""


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled, bucketized and vocabulary-encoded features for every trip with coordinates."""
    return models.transform_features(
        load_table(spark, data_dir, "taxi_trips"), new_temp_path(spark, "features")
    )


def held_out_tip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the trips and return high-tip probabilities for the held-out third."""
    return models.train_tip_classifier(
        load_table(spark, data_dir, "taxi_trips"), new_temp_path(spark, "tips")
    ).rows


def fare_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for two fare models on a 50/50 split of the trips."""
    return models.compare_fare_models(
        load_table(spark, data_dir, "taxi_trips"), new_temp_path(spark, "arms")
    )


FARE_MODEL_ERRORS_SQL = """
SELECT arm, count(*) AS trips, avg(abs(miss)) AS mean_absolute_error, sqrt(avg(miss * miss)) AS root_mean_square_error
FROM (
    SELECT if(trip_id % 2 = 0, 'a', 'b') AS arm,
           3 + if(arm = 'a', 3 * trip_miles, 2 * trip_miles + 0.004 * epoch(dropoff_time - pickup_time)) - fare AS miss
    FROM taxi_trips
    WHERE isfinite(fare) AND isfinite(trip_miles) AND dropoff_time IS NOT NULL
)
GROUP BY ALL
"""


def net_passenger_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passengers dropped off minus passengers picked up per zone by joining the two aggregates."""
    return zones.net_passenger_flow(load_table(spark, data_dir, "taxi_trips"))


NET_PASSENGER_FLOW_SQL = """
SELECT zone_id, sum(up)::BIGINT AS picked_up, sum(down)::BIGINT AS dropped_off, dropped_off - picked_up AS net_flow
FROM (
    SELECT pu_location_id AS zone_id, passenger_count AS up, NULL AS down FROM taxi_trips
    UNION ALL SELECT do_location_id, NULL, passenger_count FROM taxi_trips
)
GROUP BY zone_id
"""


def tips_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cashless tips per company using the pandas API on Spark."""
    return zones.tips_by_company(load_table(spark, data_dir, "taxi_trips"))


TIPS_BY_COMPANY_SQL = """
SELECT company, sum(tips) AS tips
FROM taxi_trips
WHERE payment_type IN ('Card', 'Mobile') AND NOT isnan(tips) AND company IS NOT NULL
GROUP BY company
"""
