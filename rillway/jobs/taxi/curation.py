"""Trip curation for downstream consumers: sampling, schema enforcement and data quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import is_finite
from rillway.functions.times import utc_date
from rillway.operators.frames import union_with_label
from rillway.operators.quality import check_rules, flag_known, is_within_tolerance
from rillway.operators.sampling import (
    take_arbitrary_rows,
    sample_overall,
    sample_per_key,
)
from rillway.operators.schemas import cast_rows, reshape
from rillway.sources.tables import write_table

COMPACT_TRIP_SCHEMA = (
    "trip_key string, operator_name string, riders tinyint, fare decimal(4,2), "
    "pickup struct<zone_id: bigint, pickup_day: date>"
)


def sample_trips(
    trips: DataFrame,
    per_zone: int = 10,
    overall: int = 1000,
    arbitrary: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return three samples of trip IDs: uniform within each pickup zone, uniform overall, and an arbitrary subset."""
    trip_zones = trips.selectExpr("pu_location_id AS zone_id", "trip_id")
    trip_ids = trips.select("trip_id")
    samples = {
        "per_zone": sample_per_key(trip_zones, ["zone_id"], "trip_id", per_zone, seed),
        "overall": sample_overall(trip_ids, "trip_id", overall, seed + 1),
        "any": take_arbitrary_rows(trip_ids, "trip_id", arbitrary),
    }
    return union_with_label(samples, "draw").select(
        "draw", "zone_id", "slot", "trip_id"
    )


def compact_trips(trips: DataFrame, rejects: str) -> DataFrame:
    """Cast trips to a compact, nested schema. Rows that fail the cast are written to ``rejects`` with the reason."""
    column_mapping = {
        "trip_key": "trip_id",
        "operator_name": "company",
        "riders": "passenger_count",
        "fare": "fare",
        "pickup": {"zone_id": "pu_location_id", "pickup_day": utc_date("pickup_time")},
    }
    valid_df, rejected_df = cast_rows(
        reshape(trips, column_mapping), COMPACT_TRIP_SCHEMA, allow_narrowing=True
    )
    write_table(rejected_df, rejects)
    return valid_df


def trip_quality_rules() -> dict[str, Column]:
    """Return the default data quality rules for trips, keyed by rule name."""
    return {
        "passengers_present": F.expr("passenger_count IS NOT NULL"),
        "passengers_in_bounds": F.expr(
            "passenger_count IS NULL OR passenger_count BETWEEN 1 AND 6"
        ),
        "fare_positive": is_finite("fare") & (F.col("fare") > 0),
        "ends_after_start": F.expr("dropoff_time > pickup_time"),
        "zone_known": F.col("dropoff_zone_is_known"),
        "total_adds_up": is_within_tolerance(
            "total_amount", F.expr("fare + tips + coalesce(tolls, 0)"), 0.015
        ),
    }


def validate_trips(
    trips: DataFrame,
    zones: DataFrame,
    rules: Mapping[str, Column] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report violations of each data quality rule, or fail on any violation if ``strict`` is set."""
    flagged = flag_known(
        trips, "do_location_id", zones.select("location_id"), "dropoff_zone_is_known"
    )
    return check_rules(flagged, rules or trip_quality_rules(), "trip_id", strict)
