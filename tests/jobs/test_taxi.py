"""Tests for taxi features, the tip classifier, sampling, CSV jobs and traffic windows."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillway.jobs.taxi import models, queries, traffic, zones
from rillway.ml.features import analyze
from rillway.sources.tables import load_table
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows, utc
from tests.sessions import make_arrow_table, table
from tests.waves import cut, run_with_crash


def test_features_match_pandas_and_apply_to_new_trips(spark, small_dir, tmp_path):
    trips_df = load_table(spark, small_dir, "taxi_trips")
    features_pdf = (
        models.transform_features(trips_df, str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values("trip_id")
    )
    valid_trips_sql = f"""
        SELECT *, trip_miles AS miles, epoch(dropoff_time - pickup_time) AS seconds, payment_type AS payment
        FROM taxi_trips WHERE isfinite({" + ".join(models.COORDINATE_COLUMNS)}) ORDER BY trip_id
    """
    raw_pdf = query_duckdb(valid_trips_sql, small_dir).to_pandas()
    for name in models.SCALED_COLUMNS:
        values = np.nan_to_num(raw_pdf[name], posinf=0, neginf=0)
        np.testing.assert_allclose(
            features_pdf[f"{name}_z"],
            (values - values.mean()) / values.std(),
            atol=1e-9,
        )
    for name in models.COORDINATE_COLUMNS:
        np.testing.assert_array_equal(
            features_pdf[f"{name}_bucket"],
            10 * (raw_pdf[name].rank(method="min") - 1) // len(raw_pdf),
        )
    for name in models.CATEGORICAL_COLUMNS:
        vocabulary = sorted(
            raw_pdf[name].value_counts().items(), key=lambda item: (-item[1], item[0])
        )[:1000]
        ids = raw_pdf[name].map(
            {value: index for index, (value, _) in enumerate(vocabulary)}
        )
        np.testing.assert_array_equal(features_pdf[f"{name}_id"], ids)
        np.testing.assert_array_equal(
            features_pdf[f"{name}_oov"].between(1000, 1009), ids.isna()
        )

    unseen_df = models.transform_trip_features(
        trips_df.withColumn("company", F.lit("New Cars")), f"{tmp_path}/transform.json"
    )
    [(company_id, oov_bucket)] = collect_rows(
        unseen_df.select("company_id", "company_oov").distinct()
    )
    assert company_id is None and 1000 <= oov_bucket <= 1009


def test_features_handle_small_constant_and_empty_inputs(spark):
    df = table(
        spark,
        "x double, same double, kind string",
        [(x, 4.0, None) for x in (1.0, 1.0, 2.0)],
    )
    feature_spec = {"scale": ["same"], "bucketize": ["x"], "categories": ["kind"]}
    assert_rows_equal(
        analyze(df, **feature_spec).apply(df).select("x_bucket", "same_z"),
        [(0, 0.0), (0, 0.0), (6, 0.0)],
    )
    assert_rows_equal(
        analyze(df.limit(0), **feature_spec).apply(df).select("x_bucket", "same_z"),
        [(0, 0.0)] * 3,
    )


def test_classifier_meets_holdout_auc_without_label_leakage(spark, small_dir, tmp_path):
    trips_df = load_table(spark, small_dir, "taxi_trips")
    result = models.train_tip_classifier(trips_df, f"{tmp_path}/first")
    trip_ids, labels, probabilities = np.array(sorted(collect_rows(result.rows))).T
    pairwise_signs = np.sign(
        probabilities[labels == 1, None] - probabilities[labels == 0]
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc >= 0.78 and not (trip_ids % 3).any()
    assert json.loads((tmp_path / "first/evaluation.json").read_text())[
        "auc"
    ] == pytest.approx(auc, abs=1e-3)

    perturbed_df = trips_df.withColumn(
        "tips", F.expr("if(trip_id % 3 = 0, 9 - tips, tips)")
    )
    retrained_predictions = np.array(
        sorted(
            collect_rows(
                models.train_tip_classifier(perturbed_df, f"{tmp_path}/second").rows
            )
        )
    )
    np.testing.assert_allclose(retrained_predictions[:, 2], probabilities, atol=1e-9)


def test_samples_have_expected_sizes_and_no_duplicate_trips(spark, small_dir):
    grouped_samples = queries.trip_samples(spark, small_dir).groupBy("draw", "zone_id")
    zone_sizes = collect_rows(
        query_duckdb(
            "SELECT pu_location_id, least(count(*), 10) FROM taxi_trips GROUP BY 1",
            small_dir,
        )
    )
    sizes = [
        ("overall", None, 1000),
        ("any", None, 100),
        *[("per_zone", *zone) for zone in zone_sizes],
    ]
    assert_rows_equal(
        grouped_samples.agg(F.count_distinct("trip_id"), F.max("slot")),
        [(*row, row[2]) for row in sizes],
    )


def test_passengers_by_borough_from_csv(spark, tmp_path):
    header = ",".join(field.split()[0] for field in zones.TRIP_CSV_SCHEMA.split(","))
    trips = [
        "1,2024-01-01 08:00:00,,2,,,1",
        "2,,,,,,2",
        "3,,,4,,,3",
        "4,,,8,,,",
        "5,,,1,,,9",
    ]
    (tmp_path / "trips.csv").write_text("\n".join([header, *trips]))
    (tmp_path / "zones.csv").write_text(
        'location_id,borough,zone_name,service_zone\n1,"A, ""B""",,\n2,C,"x\ny",\n3,,,'
    )
    result = zones.passengers_by_borough(
        spark, f"{tmp_path}/trips.csv", f"{tmp_path}/zones.csv", f"{tmp_path}/out"
    )
    assert_rows_equal(result, [('A, "B"', 2), ("C", 0)])


def test_late_reading_flags_subsequent_windows_as_slowdowns(spark, tmp_path):
    schema = (
        "from_borough string, to_borough string, reading_time timestamp, speed double"
    )
    batches = cut(
        make_arrow_table(
            schema, [("a", "b", utc(4 * 3600), 7.0), ("a", "b", utc(0), 10.0)]
        ),
        2,
    )
    result = run_with_crash(
        spark,
        tmp_path,
        lambda df, output: traffic.detect_route_slowdowns(df).publish(output),
        batches,
    )
    expected = [
        (utc(hour * 3600), 10.0 if hour <= 0 else 7.0, hour in (2, 3))
        for hour in (-2, -1, 0, 2, 3, 4)
    ]
    assert_rows_equal(result.select("window_start", "avg_speed", "slowdown"), expected)


def test_max_lane_flow_breaks_ties_by_earliest_event_time_regardless_of_arrival_order(
    spark, tmp_path
):
    schema = "station long, lane long, reading_time timestamp, flow long"
    batches = cut(
        make_arrow_table(
            schema, [(1, 1, utc(60), 5), (1, 3, utc(0), 5), (1, 2, utc(0), 5)]
        ),
        2,
    )
    result = run_with_crash(
        spark,
        tmp_path,
        lambda df, output: traffic.max_lane_flow(df).publish(output),
        batches,
    )
    assert_rows_equal(
        result, [(1, utc(-step * 6 * 3600), 5, 2, utc(0), 15) for step in range(4)]
    )
