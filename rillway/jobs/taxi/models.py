"""ML jobs on taxi trips: feature engineering, a high-tip classifier and an A/B test of two fare models."""

import json
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import is_finite
from rillway.functions.times import seconds_between
from rillway.ml.evaluation import classification_metrics, regression_errors
from rillway.ml.features import FeatureTransform, analyze
from rillway.ml.inference import Model, split_traffic
from rillway.operators.frames import union_with_label
from rillway.operators.metrics import Outcome
from rillway.sources.filesystem import FileSystem
from rillway.sources.tables import write_table

# Input columns for scaling, quantile bucketing and vocabulary encoding, respectively.
SCALED_COLUMNS = ["miles", "fare", "seconds"]
COORDINATE_COLUMNS = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]
CATEGORICAL_COLUMNS = ["payment", "company"]
FEATURE_COLUMNS = [
    *[f"{name}_z" for name in SCALED_COLUMNS],
    *[f"{name}_bucket" for name in COORDINATE_COLUMNS],
    *[f"{name}_{suffix}" for suffix in ("id", "oov") for name in CATEGORICAL_COLUMNS],
]
_NUM_HASHED_FEATURES = 1 << 15


def transform_features(trips: DataFrame, output: str) -> DataFrame:
    """Fit a feature transform on trips with finite coordinates, save it for reuse, and write the features."""
    raw_features = _extract_raw_features(trips)
    transform = analyze(
        raw_features,
        scale=SCALED_COLUMNS,
        bucketize=COORDINATE_COLUMNS,
        categories=CATEGORICAL_COLUMNS,
    )
    transform.save(trips.sparkSession, f"{output}/transform.json")
    return write_table(
        transform_trip_features(trips, f"{output}/transform.json"), f"{output}/features"
    )


def transform_trip_features(trips: DataFrame, transform_path: str) -> DataFrame:
    """Compute trip features using a saved feature transform."""
    transform = FeatureTransform.load(trips.sparkSession, transform_path)
    return transform.apply(_extract_raw_features(trips)).select(
        "trip_id", *FEATURE_COLUMNS
    )


def train_tip_classifier(
    trips: DataFrame, output: str, hold_out_every: int = 3
) -> Outcome:
    """Train and save a classifier for tips above 20% of the fare, then evaluate the saved model on a holdout set."""
    labelled = trips.filter(is_finite("tips") & is_finite("fare") & (F.col("fare") > 0))
    labelled = labelled.withColumn("label", F.expr("int(5 * tips > fare)")).drop(
        "tips", "total_amount"
    )
    is_holdout = F.col("trip_id") % hold_out_every == 0

    train_df = _extract_raw_features(labelled.filter(~is_holdout))
    transform = analyze(
        train_df,
        scale=SCALED_COLUMNS,
        bucketize=COORDINATE_COLUMNS,
        categories=CATEGORICAL_COLUMNS,
    )
    transform.save(trips.sparkSession, f"{output}/transform.json")
    estimator = LogisticRegression(
        regParam=5e-4, standardization=False, maxIter=30, tol=1e-4, family="binomial"
    )
    estimator.fit(
        _hash_features(
            _add_smoothing_examples(_build_model_inputs(train_df, transform))
        )
    ).save(f"{output}/classifier")

    scores = write_table(
        score_tips(labelled.filter(is_holdout), output), f"{output}/held_out"
    )
    metrics = classification_metrics(scores, "label", "probability")
    FileSystem(trips.sparkSession, output).create_text(
        f"{output}/evaluation.json", json.dumps(metrics)
    )
    return Outcome(scores, metrics)


def score_tips(trips: DataFrame, model_folder: str) -> DataFrame:
    """Predict the probability of a high tip for each trip using a saved classifier."""
    transform = FeatureTransform.load(
        trips.sparkSession, f"{model_folder}/transform.json"
    )
    classifier = LogisticRegressionModel.load(f"{model_folder}/classifier")
    passthrough_columns = [
        column for column in ("trip_id", "label") if column in trips.columns
    ]
    scored = classifier.transform(
        _hash_features(_build_model_inputs(_extract_raw_features(trips), transform))
    )
    return scored.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )


@dataclass(frozen=True)
class FareModel(Model):
    """Linear model that predicts the fare from trip distance and duration."""

    base: float
    per_mile: float
    per_second: float = 0.0

    outputs = "predicted_fare double"

    def predict(self, miles: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray]:
        return (self.base + self.per_mile * miles + self.per_second * seconds,)


CHAMPION_MODEL = FareModel(base=3, per_mile=3)
CHALLENGER_MODEL = FareModel(base=3, per_mile=2, per_second=0.004)


def compare_fare_models(
    trips: DataFrame,
    output: str,
    champion: Model = CHAMPION_MODEL,
    challenger: Model = CHALLENGER_MODEL,
) -> DataFrame:
    """Split trips between two models by ID parity, write each arm's predictions, and return error metrics per arm."""
    valid_trips = trips.filter(
        is_finite("fare") & is_finite("trip_miles") & F.isnotnull("dropoff_time")
    )
    arms = split_traffic(
        valid_trips,
        F.expr("if(trip_id % 2 = 0, 'a', 'b')"),
        {"a": champion, "b": challenger},
        "trip_miles",
        seconds_between("pickup_time", "dropoff_time"),
        keep=["trip_id", "fare"],
    )
    predictions = union_with_label(
        {arm: write_table(df, f"{output}/{arm}") for arm, df in arms.items()}, "arm"
    )
    return predictions.groupBy("arm").agg(
        F.count("*").alias("trips"), *regression_errors("predicted_fare", "fare")
    )


def _extract_raw_features(trips: DataFrame) -> DataFrame:
    with_coordinates = trips.filter(reduce(and_, map(is_finite, COORDINATE_COLUMNS)))
    with_duration = with_coordinates.withColumn(
        "seconds", seconds_between("pickup_time", "dropoff_time")
    )
    return with_duration.withColumnsRenamed(
        {"trip_miles": "miles", "payment_type": "payment"}
    )


def _build_model_inputs(raw_df: DataFrame, transform: FeatureTransform) -> DataFrame:
    return transform.apply(raw_df).withColumn(
        "hour", F.expr("pmod(floor(unix_seconds(pickup_time) / 3600), 24)")
    )


def _add_smoothing_examples(examples: DataFrame) -> DataFrame:
    """Add one featureless example per class (Laplace smoothing) so the fit is defined even if a class has no trips."""
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr("int(id) AS label")
    return examples.unionByName(prior, allowMissingColumns=True)


def _hash_features(df: DataFrame) -> DataFrame:
    input_cols = [*FEATURE_COLUMNS, "hour"]
    categorical_cols = [name for name in input_cols if not name.endswith("_z")]
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=categorical_cols,
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.setOutputCol("features").transform(df)
