"""Tests for inference and clustering, checked against NumPy reference implementations."""

import math
from functools import partial

import numpy as np
import pytest

from rillway.jobs.embeddings import clusters, queries, scoring
from rillway.ml.clustering import OnlineCentres, OutlierDetector
from rillway.ml.inference import LinearClassifier, Model, TopKCandidateGenerator
from rillway.sources.catalog import new_temp_table
from rillway.sources.text import read_lines
from rillway.streaming.tables import BatchTable, UpsertTable, read_published
from tests.comparing import query_duckdb, assert_rows_equal
from tests.sessions import make_arrow_table, table
from tests.waves import cut, run_with_crash

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    (-1, None, 1),
    (-2, [0.0, 0.0], 1),
    (-3, [math.nan, 1.0], 1),
    (-4, [1.0], 1),
]
EMBEDDINGS_2D = [
    (0, [2.0, 0.0], 5),
    (1, [0.0, 1.0], None),
    (2, [1.0, 1.0], 7),
    (3, [-1.0, 0.0], 7),
]
LABELS, AXES = np.array([5, 7]), np.eye(2)


def pairwise_distances(vectors, centroids):
    return np.linalg.norm(vectors[:, None] - centroids, axis=2)


@pytest.fixture(scope="module")
def sample(tiny_dir):
    embeddings = query_duckdb("FROM embeddings ORDER BY vec_id", tiny_dir)
    vectors = np.array(embeddings["embedding"].to_pylist())
    return embeddings, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_k_means(spark, tiny_dir, sample):
    embeddings, vectors = sample
    centroids = vectors[:10]
    for _ in range(10):
        assignments = pairwise_distances(vectors, centroids).argmin(axis=1)
        centroids = np.array(
            [vectors[assignments == cluster].mean(axis=0) for cluster in range(10)]
        )
    distances = pairwise_distances(vectors, centroids)
    expected = zip(
        embeddings["vec_id"].to_pylist(),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
        strict=True,
    )
    assert_rows_equal(queries.embedding_clusters(spark, tiny_dir), expected)


def test_k_means_with_duplicate_few_or_no_valid_vectors(spark):
    run_k_means = partial(clusters.cluster_embeddings, dimensions=2)
    valid_rows = [(1, [1.0, 0.0], None), (2, [3.0, 0.0], None), (3, [0.0, 1.0], None)]
    assert_rows_equal(
        run_k_means(table(spark, EMBEDDING_SCHEMA, INVALID_EMBEDDINGS + valid_rows)),
        [(1, 0, 0.0), (2, 0, 0.0), (3, 2, 0.0)],
    )
    assert_rows_equal(
        run_k_means(table(spark, EMBEDDING_SCHEMA, INVALID_EMBEDDINGS)), []
    )


def test_online_clustering_recovers_from_crash_and_publishes_only_changes(
    spark, sample, tmp_path
):
    embeddings, vectors = sample
    first_batch, second_batch = np.split(vectors, 2)
    assignments = pairwise_distances(first_batch, first_batch[:10]).argmin(axis=1)
    first_centroids = np.array(
        [first_batch[assignments == cluster].mean(axis=0) for cluster in range(10)]
    )
    assignments = np.append(
        assignments, pairwise_distances(second_batch, first_centroids).argmin(axis=1)
    )
    final_assignments = pairwise_distances(
        vectors, [vectors[assignments == cluster].mean(axis=0) for cluster in range(10)]
    ).argmin(axis=1)

    result = run_with_crash(
        spark, tmp_path, clusters.cluster_online, cut(embeddings, 2)
    )
    assert_rows_equal(
        result,
        zip(embeddings["vec_id"].to_pylist(), final_assignments.tolist(), strict=True),
    )
    num_reassigned = (
        pairwise_distances(first_batch, first_centroids).argmin(axis=1)
        != final_assignments[: len(first_batch)]
    ).sum()
    assert UpsertTable(spark, f"{tmp_path}/out/results", ["vec_id"]).added(
        1
    ).count() == num_reassigned + len(second_batch)


def test_online_clustering_rescores_only_vectors_near_cluster_boundaries(
    spark, tmp_path
):
    angles = np.random.default_rng(0).normal(0, 0.6, 3000) + np.arange(3000) % 3 * 2.1
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    embeddings = make_arrow_table(
        EMBEDDING_SCHEMA,
        [(vec_id, vector.tolist(), None) for vec_id, vector in enumerate(vectors)],
    )
    result = run_with_crash(
        spark,
        tmp_path,
        partial(clusters.cluster_online, clusters=3, dimensions=2),
        cut(embeddings, 5),
    )
    final_assignments, _ = OnlineCentres.load(
        spark, f"{tmp_path}/out/models/after_4.json"
    ).predict(vectors)
    assert_rows_equal(result, enumerate(final_assignments.tolist()))
    assert (
        0
        < BatchTable(spark, f"{tmp_path}/out/vectors")
        .added(4)
        .filter("was IS NOT NULL")
        .count()
        < 100
    )


def test_saved_classifier_writes_labels_and_predictions(spark, tmp_path):
    LinearClassifier(LABELS, AXES).save(spark, f"{tmp_path}/model.json")
    result = scoring.classify(
        table(spark, EMBEDDING_SCHEMA, EMBEDDINGS_2D + INVALID_EMBEDDINGS),
        f"{tmp_path}/model.json",
        str(tmp_path),
        2,
    )
    assert (
        result.metrics["batch_rows"].total == 4
        and result.metrics["batch_micros"].smallest > 0
    )
    assert_rows_equal(
        result.rows, [(0, 5, 5, 2.0), (1, None, 7, 1.0), (2, 7, 5, 1.0), (3, 7, 7, 0.0)]
    )
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/lines"), [("5,5",), (",7",), ("7,5",), ("7,7",)]
    )


def test_custom_model_is_initialized_in_tasks(spark, tmp_path):
    class L1NormModel(Model):
        outputs = "prediction double"

        def setup(self):
            self.measure = partial(np.linalg.norm, ord=1, axis=1)

        def predict(self, vectors):
            return (self.measure(vectors),)

    result = scoring.classify_with_model(
        table(spark, EMBEDDING_SCHEMA, EMBEDDINGS_2D), L1NormModel(), str(tmp_path), 2
    )
    assert_rows_equal(
        result.rows.select("vec_id", "prediction"), enumerate([2.0, 1.0, 2.0, 1.0])
    )


def test_cascade_predicts_only_from_first_stage_candidates(spark, tmp_path):
    TopKCandidateGenerator(LABELS, AXES[:, :1], count=1).save(
        spark, f"{tmp_path}/first"
    )
    LinearClassifier(LABELS, AXES).save(spark, f"{tmp_path}/second")
    result = scoring.classify_with_cascade(
        table(spark, EMBEDDING_SCHEMA, EMBEDDINGS_2D),
        f"{tmp_path}/first",
        f"{tmp_path}/second",
        2,
    )
    assert_rows_equal(
        result, [(0, [5], 5, 2.0), (1, [5], 5, 0.0), (2, [5], 5, 1.0), (3, [7], 7, 0.0)]
    )


def test_anomaly_alerts_are_emitted_exactly_once_after_crash(spark, tmp_path):
    OutlierDetector(LABELS, AXES, threshold=1.0).save(spark, f"{tmp_path}/model")
    predictions_table = new_temp_table(spark, "predictions")
    detect = partial(
        clusters.detect_anomalies,
        table=predictions_table,
        model_path=f"{tmp_path}/model",
        dimensions=2,
    )
    run_with_crash(
        spark,
        tmp_path,
        detect,
        cut(
            make_arrow_table(EMBEDDING_SCHEMA, EMBEDDINGS_2D[::-1] + INVALID_EMBEDDINGS)
        ),
    )
    assert_rows_equal(
        spark.table(predictions_table.name).select("vec_id", "cluster_id"),
        enumerate([5, 7, 5, -1]),
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/alerts").select("vec_id"), [(3,)]
    )
