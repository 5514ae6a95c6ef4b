"""Cluster vectors by direction: each vector is L2-normalized before distances are computed.

Each task pre-aggregates its vectors per cluster and only the partial sums are shuffled, so cluster skew adds no cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.ml.inference import LabelledVectors, Model, run_inference, to_numpy

OUTLIER_LABEL = -1
# The model is sent to every task, so its size must be bounded.
MAX_CENTROIDS = 100_000
# Unit vectors and their means are at most 2 apart.
_DISTANCE_UPPER_BOUND = 3.0
_ROUNDING_TOLERANCE = 1e-9


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row of a matrix to unit length, in double precision."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class NearestCentroid(LabelledVectors, Model):
    """Assigns a vector to the nearest centroid by Euclidean distance, breaking ties by the smallest label."""

    outputs = "cluster_id int, distance double"

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        distances = self._distances(vectors)
        return self.labels[distances.argmin(axis=1)], distances.min(axis=1)

    def _distances(self, vectors: np.ndarray) -> np.ndarray:
        normalized = l2_normalize(vectors)
        return np.sqrt(
            np.stack(
                [
                    np.square(normalized - centroid).sum(axis=1)
                    for centroid in self.vectors
                ],
                axis=1,
            )
        )


@dataclass(frozen=True)
class OutlierDetector(NearestCentroid):
    """Flags vectors farther than ``threshold`` from every centroid as anomalies and assigns them ``OUTLIER_LABEL``."""

    threshold: float
    outputs = "cluster_id int, distance double, is_anomaly boolean"

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        cluster_ids, distances = super().predict(vectors)
        is_anomaly = distances > self.threshold
        return np.where(is_anomaly, OUTLIER_LABEL, cluster_ids), distances, is_anomaly


@dataclass(frozen=True)
class GroupMeans(LabelledVectors):
    """Mean vector and vector count for each label."""

    counts: np.ndarray


def compute_group_means(
    df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dimensions: int,
) -> GroupMeans:
    """Compute the mean vector per label, using ``extract_fn`` to get the labels and vectors from each batch."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for labels, vectors in (
            extract_fn(batch) for batch in batches if batch.num_rows
        ):
            vectors_with_count = np.column_stack(
                [vectors.astype(np.float64), np.ones(len(labels))]
            )
            for label in np.unique(labels).tolist():
                sums[label] = sums.get(label, 0) + vectors_with_count[
                    labels == label
                ].sum(axis=0)
        if sums:
            yield pa.record_batch({"label": list(sums), "sums": list(sums.values())})

    component_sums = (
        df.mapInArrow(compute_partial_sums, "label long, sums array<double>")
        .selectExpr("label", "posexplode(sums) AS (position, value)")
        .groupBy("label", "position")
        .sum("value")
        .limit((MAX_CENTROIDS + 1) * (dimensions + 1))
        .toArrow()
        .sort_by([("label", "ascending"), ("position", "ascending")])
    )
    if component_sums.num_rows > MAX_CENTROIDS * (dimensions + 1):
        raise ValueError(f"a model may have at most {MAX_CENTROIDS} labels")
    sums = component_sums.column(2).to_numpy().reshape(-1, dimensions + 1)
    return GroupMeans(
        np.unique(component_sums["label"].to_numpy()),
        sums[:, :-1] / sums[:, -1:],
        sums[:, -1],
    )


def compute_label_means(
    df: DataFrame, label_col: str, vector_col: str, dimensions: int, normalize: bool
) -> GroupMeans:
    """Compute the mean vector per non-null label, L2-normalizing the vectors first if ``normalize`` is set."""

    def extract_labelled_vectors(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = to_numpy(batch[vector_col])
        return to_numpy(batch[label_col]), (
            l2_normalize(vectors) if normalize else vectors
        )

    return compute_group_means(
        df.select(label_col, vector_col).dropna(), extract_labelled_vectors, dimensions
    )


def init_centroids(
    df: DataFrame, id_col: str, vector_col: str, k: int, dimensions: int
) -> np.ndarray:
    """Return the ``k`` vectors with the smallest ids, L2-normalized, as initial centroids."""
    seed_rows = df.select(id_col, vector_col).orderBy(id_col).limit(k).collect()
    return l2_normalize(
        np.array([row[vector_col] for row in seed_rows]).reshape(-1, dimensions)
    )


def compute_cluster_means(
    df: DataFrame, vector_col: str, centroids: NearestCentroid
) -> GroupMeans:
    """Compute the mean of the normalized vectors assigned to each centroid."""

    def assign_clusters(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        vectors = to_numpy(batch[vector_col])
        return centroids.predict(vectors)[0], l2_normalize(vectors)

    return compute_group_means(
        df.select(vector_col), assign_clusters, centroids.vectors.shape[1]
    )


def fit_k_means(
    df: DataFrame, vector_col: str, initial_centroids: np.ndarray, max_iterations: int
) -> NearestCentroid:
    """Run Lloyd's algorithm from ``initial_centroids``. An empty cluster keeps its previous centroid."""
    centroids = NearestCentroid(np.arange(len(initial_centroids)), initial_centroids)
    vectors_df = df.select(vector_col).persist()
    try:
        for _ in range(max_iterations):
            means = compute_cluster_means(vectors_df, vector_col, centroids)
            updated_centroids = centroids.vectors.copy()
            updated_centroids[means.labels] = means.vectors
            if np.array_equal(updated_centroids, centroids.vectors):
                break
            centroids = NearestCentroid(centroids.labels, updated_centroids)
    finally:
        vectors_df.unpersist()
    return centroids


def fit_outlier_detector(
    df: DataFrame, vector_col: str, centroids: NearestCentroid, num_stddevs: float = 2.0
) -> OutlierDetector:
    """Fit a detector with its threshold ``num_stddevs`` standard deviations above the mean distance to a centroid."""
    distances = run_inference(df, centroids, vector_col, keep=[])
    threshold = distances.agg(
        F.avg("distance") + num_stddevs * F.stddev_pop("distance")
    ).first()[0]
    return OutlierDetector(centroids.labels, centroids.vectors, threshold)


@dataclass(frozen=True)
class OnlineCentres(NearestCentroid):
    """Mini-batch k-means: each centroid is the running mean of the ``counts`` vectors assigned to it so far.

    ``drift`` accumulates an upper bound on how much each update can change the margin between a vector's distances to
    any two centroids. A prediction therefore stays valid until ``drift`` reaches its ``safe`` value.
    """

    counts: np.ndarray
    drift: float
    outputs = "cluster_id int, safe double"

    @classmethod
    def empty(cls, dimensions: int) -> "OnlineCentres":
        return cls(np.arange(0), np.empty((0, dimensions)), np.empty(0), 0.0)

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        distances = np.column_stack(
            [self._distances(vectors), np.full(len(vectors), _DISTANCE_UPPER_BOUND)]
        )
        nearest, second_nearest = np.partition(distances, 1)[:, :2].T
        return self.labels[distances.argmin(axis=1)], self.drift + np.maximum(
            second_nearest - nearest - _ROUNDING_TOLERANCE, 0
        )

    def seeded(self, vectors: np.ndarray) -> "OnlineCentres":
        """Return a model with ``vectors`` added as centroids, which invalidates earlier predictions."""
        counts = np.append(self.counts, np.zeros(len(vectors)))
        drift = self.drift + _DISTANCE_UPPER_BOUND * bool(len(vectors))
        return OnlineCentres(
            np.arange(len(counts)), np.vstack([*self.vectors, vectors]), counts, drift
        )

    def absorb(self, df: DataFrame, vector_col: str) -> "OnlineCentres":
        means = compute_cluster_means(df, vector_col, self)
        vectors = self.vectors.copy()
        counts = self.counts.copy()
        counts[means.labels] += means.counts
        shifts = (means.vectors - vectors[means.labels]) * (
            means.counts / counts[means.labels]
        )[:, None]
        vectors[means.labels] += shifts
        top_two_shifts = np.sort(np.linalg.norm(shifts, axis=1))[-2:]
        return OnlineCentres(
            self.labels, vectors, counts, self.drift + float(top_two_shifts.sum())
        )
