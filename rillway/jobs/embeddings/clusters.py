"""Batch clustering, online clustering and cluster-based outlier detection for embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.jobs.embeddings.scoring import DIMENSIONS, filter_valid_embeddings
from rillway.ml.clustering import (
    OnlineCentres,
    OutlierDetector,
    init_centroids,
    fit_k_means,
)
from rillway.ml.inference import run_inference
from rillway.plans.lineage import cached
from rillway.sources.catalog import CatalogTable
from rillway.sources.filesystem import FileSystem
from rillway.sources.messages import to_json_payload
from rillway.streaming.feeds import Stream
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.sinks import CatalogBatchSink
from rillway.streaming.tables import BatchTable, UpsertTable


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 10,
    iterations: int = 10,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return each vector's k-means cluster and distance, seeding centroids from the vectors with the smallest ids."""
    vectors = filter_valid_embeddings(embeddings, dimensions)
    centroids = init_centroids(vectors, "vec_id", "embedding", clusters, dimensions)
    return run_inference(
        vectors,
        fit_k_means(vectors, "embedding", centroids, iterations),
        "embedding",
        keep=["vec_id"],
    )


def cluster_online(
    embeddings: Stream,
    out: StreamOutput,
    clusters: int = 10,
    dimensions: int = DIMENSIONS,
) -> LiveResult:
    """Cluster a stream incrementally and upsert new or changed assignments after each micro-batch.

    The model is the job's state and is saved once per batch. Centroid updates can reassign an earlier vector, but only
    once the drift reaches the margin between its two nearest centroids. Each vector is stored with that drift threshold
    in ``safe``, and a batch rescores only the vectors whose threshold it crosses.
    """
    spark = embeddings.sparkSession
    fs = FileSystem(spark, out.folder)
    scored = BatchTable(spark, out.path("vectors"), sorted_by="safe")
    assignments = UpsertTable(spark, out.path(), ["vec_id"])

    def load_or_fit_model(
        batch_id: int, new_vectors: DataFrame | None = None
    ) -> OnlineCentres:
        path = out.path(f"models/after_{batch_id}.json")
        if batch_id < 0:
            return OnlineCentres.empty(dimensions)
        if not fs.exists(path):
            model = load_or_fit_model(batch_id - 1)
            if num_missing := clusters - len(model.labels):
                model = model.seeded(
                    init_centroids(
                        new_vectors, "vec_id", "embedding", num_missing, dimensions
                    )
                )
            model.absorb(new_vectors, "embedding").save(spark, path)
        return OnlineCentres.load(spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_vectors:
            model, candidates = load_or_fit_model(
                batch_id, new_vectors
            ), new_vectors.withColumn("was", F.lit(None).cast("int"))
            if (previous := scored.before(batch_id)) is not None:
                stale = previous.filter(
                    (F.col("safe") >= load_or_fit_model(batch_id - 1).drift)
                    & (F.col("safe") < model.drift)
                )
                candidates = candidates.unionByName(
                    stale.selectExpr("vec_id", "embedding", "cluster_id AS was")
                )
            scored.add(batch_id, run_inference(candidates, model, "embedding"))
        assignments.add(
            batch_id,
            scored.added(batch_id)
            .filter("NOT cluster_id <=> was")
            .select("vec_id", "cluster_id"),
        )

    vectors = filter_valid_embeddings(embeddings, dimensions).select(
        "vec_id", "embedding"
    )
    return LiveResult(out.each_batch(vectors, process_batch), assignments.read)


def detect_anomalies(
    embeddings: Stream,
    out: StreamOutput,
    table: CatalogTable,
    model_path: str,
    dimensions: int = DIMENSIONS,
) -> LiveResult:
    """Score a stream against a saved model, append every prediction to a table and write a JSON alert per outlier."""
    spark = embeddings.sparkSession
    detector = OutlierDetector.load(spark, model_path)
    predictions = CatalogBatchSink(
        spark, out, table, f"vec_id bigint, {detector.outputs}"
    )
    alerts = BatchTable(spark, out.path("alerts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        vectors = (
            filter_valid_embeddings(batch_df, dimensions)
            if len(detector.labels)
            else batch_df.limit(0)
        )
        predictions.add(
            batch_id, run_inference(vectors, detector, "embedding", keep=["vec_id"])
        )
        anomalies = predictions.added(batch_id).filter("is_anomaly")
        alerts.add(
            batch_id,
            anomalies.select(
                "vec_id", to_json_payload("vec_id", "distance").alias("payload")
            ),
        )

    return LiveResult(out.each_batch(embeddings, process_batch), predictions.read)
