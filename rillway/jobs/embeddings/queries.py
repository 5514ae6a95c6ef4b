"""Clustering queries over the ``embeddings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.embeddings import clusters
from rillway.sources.tables import load_table
from rillway.streaming.feeds import replay
from rillway.streaming.output import new_temp_output


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of ten clusters using ten iterations of k-means."""
    return clusters.cluster_embeddings(load_table(spark, data_dir, "embeddings"))


def online_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the vectors in id order and return each vector's final cluster assignment."""
    stream = replay(load_table(spark, data_dir, "embeddings"), "vec_id")
    return clusters.cluster_online(stream, new_temp_output(spark)).wait()
