"""Build a tokenized training mixture: filter toxic documents, remove exact and near duplicates, resample and encode.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the document schema. Stages that run Python lower the session's maximum Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from rillway.llm.exact_dedup import drop_exact_duplicates
from rillway.llm.queries import (
    SIMHASH,
    TOXICITY_THRESHOLD,
    byte_pair_encode,
    fit_toxicity_model,
    plan_training_mixture,
)
from rillway.plans.lineage import materialize
from rillway.sources.tables import load_table

# Spark sends Python workers batches of up to 64 MB and holds several copies of each outside the executor heap.
ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "3m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return fit_toxicity_model(docs, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return SIMHASH.drop_near_duplicates(docs)


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mixture. Each document appears zero, one or two times."""
    return plan_training_mixture(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-pair encode each row, returning its token ids and digests of the ids and the decoded text."""
    spark.conf.set(*ARROW_BATCH_LIMIT)
    return byte_pair_encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", resample_by_source),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared checkpoint directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
