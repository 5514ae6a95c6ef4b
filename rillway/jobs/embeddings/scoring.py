"""Score embeddings with saved models. Rows without a valid vector are skipped."""

from pyspark.sql import DataFrame

from rillway.functions.text import to_delimited_string
from rillway.functions.vectors import is_valid_vector
from rillway.ml.inference import (
    LinearClassifier,
    Model,
    TopKCandidateGenerator,
    run_inference_with_metrics,
    run_inference,
)
from rillway.operators.metrics import Outcome
from rillway.sources.tables import write_table
from rillway.sources.text import write_lines

DIMENSIONS = 64


def filter_valid_embeddings(
    embeddings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the rows whose vector has exactly ``dimensions`` values, all finite and not all zero."""
    return embeddings.filter(is_valid_vector("embedding", dimensions))


def classify(
    embeddings: DataFrame, model_path: str, output: str, dimensions: int = DIMENSIONS
) -> Outcome:
    """Predict each vector's label with a saved linear model, and report batch size and latency metrics."""
    return classify_with_model(
        embeddings,
        LinearClassifier.load(embeddings.sparkSession, model_path),
        output,
        dimensions,
    )


def classify_with_model(
    embeddings: DataFrame, model: Model, output: str, dimensions: int = DIMENSIONS
) -> Outcome:
    """Run a model that outputs ``prediction`` and write the results as a table and as ``label,prediction`` lines."""
    vectors = filter_valid_embeddings(embeddings, dimensions)
    predictions, metrics = run_inference_with_metrics(
        vectors, model, "embedding", keep=["vec_id", "label"]
    )
    stored = write_table(predictions, f"{output}/table")
    write_lines(
        stored, to_delimited_string("label", "prediction", null=""), f"{output}/lines"
    )
    return Outcome(stored, metrics.get)


def classify_with_cascade(
    embeddings: DataFrame,
    shortlister_path: str,
    ranker_path: str,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Generate candidate labels with a lightweight model, then select one with a ranker.

    Returns no rows if the candidate generator has no labels.
    """
    spark = embeddings.sparkSession
    generator = TopKCandidateGenerator.load(spark, shortlister_path)
    ranker = LinearClassifier.load(spark, ranker_path)
    vectors = (
        filter_valid_embeddings(embeddings, dimensions)
        if len(generator.labels)
        else embeddings.limit(0)
    )
    candidates = run_inference(
        vectors, generator, "embedding", keep=["vec_id", "embedding"]
    )
    return run_inference(
        candidates, ranker, "embedding", "candidates", keep=["vec_id", "candidates"]
    )
