"""Evaluation metrics for regression and binary classification."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBABILITY_BINS = 10_000


def regression_errors(prediction_col: str, label_col: str) -> list[Column]:
    """Return aggregate expressions for ``mean_absolute_error`` and ``root_mean_square_error``."""
    error = F.col(prediction_col) - F.col(label_col)
    return [
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_square_error"),
    ]


def classification_metrics(
    scores: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute the row count (``rows``), ``accuracy``, ``brier`` score and area under the ROC curve (``auc``).

    All metrics come from one probability histogram, which avoids a global sort. Probabilities in a bin count as ties.
    """
    histogram = scores.groupBy(F.floor(F.col(probability_col) * _PROBABILITY_BINS)).agg(
        F.sum(label_col),
        F.sum(1 - F.col(label_col)),
        F.sum((F.col(probability_col) - F.col(label_col)) ** 2),
    )
    bins, positives, negatives, squared_error = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    num_rows = positives.sum() + negatives.sum()
    num_pairs = positives.sum() * negatives.sum()
    num_correct = np.where(bins >= _PROBABILITY_BINS / 2, positives, negatives).sum()
    concordant_pairs = positives @ (np.cumsum(negatives) - negatives / 2)
    return {
        "rows": int(num_rows),
        "accuracy": float(num_correct / num_rows) if num_rows else None,
        "brier": float(squared_error.sum() / num_rows) if num_rows else None,
        "auc": float(concordant_pairs / num_pairs) if num_pairs else None,
    }
