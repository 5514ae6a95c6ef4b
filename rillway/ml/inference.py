"""Batch model inference on DataFrames."""

import json
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from rillway.functions.columns import ColumnOrName, as_column
from rillway.operators.metrics import distribution, observed
from rillway.sources.filesystem import FileSystem


class Model(ABC):
    """Base class for user-defined models. ``outputs`` is the DDL schema of the ``predict`` results, in order."""

    outputs: str

    def setup(self) -> None:
        """Initialize resources, such as a runtime, once per task before the first batch. No-op by default."""

    @abstractmethod
    def predict(self, *inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return one array per output column. Input and output columns of equal-length lists are 2D arrays."""


def run_inference(
    df: DataFrame, model: Model, *inputs: ColumnOrName, keep: list[str] | None = None
) -> DataFrame:
    """Run ``model`` on ``inputs`` and return the ``keep`` columns (all by default) followed by the model outputs."""
    keep = df.columns if keep is None else keep
    output_schema = DataType.fromDDL(model.outputs)
    output_types = to_arrow_schema(output_schema).types

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.setup()
        for batch in batches:
            if batch.num_rows:
                predictions = model.predict(*map(to_numpy, batch.columns[len(keep) :]))
                columns = [
                    *batch.columns[: len(keep)],
                    *map(_to_arrow, predictions, output_types),
                ]
                yield pa.record_batch(columns, names=[*keep, *output_schema.names])

    input_df = df.select(
        *keep,
        *[as_column(value).alias(f"_input_{i}") for i, value in enumerate(inputs)],
    )
    return input_df.mapInArrow(
        predict_batches,
        StructType([*input_df.schema.fields[: len(keep)], *output_schema.fields]),
    )


def run_inference_with_metrics(
    df: DataFrame, model: Model, *inputs: ColumnOrName, keep: list[str] | None = None
) -> tuple[DataFrame, Observation]:
    """Like ``run_inference``, but also observe the ``batch_rows`` and ``batch_micros`` distributions of model calls."""
    timed_df = run_inference(df, _TimedModel(model), *inputs, keep=keep)
    timed_df, metrics = observed(
        timed_df, batch_rows=distribution("_rows"), batch_micros=distribution("_micros")
    )
    return timed_df.drop("_rows", "_micros"), metrics


class _TimedModel(Model):
    """Records each batch's size and duration on its first row, so task retries are not double-counted."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.outputs = f"{model.outputs}, _rows long, _micros long"

    def setup(self) -> None:
        self.model.setup()

    def predict(self, *inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        start_ns = time.perf_counter_ns()
        batch_size = len(inputs[0])
        predictions = self.model.predict(*inputs)
        metrics = (batch_size, (time.perf_counter_ns() - start_ns) // 1000)
        return *predictions, *[
            np.ma.array(np.full(batch_size, metric), mask=np.arange(batch_size) > 0)
            for metric in metrics
        ]


def split_traffic(
    df: DataFrame,
    variant: Column,
    models: Mapping[str, Model],
    *inputs: ColumnOrName,
    keep: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Route each row to the model named by ``variant`` and return one DataFrame of predictions per variant."""
    return {
        name: run_inference(df.where(variant == name), model, *inputs, keep=keep)
        for name, model in models.items()
    }


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a 1D array, or to a 2D array if it holds equal-length lists."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 2:
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            arrow_type
        )
    return pa.array(values, arrow_type)


@dataclass(frozen=True)
class LabelledVectors:
    """One vector per label, in ascending label order, such as linear model weights or cluster centroids."""

    labels: np.ndarray
    vectors: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        contents = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        FileSystem(spark, path).create_text(path, json.dumps(contents))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        contents = json.loads(FileSystem(spark, path).read_text(path))
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in contents.items()
            }
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each row's dot product with each weight vector, ignoring any extra trailing feature dimensions.

        Sums are computed row by row because matrix multiplication may round differently depending on batch size.
        """
        return np.stack(
            [
                (features[:, : len(weights)] * weights).sum(axis=1)
                for weights in self.vectors
            ],
            axis=1,
        )


@dataclass(frozen=True)
class LinearClassifier(LabelledVectors, Model):
    """Predicts the highest-scoring label (the smallest on a tie). An optional second input lists candidate labels."""

    outputs = "prediction int, score double"

    def predict(
        self, features: np.ndarray, candidates: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.labels):
            return np.full(len(features), None), np.full(len(features), None)
        scores = self.scores(features)
        if candidates is not None:
            scores[~(candidates[:, :, None] == self.labels).any(axis=1)] = -np.inf
        return self.labels[scores.argmax(axis=1)], scores.max(axis=1)


@dataclass(frozen=True)
class TopKCandidateGenerator(LabelledVectors, Model):
    """Returns the top ``count`` labels by descending score, breaking ties by ascending label."""

    count: int
    outputs = "candidates array<int>"

    def predict(self, features: np.ndarray) -> tuple[np.ndarray]:
        return (
            self.labels[
                np.argsort(-self.scores(features), axis=1, kind="stable")[
                    :, : self.count
                ]
            ],
        )
