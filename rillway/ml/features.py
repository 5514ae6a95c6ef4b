"""Feature transforms that need a full pass over the data: scaling, quantile buckets and vocabularies.

Fitting and applying a transform are separate steps. The fitted state is small, has a fixed size and can be saved, so
new data is transformed exactly like the training data.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.numbers import finite_or_null
from rillway.operators.ordered import add_running_totals
from rillway.operators.ranking import top_n_per_key
from rillway.plans.chunks import materialize_if_large
from rillway.sources.filesystem import FileSystem


@dataclass(frozen=True)
class FeatureTransform:
    """Adds ``<name>_z`` (scaled), ``<name>_bucket`` (bucketized), and ``<name>_id`` and ``<name>_oov`` (categorical).

    An out-of-vocabulary category gets a null id and is hashed into an OOV bucket numbered from ``vocabulary_size``.
    """

    moments: dict[str, tuple[float, float]]
    bounds: dict[str, list[float]]
    vocabularies: dict[str, list[str]]
    vocabulary_size: int
    oov_buckets: int

    def apply(self, rows: DataFrame) -> DataFrame:
        columns = {}
        for name, (mean, stddev) in self.moments.items():
            columns[f"{name}_z"] = (
                (_zero_if_missing(name) - mean) / stddev if stddev else F.lit(0.0)
            )
        for name, bounds in self.bounds.items():
            columns[f"{name}_bucket"] = reduce(
                add, [(F.col(name) > bound).cast("int") for bound in bounds], F.lit(0)
            )
        for name, vocabulary in self.vocabularies.items():
            rows = rows.join(
                F.broadcast(
                    _build_vocabulary_lookup(rows.sparkSession, name, vocabulary)
                ),
                name,
                "left",
            )
            oov_bucket = (
                F.pmod(F.hash(name), F.lit(self.oov_buckets)) + self.vocabulary_size
            )
            columns[f"{name}_oov"] = F.when(F.col(f"{name}_id").isNull(), oov_bucket)
        return rows.withColumns(columns)

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).create_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTransform":
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))


def analyze(
    rows: DataFrame,
    *,
    scale: Sequence[str] = (),
    bucketize: Sequence[str] = (),
    categories: Sequence[str] = (),
    num_buckets: int = 10,
    vocabulary_size: int = 1000,
    oov_buckets: int = 10,
) -> FeatureTransform:
    """Fit a transform. Scaling treats null and non-finite values as 0; bucket boundaries are exact quantiles."""
    stats = rows.agg(
        F.count("*"),
        *[F.count(name).alias(f"count_{name}") for name in bucketize],
        *[
            F.array(
                F.avg(_zero_if_missing(name)), F.stddev_pop(_zero_if_missing(name))
            ).alias(name)
            for name in scale
        ],
    ).first()
    counts = {name: stats[f"count_{name}"] for name in bucketize}
    return FeatureTransform(
        {name: tuple(stats[name]) for name in scale},
        _compute_bucket_bounds(rows, counts, num_buckets) if bucketize else {},
        _build_vocabularies(rows, categories, vocabulary_size) if categories else {},
        vocabulary_size,
        oov_buckets,
    )


def _zero_if_missing(name: str) -> Column:
    return F.coalesce(finite_or_null(name), F.lit(0.0))


def _value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.unpivot([], list(columns), "name", "value")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
    )


def _compute_bucket_bounds(
    rows: DataFrame, counts: dict[str, int], num_buckets: int
) -> dict[str, list[float]]:
    """Compute exact quantiles: boundary b is the smallest value whose cumulative fraction reaches b / num_buckets."""
    value_counts = materialize_if_large(_value_counts(rows, list(counts)))
    cumulative = add_running_totals(
        value_counts, ["name"], ["value"], through=MergeableAggregate("sum", "count")
    )
    total = F.coalesce(
        *[F.when(F.col("name") == name, count) for name, count in counts.items()]
    )
    crossed_expr = f"div(through * {num_buckets}, size) - div((through - count) * {num_buckets}, size) AS crossed"
    quantiles = (
        cumulative.withColumn("size", total)
        .selectExpr("name", "value", crossed_expr)
        .filter("crossed > 0")
    )
    bounds = {name: [] for name in counts}
    for name, value, num_crossed in sorted(quantiles.collect()):
        bounds[name] += [value] * num_crossed
    return {name: values[: num_buckets - 1] for name, values in bounds.items()}


def _build_vocabularies(
    rows: DataFrame, columns: Sequence[str], vocabulary_size: int
) -> dict[str, list[str]]:
    top_values = top_n_per_key(
        _value_counts(rows, columns),
        ["name"],
        [F.desc("count"), "value"],
        vocabulary_size,
    )
    ranked = sorted(top_values.select("place", "name", "value").collect())
    return {
        name: [entry.value for entry in ranked if entry.name == name]
        for name in columns
    }


def _build_vocabulary_lookup(
    spark: SparkSession, name: str, vocabulary: list[str]
) -> DataFrame:
    values = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(values).alias(f"{name}_id", name)
    )
