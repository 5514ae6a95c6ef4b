"""Fixed-size, mergeable sketches for approximate distinct counts, quantiles and frequencies."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rillway.functions.columns import ColumnOrName

_HLL_ERROR_COEFFICIENT = 1.04
_KLL_ERROR_COEFFICIENT = 3.3
# Sketches are sized so that the requested error bound is this multiple of their typical error.
_SAFETY_FACTOR = 5


def distinct_sketch(value: ColumnOrName, max_error: float = 0.05) -> Column:
    """Aggregate integer, string or binary values into a HyperLogLog sketch that can be stored and merged."""
    precision = math.ceil(
        2 * math.log2(_HLL_ERROR_COEFFICIENT * _SAFETY_FACTOR / max_error)
    )
    return F.hll_sketch_agg(value, min(max(precision, 4), 21))


def approx_distinct(value: ColumnOrName, max_error: float = 0.05) -> Column:
    """Aggregate values into an approximate distinct count that is unaffected by row order or duplicates."""
    return _estimate_cardinality(distinct_sketch(value, max_error))


def approx_distinct_from_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate HyperLogLog sketches into the approximate distinct count of their union."""
    return _estimate_cardinality(F.hll_union_agg(sketch))


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, because an unmerged sketch's estimate depends on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    num_bins: int,
    max_rank_error: float = 0.01,
) -> DataFrame:
    """Return the exact minimum, approximate inner quantiles and exact maximum of ``column`` per key.

    Each key has ``num_bins + 1`` rows, indexed by ``quantile``. Every returned value occurs in the input. ``count`` is
    the exact number of non-null values for the key.
    """
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    build_sketch, get_quantiles = (
        (F.kll_sketch_agg_bigint, F.kll_sketch_get_quantile_bigint)
        if is_integral
        else (F.kll_sketch_agg_double, F.kll_sketch_get_quantile_double)
    )
    sketch_size = min(
        math.ceil(_KLL_ERROR_COEFFICIENT * _SAFETY_FACTOR / max_rank_error), 65_535
    )
    summary_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            F.array(F.min(column)).alias("_least"),
            F.array(F.max(column)).alias("_greatest"),
            build_sketch(column, sketch_size).alias("_sketch"),
        )
    )
    inner_quantiles = get_quantiles(
        "_sketch",
        F.lit([i / num_bins for i in range(1, num_bins)]).cast("array<double>"),
    )
    quantiles = F.posexplode(F.concat("_least", inner_quantiles, "_greatest")).alias(
        "quantile", column
    )
    return summary_df.filter(F.col("count") > 0).select(*keys, "count", quantiles)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch, stored as a DataFrame of at most ``depth * width`` counters ``(layer, cell, count)``.

    It never underestimates. With probability ``confidence``, it overestimates by at most ``error`` times the
    total count.
    """

    error: float = 1e-4
    confidence: float = 0.999

    _MAX_COUNTERS = 2_000_000

    def __post_init__(self) -> None:
        if self.depth * self.width > self._MAX_COUNTERS:
            raise ValueError(
                f"a sketch is broadcast and may have at most {self._MAX_COUNTERS} counters"
            )

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.error)

    @property
    def depth(self) -> int:
        return math.ceil(-math.log(1 - self.confidence))

    def summarize(
        self, df: DataFrame, column: str, weight: str | None = None
    ) -> DataFrame:
        """Build a sketch of ``column``, counting each row once or by its ``weight`` column if given."""
        return self.merge(
            df.select(
                self._cells(column),
                (F.col(weight) if weight else F.lit(1)).alias("count"),
            )
        )

    def merge(self, *sketch_dfs: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, sketch_dfs)
            .groupBy("layer", "cell")
            .agg(F.sum("count").alias("count"))
        )

    def total(self, sketch_df: DataFrame) -> Column:
        """Return the exact total count of the values added to the sketch."""
        return (
            sketch_df.filter("layer = 0")
            .agg(F.coalesce(F.sum("count"), F.lit(0)))
            .scalar()
        )

    def estimate(self, sketch_df: DataFrame, df: DataFrame, column: str) -> DataFrame:
        """Return each distinct value of ``column`` in ``df`` with its approximate frequency in ``estimate``."""
        probes_df = df.select(column).distinct().select(column, self._cells(column))
        counters_df = probes_df.join(F.broadcast(sketch_df), ["layer", "cell"], "left")
        return counters_df.groupBy(column).agg(
            F.min(F.coalesce("count", F.lit(0))).alias("estimate")
        )

    def _cells(self, column: str) -> Column:
        buckets = [
            F.pmod(F.xxhash64(F.lit(layer), column), F.lit(self.width))
            for layer in range(self.depth)
        ]
        return F.posexplode(F.array(*buckets)).alias("layer", "cell")
