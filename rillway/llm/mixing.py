"""Weighted mixing of data sources, with a cap on the number of epochs per source.

The budget is allocated by capped water-filling. Each source is repeated for a whole number of epochs, and the remainder
of its target is sampled in a seeded order, so each target is met to within half a document. Only ids, sources and sizes
are shuffled, never texts, and only a few totals are collected to the driver, regardless of the number of sources.

Null is treated as a regular source. Sources without a positive weight are excluded. A null or negative size counts as
0, and sources of size 0 are not sampled. Rows with the same id and text are sampled together, as one document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column, named
from rillway.llm.columns import text_or_empty, word_count
from rillway.operators.ordered import add_row_numbers
from rillway.plans.lineage import materialize
from rillway.plans.skew import join_group_results, null_safe_join

# A document's sampling key (``draw``) has 62 bits; the top 12 are its histogram bucket.
_BUCKET_SHIFT = 50


@dataclass(frozen=True)
class Mixture:
    """A data mixture plan. ``sources`` lists each ``source`` with its ``source_size``, ``weight`` and ``target``."""

    sources: DataFrame
    _sizes: DataFrame
    _rows: DataFrame

    def report(self) -> DataFrame:
        """Return per-document ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``repeats``, ``source``."""
        return self._with_repeats(self._sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each input row unchanged and repeated as many times as it was sampled."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
        return self._with_repeats(self._rows).select("row", copies).select("row.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        extra_repeat = F.when(F.col("draw") < F.col("cut"), 1).otherwise(0)
        return join_group_results(df, self.sources, ["source"]).withColumn(
            "repeats", F.col("epochs") + extra_repeat
        )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: ColumnOrName | None = None,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> Mixture:
    """Allocate ``budget_ratio`` times the corpus size across sources by ``weights``, a table of source and weight.

    ``size`` defaults to the word count. If all sources reach ``max_epochs``, the remaining budget is left unused.
    """
    if budget_ratio < 0 or max_epochs < 0:
        raise ValueError("budget_ratio and max_epochs can't be negative")
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id, text_or_empty(text)), 2
    )
    sampling_columns = named(source=F.col(source), draw=sampling_key)
    size = F.greatest(
        word_count(text) if size is None else as_column(size), F.lit(0)
    ).cast("long")
    sizes = materialize(
        docs.select(*named(doc_id=F.col(doc_id), size=size), *sampling_columns)
    )

    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    sources = water_fill(sources, budget_ratio, max_epochs)
    sources = sources.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = sources.selectExpr(
        "source", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    plan = materialize(
        null_safe_join(sources, _find_cutoffs(sizes, remainders), ["source"], "left")
    )
    return Mixture(
        plan, sizes, docs.select(F.struct("*").alias("row"), *sampling_columns)
    )


def water_fill(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` proportional to ``weight``, redistributing the excess until no source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        remaining = F.sum("source_size") * float(budget_ratio) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        num_capped, budget, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, budget / uncapped_weight)
        prev_num_capped = num_capped


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted ascending with nulls last."""
    sources = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .selectExpr("*", "isnull(source) AS last", "0 AS list")
    )
    numbered = add_row_numbers(
        materialize(sources), ["list"], ["last", "source"], "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _find_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's sampling key cutoff (``cut``) at which the cumulative size is closest to ``rest``.

    A histogram locates the bucket containing the cutoff, so only 1/4096 of even the largest source is sorted.
    """
    bucketed = sizes.withColumn("bucket", F.shiftright("draw", _BUCKET_SHIFT))
    histogram = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    buckets = null_safe_join(
        histogram.withColumn("before", _cumulative_size_before("bucket")),
        remainders,
        ["source"],
    )
    cutoff_buckets = buckets.filter("before <= rest AND rest < before + size")
    cutoff_buckets = materialize(
        cutoff_buckets.selectExpr("source", "bucket", "rest - before AS rest")
    )

    candidates = join_group_results(
        bucketed, cutoff_buckets, ["source", "bucket"]
    ).groupBy("source", "rest", "draw")
    running_totals = candidates.agg(F.sum("size").alias("size")).withColumn(
        "before", _cumulative_size_before("draw")
    )
    first_excluded_key = F.min(
        F.when(F.expr("before + size / 2 >= rest"), F.col("draw"))
    )
    return running_totals.groupBy("source").agg(
        F.coalesce(first_excluded_key, F.max("draw") + 1).alias("cut")
    )


def _cumulative_size_before(order_by: str) -> Column:
    window = (
        Window.partitionBy("source")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")
