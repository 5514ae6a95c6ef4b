"""Tests for user-defined combiners, sketches and sampling."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from rillway.jobs.auctions.statistics import CountAbove, GeometricMean, SecondHighest
from rillway.operators.combiners import Combiner, combine_per_key, register_combiner
from rillway.operators.joins import side_value
from rillway.operators.sampling import (
    take_arbitrary_rows,
    sample_overall,
    sample_per_key,
)
from rillway.operators.sketches import (
    CountMinSketch,
    approx_distinct,
    approx_quantiles,
    distinct_sketch,
    approx_distinct_from_sketches,
)
from rillway.operators.sql import run_sql
from tests.comparing import assert_rows_equal, collect_rows
from tests.sessions import override_settings, table

VALUES = [
    ("a", 2),
    ("a", 8),
    ("a", 8),
    ("a", -1),
    ("a", None),
    (None, 5),
    (None, 5),
    ("nothing", None),
]


@given(st.lists(st.lists(st.integers(-50, 50), min_size=1), min_size=1))
def test_combiners_are_independent_of_partitioning(partitions):
    for combiner in (GeometricMean(), SecondHighest()):
        merged_acc = combiner.create()
        for partition in reversed(partitions):
            merged_acc = combiner.merge(
                merged_acc, combiner.add(combiner.create(), np.array(partition))
            )
        single_batch_acc = combiner.add(combiner.create(), np.concatenate(partitions))
        assert combiner.extract(merged_acc) == pytest.approx(
            combiner.extract(single_batch_acc)
        )


def test_multiple_combiners_per_key_and_globally(spark):
    df = table(spark, "key string, x long", VALUES).repartition(3)
    aggregates = {
        "second": SecondHighest().of("x"),
        "above": CountAbove().of("x", side_value(df, F.avg("x"))),
    }
    assert_rows_equal(
        combine_per_key(df, ["key"], **aggregates),
        [("a", 2, 2), (None, None, 2), ("nothing", None, 0)],
    )
    assert_rows_equal(combine_per_key(df, [], **aggregates), [(5, 4)])


def test_interleaved_keys_are_aggregated_per_batch_into_few_accumulators(spark):
    class RunLengths(Combiner):
        result_type = ArrayType(LongType())

        def create(self):
            return []

        def add(self, accumulator, values):
            return [*accumulator, len(values)]

        def merge(self, first, second):
            return first + second

        def extract(self, accumulator):
            return sorted(accumulator)

    df = spark.range(0, 1000, 1, 1).selectExpr("nullif(id % 4, 0) AS key", "id")
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        per_key_df = combine_per_key(df, ["key"], runs=RunLengths().of("id"))
        assert_rows_equal(
            per_key_df, [(key, [50, 100, 100]) for key in (None, 1, 2, 3)]
        )
        assert_rows_equal(
            combine_per_key(df, [], runs=RunLengths().of("id")), [([100] * 10,)]
        )
        assert_rows_equal(
            combine_per_key(df.filter("id < 0"), ["key"], runs=RunLengths().of("id")),
            [],
        )


def test_combiner_supports_one_and_two_phase_sql_aggregation(spark):
    register_combiner(spark, "runner_up", SecondHighest())
    tables = {"t": table(spark, "key string, x long", VALUES)}
    two_phase_query = "SELECT key, runner_up_final(p) FROM (SELECT key, runner_up_partial(x) p FROM t GROUP BY key, x % 3)"
    for query in ("SELECT key, runner_up(x) FROM t", two_phase_query):
        assert_rows_equal(
            run_sql(f"{query} GROUP BY key", tables),
            [("a", 2), (None, None), ("nothing", None)],
        )


def test_merged_distinct_sketches_count_shared_values_once(spark):
    overlapping_df = spark.range(200_000).selectExpr(
        "id % 7 AS part", "id % 50000 AS value"
    )
    sketches_df = overlapping_df.groupBy("part").agg(
        distinct_sketch("value").alias("sketch")
    )
    assert sketches_df.agg(approx_distinct_from_sketches("sketch")).first()[
        0
    ] == pytest.approx(50_000, rel=0.05)


def test_approx_distinct_is_independent_of_order_and_duplicates(spark):
    unique_df = spark.range(0, 30_000, 1, 1)
    duplicated_df = spark.range(0, 90_000, 1, 4).selectExpr("id * 7 % 30000 AS id")
    assert (
        len(
            {
                df.agg(approx_distinct("id")).first()[0]
                for df in (unique_df, duplicated_df, duplicated_df.coalesce(1))
            }
        )
        == 1
    )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_quantiles_are_within_rank_error_with_exact_min_and_max(spark, kind):
    row_count = 100_000
    df = spark.range(row_count).select(F.col("id").cast(kind).alias("x"))
    quantiles = [
        x for _, _, x in sorted(collect_rows(approx_quantiles(df, [], "x", 4)))
    ]
    assert (quantiles[0], quantiles[-1]) == (0, row_count - 1)
    assert quantiles == pytest.approx(np.linspace(0, row_count, 5), abs=row_count / 100)
    assert_rows_equal(approx_quantiles(df.filter("x < 0"), [], "x", 4), [])


def test_count_min_sketch_is_mergeable_and_never_underestimates(spark):
    df = spark.range(20_000).selectExpr("id", "string(int(sqrt(id))) AS word")
    sketch = CountMinSketch(error=0.01, confidence=0.99)
    merged = sketch.merge(
        *[
            sketch.summarize(df.filter(predicate), "word")
            for predicate in ("id < 7000", "id >= 7000")
        ]
    )
    assert_rows_equal(merged, collect_rows(sketch.summarize(df, "word")))
    exact_counts = dict(collect_rows(df.groupBy("word").count()))
    errors = np.array(
        [
            estimate - exact_counts[word]
            for word, estimate in collect_rows(sketch.estimate(merged, df, "word"))
        ]
    )
    assert (
        len(errors) == len(exact_counts)
        and errors.min() >= 0
        and (errors <= 200).mean() >= 0.99
    )
    with pytest.raises(ValueError):
        CountMinSketch(error=1e-9)


def test_sampling_is_uniform_deterministic_and_keeps_all_rows_of_small_groups(spark):
    df = spark.range(10_000).selectExpr("id", "if(id < 3, NULL, 'many') AS key")
    sampled_rows = collect_rows(sample_overall(df, "id", 1000, seed=1))
    assert_rows_equal(
        sample_overall(df.repartition(5), "id", 1000, seed=1), sampled_rows
    )
    assert sorted(collect_rows(sample_overall(df, "id", 1000, seed=2))) != sorted(
        sampled_rows
    )
    assert 430 <= sum(row_id < 5000 for row_id, _, _ in sampled_rows) <= 570
    assert_rows_equal(
        sample_per_key(df, ["key"], "id", 5).groupBy("key").agg(F.max("slot")),
        [(None, 3), ("many", 5)],
    )
    assert_rows_equal(
        take_arbitrary_rows(df, "id", 4).select("slot"), [(1,), (2,), (3,), (4,)]
    )
