"""Tests comparing ordered operators with brute-force results, with and without hot-key splitting."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import SECOND
from rillway.operators import ordered, ranking
from rillway.operators.gaps import fill_gaps
from rillway.plans.chunks import CHUNK_COLUMN, split_hot_keys
from tests.comparing import assert_rows_equal, collect_rows, utc
from tests.sessions import override_settings, table


@pytest.fixture(scope="module")
def series():
    """Return sorted (second, value) pairs per key, with two hot keys (one null) and many ties and duplicates."""
    rng = random.Random(2)
    sizes = {"hot": 300, None: 150, "single": 1, **{f"cold{n}": 4 for n in range(30)}}
    pairs_by_key = {
        key: [(rng.randint(-90, 90), rng.randint(-9, 9)) for _ in range(size)]
        for key, size in sizes.items()
    }
    pairs_by_key["hot"] += [(3, 3)] * 120
    return {key: sorted(pairs) for key, pairs in pairs_by_key.items()}


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        (key, utc(second), value)
        for key, pairs in series.items()
        for second, value in pairs
    ]
    random.Random(3).shuffle(records)
    return table(spark, "key string, time timestamp, value long", records)


def test_hot_keys_are_split_into_ordered_chunks_even_across_duplicates(
    rows, hot_keys_split
):
    chunks = split_hot_keys(rows, ["key"], ["time", "value"])
    assert {key for (key,) in collect_rows(chunks.split.select("key"))} == {"hot", None}
    hot_rows = sorted(
        collect_rows(
            chunks.split.filter("key = 'hot'").select(CHUNK_COLUMN, "time", "value")
        )
    )
    assert [row[1:] for row in hot_rows] == sorted(row[1:] for row in hot_rows)
    assert len({chunk for chunk, *pair in hot_rows if pair == [utc(3), 3]}) > 1
    assert_rows_equal(chunks.rows.drop(CHUNK_COLUMN), collect_rows(rows))


def test_running_totals(rows, series, either_plan):
    aggregates = {
        "total": MergeableAggregate("sum", "value"),
        "best_before": MergeableAggregate("max", "value", with_own_row=False),
    }
    expected = [
        (
            key,
            utc(second),
            value,
            sum(v for _, v in pairs[: i + 1]),
            max((v for _, v in pairs[:i]), default=None),
        )
        for key, pairs in series.items()
        for i, (second, value) in enumerate(pairs)
    ]
    assert_rows_equal(
        ordered.add_running_totals(rows, ["key"], ["time", "value"], **aggregates),
        expected,
    )


def test_rolling_row_aggregates(rows, series, either_plan):
    expected = [
        (
            key,
            utc(second),
            value,
            i + 1,
            sum(v for _, v in pairs[max(0, i - 6) : i + 1]),
        )
        for key, pairs in series.items()
        for i, (second, value) in enumerate(pairs)
    ]
    assert_rows_equal(
        ordered.add_rolling_row_aggregates(
            rows, ["key"], ["time", "value"], 7, "no", total=F.sum("value")
        ),
        expected,
    )


def test_rolling_time_aggregates(rows, series, either_plan):
    expected = [
        (key, utc(second), value, sum(frame), min(frame))
        for key, pairs in series.items()
        for second, value in pairs
        for frame in [[v for t, v in pairs if second - 20 < t <= second]]
    ]
    aggregates = {
        "total": MergeableAggregate("sum", "value"),
        "least": MergeableAggregate("min", "value"),
    }
    assert_rows_equal(
        ordered.add_rolling_time_aggregates(
            rows, ["key"], "time", 20 * SECOND, **aggregates
        ),
        expected,
    )


def test_rank(rows, series, either_plan):
    expected = [
        (key, utc(second), value, 1 + sum(v > value for _, v in pairs))
        for key, pairs in series.items()
        for second, value in pairs
    ]
    assert_rows_equal(
        ordered.rank_per_key(rows, ["key"], "value", descending=True), expected
    )


def test_sorted_values_keep_nulls(rows, series, either_plan):
    result = ordered.collect_sorted_values(
        rows, ["key"], ["time", "value"], F.nullif("value", F.lit(0)), "values"
    )
    assert_rows_equal(
        result,
        [(key, [value or None for _, value in pairs]) for key, pairs in series.items()],
    )


def test_only_hot_keys_span_multiple_pages(rows, series, hot_keys_split):
    pages = collect_rows(
        ordered.collect_sorted_pages(
            rows, ["key"], ["time", "value"], "value", "values"
        )
    )
    assert len(pages) > len(series) and max(
        len(values) for _, _, values in pages
    ) < len(series[None])


@pytest.mark.parametrize("trimmed_up_to", [1000, 2])
def test_top_n_per_key_below_and_above_window_group_limit_threshold(
    spark, rows, series, trimmed_up_to
):
    with override_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_up_to}
    ):
        result = ranking.top_n_per_key(rows, ["key"], ["time", "value"], 3)
        expected = [
            (key, utc(t), v, i + 1)
            for key, pairs in series.items()
            for i, (t, v) in enumerate(pairs[:3])
        ]
        assert_rows_equal(result, expected)


def test_ranking_keeps_ties(spark):
    df = table(
        spark,
        "key string, value int",
        [("a", 5), ("a", 5), ("a", 4), (None, 4), (None, 1), ("b", None)],
    )
    assert_rows_equal(
        ranking.get_max_rows_per_key(df, ["key"], "value"),
        [("a", 5), ("a", 5), (None, 4)],
    )
    assert_rows_equal(
        ranking.top_n_with_ties(df, "value", 3),
        [("a", 5), ("a", 5), ("a", 4), (None, 4)],
    )


def test_gaps_are_forward_filled(spark):
    df = table(
        spark,
        "key int, day date, x int",
        [(1, date(2024, 2, 28), 7), (1, date(2024, 3, 1), None)],
    )
    expected = [
        (1, date(2024, 2, 28), 7, False),
        (1, date(2024, 2, 29), 7, True),
        (1, date(2024, 3, 1), None, False),
    ]
    assert_rows_equal(fill_gaps(df, ["key"], "day"), expected)
