"""Test greedy batching against a sequential reference implementation."""

import random

import pytest

from rillway.functions.times import SECOND
from rillway.operators.batching import assign_batch_numbers
from tests.comparing import assert_rows_equal, utc
from tests.sessions import table

SCHEMA = "key string, position int, time timestamp, weight long"


@pytest.fixture(scope="module")
def series():
    """Return time-ordered (second, weight) events per key, including bursts, gaps, zero weights and oversized rows."""
    rng = random.Random(4)
    sizes = {
        "hot": 500,
        None: 200,
        **{f"cold{n}": rng.randint(1, 6) for n in range(40)},
    }
    events_by_key = {}
    for key, size in sizes.items():
        seconds = sorted(
            rng.choice([rng.randint(0, 400), rng.randint(100, 103)])
            for _ in range(size)
        )
        events_by_key[key] = [
            (second, rng.choice([0, 0, 1, 2, 3, 7, 25])) for second in seconds
        ]
    events_by_key["weightless"] = [(second // 50, 0) for second in range(200)]
    return events_by_key


def pack(events, budget, wait):
    batch_no, batch_weight, batch_start = -1, 0, 0
    for second, weight in events:
        is_new_batch = (
            batch_no < 0
            or bool(budget and batch_weight + weight > budget)
            or bool(wait and second - batch_start >= wait)
        )
        if is_new_batch:
            batch_no = batch_no + 1
            batch_weight = 0
            batch_start = second
        batch_weight += weight
        yield batch_no, is_new_batch


@pytest.mark.parametrize(
    ("budget", "wait"), [(20, None), (None, 9), (20, 9), (900, 150)]
)
def test_batches_match_reference(spark, series, either_plan, budget, wait):
    rows = [
        (key, i, utc(second), weight)
        for key, events in series.items()
        for i, (second, weight) in enumerate(events)
    ]
    assignments = [
        assignment
        for events in series.values()
        for assignment in pack(events, budget, wait)
    ]
    limits = {
        "budget": budget,
        "weight": "weight",
        "wait": wait and wait * SECOND,
        "clock": "time",
    }
    result = assign_batch_numbers(
        table(spark, SCHEMA, rows[::-1]), ["key"], ["position"], **limits
    )
    assert_rows_equal(
        result,
        [
            (*row, *assignment)
            for row, assignment in zip(rows, assignments, strict=True)
        ],
    )


def test_weight_defaults_to_one_and_empty_input_returns_no_rows(spark):
    df = table(spark, "key int, position int", [(1, position) for position in range(5)])
    batches = assign_batch_numbers(df, ["key"], ["position"], budget=2).select(
        "position", "batch_no"
    )
    assert_rows_equal(batches, [(position, position // 2) for position in range(5)])
    assert_rows_equal(
        assign_batch_numbers(
            df.filter("position < 0"), ["key"], ["position"], budget=2
        ),
        [],
    )


def test_rejects_missing_or_non_positive_limits(spark):
    for limits in ({}, {"budget": 0}, {"wait": -SECOND}):
        with pytest.raises(ValueError):
            assign_batch_numbers(spark.range(1), ["id"], ["id"], **limits)
