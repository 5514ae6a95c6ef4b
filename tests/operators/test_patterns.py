"""Tests comparing row pattern matching with Python regular expressions, using one letter per row."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rillway.operators.patterns import (
    PatternStep,
    value_in_step,
    first,
    next_value,
    last,
    match_pattern,
    get_matched_rows,
    previous_value,
)
from tests.comparing import assert_rows_equal
from tests.sessions import table

# Each step is an (accepted letters, quantifier) pair.
PATTERNS = [
    [("abc", ""), ("a", "+"), ("b", "+")],
    [("ab", "*"), ("b", ""), ("c", "?"), ("a", "")],
    [("a", "??"), ("abc", "+?"), ("c", ""), ("bc", "*?")],
    [("a", "*"), ("b", "?")],
]


@pytest.fixture(scope="module")
def texts():
    """Return random strings by key, plus a multi-chunk match, a match failing at the end, and alternating letters."""
    rng = random.Random(5)
    texts_by_key = {
        f"cold{n}": "".join(rng.choices("abc", k=rng.randint(1, 12))) for n in range(30)
    }
    texts_by_key |= {
        "hot": "".join(rng.choices("aabbc", k=500)),
        None: "c" + "a" * 150 + "b" * 150 + "ca",
    }
    return texts_by_key | {"fails": "a" * 250, "zigzag": "ab" * 130}


@pytest.mark.parametrize(
    "steps", PATTERNS, ids=lambda steps: "".join(f"[{a}]{q}" for a, q in steps)
)
def test_matched_rows_agree_with_regex(spark, texts, either_plan, steps):
    rows = [
        (key, i, letter) for key, text in texts.items() for i, letter in enumerate(text)
    ]
    pattern = [
        PatternStep(
            f"s{n}",
            F.col("letter").isin(*letters),
            quantifier[:1] or "1",
            reluctant=len(quantifier) == 2,
        )
        for n, (letters, quantifier) in enumerate(steps)
    ]
    regex = re.compile(
        "".join(f"([{letters}]{quantifier})" for letters, quantifier in steps)
    )
    expected = [
        (key, i, text[i], i + 1, match_number, f"s{step}")
        for key, text in texts.items()
        for match_number, match in enumerate(
            (match for match in regex.finditer(text) if match[0]), start=1
        )
        for step in range(len(steps))
        for i in range(*match.span(step + 1))
    ]
    assert_rows_equal(
        get_matched_rows(
            table(spark, "key string, n int, letter string", rows),
            ["key"],
            ["n"],
            pattern,
        ),
        expected,
    )


def test_conditions_reference_adjacent_rows_and_measures_reference_steps(spark):
    df = table(
        spark,
        "key int, n int, x int",
        [(1, n, x) for n, x in enumerate([5, 1, 2, 9, 4, 3, 3])],
    )
    x = F.col("x")
    pattern = [
        PatternStep("rise", x < next_value("x"), "+"),
        PatternStep("peak"),
        PatternStep("fall", x < previous_value("x"), "+"),
    ]
    measures = {
        "start": first("x"),
        "peak": last("x", "peak"),
        "fall": F.sum(value_in_step("fall", "x")),
        "end": last("n"),
    }
    assert_rows_equal(
        match_pattern(df, ["key"], ["n"], pattern, measures), [(1, 1, 1, 9, 7, 5)]
    )


def test_malformed_patterns_are_rejected(spark):
    for pattern in ([], [PatternStep("a", repeat="{2}")]):
        with pytest.raises(ValueError):
            get_matched_rows(spark.range(1), ["id"], ["id"], pattern)
