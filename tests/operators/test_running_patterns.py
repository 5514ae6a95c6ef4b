"""Tests for row patterns whose conditions depend on the current partial match."""

import random
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from rillway.jobs.auctions import queries
from rillway.jobs.auctions.statistics import price_rallies
from rillway.operators.patterns import PatternStep, value_in_step
from rillway.operators.running_patterns import match_running_pattern
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows, utc
from tests.sessions import table

BID_SCHEMA = "auction long, date_time timestamp, price long"


def find_rallies(bids: list[tuple]) -> list[tuple]:
    rallies = []
    for auction, rows in groupby(sorted(bids), lambda bid: bid[0]):
        _, times, prices = zip(*rows, strict=True)
        start = match_number = 0
        while start < len(prices):
            end, total = None, prices[start]
            for i in range(start + 1, len(prices)):
                if i - start > 3 and prices[start] < prices[i] < prices[i - 1]:
                    end = i
                if prices[i] <= Fraction(total, i - start):
                    break
                total += prices[i]
            if end is not None:
                match_number = match_number + 1
                match = prices[start : end + 1]
                rallies.append(
                    (
                        auction,
                        match_number,
                        times[start],
                        times[end],
                        match[0],
                        match[-1],
                        len(match),
                        sum(match),
                    )
                )
            start = (end or start) + 1
    return rallies


def test_price_rallies_prefer_longest_match(spark):
    # The bid of 15 could end the rally, but it also exceeds the running mean of 14, so the match extends to 11.
    prices = [20, 10, 12, 14, 20, 15, 16, 11, 30]
    bids_df = table(
        spark,
        BID_SCHEMA,
        [(1, utc(second), 2**58 + price) for second, price in enumerate(prices)],
    )
    assert_rows_equal(
        price_rallies(bids_df),
        [(1, 1, utc(1), utc(7), 2**58 + 10, 2**58 + 11, 7, 7 * 2**58 + 98)],
    )


def test_price_rallies_query_matches_brute_force(spark, small_dir, either_plan):
    bids = collect_rows(
        query_duckdb("SELECT auction, date_time, price FROM bids", small_dir)
    )
    assert_rows_equal(queries.price_rallies(spark, small_dir), find_rallies(bids))


def test_match_can_exceed_hot_key_chunk_size_and_initial_lookahead(
    spark, hot_keys_split
):
    rng = random.Random(0)
    prices = [
        *rng.choices(range(50), k=4000),
        *range(100, 3000),
        *rng.choices(range(200, 250), k=9000),
    ]
    bids = [(1, utc(second), price) for second, price in enumerate(prices)] + [
        (2, utc(0), 5)
    ]
    assert_rows_equal(price_rallies(table(spark, BID_SCHEMA, bids)), find_rallies(bids))


def test_running_mean_skips_nulls_and_reluctant_steps_match_fewest_rows(spark):
    df = table(
        spark,
        "key int, place int, value int",
        [(None, n, v) for n, v in enumerate([4, None, 8, 6, 6, 1])],
    )
    pattern = [
        PatternStep("known", lambda state: ~np.isnan(state["value"])),
        PatternStep("between", None, "*", reluctant=True),
        PatternStep("typical", lambda state: state["value"] == state.mean("value")),
    ]
    measures = {
        "rows": F.count("*"),
        "between": F.count(value_in_step("between", "place")),
    }
    assert_rows_equal(
        match_running_pattern(df, ["key"], ["place"], pattern, measures),
        [(None, 1, 4, 2)],
    )


def test_running_sum_is_unaffected_by_values_before_match(spark, either_plan):
    first_values = [float("nan"), float("inf"), 1e30, 7.0]
    rows = [
        (key, n, value)
        for key, first_value in enumerate(first_values)
        for n, value in enumerate([first_value, 0.5, 1.0, 1.5])
    ]
    df = table(spark, "key int, place int, value double", rows)
    pattern = [
        PatternStep("part", lambda state: state["value"] <= 1, "+"),
        PatternStep("total", lambda state: state["value"] == state.sum("value")),
    ]
    matches_df = match_running_pattern(
        df, ["key"], ["place"], pattern, {"rows": F.count("*")}
    )
    assert_rows_equal(matches_df, [(key, 1, 3) for key in range(len(first_values))])
