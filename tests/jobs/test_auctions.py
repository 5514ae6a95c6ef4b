"""Tests for auction queries with no SQL equivalent, checked against brute-force results or error bounds."""

import re
from itertools import groupby, pairwise

import pytest

from rillway.jobs.auctions import bids, queries
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows, utc
from tests.sessions import table

BIDS_WITH_CATEGORY_SQL = "SELECT category, bidder, price, b.date_time FROM bids b JOIN auctions ON id = auction"


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_currency_conversion_truncates_toward_zero_without_overflow(spark):
    prices = [199, -199, 2**63 - 1]
    schema = "auction long, bidder long, price long, date_time timestamp, extra string"
    converted = bids.convert_currency(
        table(spark, schema, [(1, 1, price, utc(0), "") for price in prices])
    ).compute()
    assert_rows_equal(
        converted.select("price"), [(177,), (-177,), ((2**63 - 1) * 89 // 100,)]
    )


def test_price_dips(spark, small_dir, either_plan):
    expected = []
    sorted_bids = collect_rows(
        query_duckdb(
            "SELECT auction, date_time, price FROM bids ORDER BY ALL", small_dir
        )
    )
    for auction, auction_bids in groupby(sorted_bids, lambda bid: bid[0]):
        _, times, prices = zip(*auction_bids, strict=True)
        directions = "=" + "".join(
            "=ud"[(new > old) - (new < old)] for old, new in pairwise(prices)
        )
        for match_number, match in enumerate(re.finditer(".d+u+", directions), start=1):
            start, end = match.span()
            dip = prices[start:end]
            expected.append(
                (
                    auction,
                    match_number,
                    times[start],
                    times[end - 1],
                    min(dip),
                    len(dip),
                    sum(dip),
                )
            )
    assert_rows_equal(queries.price_dips(spark, small_dir), expected)


def test_distinct_participants(spark, small_dir):
    exact_sql = """
        SELECT time_bucket(INTERVAL 1 HOUR, date_time), count(*), count(DISTINCT bidder), count(DISTINCT auction)
        FROM bids GROUP BY 1 ORDER BY 1
    """
    expected = [
        (hour, count, *map(approx_count, distinct_counts))
        for hour, count, *distinct_counts in collect_rows(
            query_duckdb(exact_sql, small_dir)
        )
    ]
    assert (
        sorted(collect_rows(queries.distinct_participants(spark, small_dir)))
        == expected
    )


def test_bidders_rolled_up_from_sketches(spark, small_dir):
    exact_sql = f"""
        SELECT category, date_time::DATE AS day, count(DISTINCT (category, date_trunc('hour', date_time))),
               count(DISTINCT bidder)
        FROM ({BIDS_WITH_CATEGORY_SQL}) GROUP BY ROLLUP (category, day)
    """
    expected = {
        row[:2]: (row[2], approx_count(row[3]))
        for row in collect_rows(query_duckdb(exact_sql, small_dir))
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(queries.bidders_from_sketches(spark, small_dir))
    } == expected


def test_price_deciles(spark, small_dir):
    deciles = sorted(collect_rows(queries.price_deciles(spark, small_dir)))
    sorted_prices_sql = f"SELECT category, list_sort(list(price)) FROM ({BIDS_WITH_CATEGORY_SQL}) GROUP BY 1"
    prices_by_category = dict(collect_rows(query_duckdb(sorted_prices_sql, small_dir)))
    assert [row[:2] for row in deciles] == [
        (category, decile)
        for category in sorted(prices_by_category)
        for decile in range(11)
    ]
    for category, decile, count, price in deciles:
        ranks = [
            rank
            for rank, value in enumerate(prices_by_category[category], start=1)
            if value == price
        ]
        max_rank_error = {0: 1, 10: 0}.get(decile, count / 100 + 1)
        assert (
            count == len(prices_by_category[category])
            and min(abs(rank - decile * count / 10) for rank in ranks) <= max_rank_error
        )


def test_speculative_panes_count_each_accepted_bid_once(spark, tiny_dir):
    panes = queries.speculative_session_panes(spark, tiny_dir)
    accepted_sql = "SELECT bidder, count(*) FROM bids WHERE arrival_time < date_time + INTERVAL 125 MINUTE GROUP BY 1"
    assert_rows_equal(
        panes.groupBy("bidder").sum("new_bids"),
        collect_rows(query_duckdb(accepted_sql, tiny_dir)),
    )
    assert_rows_equal(
        panes.filter("is_last").groupBy("bidder").sum("bid_count"),
        collect_rows(query_duckdb(accepted_sql, tiny_dir)),
    )
    assert_rows_equal(
        panes.select("timing").distinct(), [("EARLY",), ("ON_TIME",), ("LATE",)]
    )
