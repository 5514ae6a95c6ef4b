"""Bid statistics: sketch-based estimates, rolling aggregates, price patterns and custom aggregates."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.numbers import floor_divide, to_wide_decimal
from rillway.functions.times import HOUR, MINUTE, utc_date
from rillway.operators.combiners import Combiner, combine_per_key, register_combiner
from rillway.operators.joins import side_value
from rillway.operators.ordered import (
    add_rolling_row_aggregates,
    add_rolling_time_aggregates,
)
from rillway.operators.patterns import (
    PatternStep,
    first,
    last,
    match_pattern,
    previous_value,
)
from rillway.operators.running_patterns import MatchContext, match_running_pattern
from rillway.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    distinct_sketch,
    approx_distinct_from_sketches,
)
from rillway.operators.sql import run_sql
from rillway.operators.windows import fixed_windows
from rillway.plans.lineage import materialize
from rillway.plans.skew import find_hot_keys, skew_join


def distinct_participants(bids: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Count bids and estimate the number of distinct bidders and auctions per window."""
    return bids.groupBy(
        fixed_windows(size).start("date_time").alias("window_start")
    ).agg(
        F.count("*").alias("bid_count"),
        approx_distinct("bidder").alias("bidders"),
        approx_distinct("auction").alias("auctions"),
    )


def price_deciles(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Compute the minimum price, approximate deciles and maximum price per category."""
    deciles = approx_quantiles(
        _with_category(bids.select("auction", "price"), auctions),
        ["category"],
        "price",
        10,
    )
    return deciles.selectExpr(
        "category", "quantile AS decile", "count AS bid_count", "price"
    )


def hourly_bidder_sketches(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Build a mergeable sketch of distinct bidders per category and hour, to be stored for ``roll_up_bidders``."""
    hourly = bids.select(
        "auction", "bidder", fixed_windows(HOUR).start("date_time").alias("hour")
    )
    return (
        _with_category(hourly, auctions)
        .groupBy("category", "hour")
        .agg(distinct_sketch("bidder").alias("sketch"))
    )


def roll_up_bidders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bidders per category and day, per category and overall, using only the hourly sketches."""
    rollup = sketches.withColumn("bid_day", utc_date("hour")).rollup(
        "category", "bid_day"
    )
    return rollup.agg(
        F.count("*").alias("sketches"),
        approx_distinct_from_sketches("sketch").alias("bidders"),
    )


def moving_statistics(bids: DataFrame) -> DataFrame:
    """Number each auction's bids and add rolling statistics over the last ten bids and the last ten minutes."""
    prices = bids.select("auction", "date_time", "price")
    is_skewed = find_hot_keys(prices, ["auction"]) is not None
    with_time_stats = add_rolling_time_aggregates(
        # Without hot keys, all window functions can share a single shuffle.
        prices if is_skewed else prices.repartition("auction"),
        ["auction"],
        "date_time",
        10 * MINUTE,
        is_skewed,
        min_10_minutes=MergeableAggregate("min", "price"),
        max_10_minutes=MergeableAggregate("max", "price"),
        sum_10_minutes=MergeableAggregate("sum", "price"),
    )
    # Materialize skewed input because hot-key splitting reads it several times.
    with_time_stats = materialize(with_time_stats) if is_skewed else with_time_stats
    order_by = ["date_time", "price"]
    with_row_stats = add_rolling_row_aggregates(
        with_time_stats,
        ["auction"],
        order_by,
        10,
        "bid_no",
        is_skewed,
        mean_last_10=F.avg("price"),
    )
    return with_row_stats.select(
        "auction",
        "bid_no",
        "date_time",
        "price",
        "mean_last_10",
        "min_10_minutes",
        "max_10_minutes",
        "sum_10_minutes",
    )


def match_price_patterns(
    bids: DataFrame, pattern: Sequence[PatternStep], measures: Mapping[str, Column]
) -> DataFrame:
    """Match a pattern in each auction's bids, ordered by time and then by price."""
    return match_pattern(bids, ["auction"], ["date_time", "price"], pattern, measures)


def price_dips(bids: DataFrame) -> DataFrame:
    """Find sequences of bids in which an auction's prices fall and then rise again."""
    pattern = [
        PatternStep("start"),
        PatternStep("down", F.col("price") < previous_value("price"), "+"),
        PatternStep("up", F.col("price") > previous_value("price"), "+"),
    ]
    measures = {
        "start_time": F.min("date_time"),
        "end_time": F.max("date_time"),
        "bottom_price": F.min("price"),
        "bid_count": F.count("*"),
        "price_sum": F.sum("price"),
    }
    return match_price_patterns(
        bids.select("auction", "date_time", "price"), pattern, measures
    )


def price_rallies(bids: DataFrame, least_climbs: int = 3) -> DataFrame:
    """Find sequences of bids above the match's running mean, ending in a drop that stays above the starting price."""

    def is_above_running_mean(context: MatchContext) -> np.ndarray:
        # An integer exceeds the mean if and only if it exceeds the floor of the mean.
        return context["price"] > context.sum("price") // context.count()

    def is_pullback(context: MatchContext) -> np.ndarray:
        return (context["price"] < context.last("price")) & (
            context["price"] > context.first("price")
        )

    pattern = [
        PatternStep("open"),
        PatternStep("climb", is_above_running_mean, "+"),
        PatternStep(
            "close",
            lambda context: is_pullback(context) & (context.count() > least_climbs),
        ),
    ]
    measures = {
        "start_time": F.min("date_time"),
        "end_time": F.max("date_time"),
        "opening_price": first("price"),
        "closing_price": last("price"),
        "bid_count": F.count("*"),
        "price_sum": F.sum("price"),
    }
    order_by = ["date_time", "price"]
    return match_running_pattern(
        bids.select("auction", *order_by), ["auction"], order_by, pattern, measures
    )


class GeometricMean(Combiner):
    """Computes the geometric mean of the positive values."""

    result_type = DoubleType()

    def create(self) -> tuple[float, int]:
        return 0.0, 0

    def add(
        self, accumulator: tuple[float, int], values: np.ndarray
    ) -> tuple[float, int]:
        positive = values[values > 0]
        return self.merge(accumulator, (float(np.log(positive).sum()), len(positive)))

    def merge(
        self, first: tuple[float, int], second: tuple[float, int]
    ) -> tuple[float, int]:
        return first[0] + second[0], first[1] + second[1]

    def extract(self, accumulator: tuple[float, int]) -> float | None:
        log_sum, count = accumulator
        return math.exp(log_sum / count) if count else None


class SecondHighest(Combiner):
    """Finds the second-highest distinct integer."""

    result_type = LongType()

    def create(self) -> list[int]:
        return []

    def add(self, accumulator: list[int], values: np.ndarray) -> list[int]:
        highest = values.max()
        lower = values[values < highest]
        return self.merge(
            accumulator,
            [int(highest), int(lower.max())] if len(lower) else [int(highest)],
        )

    def merge(self, first: list[int], second: list[int]) -> list[int]:
        return sorted({*first, *second}, reverse=True)[:2]

    def extract(self, accumulator: list[int]) -> int | None:
        return accumulator[1] if len(accumulator) == 2 else None


class CountAbove(Combiner):
    """Counts the values strictly greater than the threshold passed as the second argument."""

    result_type = LongType()

    def create(self) -> int:
        return 0

    def add(self, accumulator: int, values: np.ndarray, thresholds: np.ndarray) -> int:
        return accumulator + int(np.count_nonzero(values > thresholds))

    def merge(self, first: int, second: int) -> int:
        return first + second

    def extract(self, accumulator: int) -> int:
        return accumulator


def price_profile(bids: DataFrame) -> DataFrame:
    """Compute each auction's geometric mean price, second-highest price and count of bids above the global mean."""
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    global_mean = side_value(
        bids, floor_divide(F.sum(to_wide_decimal("price")), F.count("price"))
    )
    return combine_per_key(
        bids,
        ["auction"],
        geometric_mean=GeometricMean().of("price"),
        second_price=SecondHighest().of("price"),
        above_mean=CountAbove().of("price", global_mean),
    )


def runner_up_prices(bids: DataFrame, fanout: int = 16) -> DataFrame:
    """Compute each day's second-highest price with a SQL combiner, using ``fanout`` salts per input partition."""
    register_combiner(bids.sparkSession, "second_highest", SecondHighest())
    salt = (
        F.spark_partition_id().cast("long") * fanout
        + F.pmod(F.hash("date_time"), F.lit(fanout))
    ).alias("part")
    salted_bids = bids.select("price", utc_date("date_time").alias("day"), salt)
    return run_sql(
        """
        SELECT day, second_highest_final(partial) AS second_price
        FROM (SELECT day, second_highest_partial(price) AS partial FROM bids GROUP BY day, part)
        GROUP BY day
        """,
        {"bids": salted_bids},
    )


def _with_category(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    return skew_join(
        bids, auctions.selectExpr("id AS auction", "category"), ["auction"]
    )
