"""Bidding activity: rankings, running totals, timing, market share and finalized window results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import HOUR, MINUTE
from rillway.jobs.auctions.bids import BID_FIELDS, SESSION_GAP
from rillway.operators.joins import join_windowed_side
from rillway.operators.ordered import rank_per_key, add_running_totals
from rillway.operators.windows import (
    WindowSpec,
    assign_windows,
    fixed_windows,
    sliding_windows,
)
from rillway.plans.skew import skew_join
from rillway.sources.generators import generate_ticks
from rillway.streaming.feeds import (
    ARRIVAL_COLUMN,
    HEARTBEAT_COLUMN,
    ArrivalOrderedStream,
    is_heartbeat,
)
from rillway.streaming.flows import Flow
from rillway.streaming.joins import JoinKind, WindowedStream, WindowJoin
from rillway.streaming.schedules import emit_closed_sessions, emit_closed_windows


def rank_bids(bids: DataFrame) -> DataFrame:
    """Rank bids by descending price within each auction. Equal prices share a rank."""
    return rank_per_key(
        bids.select(*BID_FIELDS),
        ["auction"],
        "price",
        descending=True,
        name="price_rank",
    )


def bidder_exposure(bids: DataFrame) -> DataFrame:
    """Add a running total of bid prices per bidder, including the current bid."""
    order_by = ["date_time", "auction", "price"]
    return add_running_totals(
        bids.select(*BID_FIELDS),
        ["bidder"],
        order_by,
        offered=MergeableAggregate("sum", "price"),
    )


def bids_while_open(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Compute the count and price range of the bids placed while each auction was open."""
    intervals_df = auctions.selectExpr("id AS auction", "date_time AS opens", "expires")
    joined_df = skew_join(
        bids.select("auction", "price", "date_time"), intervals_df, ["auction"]
    )
    valid_bids_df = joined_df.filter("opens <= date_time AND date_time < expires")
    return valid_bids_df.groupBy("auction").agg(
        F.count("*").alias("bid_count"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )


def share_of_market(
    bids: DataFrame, size: timedelta = 10 * MINUTE, market_size: timedelta = HOUR
) -> DataFrame:
    """Count bids per auction and window, alongside the total for the longer market window in which that window ends."""
    market_windows = fixed_windows(market_size)
    by_auction = assign_windows(bids, "date_time", fixed_windows(size)).groupBy(
        "auction", "window_start", "window_end"
    )
    by_window = assign_windows(bids, "date_time", market_windows).groupBy(
        "window_start"
    )
    joined_df = join_windowed_side(
        by_auction.agg(F.count("*").alias("bid_count")),
        by_window.agg(F.count("*").alias("market_bids")),
        market_windows,
    )
    return joined_df.select("auction", "window_start", "bid_count", "market_bids")


def reminder_times(auctions: DataFrame, interval: timedelta = 30 * MINUTE) -> DataFrame:
    """Generate watcher reminder timestamps at a fixed interval from each auction's opening to its close."""
    auction_times_df = auctions.selectExpr("id AS auction_id", "date_time", "expires")
    return generate_ticks(
        auction_times_df, "date_time", "expires", interval, "remind_at"
    ).select("auction_id", "remind_at")


def finalized_turnover(
    bids: ArrivalOrderedStream,
    size: timedelta = 10 * MINUTE,
    period: timedelta = 5 * MINUTE,
    delay: timedelta = 10 * MINUTE,
) -> Flow:
    """Append the bid count and price sum once per auction and sliding window, ``delay`` after the window ends."""
    aggregates = {
        "bid_count": MergeableAggregate("sum", F.lit(1)),
        "price_sum": MergeableAggregate("sum", "price"),
    }
    return emit_closed_windows(
        bids,
        ["auction"],
        "date_time",
        sliding_windows(size, period),
        delay,
        **aggregates
    )


def finalized_sessions(
    bids: ArrivalOrderedStream,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = 10 * MINUTE,
) -> Flow:
    """Append each bidder session once, when the watermark (arrival time minus ``delay``) closes it."""
    return emit_closed_sessions(
        bids,
        ["bidder"],
        "date_time",
        gap,
        delay,
        bid_count=MergeableAggregate("sum", F.lit(1)),
    )


def join_auctions_with_bids(
    auctions: ArrivalOrderedStream,
    bids: ArrivalOrderedStream,
    how: JoinKind = "left",
    size: timedelta = HOUR,
    delay: timedelta = 10 * MINUTE,
) -> Flow:
    """Join auctions to bids in the same window. Left joins keep unmatched auctions; right joins keep unmatched bids."""
    bid_columns = ["right.bidder", "right.price", "right.date_time AS bid_time"]
    columns = ["window_start", "auction AS auction_id", "left.seller", *bid_columns]
    return _join_within_window(
        auctions, "seller", bids, fixed_windows(size), delay, how, columns
    )


def opening_bids(
    auctions: ArrivalOrderedStream,
    bids: ArrivalOrderedStream,
    size: timedelta = HOUR,
    delay: timedelta = 10 * MINUTE,
) -> Flow:
    """Return the bids placed in the window in which their auction opened, with that auction's initial bid."""
    columns = [
        "window_start",
        "auction",
        "left.initial_bid",
        "right.bidder",
        "right.price",
    ]
    return _join_within_window(
        auctions, "initial_bid", bids, fixed_windows(size), delay, "inner", columns
    )


def _join_within_window(
    auctions: DataFrame,
    auction_column: str,
    bids: DataFrame,
    windows: WindowSpec,
    delay: timedelta,
    how: JoinKind,
    columns: list[str],
) -> Flow:
    def to_windowed_stream(df: DataFrame, *fields: str) -> WindowedStream:
        return WindowedStream(
            df.select(
                *fields, ARRIVAL_COLUMN, is_heartbeat(df).alias(HEARTBEAT_COLUMN)
            ),
            "date_time",
            windows,
        )

    auction_stream = to_windowed_stream(
        auctions.withColumnRenamed("id", "auction"),
        "auction",
        auction_column,
        "date_time",
    )
    bid_stream = to_windowed_stream(bids, *BID_FIELDS)
    return WindowJoin(
        auction_stream,
        bid_stream,
        ["auction"],
        delay,
        lambda df: df.selectExpr(*columns),
        how,
    )
