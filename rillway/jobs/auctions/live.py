"""Run user-supplied SQL over the auction site's streams, and monitor their throughput and lag."""

from collections.abc import Sequence
from datetime import timedelta

from rillway.functions.times import HOUR
from rillway.jobs.auctions.bids import BID_FIELDS
from rillway.streaming.feeds import ArrivalOrderedStream, Stream, drop_heartbeats
from rillway.streaming.flows import Flow
from rillway.streaming.monitors import monitor_streams
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.statements import run_sql_with_limit, run_windowed_sql

BIDS_PER_HOUR = """
SELECT auction,
       TUMBLE_START(date_time, INTERVAL '1' HOUR) AS window_start,
       TUMBLE_END(date_time, INTERVAL '1' HOUR) AS window_end,
       count(*) AS bid_count, max(price) AS max_price
FROM bids
GROUP BY auction, TUMBLE(date_time, INTERVAL '1' HOUR)
"""
BIDS_PER_SESSION = """
SELECT auction,
       SESSION_START(date_time, INTERVAL '5' MINUTE) AS window_start,
       SESSION_END(date_time, INTERVAL '5' MINUTE) AS window_end,
       count(*) AS bid_count, max(price) AS max_price
FROM bids
GROUP BY auction, SESSION(date_time, INTERVAL '5' MINUTE)
"""
FIRST_OF_A_CATEGORY = """
SELECT id AS auction_id, item_name, seller, arrival_time FROM auctions WHERE category = 10 LIMIT 300
"""


def query_bid_windows(
    bids: Stream, sql: str = BIDS_PER_HOUR, keys: Sequence[str] = ("auction",)
) -> Flow:
    """Run a continuous SQL query over the ``bids`` stream. It must group by ``keys`` and TUMBLE, HOP or SESSION."""
    return run_windowed_sql(
        drop_heartbeats(bids).select(*BID_FIELDS), "bids", sql, keys
    )


def first_auctions(
    auctions: ArrivalOrderedStream,
    sql: str = FIRST_OF_A_CATEGORY,
    tiebreak: Sequence[str] = ("auction_id",),
) -> Flow:
    """Run a SQL query over the ``auctions`` stream and emit the first matching rows by arrival time, up to its LIMIT."""
    return run_sql_with_limit(auctions, "auctions", sql, tiebreak)


def monitor_site(
    persons: ArrivalOrderedStream,
    auctions: ArrivalOrderedStream,
    bids: ArrivalOrderedStream,
    out: StreamOutput,
    period: timedelta = HOUR,
) -> LiveResult:
    """Pass the three streams through unchanged, and report each stream's row count and latest lag every ``period``."""
    return monitor_streams(
        {"persons": persons, "auctions": auctions, "bids": bids},
        out,
        "date_time",
        period,
    )
