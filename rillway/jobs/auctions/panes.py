"""Emit partial results (panes) from the bid stream using count, delay or composite triggers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import HOUR, MINUTE, SECOND
from rillway.jobs.auctions.bids import SESSION_GAP
from rillway.operators.windows import fixed_windows
from rillway.streaming.feeds import ArrivalOrderedStream
from rillway.streaming.flows import Flow
from rillway.streaming.gathering import group_into_batches, group_into_panes
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.panes import WindowingStrategy, SessionWindows, fire_panes
from rillway.streaming.sinks import append_to_files
from rillway.streaming.triggers import (
    AfterCount,
    AfterDelay,
    AfterWindowEnd,
    AfterAll,
    AfterAny,
    AfterEach,
    Repeat,
    Trigger,
)

# Fire the first pane quickly, further early panes only after enough new bids, one at session end, and then late panes.
SPECULATIVE_TRIGGER = AfterEach(
    AfterEach(
        AfterAny(AfterCount(3), AfterDelay(2 * MINUTE)),
        Repeat(AfterAll(AfterCount(10), AfterDelay(MINUTE))),
    ).until(AfterWindowEnd()),
    Repeat(AfterDelay(30 * SECOND)),
)


def processing_time_counts(
    bids: ArrivalOrderedStream, length: timedelta = 5 * MINUTE
) -> Flow:
    """Count each bidder's bids in arrival-time panes, each starting at the first bid not yet counted."""
    panes = group_into_panes(bids, ["bidder"], max_wait=length, numbered=False)
    return panes.shown_as(
        lambda df: df.selectExpr("bidder", "opened AS pane_start", "rows AS bid_count")
    )


def emit_on_count_or_delay(
    bids: ArrivalOrderedStream, max_bids: int = 100, max_wait: timedelta = MINUTE
) -> Flow:
    """Emit a pane for an auction once it has ``max_bids`` new bids or the oldest has waited ``max_wait``."""
    panes = group_into_panes(
        bids,
        ["auction"],
        max_wait=max_wait,
        max_rows=max_bids,
        tiebreak=["price"],
        max_price=MergeableAggregate("max", "price"),
    )
    return panes.shown_as(lambda df: df.withColumnRenamed("rows", "bid_count"))


def batch_prices(
    bids: ArrivalOrderedStream, batch_size: int = 100, size: timedelta = HOUR
) -> Flow:
    """Group prices into batches of ``batch_size`` per auction and window, e.g. for batched service calls."""

    def format_batches(batches: DataFrame) -> DataFrame:
        return batches.selectExpr(
            "auction",
            "window_start",
            "batch_no",
            "size(values) batch_size",
            "values prices",
        )

    windowed = bids.withColumn("window_start", fixed_windows(size).start("date_time"))
    return group_into_batches(
        windowed, ["window_start", "auction"], "price", batch_size
    ).shown_as(format_batches)


def speculative_sessions(
    bids: ArrivalOrderedStream,
    out: StreamOutput,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = 2 * HOUR,
    trigger: Trigger = SPECULATIVE_TRIGGER,
) -> LiveResult:
    """Append counts of bidder sessions while they still grow and merge. Each session's last pane has its total."""
    strategy = WindowingStrategy(
        SessionWindows(gap), trigger, lateness, tick=10 * SECOND, closing_pane=True
    )
    bidder_bucket = F.shiftright("bidder", 6)
    panes = fire_panes(
        bids, ["bidder"], "date_time", strategy, state_group=bidder_bucket
    )
    panes = panes.drop("is_first").withColumnsRenamed(
        {
            "window_start": "session_start",
            "window_end": "session_end",
            "pane_rows": "new_bids",
            "total_rows": "bid_count",
        }
    )
    return append_to_files(panes, out)
