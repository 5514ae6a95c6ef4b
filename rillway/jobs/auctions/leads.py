"""Detect changes to each auction's leading bid in event-time order from an out-of-order bid stream."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import MICROSECOND, MINUTE, shift_time
from rillway.jobs.auctions.bids import BID_FIELDS
from rillway.operators.ordered import add_running_totals
from rillway.streaming.feeds import ARRIVAL_COLUMN, ArrivalOrderedStream
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.progress import ProgressLog
from rillway.streaming.tables import BatchTable, PendingRowsTable, MergedTable
from rillway.streaming.watermarks import DROPPED_LATE_METRIC

_LEAD_STATE_AGGREGATES = {"newcomers": "sum(newcomers)", "offer": "max(offer)"}


def lead_changes(bids: ArrivalOrderedStream, max_delay: timedelta = 6 * MINUTE) -> Flow:
    """Emit each new highest bid per auction, with the previous highest price and the distinct bidder count so far.

    Bids that arrive more than ``max_delay`` after their event time are dropped and counted. The rest are buffered until
    that deadline, so a lead change is emitted once no earlier bid can still be accepted, and is never revised.
    """
    return _LeadChanges(bids, max_delay)


@dataclass(frozen=True)
class _LeadChanges(Flow):
    bids: DataFrame
    max_delay: timedelta

    def compute(self) -> DataFrame:
        accepted_bids = self._accepted(self.bids)
        return _find_lead_changes(accepted_bids, _first_bids_per_bidder(accepted_bids))

    def publish(self, out: StreamOutput) -> LiveResult:
        spark = self.bids.sparkSession
        pending_bids = PendingRowsTable(spark, out.path("held_bids"), "settles")
        progress = ProgressLog(spark, out)
        first_bids = BatchTable(spark, out.path("bidders"), sorted_by="auction")
        leads = BatchTable(spark, out.path())
        auction_state = MergedTable(
            spark, out.path("standings"), ["auction"], _LEAD_STATE_AGGREGATES
        )
        due_time = shift_time("date_time", self.max_delay + MICROSECOND)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            now = progress.advance(
                batch_id,
                batch_df,
                {ARRIVAL_COLUMN: F.col(ARRIVAL_COLUMN)},
                {DROPPED_LATE_METRIC: F.col(ARRIVAL_COLUMN) >= due_time},
            ).now
            pending_bids.add(
                batch_id, self._accepted(batch_df).withColumn("settles", due_time)
            )
            due_bids = pending_bids.falling_due(
                batch_id, progress.after(batch_id - 1).now, now
            ).drop("settles")
            active_auctions = due_bids.select("auction").distinct()
            new_bidders = _first_bids_per_bidder(due_bids)
            if (
                seen_bidders := first_bids.before(batch_id, among=active_auctions)
            ) is not None:
                new_bidders = new_bidders.join(
                    seen_bidders, ["auction", "bidder"], "left_anti"
                )
            first_bids.add(batch_id, new_bidders)
            leads.add(
                batch_id,
                _find_lead_changes(
                    due_bids,
                    first_bids.added(batch_id),
                    auction_state.before(batch_id, among=active_auctions),
                ),
            )
            auction_state.add(
                batch_id,
                _union_bid_events(leads.added(batch_id), first_bids.added(batch_id)),
            )

        return LiveResult(
            out.each_batch(self.bids, process_batch), leads.read, progress.counters
        )

    def _accepted(self, bids: DataFrame) -> DataFrame:
        return bids.filter(
            F.col(ARRIVAL_COLUMN) <= shift_time("date_time", self.max_delay)
        ).select(*BID_FIELDS)


def _first_bids_per_bidder(bids: DataFrame) -> DataFrame:
    """Return each bidder's first bid in each auction."""
    first_bids = bids.groupBy("auction", "bidder").agg(
        F.expr("min(struct(date_time, ~price AS flipped_price)) AS first")
    )
    return first_bids.selectExpr(
        "auction", "bidder", "~first.flipped_price AS price", "first.date_time"
    )


def _union_bid_events(bids: DataFrame, first_bids: DataFrame) -> DataFrame:
    offers = bids.withColumn("offer", F.col("price"))
    return offers.unionByName(
        first_bids.withColumn("newcomers", F.lit(1)), allowMissingColumns=True
    )


def _find_lead_changes(
    bids: DataFrame, first_bids: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return the bids that exceed every earlier bid in their auction.

    Counting first bids turns the distinct bidder count into a running sum, which can be split across a hot key's chunks.
    ``previous_state`` holds each auction's bidder count (``newcomers``) and highest ``offer`` so far. Its rows have a
    null event time, so they sort first.
    """
    events = _union_bid_events(bids, first_bids)
    if previous_state is not None:
        events = events.unionByName(previous_state, allowMissingColumns=True)
    running_totals = add_running_totals(
        events,
        ["auction"],
        ["date_time", F.desc("price"), "bidder", "offer"],
        previous_price=MergeableAggregate("max", "offer", with_own_row=False),
        bidders_seen=MergeableAggregate("sum", "newcomers"),
    )
    leading_bids = running_totals.filter(
        "offer = price AND (previous_price IS NULL OR price > previous_price)"
    )
    return leading_bids.select(
        "auction", "price", "bidder", "date_time", "previous_price", "bidders_seen"
    )
