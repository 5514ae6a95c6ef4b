"""Winning bids and average sale prices by category and seller.

A bid is valid if it meets its auction's reserve and is placed before the auction expires. The highest valid bid wins,
with ties broken by earliest bid time and then by lowest bidder ID.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.functions.numbers import rounded_mean
from rillway.functions.times import HOUR, MINUTE
from rillway.operators.ranking import top_n_per_key
from rillway.operators.windows import assign_windows, sliding_windows
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.joins import ManyToOneJoin
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.revisions import Reviser, RevisionScope, SlidingRevisionScope
from rillway.streaming.tables import MergedTable, TableView

_AUCTION_COLUMNS = ["auction", "seller", "category", "expires"]
_BEST_OFFER_AGGREGATE = {"offer": "min(offer)"}
_SALES_PROJECTION = TableView(
    [
        "auction AS auction_id",
        *_AUCTION_COLUMNS[1:],
        "offer.bidder",
        "~offer.flipped_price AS price",
        "offer.date_time AS bid_time",
    ]
)


def winning_bids(auctions: Stream, bids: Stream) -> Flow:
    """Find the winning bid for each sold auction."""
    return _WinningBids(_match_valid_offers(auctions, bids))


def category_prices(
    auctions: Stream,
    bids: Stream,
    size: timedelta = HOUR,
    period: timedelta = 30 * MINUTE,
) -> Flow:
    """Compute the sale count and mean price per category in sliding windows over auction expiry time."""
    windows = sliding_windows(size, period)

    def aggregate_by_category(sales: DataFrame) -> DataFrame:
        return _aggregate_sales(
            assign_windows(sales, "expires", windows), "category", "window_start"
        )

    offers = _match_valid_offers(
        auctions.withColumn("slice_start", windows.start("expires")),
        bids,
        "slice_start",
    )
    return _SalesReport(
        offers, "slice_start", aggregate_by_category, SlidingRevisionScope(windows)
    )


def seller_prices(auctions: Stream, bids: Stream, last: int = 10) -> Flow:
    """Compute each seller's mean price over their ``last`` winning bids, republishing whenever a winner changes."""

    def aggregate_by_seller(sales: DataFrame) -> DataFrame:
        return _aggregate_sales(
            top_n_per_key(
                sales, ["seller"], [F.desc("bid_time"), F.desc("price")], last
            ),
            "seller",
        )

    return _SalesReport(
        _match_valid_offers(auctions, bids),
        "seller",
        aggregate_by_seller,
        RevisionScope(["seller"]),
    )


@dataclass(frozen=True)
class _WinningBids(Flow):
    """Tracks the best offer per auction. Other bids in a batch are retained only if their auction has not arrived."""

    offers: ManyToOneJoin

    def compute(self) -> DataFrame:
        return _SALES_PROJECTION(
            self.offers.compute()
            .groupBy(*_AUCTION_COLUMNS)
            .agg(*named(**_BEST_OFFER_AGGREGATE))
        )

    def publish(self, out: StreamOutput) -> LiveResult:
        winners = MergedTable(
            self.offers.many.sparkSession,
            out.path(),
            _AUCTION_COLUMNS,
            _BEST_OFFER_AGGREGATE,
            _SALES_PROJECTION,
        )
        return LiveResult(self.offers.start(out, winners.add), winners.published)


@dataclass(frozen=True)
class _SalesReport(Flow):
    """Publishes a sales ``report``, recomputed per ``scope`` from a table of winning bids sorted by ``sorted_by``."""

    offers: ManyToOneJoin
    sorted_by: str
    report: Transform
    scope: RevisionScope | SlidingRevisionScope

    def compute(self) -> DataFrame:
        return self.report(_WinningBids(self.offers).compute())

    def publish(self, out: StreamOutput) -> LiveResult:
        keys = list(dict.fromkeys([self.sorted_by, *_AUCTION_COLUMNS]))
        winners = MergedTable(
            self.offers.many.sparkSession,
            out.path("winners"),
            keys,
            _BEST_OFFER_AGGREGATE,
        )
        reviser = Reviser(
            winners,
            lambda winners_df: self.report(_SALES_PROJECTION(winners_df)),
            self.scope,
            out.path(),
        )
        return LiveResult(self.offers.start(out, reviser.add), reviser.results.read)


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sold"), rounded_mean("price").alias("avg_price")
    )


def _match_valid_offers(
    auctions: DataFrame, bids: DataFrame, *extra_columns: str
) -> ManyToOneJoin:
    """Join valid bids to their auctions, encoding each as an ``offer`` struct so that the minimum is the best bid.

    Bitwise NOT reverses the sort order of the price without risking overflow.
    """
    auction_columns = [*_AUCTION_COLUMNS, *extra_columns]

    def select_valid_offers(joined: DataFrame) -> DataFrame:
        valid_bids = joined.filter("price >= reserve AND date_time < expires")
        return valid_bids.selectExpr(
            *auction_columns,
            "struct(~price AS flipped_price, date_time, bidder) AS offer"
        )

    auction_details = auctions.withColumnRenamed("id", "auction").select(
        *auction_columns, "reserve"
    )
    return ManyToOneJoin(
        bids.select("auction", "bidder", "price", "date_time"),
        auction_details,
        ["auction"],
        select_valid_offers,
    )
