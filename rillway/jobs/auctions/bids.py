"""What the bids alone tell: prices in another currency, each minute's top bid, hot auctions and bidder sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.times import HOUR, MINUTE, micros
from rillway.operators.ranking import get_max_rows_per_key
from rillway.operators.sessions import (
    CELL_COLUMNS,
    CELL_BOUNDS,
    assign_cells,
    merge_cells,
)
from rillway.operators.windows import WindowSpec, fixed_windows, sliding_windows
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import AppendFlow, Flow
from rillway.streaming.revisions import (
    RevisionFlow,
    RevisionScope,
    SlidingRevisionScope,
)

BID_FIELDS = ["auction", "bidder", "price", "date_time"]
SESSION_GAP = 5 * MINUTE


def convert_currency(bids: Stream, cents_per_dollar: int = 89) -> Flow:
    """Convert each bid's price to another currency, truncating toward zero."""
    # Convert dollars and cents separately so the multiplication cannot overflow before the division.
    price = F.expr(
        f"div(price, 100) * {cents_per_dollar:d} + div(price % 100 * {cents_per_dollar:d}, 100)"
    )
    return AppendFlow(bids.withColumn("price", price).select(*BID_FIELDS, "extra"))


def filter_bids_by_auction(bids: Stream, skip: int = 3) -> Flow:
    """Return the auction and price of bids whose auction ID is a multiple of ``skip``."""
    return AppendFlow(
        bids.filter(F.col("auction") % skip == 0).select("auction", "price")
    )


def highest_bids(bids: Stream, size: timedelta = MINUTE) -> Flow:
    """Return the highest-priced bids in each window, including ties."""
    windowed = bids.select(
        fixed_windows(size).start("date_time").alias("window_start"), *BID_FIELDS
    )
    scope = RevisionScope(["window_start"])
    return RevisionFlow(
        windowed,
        lambda df: get_max_rows_per_key(df, scope.columns, "price"),
        scope,
        condenses=True,
    )


def hot_items(bids: Stream, size: timedelta = HOUR, period: timedelta = MINUTE) -> Flow:
    """Return the auctions with the most bids in each sliding window, including ties."""
    windows = sliding_windows(size, period)
    return RevisionFlow(
        bids.select(
            windows.start("date_time").alias("slice_start"),
            "auction",
            F.lit(1).alias("bids"),
        ),
        report=lambda counts: _top_auctions_by_bid_count(counts, windows),
        scope=SlidingRevisionScope(windows),
        keys=["slice_start", "auction"],
        merge={"bids": "sum(bids)"},
    )


def bidder_sessions(bids: Stream, gap: timedelta = SESSION_GAP) -> Flow:
    """Compute the bounds and bid count of each bidder session. A late bid may merge two sessions."""
    return RevisionFlow(
        assign_cells(
            bids.select("bidder", "date_time", F.lit(1).alias("bid_count")),
            "date_time",
            gap,
        ),
        report=lambda cells: merge_cells(
            cells, ["bidder"], F.sum("bid_count").alias("bid_count")
        ),
        scope=RevisionScope(["bidder"]),
        keys=["bidder", *CELL_COLUMNS],
        merge={**CELL_BOUNDS, "bid_count": "sum(bid_count)"},
    )


def _top_auctions_by_bid_count(counts: DataFrame, windows: WindowSpec) -> DataFrame:
    """Find the top auctions per window without exploding each slice count into every window that contains it.

    An auction's count only changes when one of its slices enters or leaves the window, so it can be run-length encoded
    as a few runs of windows with a constant count. Only the maximum count per distinct run is exploded into windows.
    """
    period_micros = micros(windows.period)
    deltas = counts.selectExpr(
        "auction",
        f"""inline(array(
            struct(unix_micros(slice_start) + {period_micros - micros(windows.size)} AS run_start, bids AS change),
            struct(unix_micros(slice_start) + {period_micros} AS run_start, -bids AS change)))""",
    )
    auction_window = Window.partitionBy("auction").orderBy("run_start")
    runs = deltas.select(
        "auction",
        "run_start",
        F.lead("run_start").over(auction_window).alias("run_end"),
        F.sum("change")
        .over(auction_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("bid_count"),
    ).filter("run_start < run_end AND bid_count > 0")
    top_runs = (
        runs.groupBy("run_start", "run_end")
        .agg(F.max("bid_count").alias("bid_count"))
        .selectExpr(
            "*",
            f"explode(sequence(run_start, run_end - 1, {period_micros}L)) AS window",
        )
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("window").orderBy(F.desc("bid_count"))),
        )
        .filter("rank = 1")
    )
    top_auctions = runs.join(top_runs, ["run_start", "run_end", "bid_count"])
    return top_auctions.selectExpr(
        "timestamp_micros(window) AS window_start", "auction", "bid_count"
    )
