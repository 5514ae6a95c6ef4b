"""Combine bids with stored tables: static side table lookups, as-of joins to accounts, and bid activity upserts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.times import HOUR
from rillway.jobs.auctions.bids import BID_FIELDS, SESSION_GAP
from rillway.operators.joins import join_as_of
from rillway.operators.sessions import tag_sessions
from rillway.operators.windows import fixed_windows
from rillway.plans.sizing import broadcast_if_small
from rillway.sources.tables import read_table
from rillway.sources.text import read_lines
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import AppendFlow, Flow, MergeFlow
from rillway.streaming.revisions import RevisionFlow, RevisionScope
from rillway.streaming.tables import TableView

NUM_SIDE_KEYS = 10_000


def read_side_table(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``side_key`` and ``side_value`` from text files of ``key,value`` lines."""
    fields = F.split("line", ",", 2)
    return read_lines(spark, pattern).select(
        fields[0].cast("long").alias("side_key"), fields[1].alias("side_value")
    )


def with_side_values(
    bids: Stream, side_files: str, side_keys: int = NUM_SIDE_KEYS
) -> Flow:
    """Enrich each bid from a side table, using the bidder ID modulo ``side_keys`` as the join key."""
    return AppendFlow(_join_side_table(bids.select(*BID_FIELDS), side_files, side_keys))


def with_sessions_and_side_values(
    bids: Stream,
    side_files: str,
    side_keys: int = NUM_SIDE_KEYS,
    gap: timedelta = SESSION_GAP,
) -> Flow:
    """Enrich bids as in ``with_side_values``, and add each bid's session bounds.

    One late bid can change the session bounds of any number of others, so for streams they are computed at read time.
    """

    def add_session_bounds(enriched: DataFrame) -> DataFrame:
        sessionized = tag_sessions(enriched, ["bidder"], "date_time", gap)
        return sessionized.select(
            *BID_FIELDS, "session_start", "session_end", "side_value"
        )

    return with_side_values(bids, side_files, side_keys).shown_as(add_session_bounds)


def with_current_accounts(
    bids: Stream, persons_path: str, changes_path: str, size: timedelta = HOUR
) -> Flow:
    """Count each bidder's bids per window, and join their account as of the window start.

    Both tables are reloaded for every micro-batch, and any window that receives a bid is republished in full. The job
    therefore picks up new changes while running, and all rows in a window reflect the same snapshot.
    """
    spark = bids.sparkSession

    def enrich(counts: DataFrame) -> DataFrame:
        initial = read_table(spark, persons_path).selectExpr(
            "id AS bidder", "true AS present", "state"
        )
        changes = read_table(spark, changes_path).selectExpr(
            "person_id AS bidder",
            "after_row IS NOT NULL AS present",
            "after_row.state",
            "change_time",
            "change_seq",
        )
        versions = initial.unionByName(changes, allowMissingColumns=True)
        joined = join_as_of(
            counts,
            "window_start",
            versions,
            "change_time",
            ["bidder"],
            "change_seq",
            "account",
        )
        return joined.selectExpr(
            *counts.columns, "account.present IS TRUE AS has_account", "account.state"
        )

    return RevisionFlow(
        bids.select(
            fixed_windows(size).start("date_time").alias("window_start"),
            "bidder",
            F.lit(1).alias("bid_count"),
        ),
        report=enrich,
        scope=RevisionScope(["window_start"]),
        keys=["window_start", "bidder"],
        merge={"bid_count": "sum(bid_count)"},
    )


def upsert_bid_activity(auctions: DataFrame, bids: Stream) -> Flow:
    """Upsert each auction's bid count and latest bid into a table, preserving its item name."""
    return MergeFlow(
        bids.selectExpr(
            "auction AS auction_id",
            "CAST(NULL AS string) AS item_name",
            "1L AS bid_count",
            "struct(date_time AS last_time, price AS last_price, bidder AS last_bidder) AS last_bid",
        ),
        keys=["auction_id"],
        merge={
            "item_name": "max(item_name)",
            "bid_count": "sum(bid_count)",
            "last_bid": "max(last_bid)",
        },
        start=auctions.selectExpr("id AS auction_id", "item_name", "0L AS bid_count"),
        shown=TableView(["auction_id", "item_name", "bid_count", "last_bid.*"]),
    )


def _join_side_table(bids: DataFrame, side_files: str, side_keys: int) -> DataFrame:
    side_table = broadcast_if_small(read_side_table(bids.sparkSession, side_files))
    keyed_bids = bids.withColumn("side_key", F.pmod("bidder", F.lit(side_keys)))
    return keyed_bids.join(side_table, "side_key", "left").drop("side_key")
