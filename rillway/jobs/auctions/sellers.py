"""Joins between sellers and their auctions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.times import HOUR
from rillway.operators.lookups import LookupStore, lookup_join
from rillway.operators.windows import fixed_windows
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow
from rillway.streaming.joins import ManyToOneJoin


def local_items(
    persons: Stream,
    auctions: Stream,
    category: int = 10,
    states: Sequence[str] = ("OR", "ID", "CA"),
) -> Flow:
    """Find auctions in ``category`` whose seller lives in one of ``states``.

    Either side of the join may arrive first, with no limit on the time between them.
    """
    # Join all sellers so that auctions are not buffered forever waiting for a non-local seller.
    # Only local sellers' details are retained.
    local_details = F.when(
        F.col("state").isin(*states), F.struct("name", "city", "state")
    ).alias("local")
    sellers = persons.select(F.col("id").alias("seller"), local_details)
    category_auctions = auctions.filter(F.col("category") == category).selectExpr(
        "id AS auction_id", "seller"
    )

    def filter_local_sellers(joined: DataFrame) -> DataFrame:
        return joined.filter("local IS NOT NULL").select("auction_id", "local.*")

    return ManyToOneJoin(category_auctions, sellers, ["seller"], filter_local_sellers)


def new_users(persons: Stream, auctions: Stream, size: timedelta = 12 * HOUR) -> Flow:
    """Find auctions opened in the window in which their seller signed up, regardless of arrival order."""
    window_start = fixed_windows(size).start("date_time")
    sellers = persons.select(
        F.expr("id AS person_id"), "name", window_start.alias("joined")
    )
    windowed_auctions = auctions.withColumn("window_start", window_start).selectExpr(
        "id AS auction_id", "seller AS person_id", "reserve", "window_start"
    )

    # Compare windows after the join so that an auction is buffered only until its seller arrives.
    def filter_same_window(matches: DataFrame) -> DataFrame:
        new_user_auctions = matches.filter("joined = window_start")
        return new_user_auctions.select(
            "auction_id", "person_id", "name", "reserve", "window_start"
        )

    return ManyToOneJoin(windowed_auctions, sellers, ["person_id"], filter_same_window)


def lookup_seller_auctions(
    persons: DataFrame, auctions_by_seller: LookupStore
) -> DataFrame:
    """Look up each person's auctions in a store keyed by ``seller``, returning one row per auction."""
    joined = lookup_join(
        persons.selectExpr("id AS seller", "name"), "seller", auctions_by_seller
    )
    return joined.selectExpr(
        "id AS auction_id", "seller AS person_id", "name", "item_name", "reserve"
    )
