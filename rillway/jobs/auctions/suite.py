"""Run the standard auction jobs by name or number, in batch or streaming mode."""

from collections.abc import Callable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.auctions import archive, bids, enrichment, panes, sales, sellers
from rillway.sources.tables import load_table
from rillway.streaming.feeds import replay, stream_table
from rillway.streaming.flows import Flow
from rillway.streaming.output import StreamOutput


class AuctionJob(NamedTuple):
    """A job's number, flow builder and required inputs."""

    number: int
    build: Callable[..., Flow]
    tables: tuple[str, ...]
    in_arrival_order: bool = False
    needs_side_files: bool = False


# Job registry keyed by name, using the conventional job numbers.
JOBS = {
    "currency": AuctionJob(1, bids.convert_currency, ("bids",)),
    "selection": AuctionJob(2, bids.filter_bids_by_auction, ("bids",)),
    "local_items": AuctionJob(3, sellers.local_items, ("persons", "auctions")),
    "category_price": AuctionJob(4, sales.category_prices, ("auctions", "bids")),
    "hot_items": AuctionJob(5, bids.hot_items, ("bids",)),
    "seller_price": AuctionJob(6, sales.seller_prices, ("auctions", "bids")),
    "highest_bid": AuctionJob(7, bids.highest_bids, ("bids",)),
    "new_users": AuctionJob(8, sellers.new_users, ("persons", "auctions")),
    "winning_bids": AuctionJob(9, sales.winning_bids, ("auctions", "bids")),
    "log_to_files": AuctionJob(
        10, archive.archive_site, ("persons", "auctions", "bids")
    ),
    "user_sessions": AuctionJob(11, bids.bidder_sessions, ("bids",)),
    "processing_time_counts": AuctionJob(
        12, panes.processing_time_counts, ("bids",), in_arrival_order=True
    ),
    "side_input_join": AuctionJob(
        13, enrichment.with_side_values, ("bids",), needs_side_files=True
    ),
    "session_side_input_join": AuctionJob(
        14, enrichment.with_sessions_and_side_values, ("bids",), needs_side_files=True
    ),
}


def run_auction_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    out: StreamOutput,
    mode: Literal["batch", "stream"] = "stream",
    side_files: str | None = None,
) -> DataFrame:
    """Run a standard auction job, selected by name or number, on the tables in ``data_dir``."""
    job_spec = next(
        (
            entry
            for name, entry in JOBS.items()
            if str(job) in (name, str(entry.number))
        ),
        None,
    )
    if job_spec is None:
        raise ValueError(
            f"unknown job {job!r}; choose 1 to {len(JOBS)} or one of {', '.join(JOBS)}"
        )
    if job_spec.needs_side_files and side_files is None:
        raise ValueError(f"job {job} needs side files")

    def read_source(table: str) -> DataFrame:
        if mode == "batch":
            return load_table(spark, data_dir, table)
        if job_spec.in_arrival_order:
            return replay(
                load_table(spark, data_dir, table), folder=out.path(f"replay_{table}")
            )
        return stream_table(spark, data_dir, table)

    flow = job_spec.build(
        *map(read_source, job_spec.tables),
        *([side_files] if job_spec.needs_side_files else []),
    )
    return flow.store(out) if mode == "batch" else flow.publish(out).wait()
