"""Auction queries over a directory with the tables ``persons``, ``auctions``, ``bids`` and ``person_changes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.times import DAY, MINUTE
from rillway.jobs.auctions import (
    activity,
    archive,
    bids,
    enrichment,
    exports,
    leads,
    live,
    panes,
    sales,
    sellers,
    statistics,
)
from rillway.operators.frames import union_with_label
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table, table_path, write_table
from rillway.sources.text import read_lines
from rillway.streaming.feeds import StreamTerminator, replay, replay_table, stream_table
from rillway.streaming.output import new_temp_output
from rillway.streaming.repeats import deduplicate_by_event_time


def converted_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the price of every bid in the stream from dollars to euros."""
    return bids.convert_currency(stream_table(spark, data_dir, "bids")).drain(spark)


CONVERTED_BIDS_SQL = """
SELECT auction, bidder, (price::HUGEINT * 89 // 100)::BIGINT AS price, date_time, extra FROM bids
"""


def selected_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid prices for auctions whose ID is divisible by three."""
    return bids.filter_bids_by_auction(load_table(spark, data_dir, "bids")).compute()


SELECTED_BIDS_SQL = "SELECT auction, price FROM bids WHERE auction % 3 = 0"


def local_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category-10 auctions by sellers in Oregon, Idaho and California using a stream-stream join."""
    streams = [stream_table(spark, data_dir, name) for name in ("persons", "auctions")]
    return sellers.local_items(*streams).drain(spark)


LOCAL_ITEMS_SQL = """
SELECT a.id AS auction_id, name, city, state
FROM auctions a JOIN persons p ON p.id = a.seller
WHERE category = 10 AND state IN ('OR', 'ID', 'CA')
"""


def new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auctions opened in the same 12-hour window in which their seller signed up."""
    streams = [stream_table(spark, data_dir, name) for name in ("persons", "auctions")]
    return sellers.new_users(*streams).drain(spark)


NEW_USERS_SQL = """
SELECT a.id AS auction_id, p.id AS person_id, name, reserve, time_bucket(INTERVAL 12 HOUR, a.date_time) AS window_start
FROM auctions a JOIN persons p ON p.id = a.seller
WHERE window_start = time_bucket(INTERVAL 12 HOUR, p.date_time)
"""


def winning_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's winning bid after both streams have ended."""
    return sales.winning_bids(
        *[stream_table(spark, data_dir, name) for name in ("auctions", "bids")]
    ).drain(spark)


WINNING_BIDS_SQL = """
SELECT id AS auction_id, seller, category, expires, bidder, price, b.date_time AS bid_time
FROM auctions JOIN bids b ON auction = id
WHERE price >= reserve AND b.date_time < expires
QUALIFY row_number() OVER (PARTITION BY id ORDER BY price DESC, b.date_time, bidder) = 1
"""


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean winning price per category over one-hour windows that slide every 30 minutes."""
    return sales.category_prices(
        *[load_table(spark, data_dir, name) for name in ("auctions", "bids")]
    ).compute()


_ROUNDED_MEAN_PRICE_SQL = "(min(price) + (2 * (sum(price) - min(price) * sold::HUGEINT) + sold) // (2 * sold))::BIGINT"

CATEGORY_PRICES_SQL = f"""
SELECT category, window_start, count(*) AS sold, {_ROUNDED_MEAN_PRICE_SQL} AS avg_price
FROM (
    SELECT category, price, time_bucket(INTERVAL 30 MINUTE, expires) - to_minutes(unnest([0, 30])) AS window_start
    FROM ({WINNING_BIDS_SQL})
)
GROUP BY ALL
"""


def seller_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's mean price over their last ten sales, as published when the streams end."""
    return sales.seller_prices(
        *[stream_table(spark, data_dir, name) for name in ("auctions", "bids")]
    ).drain(spark)


SELLER_PRICES_SQL = f"""
SELECT seller, count(*) AS sold, {_ROUNDED_MEAN_PRICE_SQL} AS avg_price
FROM (
    SELECT * FROM ({WINNING_BIDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY seller ORDER BY bid_time DESC, price DESC) <= 10
)
GROUP BY ALL
"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auctions with the most bids in each one-hour window, sliding every minute."""
    return bids.hot_items(stream_table(spark, data_dir, "bids")).drain(spark)


HOT_ITEMS_SQL = """
SELECT window_start, auction, count(*) AS bid_count
FROM (SELECT auction, time_bucket(INTERVAL 1 MINUTE, date_time) - to_minutes(unnest(range(60))) window_start FROM bids)
GROUP BY window_start, auction
QUALIFY rank() OVER (PARTITION BY window_start ORDER BY bid_count DESC) = 1
"""


def highest_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest bids in each one-minute window of the stream, including ties."""
    return bids.highest_bids(stream_table(spark, data_dir, "bids")).drain(spark)


HIGHEST_BIDS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, date_time) AS window_start, auction, bidder, price, date_time
FROM bids
QUALIFY price = max(price) OVER (PARTITION BY window_start)
"""

BIDS_IN_SESSIONS_SQL = """
WITH flagged AS (
    SELECT *, (date_time < lag(date_time) OVER (PARTITION BY bidder ORDER BY date_time) + INTERVAL 5 MINUTE) AS follows
    FROM bids
), numbered AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY bidder ORDER BY date_time) AS session
    FROM flagged
)
SELECT auction, bidder, price, date_time,
       min(date_time) OVER (PARTITION BY bidder, session) AS session_start,
       max(date_time) OVER (PARTITION BY bidder, session) + INTERVAL 5 MINUTE AS session_end
FROM numbered
"""


def bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bidder's bids in session windows with a five-minute inactivity gap."""
    return bids.bidder_sessions(stream_table(spark, data_dir, "bids")).drain(spark)


BIDDER_SESSIONS_SQL = f"""
SELECT bidder, session_start, session_end, count(*) AS bid_count FROM ({BIDS_IN_SESSIONS_SQL}) GROUP BY ALL
"""


def archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all events to sharded files per five-minute window and summarize the files listed in the index."""
    events = archive.union_site_events(
        *[load_table(spark, data_dir, name) for name in ("persons", "auctions", "bids")]
    )
    return archive.archive_events(replay(events, end=False)).drain(spark)


ARCHIVED_EVENTS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, date_time) AS window_start, kind, count(*) AS events,
       sum(cents)::BIGINT AS cents, sum(coalesce(length(extra), 0))::BIGINT AS extra_chars
FROM (
    SELECT 'person' AS kind, 0 AS cents, extra, date_time, arrival_time FROM persons
    UNION ALL SELECT 'auction', reserve, extra, date_time, arrival_time FROM auctions
    UNION ALL SELECT 'bid', price, extra, date_time, arrival_time FROM bids
)
WHERE arrival_time < window_start + INTERVAL 5 MINUTE + INTERVAL 24 HOUR
GROUP BY ALL
"""


def window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly summaries, each written after that hour's detail records are complete."""
    bid_stream = replay_table(spark, data_dir, "bids", *bids.BID_FIELDS)
    return archive.write_details_then_summaries(
        bid_stream, new_temp_output(spark)
    ).wait()


WINDOW_SUMMARIES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, date_time) AS window_start, count(*) AS bid_count, sum(price)::BIGINT AS price_sum
FROM bids
WHERE arrival_time < window_start + INTERVAL 90 MINUTE
GROUP BY ALL
"""


def processing_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids per bidder in five-minute arrival-time panes, each starting at the first uncounted bid."""
    return panes.processing_time_counts(
        replay_table(spark, data_dir, "bids", "bidder")
    ).drain(spark)


PROCESSING_TIME_COUNTS_SQL = """
WITH RECURSIVE reach AS MATERIALIZED (
    SELECT DISTINCT bidder, arrival_time AS pane_start,
           rank() OVER arrivals AS n,
           count(*) OVER (arrivals RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING) AS bid_count
    FROM bids
    WINDOW arrivals AS (PARTITION BY bidder ORDER BY epoch_us(arrival_time))
), panes AS (
    SELECT * FROM reach WHERE n = 1
    UNION ALL SELECT r.* FROM panes p JOIN reach r ON r.bidder = p.bidder AND r.n = p.n + p.bid_count
)
SELECT bidder, pane_start, bid_count FROM panes
"""


def count_or_delay_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a pane per auction after 100 bids or one minute of arrival time, whichever comes first."""
    return panes.emit_on_count_or_delay(
        replay_table(spark, data_dir, "bids", "auction", "price")
    ).drain(spark)


COUNT_OR_DELAY_PANES_SQL = """
WITH RECURSIVE reach AS MATERIALIZED (
    SELECT auction, arrival_time, price,
           row_number() OVER (PARTITION BY auction ORDER BY arrival_time, price) AS n,
           count(*) OVER (PARTITION BY auction ORDER BY epoch_us(arrival_time)
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 59999999 FOLLOWING) AS last_in_time
    FROM bids
), panes AS (
    SELECT auction, 0::BIGINT AS pane_index, n, least(n + 99, last_in_time) AS last FROM reach WHERE n = 1
    UNION ALL
    SELECT r.auction, pane_index + 1, r.n, least(r.n + 99, last_in_time)
    FROM panes p JOIN reach r ON r.auction = p.auction AND r.n = p.last + 1
)
SELECT r.auction, pane_index, min(arrival_time) AS opened, count(*) AS bid_count, max(price) AS max_price
FROM reach r ASOF JOIN panes p ON r.auction = p.auction AND r.n >= p.n
GROUP BY ALL
"""


def price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group prices into batches of 100 per auction and hour."""
    prices = stream_table(spark, data_dir, "bids").select(
        "auction", "price", "date_time"
    )
    terminator = StreamTerminator(prices, new_temp_path(spark, "ending"))
    out = new_temp_output(spark)
    panes.batch_prices(terminator.stream).publish(out).query.awaitTermination()
    terminator.end()
    return panes.batch_prices(terminator.stream).publish(out).wait()


def speculative_session_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, on-time, late and closing counts of bidder sessions under nested triggers."""
    bid_stream = replay_table(spark, data_dir, "bids", "bidder", "date_time")
    return panes.speculative_sessions(bid_stream, new_temp_output(spark)).wait()


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bids that set a new highest price in their auction, ignoring bids over six minutes late."""
    return leads.lead_changes(
        replay_table(spark, data_dir, "bids", *bids.BID_FIELDS)
    ).drain(spark)


LEAD_CHANGES_SQL = """
WITH accepted AS (
    SELECT DISTINCT auction, price, bidder, date_time FROM bids WHERE arrival_time <= date_time + INTERVAL 6 MINUTE
)
SELECT *,
       max(price) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_price,
       count(DISTINCT bidder) OVER in_order AS bidders_seen
FROM accepted
WINDOW in_order AS (PARTITION BY auction ORDER BY date_time, price DESC, bidder)
QUALIFY previous_price IS NULL OR price > previous_price
"""


def bids_with_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids per hour and bidder, enriched with the bidder's account as of the start of the hour."""
    paths = [table_path(data_dir, name) for name in ("persons", "person_changes")]
    return enrichment.with_current_accounts(
        stream_table(spark, data_dir, "bids"), *paths
    ).drain(spark)


BIDS_WITH_CURRENT_ACCOUNTS_SQL = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, date_time) AS window_start, bidder, count(*) AS bid_count FROM bids GROUP BY ALL
)
SELECT window_start, bidder, bid_count,
       if(change_seq IS NULL, id IS NOT NULL, after_row IS NOT NULL) AS has_account,
       if(change_seq IS NULL, persons.state, after_row.state) AS state
FROM counts
LEFT JOIN persons ON id = bidder
LEFT JOIN person_changes ON person_id = bidder AND change_time < window_start
QUALIFY row_number() OVER (PARTITION BY window_start, bidder ORDER BY change_seq DESC) = 1
"""


def bid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every bid into the auctions table and return the result."""
    auctions = load_table(spark, data_dir, "auctions")
    return enrichment.upsert_bid_activity(
        auctions, stream_table(spark, data_dir, "bids")
    ).drain(spark)


BID_ACTIVITY_SQL = """
WITH activity AS (
    SELECT auction, count(*) OVER (PARTITION BY auction) AS bids, date_time, price, bidder
    FROM bids
    QUALIFY row_number() OVER (PARTITION BY auction ORDER BY date_time DESC, price DESC, bidder DESC) = 1
)
SELECT coalesce(id, auction) AS auction_id, item_name, coalesce(bids, 0) AS bid_count,
       activity.date_time AS last_time, price AS last_price, bidder AS last_bidder
FROM auctions FULL JOIN activity ON auction = id
"""


def distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bidders and auctions per hour."""
    return statistics.distinct_participants(load_table(spark, data_dir, "bids"))


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price deciles per category, with the exact minimum and maximum."""
    return statistics.price_deciles(
        *[load_table(spark, data_dir, name) for name in ("bids", "auctions")]
    )


def bidders_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly bidder sketches to a table and roll them up into coarser-grained distinct counts."""
    sketches = statistics.hourly_bidder_sketches(
        *[load_table(spark, data_dir, name) for name in ("bids", "auctions")]
    )
    return statistics.roll_up_bidders(
        write_table(sketches, new_temp_path(spark, "sketches"))
    )


def moving_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bid with its auction's rolling statistics over the last ten bids and the last ten minutes."""
    return statistics.moving_statistics(load_table(spark, data_dir, "bids"))


MOVING_STATISTICS_SQL = """
SELECT auction, row_number() OVER last_bids AS bid_no, date_time, price,
       avg(price) OVER last_bids AS mean_last_10,
       min(price) OVER last_minutes AS min_10_minutes,
       max(price) OVER last_minutes AS max_10_minutes,
       (sum(price) OVER last_minutes)::BIGINT AS sum_10_minutes
FROM bids
WINDOW last_bids AS (PARTITION BY auction ORDER BY date_time, price ROWS 9 PRECEDING),
       last_minutes AS (PARTITION BY auction ORDER BY epoch_us(date_time) RANGE 599999999 PRECEDING)
"""


def price_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of bids whose prices fall and then rise."""
    return statistics.price_dips(load_table(spark, data_dir, "bids"))


def price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three user-defined aggregates over each auction's prices."""
    return statistics.price_profile(load_table(spark, data_dir, "bids"))


PRICE_PROFILE_SQL = """
SELECT auction, exp(avg(ln(if(price > 0, price, NULL)))) AS geometric_mean,
       list_reverse_sort(list(DISTINCT price))[2] AS second_price,
       count(*) FILTER (price > (SELECT avg(price) FROM bids)) AS above_mean
FROM bids
GROUP BY auction
"""


def exported_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the auctions through CSV, JSON, XML, Avro and Parquet."""
    return exports.export_catalogue(
        load_table(spark, data_dir, "auctions"), new_temp_path(spark, "catalogue")
    )


EXPORTED_CATALOGUE_SQL = """
SELECT unnest(['csv', 'json', 'xml', 'avro', 'parquet']) AS file_format, id, item_name, description, reserve, date_time
FROM auctions
"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the auctions to 16 shards and count the records in each file listed in the manifest."""
    output_dir = new_temp_path(spark, "shards")
    manifest = exports.export_shards(
        load_table(spark, data_dir, "auctions"), output_dir
    )
    exported_lines = read_lines(
        spark, f"{output_dir}/shard=*/*.json", "\n", allow_empty=True
    )
    counts_by_file = exported_lines.groupBy(
        F.substring_index("_metadata.file_path", "/", -2).alias("file")
    ).count()
    manifest_files = manifest.select(
        "shard", F.substring_index("path", "/", -2).alias("file")
    )
    return manifest_files.join(counts_by_file, "file").selectExpr(
        "shard", "count AS records"
    )


SHARD_MANIFEST_SQL = (
    "SELECT (id & 15)::INT AS shard, count(*) AS records FROM auctions GROUP BY ALL"
)


def runner_up_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's second-highest price with a two-stage user-defined aggregate in SQL."""
    return statistics.runner_up_prices(load_table(spark, data_dir, "bids"))


RUNNER_UP_PRICES_SQL = """
SELECT (date_time AT TIME ZONE 'UTC')::DATE AS day, max(DISTINCT price, 2)[2] AS second_price FROM bids GROUP BY ALL
"""


def bid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bids by descending price within each auction."""
    return activity.rank_bids(load_table(spark, data_dir, "bids"))


BID_RANKS_SQL = """
SELECT auction, bidder, price, date_time, rank() OVER (PARTITION BY auction ORDER BY price DESC) AS price_rank FROM bids
"""


def bidder_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bid with its bidder's running total."""
    return activity.bidder_exposure(load_table(spark, data_dir, "bids"))


BIDDER_EXPOSURE_SQL = """
SELECT auction, bidder, price, date_time, (sum(price) OVER so_far)::BIGINT AS offered
FROM bids
WINDOW so_far AS (PARTITION BY bidder ORDER BY date_time, auction, price ROWS UNBOUNDED PRECEDING)
"""


def bids_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the bids placed on each auction while it was open."""
    return activity.bids_while_open(
        *[load_table(spark, data_dir, name) for name in ("auctions", "bids")]
    )


BIDS_WHILE_OPEN_SQL = """
SELECT auction, count(*) AS bid_count, min(price) AS lowest, max(price) AS highest
FROM bids b JOIN auctions a ON id = auction AND b.date_time >= a.date_time AND b.date_time < expires
GROUP BY ALL
"""


def share_of_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids per auction and ten-minute window, alongside the hourly total across all auctions."""
    return activity.share_of_market(load_table(spark, data_dir, "bids"))


SHARE_OF_MARKET_SQL = """
SELECT *, (sum(bid_count) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, window_start)))::BIGINT AS market_bids
FROM (
    SELECT auction, time_bucket(INTERVAL 10 MINUTE, date_time) AS window_start, count(*) AS bid_count
    FROM bids
    GROUP BY ALL
)
"""


def reminder_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate timestamps at 30-minute intervals from each auction's opening to its close."""
    return activity.reminder_times(load_table(spark, data_dir, "auctions"))


REMINDER_TIMES_SQL = """
SELECT id AS auction_id, unnest(generate_series(date_time, expires, INTERVAL 30 MINUTE)) AS remind_at FROM auctions
"""


def final_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover per auction in sliding windows, appending each window once when the watermark closes it."""
    return activity.finalized_turnover(
        replay_table(spark, data_dir, "bids", "auction", "price", "date_time")
    ).drain(spark)


FINAL_TURNOVER_SQL = """
SELECT auction, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS bid_count,
       sum(price)::BIGINT AS price_sum
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, date_time) - to_minutes(unnest([0, 5])) AS window_start FROM bids)
WHERE arrival_time < window_end + INTERVAL 10 MINUTE
GROUP BY ALL
"""


def final_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bids by bidder, appending each session once when the watermark closes it."""
    return activity.finalized_sessions(
        replay_table(spark, data_dir, "bids", "bidder", "date_time")
    ).drain(spark)


FINAL_SESSIONS_SQL = f"""
WITH accepted AS (FROM bids WHERE arrival_time < date_time + INTERVAL 15 MINUTE)
SELECT bidder, session_start AS window_start, session_end AS window_end, bid_count
FROM (WITH bids AS (FROM accepted) {BIDDER_SESSIONS_SQL})
"""


def _replay_auctions_and_bids(
    spark: SparkSession, data_dir: str, auction_column: str
) -> tuple[DataFrame, DataFrame]:
    auctions = replay_table(
        spark, data_dir, "auctions", "id", auction_column, "date_time"
    )
    return auctions, replay_table(spark, data_dir, "bids", *bids.BID_FIELDS)


def opening_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bids in their auction's opening hourly window, using a stream-stream join with a week's allowed lateness."""
    streams = _replay_auctions_and_bids(spark, data_dir, "initial_bid")
    return activity.opening_bids(*streams, delay=7 * DAY).drain(spark)


OPENING_BIDS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, b.date_time) AS window_start, auction, initial_bid, bidder, price
FROM bids b JOIN auctions a ON id = auction
WHERE window_start = time_bucket(INTERVAL 1 HOUR, a.date_time)
  AND greatest(a.arrival_time, b.arrival_time) < window_start + INTERVAL 169 HOUR
"""


def auctions_with_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each auction to its bids in the same hourly window, with ten minutes of allowed lateness."""
    return activity.join_auctions_with_bids(
        *_replay_auctions_and_bids(spark, data_dir, "seller")
    ).drain(spark)


_IN_TIME_SQL = """
SELECT *, time_bucket(INTERVAL 1 HOUR, date_time) AS window_start
FROM {table} WHERE arrival_time < window_start + INTERVAL 70 MINUTE
"""

AUCTIONS_WITH_BIDS_SQL = f"""
SELECT a.window_start, id AS auction_id, seller, bidder, price, b.date_time AS bid_time
FROM ({_IN_TIME_SQL.format(table="auctions")}) a
LEFT JOIN ({_IN_TIME_SQL.format(table="bids")}) b ON id = auction AND a.window_start = b.window_start
"""


def bids_per_sql_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each auction's bids in hourly and session windows using two streaming SQL queries."""
    bid_stream = replay_table(spark, data_dir, "bids", *bids.BID_FIELDS)
    statements = {"tumble": live.BIDS_PER_HOUR, "session": live.BIDS_PER_SESSION}
    jobs = {
        kind: live.query_bid_windows(bid_stream, sql).publish(new_temp_output(spark))
        for kind, sql in statements.items()
    }
    return union_with_label(
        {kind: job.wait() for kind, job in jobs.items()}, "window_kind"
    )


BIDS_PER_SQL_WINDOW_SQL = """
SELECT 'tumble' AS window_kind, auction, time_bucket(INTERVAL 1 HOUR, date_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, date_time) + INTERVAL 1 HOUR AS window_end, count(*) bid_count, max(price) max_price
FROM bids
GROUP BY ALL
UNION ALL
SELECT 'session', auction, min(date_time), max(date_time) + INTERVAL 5 MINUTE, count(*), max(price)
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY auction ORDER BY date_time) AS session
    FROM (
        SELECT *, date_time >= lag(date_time) OVER (PARTITION BY auction ORDER BY date_time) + INTERVAL 5 MINUTE opens
        FROM bids
    )
)
GROUP BY auction, session
"""


def first_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 category-10 auctions by arrival time."""
    auction_stream = replay_table(
        spark, data_dir, "auctions", "id", "item_name", "seller", "category"
    )
    return live.first_auctions(auction_stream).drain(spark)


FIRST_AUCTIONS_SQL = """
SELECT id AS auction_id, item_name, seller, arrival_time FROM auctions WHERE category = 10
ORDER BY arrival_time, id LIMIT 300
"""


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative row count and latest lag every hour for each of the site's three streams."""
    streams = [
        replay(load_table(spark, data_dir, name))
        for name in ("persons", "auctions", "bids")
    ]
    return live.monitor_site(*streams, new_temp_output(spark)).wait()


STREAM_REPORTS_SQL = """
SELECT source, time_bucket(INTERVAL 1 HOUR, arrival_time) + INTERVAL 1 HOUR AS report_time,
       (sum(count(*)) OVER (PARTITION BY source ORDER BY max(arrival_time)))::BIGINT AS elements,
       max([epoch_us(arrival_time), floor((epoch_us(arrival_time) - epoch_us(date_time)) / 1000)::BIGINT])[2] AS lag_ms,
       max(arrival_time) AS gauge_time
FROM (
    SELECT 'persons' AS source, date_time, arrival_time FROM persons
    UNION ALL SELECT 'auctions', date_time, arrival_time FROM auctions
    UNION ALL SELECT 'bids', date_time, arrival_time FROM bids
)
GROUP BY source, report_time
"""


def distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bids by auction, bidder and price, expiring each key after ten minutes of event time."""
    bid_stream = replay_table(spark, data_dir, "bids", *bids.BID_FIELDS)
    dedup_keys = ["auction", "bidder", "price"]
    return deduplicate_by_event_time(
        bid_stream, dedup_keys, "date_time", 10 * MINUTE, delay=MINUTE
    ).drain(spark)


DISTINCT_OFFERS_SQL = """
WITH RECURSIVE offers AS (
    SELECT auction, bidder, price, min(date_time) AS date_time, arrival_time,
           max(max(date_time)) OVER (ORDER BY arrival_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest
    FROM bids
    GROUP BY auction, bidder, price, arrival_time
), kept AS (
    SELECT auction, bidder, price, arg_min(date_time, arrival_time) AS date_time, min(arrival_time) AS arrival_time
    FROM offers GROUP BY ALL
    UNION ALL
    SELECT auction, bidder, price, arg_min(o.date_time, o.arrival_time), min(o.arrival_time)
    FROM kept k JOIN offers o USING (auction, bidder, price)
    WHERE o.arrival_time > k.arrival_time AND o.newest >= k.date_time + INTERVAL 11 MINUTE
    GROUP BY ALL
)
FROM kept
"""


def price_rallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of bids above their running mean, ending in a drop that stays above the starting price."""
    return statistics.price_rallies(load_table(spark, data_dir, "bids"))
