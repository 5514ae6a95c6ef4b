"""Streaming jobs match their reference SQL when input arrives in micro-batches and a crash causes a batch retry.

Order-independent jobs get shuffled input, so that half of the rows are maximally late. Order-dependent jobs get
bucketed arrival times, so that batch boundaries fall between rows with the same timestamp.
"""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillway.functions.times import MINUTE
from rillway.jobs.accounts import queries as accounts
from rillway.jobs.accounts.changes import apply_changes
from rillway.jobs.auctions import (
    activity,
    archive,
    bids,
    enrichment,
    leads,
    live,
    panes,
    sales,
    sellers,
)
from rillway.jobs.auctions import queries as auctions
from rillway.jobs.games import leaderboards, sessions, spam
from rillway.jobs.games import queries as games
from rillway.jobs.rides import decoding, monitoring, tracking
from rillway.jobs.rides import queries as rides
from rillway.jobs.wiki import edits
from rillway.jobs.wiki import queries as wiki
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import load_table, table_path
from rillway.streaming.output import StreamOutput
from rillway.streaming.repeats import deduplicate, deduplicate_by_event_time
from rillway.streaming.schedules import on_time_then_every
from rillway.streaming.tables import BatchTable, UpsertTable, read_published
from tests.comparing import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)
from tests.waves import Inbox, cut, run_with_crash, shuffled, append_final_heartbeat

# One auction, one bidder and one price each have a third of the bids, all within about three hours.
SKEWED_INPUT_SQL = {
    "bids": """
        SELECT if(hash(price, bidder) % 3 = 0, 1000, auction) AS auction,
               if(hash(price, auction) % 3 = 0, 1001, bidder) AS bidder, if(price % 3 = 0, 900, price) AS price,
               to_timestamp(1709510400 + (epoch(date_time) - 1709510400)::INT // 640 * 40) AS date_time, extra,
               to_timestamp(1709510400 + (epoch(arrival_time) - 1709510400)::INT // 640 * 40) AS arrival_time
        FROM bids
    """,
    "game_log": "SELECT * REPLACE (time_bucket(INTERVAL 5 MINUTE, arrival_time) AS arrival_time) FROM game_log",
}
UNMODIFIED_INPUTS = [
    "persons",
    "auctions",
    "person_changes",
    "wiki_edits",
    "ride_messages",
]

WINDOW_KIND_SQL_TEMPLATE = f"SELECT * EXCLUDE window_kind FROM ({auctions.BIDS_PER_SQL_WINDOW_SQL}) WHERE window_kind = '{{}}'"
query_session_windows = partial(live.query_bid_windows, sql=live.BIDS_PER_SESSION)

ORDER_INDEPENDENT_CASES = {
    "currency": (bids.convert_currency, ["bids"], auctions.CONVERTED_BIDS_SQL),
    "hot items": (bids.hot_items, ["bids"], auctions.HOT_ITEMS_SQL),
    "highest bids": (bids.highest_bids, ["bids"], auctions.HIGHEST_BIDS_SQL),
    "bidder sessions": (bids.bidder_sessions, ["bids"], auctions.BIDDER_SESSIONS_SQL),
    "winning bids": (
        sales.winning_bids,
        ["auctions", "bids"],
        auctions.WINNING_BIDS_SQL,
    ),
    "seller prices": (
        sales.seller_prices,
        ["auctions", "bids"],
        auctions.SELLER_PRICES_SQL,
    ),
    "category prices": (
        sales.category_prices,
        ["auctions", "bids"],
        auctions.CATEGORY_PRICES_SQL,
    ),
    "tumbling SQL": (
        live.query_bid_windows,
        ["bids"],
        WINDOW_KIND_SQL_TEMPLATE.format("tumble"),
    ),
    "session SQL": (
        query_session_windows,
        ["bids"],
        WINDOW_KIND_SQL_TEMPLATE.format("session"),
    ),
    "local items": (
        sellers.local_items,
        ["persons", "auctions"],
        auctions.LOCAL_ITEMS_SQL,
    ),
    "new users": (sellers.new_users, ["persons", "auctions"], auctions.NEW_USERS_SQL),
    "archive": (
        archive.archive_site,
        ["persons", "auctions", "bids"],
        auctions.ARCHIVED_EVENTS_SQL,
    ),
    "user leaderboard": (
        leaderboards.user_leaderboard,
        ["game_log"],
        games.USER_LEADERBOARD_SQL,
    ),
    "team leaderboard": (
        leaderboards.team_leaderboard,
        ["game_log"],
        games.TEAM_LEADERBOARD_SQL,
    ),
    "clean team scores": (
        spam.clean_team_scores,
        ["game_log"],
        games.CLEAN_TEAM_SCORES_SQL,
    ),
    "session lengths": (
        sessions.session_lengths,
        ["game_log"],
        games.SESSION_LENGTHS_SQL,
    ),
    "hashtags": (edits.complete_hashtags, ["wiki_edits"], wiki.HASHTAG_COMPLETIONS_SQL),
    "status windows": (
        monitoring.status_windows,
        ["ride_messages"],
        rides.STATUS_WINDOWS_SQL,
    ),
    "silence alerts": (
        partial(monitoring.inactivity_alerts, ended=True),
        ["ride_messages"],
        rides.SILENCE_ALERTS_SQL,
    ),
    "ride legs": (
        partial(tracking.ride_legs, ended=True),
        ["ride_messages"],
        rides.RIDE_LEGS_SQL,
    ),
}
# These jobs publish log files and encoded messages, but return a summary and the decoded messages respectively.
CUSTOM_PUBLISH_JOBS = (archive.archive_site, monitoring.status_windows)


def deduplicate_messages(log):
    deduplicated = deduplicate(log, ["message_id"], 10 * MINUTE)
    return deduplicated.shown_as(
        lambda df: df.select("message_id", "arrival_time", "line")
    )


def compute_on_time_and_late_scores(log):
    return leaderboards.scheduled_team_scores(log, on_time_then_every(MINUTE))


def deduplicate_offers(stream):
    deduplicated = deduplicate_by_event_time(
        stream, ["auction", "bidder", "price"], "date_time", 10 * MINUTE, MINUTE
    )
    return deduplicated.shown_as(lambda df: df.drop("extra"))


ORDER_DEPENDENT_CASES = {
    "processing time": (
        panes.processing_time_counts,
        "bids",
        auctions.PROCESSING_TIME_COUNTS_SQL,
    ),
    "count or delay": (
        panes.emit_on_count_or_delay,
        "bids",
        auctions.COUNT_OR_DELAY_PANES_SQL,
    ),
    "lead changes": (leads.lead_changes, "bids", auctions.LEAD_CHANGES_SQL),
    "final sessions": (
        activity.finalized_sessions,
        "bids",
        auctions.FINAL_SESSIONS_SQL,
    ),
    "final turnover": (
        activity.finalized_turnover,
        "bids",
        auctions.FINAL_TURNOVER_SQL,
    ),
    "distinct offers": (deduplicate_offers, "bids", auctions.DISTINCT_OFFERS_SQL),
    "team panes": (
        leaderboards.team_score_panes,
        "game_log",
        games.TEAM_SCORE_PANES_SQL,
    ),
    "on time and late": (
        compute_on_time_and_late_scores,
        "game_log",
        games.ON_TIME_AND_LATE_PANES_SQL,
    ),
    "deduplication": (
        deduplicate_messages,
        "game_log",
        games.DEDUPLICATED_MESSAGES_SQL,
    ),
}


@pytest.fixture(scope="module")
def data_dir(tiny_dir, small_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("crowded"))
    for name in [*SKEWED_INPUT_SQL, *UNMODIFIED_INPUTS]:
        source_dir = (
            tiny_dir if name in ("persons", "auctions", "person_changes") else small_dir
        )
        pq.write_table(
            query_duckdb(SKEWED_INPUT_SQL.get(name, f"FROM {name}"), source_dir),
            table_path(target_dir, name),
        )
    return target_dir


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(BatchTable, "compact_every", 2)


def read(data_dir, name):
    return pq.read_table(table_path(data_dir, name))


def make_publishing_job(job):
    return lambda *args: job(*args[:-1]).publish(args[-1])


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    ORDER_INDEPENDENT_CASES.values(),
    ids=ORDER_INDEPENDENT_CASES,
)
def test_order_independent_jobs_handle_out_of_order_input(
    spark, data_dir, tmp_path, job, tables, sql
):
    batches_per_table = [shuffled(read(data_dir, name)) for name in tables]
    assert_matches_sql(
        run_with_crash(spark, tmp_path, make_publishing_job(job), *batches_per_table),
        sql,
        data_dir,
    )
    if job not in CUSTOM_PUBLISH_JOBS:
        assert_matches_sql(
            read_published(spark, f"{tmp_path}/out/results"), sql, data_dir
        )
    assert_matches_sql(
        job(*[load_table(spark, data_dir, name) for name in tables]).compute(),
        sql,
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "name", "sql"), ORDER_DEPENDENT_CASES.values(), ids=ORDER_DEPENDENT_CASES
)
def test_order_dependent_jobs_handle_split_ties_and_batches_without_valid_rows(
    spark, data_dir, tmp_path, job, name, sql
):
    first_batch, *remaining_batches = cut(append_final_heartbeat(read(data_dir, name)))
    empty_or_invalid_batch = first_batch.slice(0, 0)
    if "score" in sql:
        # Deliberately malformed log line.
        malformed_row = {
            **first_batch.slice(len(first_batch) - 1).to_pylist()[0],
            "line": "broken",
        }
        empty_or_invalid_batch = pa.Table.from_pylist(
            [malformed_row], first_batch.schema
        )
    run_with_crash(
        spark,
        tmp_path,
        make_publishing_job(job),
        [first_batch, empty_or_invalid_batch, *remaining_batches],
    )
    assert_matches_sql(read_published(spark, f"{tmp_path}/out/results"), sql, data_dir)


@pytest.mark.parametrize(
    ("job", "name", "sql"), ORDER_DEPENDENT_CASES.values(), ids=ORDER_DEPENDENT_CASES
)
def test_order_dependent_jobs_handle_hot_keys_in_batch_mode(
    spark, data_dir, hot_keys_split, job, name, sql
):
    assert_matches_sql(job(load_table(spark, data_dir, name)).compute(), sql, data_dir)


def test_batch_prices_fills_batches_and_emits_each_price_once_for_hot_key(
    spark, data_dir, tmp_path, hot_keys_split
):
    batches_df = run_with_crash(
        spark,
        tmp_path,
        make_publishing_job(panes.batch_prices),
        cut(append_final_heartbeat(read(data_dir, "bids"))),
    )
    hourly_sql = "SELECT auction, time_bucket(INTERVAL 1 HOUR, date_time) AS hour, price FROM bids"
    assert_rows_equal(
        batches_df.selectExpr("auction", "window_start", "explode(prices)"),
        collect_rows(query_duckdb(hourly_sql, data_dir)),
    )
    batch_sizes_sql = f"""
        SELECT auction, hour, batch_no, count(*)
        FROM (SELECT *, (row_number() OVER (PARTITION BY auction, hour) - 1) // 100 AS batch_no FROM ({hourly_sql}))
        GROUP BY ALL
    """
    assert_rows_equal(
        batches_df.drop("prices"), collect_rows(query_duckdb(batch_sizes_sql, data_dir))
    )


def test_publishes_every_batch_in_backlog(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "compact_every", None)
    batches = shuffled(read(data_dir, "bids"), 7)
    inbox = Inbox(spark, tmp_path / "inbox", batches[0].schema)
    output = StreamOutput(str(tmp_path / "out"))
    inbox.deliver(*batches)
    bids.bidder_sessions(inbox.stream).publish(output).query.awaitTermination()
    for batch_id in range(7):
        cumulative_df = spark.createDataFrame(
            pa.concat_tables(batches[: batch_id + 1]).drop("extra")
        )
        published_df = UpsertTable(spark, output.path(), ["bidder"]).read(
            through=batch_id
        )
        assert_rows_equal(
            published_df, collect_rows(bids.bidder_sessions(cumulative_df).compute())
        )


def test_appends_word_counts_to_catalog_table(spark, data_dir, tmp_path):
    table = new_temp_table(spark, "counts")
    batches = shuffled(read(data_dir, "wiki_edits"))
    run_with_crash(
        spark, tmp_path, partial(edits.count_comment_words, table=table), batches
    )
    assert_matches_sql(
        spark.table(f"{table.name}_totals"), wiki.COMMENT_WORD_COUNTS_SQL, data_dir
    )


def test_join_and_monitoring_handle_streams_advancing_at_different_rates(
    spark, tiny_dir, tmp_path
):
    persons_table, auctions_table, bids_table = (
        append_final_heartbeat(read(tiny_dir, name))
        for name in ("persons", "auctions", "bids")
    )
    join_job = make_publishing_job(activity.join_auctions_with_bids)
    joined_df = run_with_crash(
        spark, tmp_path / "join", join_job, cut(auctions_table, 2), cut(bids_table, 4)
    )
    assert_matches_sql(joined_df, auctions.AUCTIONS_WITH_BIDS_SQL, tiny_dir)
    reports_df = run_with_crash(
        spark,
        tmp_path,
        live.monitor_site,
        cut(persons_table, 1),
        cut(auctions_table, 2),
        cut(bids_table, 3),
    )
    assert_matches_sql(reports_df, auctions.STREAM_REPORTS_SQL, tiny_dir)
    for name in ("persons", "auctions", "bids"):
        assert_matches_sql(
            read_published(spark, f"{tmp_path}/out/{name}"), f"FROM {name}", tiny_dir
        )


def test_window_summaries(spark, data_dir, tmp_path):
    batches = cut(append_final_heartbeat(read(data_dir, "bids")))
    summaries_df = run_with_crash(
        spark, tmp_path, archive.write_details_then_summaries, batches
    )
    assert_matches_sql(summaries_df, auctions.WINDOW_SUMMARIES_SQL, data_dir)


@pytest.mark.parametrize(
    ("job", "stored", "streamed", "sql"),
    [
        (apply_changes, "persons", "person_changes", accounts.CURRENT_PERSONS_SQL),
        (enrichment.upsert_bid_activity, "auctions", "bids", auctions.BID_ACTIVITY_SQL),
    ],
    ids=["change feed", "upsert"],
)
def test_merges_stream_into_existing_table(
    spark, data_dir, tmp_path, job, stored, streamed, sql
):
    start_job = make_publishing_job(partial(job, load_table(spark, data_dir, stored)))
    assert_matches_sql(
        run_with_crash(spark, tmp_path, start_job, shuffled(read(data_dir, streamed))),
        sql,
        data_dir,
    )
    assert_matches_sql(read_published(spark, f"{tmp_path}/out/results"), sql, data_dir)


def test_redelivered_messages_are_deduplicated(spark, data_dir, tmp_path):
    first_batch, second_batch = cut(
        read(data_dir, "ride_messages").sort_by("msg_offset"), 2
    )
    batches = [first_batch, pa.concat_tables([first_batch.slice(100), second_batch])]
    load_job = partial(
        decoding.load_positions, table=new_temp_table(spark, "positions")
    )
    assert_matches_sql(
        run_with_crash(spark, tmp_path / "load", load_job, batches),
        rides.LOADED_POSITIONS_SQL,
        data_dir,
    )
    audit_df = run_with_crash(
        spark,
        tmp_path / "audit",
        make_publishing_job(monitoring.audit_lateness),
        batches,
    )
    assert_matches_sql(audit_df, rides.LATENESS_AUDIT_SQL, data_dir)
