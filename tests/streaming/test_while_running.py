"""Tests for the intermediate results that streaming jobs publish before their input ends."""

import pyarrow.parquet as pq
import pytest

from rillway.functions.times import MILLISECOND, SECOND
from rillway.jobs.auctions import activity, archive, enrichment, leads, live, panes
from rillway.jobs.games.leaderboards import team_leaderboard
from rillway.jobs.rides.monitoring import inactivity_alerts
from rillway.jobs.rides.tracking import ride_legs
from rillway.streaming.output import StreamOutput
from rillway.streaming.repeats import deduplicate_by_event_time
from rillway.streaming.statements import run_sql_with_limit
from rillway.streaming.tables import read_published
from rillway.streaming.watermarks import DROPPED_LATE_METRIC
from tests.comparing import assert_rows_equal, utc
from tests.sessions import make_arrow_table, table
from tests.waves import Inbox

BID_SCHEMA = "auction long, bidder long, price long, date_time timestamp, arrival_time timestamp, heartbeat boolean"
MESSAGE_SCHEMA = "payload binary, record_time timestamp, heartbeat boolean"


def bid(price, made, arrived=None, bidder=1):
    return 7, bidder, price, utc(made), utc(made if arrived is None else arrived), None


def make_ride_message(ride_id, record_time, status="enroute"):
    return (
        f'{{"ride_id":"{ride_id}","ride_status":"{status}"}}'.encode(),
        utc(record_time),
        None,
    )


def heartbeat(arrival_time):
    return None, None, None, None, utc(arrival_time), True


@pytest.fixture
def running(spark, tmp_path):
    """Yield a factory that starts a streaming job and returns a function to send rows and wait for their processing."""
    started_jobs = []

    def start_job(schema, publish):
        inbox = Inbox(spark, tmp_path / "inbox", make_arrow_table(schema, []).schema)
        job = publish(
            inbox.stream, StreamOutput(str(tmp_path / "out"), every=100 * MILLISECOND)
        )
        started_jobs.append(job)

        def send(*rows):
            inbox.deliver(make_arrow_table(schema, rows))
            # processAllAvailable() can return early if a directory listing started before the file was delivered.
            while (
                sum(progress.numInputRows > 0 for progress in job.query.recentProgress)
                < inbox.delivered
            ):
                job.query.processAllAvailable()
            return job

        return send

    yield start_job
    for job in started_jobs:
        job.query.stop()


def test_lead_change_is_emitted_once_no_earlier_bid_can_arrive(running):
    send = running(
        BID_SCHEMA, lambda bids, output: leads.lead_changes(bids).publish(output)
    )
    assert_rows_equal(
        send(bid(10, made=0), bid(20, made=100), heartbeat(460)).read().select("price"),
        [(10,)],
    )
    result = send(
        bid(30, made=100, arrived=460, bidder=2),
        bid(99, made=99, arrived=460),
        heartbeat(461),
    ).read()
    assert_rows_equal(
        result.select("price", "previous_price", "bidders_seen"),
        [(10, None, 1), (30, 10, 2)],
    )


def test_pane_is_emitted_on_count_or_delay(running):
    send = running(
        BID_SCHEMA,
        lambda bids, output: panes.emit_on_count_or_delay(bids, max_bids=2).publish(
            output
        ),
    )
    assert_rows_equal(
        send(bid(1, 0), bid(2, 1), bid(9, 2)).read(), [(7, 0, utc(0), 2, 2)]
    )
    result = send(bid(3, 2), bid(4, 2), heartbeat(62)).read()
    assert_rows_equal(
        result, [(7, 0, utc(0), 2, 2), (7, 1, utc(2), 2, 4), (7, 2, utc(2), 1, 9)]
    )


def test_summary_is_written_after_details_when_window_closes(spark, running, tmp_path):
    send = running(BID_SCHEMA, archive.write_details_then_summaries)
    assert_rows_equal(send(bid(1, 0), bid(2, 10, arrived=5399)).read(), [])
    assert read_published(spark, f"{tmp_path}/out/details").count() == 2
    assert_rows_equal(send(bid(4, 20, arrived=5400)).read(), [(utc(0), 2, 3)])


def test_team_leaderboard_updates_early_totals_and_counts_dropped_late_events(
    spark, running, tmp_path
):
    window_start = 1_709_510_400

    def make_event(score, arrival_offset, team="red"):
        return f"ada,{team},{score},{window_start}000,", utc(
            window_start + arrival_offset
        )

    send = running(
        "line string, arrival_time timestamp",
        lambda log, output: team_leaderboard(log).publish(output),
    )
    assert_rows_equal(send(make_event(1, 5)).read(), [(utc(window_start), "red", 1, 0)])
    job = send(
        make_event(2, 3600), make_event(4, 3 * 3600), make_event(8, 3 * 3600, "blue")
    )
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/results"),
        [(utc(window_start), "red", 3, 1)],
    )
    assert job.counters()[DROPPED_LATE_METRIC] == 2


def test_inactivity_alert_fires_on_timeout_and_is_retracted_by_late_message(running):
    send = running(
        MESSAGE_SCHEMA, lambda rides, output: inactivity_alerts(rides).publish(output)
    )
    assert_rows_equal(
        send(make_ride_message("a", 0), make_ride_message("b", 299)).read(), []
    )
    assert_rows_equal(
        send(make_ride_message("b", 300, "dropoff")).read(), [("a", utc(0), utc(300))]
    )
    assert_rows_equal(send(make_ride_message("a", 200, "dropoff")).read(), [])


def test_ride_leg_ends_after_exactly_five_inactive_minutes_or_on_dropoff(running):
    send = running(
        MESSAGE_SCHEMA, lambda rides, output: ride_legs(rides).publish(output)
    )
    legs_df = send(
        make_ride_message("a", 300.1),
        make_ride_message("b", 0),
        make_ride_message("b", 300, "dropoff"),
        make_ride_message("a", 0.9, "pickup"),
    ).read()
    expected = [
        ("b", utc(0), utc(300), 1, "enroute", "silence"),
        ("b", utc(300), utc(300), 1, "dropoff", "dropoff"),
    ]
    assert_rows_equal(legs_df, expected)
    expected.append(("a", utc(0.9), utc(600.1), 2, "enroute,pickup", "silence"))
    assert_rows_equal(send((None, utc(600.1), True)).read(), expected)


def test_late_bid_counts_only_in_open_windows(running):
    send = running(
        BID_SCHEMA,
        lambda bids, output: activity.finalized_turnover(bids).publish(output),
    )
    job = send(bid(1, made=301, arrived=1199), bid(2, made=301, arrived=1200))
    assert_rows_equal(job.read(), [(7, utc(0), utc(600), 1, 1)])
    assert_rows_equal(
        send(heartbeat(1500)).read(),
        [(7, utc(0), utc(600), 1, 1), (7, utc(300), utc(900), 2, 3)],
    )
    assert job.counters()[DROPPED_LATE_METRIC] == 1


def test_adjacent_sql_sessions_stay_separate_until_late_bid_merges_them(running):
    send = running(
        BID_SCHEMA,
        lambda bids, output: live.query_bid_windows(
            bids, live.BIDS_PER_SESSION
        ).publish(output),
    )
    assert_rows_equal(
        send(bid(1, 0), bid(2, 300)).read(),
        [(7, utc(0), utc(300), 1, 1), (7, utc(300), utc(600), 1, 2)],
    )
    assert_rows_equal(
        send(bid(9, made=150, arrived=9000)).read(), [(7, utc(0), utc(600), 3, 9)]
    )


def test_sql_session_update_uses_single_lookup_with_nulls_and_duplicates(
    hot_keys_split, running, scans
):
    send = running(
        BID_SCHEMA,
        lambda bids, output: live.query_bid_windows(
            bids, live.BIDS_PER_SESSION
        ).publish(output),
    )
    null_auction_bid = (None, *bid(None, 0)[1:])
    null_time_bid = (7, 1, 99, None, utc(0), None)
    send(bid(1, 0), (8, *bid(5, 0)[1:]), null_auction_bid)
    scans.clear()
    job = send(bid(2, 100), bid(2, 100), null_auction_bid, null_time_bid)
    # One scan finds the auctions in the batch, and the other reads their bids.
    assert sum("/totals/" in scan.location for scan in scans) == 2
    expected = [
        (7, utc(0), utc(400), 3, 2),
        (8, utc(0), utc(300), 1, 5),
        (None, utc(0), utc(300), 2, None),
    ]
    assert_rows_equal(job.read(), expected)


def test_hopping_sql_windows_support_any_aggregate_and_reject_multiple_window_specs(
    spark,
):
    bids = table(spark, BID_SCHEMA, [bid(1, 0), bid(1, 70), bid(2, 70)])
    hop_args = "(date_time, INTERVAL 1 MINUTE, INTERVAL 2 MINUTE)"
    sql = f"SELECT hop_start{hop_args} AS window_start, count(DISTINCT price) FROM bids GROUP BY hop{hop_args}"
    assert_rows_equal(
        live.query_bid_windows(bids, sql, keys=[]).compute(),
        [(utc(-60), 1), (utc(0), 2), (utc(60), 2)],
    )
    with pytest.raises(ValueError, match="exactly one"):
        live.query_bid_windows(bids, sql.replace("2 MINUTE", "3 MINUTE", 1))


def test_limit_applies_across_batches_and_waits_for_arrival_time_ties(running):
    sql = "SELECT price, arrival_time FROM bids WHERE price > 0 LIMIT 3"
    send = running(
        BID_SCHEMA,
        lambda bids, output: run_sql_with_limit(bids, "bids", sql, ["price"]).publish(
            output
        ),
    )
    assert_rows_equal(
        send(bid(8, 1), bid(0, 1), bid(7, 2), bid(6, 2)).read(), [(8, utc(1))]
    )
    assert_rows_equal(
        send(bid(5, 2), bid(1, 3), heartbeat(4)).read(),
        [(8, utc(1)), (5, utc(2)), (6, utc(2))],
    )


def test_event_time_deduplication_reemits_expired_keys_and_evicts_state(
    spark, running, tmp_path
):
    def publish(bids, output):
        return deduplicate_by_event_time(
            bids, ["price"], "date_time", 10 * SECOND, SECOND
        ).publish(output)

    send = running(BID_SCHEMA, publish)
    # The bids with prices 2 and 3 advance the watermark to 109 and then to 110, ten seconds past the first offer.
    send(bid(1, 104, 1), bid(1, 100, 1), bid(2, 110, 2), bid(1, 50, 3), bid(3, 111, 4))
    deduplicated_df = send(
        bid(1, 60, 4), bid(1, 70, 5), bid(1, 105, 6), bid(1, 105, 7), heartbeat(8)
    ).read()
    assert_rows_equal(
        deduplicated_df.filter("price = 1").selectExpr("unix_seconds(date_time)"),
        [(100,), (70,), (105,)],
    )
    send(bid(4, 500, 9), heartbeat(10))
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/out/state")
        .filter("_status = 'remembered'")
        .select("price"),
        [(4,)],
    )


def test_enrichment_picks_up_account_changes_without_restart(running, tmp_path):
    def publish_change(seq, state, change_time):
        schema = "change_seq long, person_id long, after_row struct<state: string>, change_time timestamp"
        pq.write_table(
            make_arrow_table(schema, [(seq, 1, state and (state,), utc(change_time))]),
            changes_dir / f"{seq}.parquet",
        )

    persons_path = tmp_path / "persons.parquet"
    changes_dir = tmp_path / "changes"
    pq.write_table(make_arrow_table("id long, state string", [(1, "OR")]), persons_path)
    changes_dir.mkdir()
    publish_change(1, "ID", change_time=3600)
    paths = str(persons_path), str(changes_dir)
    send = running(
        BID_SCHEMA,
        lambda bids, output: enrichment.with_current_accounts(bids, *paths).publish(
            output
        ),
    )
    assert_rows_equal(send(bid(1, 3700)).read(), [(utc(3600), 1, 1, True, "OR")])
    publish_change(2, None, change_time=3800)
    assert_rows_equal(
        send(bid(1, 7200)).read(),
        [(utc(3600), 1, 1, True, "OR"), (utc(7200), 1, 1, False, None)],
    )
