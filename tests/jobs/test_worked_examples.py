"""Job tests on small inputs with hand-verifiable results."""

import json
import math

from rillway.jobs.auctions import bids, sales, sellers
from rillway.jobs.games import leaderboards, sessions, spam
from rillway.jobs.rides.decoding import route_messages
from rillway.jobs.text.search import complete_prefixes, compute_tf_idf
from rillway.jobs.weather.monthly import cold_days
from rillway.jobs.wiki.edits import top_edit_sessions
from rillway.sources.catalog import new_temp_table
from tests.comparing import assert_rows_equal, utc
from tests.sessions import table

NOON = 1_709_553_600
BID_SCHEMA = "auction long, bidder long, price long, date_time timestamp"
AUCTION_SCHEMA = "id long, seller long, category long, reserve long, expires timestamp"


def game_log(spark, events):
    """Build a game log DataFrame from (user, score, seconds after noon, session gap) tuples."""
    lines = [
        (f"{user},team,{score},{(NOON + offset) * 1000},", gap)
        for user, score, offset, gap in events
    ]
    return table(spark, "line string, gap_seconds int", lines)


def test_local_items(spark):
    states = ["WA", "CA", "OR", "ID", "ca", "OR ", None]
    persons_df = table(spark, "id long, state string", enumerate(states)).selectExpr(
        "*", "'Ada' name", "'Salem' city"
    )
    auction_rows = [(100 + seller, seller, 10, 0, None) for seller in range(8)] + [
        (200, 1, 11, 0, None)
    ]
    result = sellers.local_items(
        persons_df, table(spark, AUCTION_SCHEMA, auction_rows)
    ).compute()
    assert_rows_equal(
        result.select("auction_id", "state"), [(101, "CA"), (102, "OR"), (103, "ID")]
    )


def test_highest_bids_include_all_ties(spark):
    rows = [
        (4, 3, 2, utc(0)),
        (1, 2, 3, utc(60)),
        (2, 2, 3, utc(119)),
        (2, 2, 4, utc(120)),
        *[(2, 2, 5, utc(121))] * 2,
    ]
    result = bids.highest_bids(table(spark, BID_SCHEMA, rows)).compute()
    assert_rows_equal(result.drop("window_start"), rows[:3] + rows[4:])


def test_winning_bid_meets_reserve_before_expiry_and_ties_go_to_earliest(spark):
    auctions_df = table(
        spark, AUCTION_SCHEMA, [(1, 9, 10, 50, utc(100)), (2, 9, 10, 51, utc(100))]
    )
    bid_rows = [
        (1, 1, 99, utc(100)),
        (1, 2, 50, utc(7)),
        (1, 4, 50, utc(5)),
        (1, 3, 50, utc(5)),
    ]
    bid_rows += [(2, 1, 50, utc(0)), (3, 1, 99, utc(0))]
    assert_rows_equal(
        sales.winning_bids(auctions_df, table(spark, BID_SCHEMA, bid_rows)).compute(),
        [(1, 9, 10, utc(100), 3, 50, utc(5))],
    )


def test_user_totals_and_spammers(spark):
    normal_scores = [("a", 18), ("a", 18), ("a", 14), ("b", 2), ("c", 8), ("d", 5)]
    log_df = game_log(
        spark,
        [
            (user, score, 0, None)
            for user, score in [*normal_scores, ("x", 9000), ("y", 9001)]
        ],
    )
    totals_df = leaderboards.user_leaderboard(log_df).compute().drop("events")
    assert_rows_equal(
        totals_df, [("a", 50), ("b", 2), ("c", 8), ("d", 5), ("x", 9000), ("y", 9001)]
    )
    assert_rows_equal(
        spam.spam_users(log_df),
        [(utc(NOON), "x", 9000, 3011.0), (utc(NOON), "y", 9001, 3011.0)],
    )


def test_dynamic_gap_splits_sessions_that_default_gap_merges(spark):
    events = [(12, 0), (-3, 2), (2, 9), (7, 12)]
    log_df = game_log(
        spark,
        [
            (user, *event, gap)
            for user, gap in (("asks", 5), ("default", -1))
            for event in events
        ],
    )
    relative_sessions = [
        ("asks", 0, 7, 2, 9),
        ("asks", 9, 17, 2, 9),
        ("default", 0, 22, 4, 18),
    ]
    expected = [
        (user, utc(NOON + start), utc(NOON + end), *totals)
        for user, start, end, *totals in relative_sessions
    ]
    assert_rows_equal(sessions.requested_gap_sessions(log_df), expected)


def test_edit_sessions_have_millisecond_precision(spark, tmp_path):
    edits = {
        "a": [0, 0.001, 0.002],
        "b": [0, 0.001, 3.601, 3.602, 7200],
        "c": [3024, "3025", None],
    }
    lines = [
        json.dumps({"contributor_username": user, "timestamp": ts})
        for user, timestamps in edits.items()
        for ts in timestamps
    ]
    (tmp_path / "edits.json").write_text("\n".join(lines))
    result = top_edit_sessions(spark, f"{tmp_path}/edits.json", f"{tmp_path}/top").drop(
        "window_start"
    )
    expected = [
        ("b", 0, 3603.602, 4),
        ("a", 0, 3600.002, 3),
        ("b", 7200, 10800, 1),
        ("c", 3024, 6624, 1),
    ]
    assert_rows_equal(
        result,
        [
            (i + 1, user, utc(start), utc(end), n)
            for i, (user, start, end, n) in enumerate(expected)
        ],
    )


def test_tf_idf_and_prefix_completions(spark, tmp_path):
    docs_df = table(
        spark, "doc_id long, text string", enumerate(["oak oar ash", "oak oar", "Oak"])
    )
    weights = [
        (0, "ash", math.log(3) / 3),
        (0, "oar", math.log(1.5) / 3),
        (1, "oar", math.log(1.5) / 2),
    ]
    assert_rows_equal(
        compute_tf_idf(docs_df, f"{tmp_path}/weights"),
        weights + [(doc_id, "oak", 0.0) for doc_id in range(3)],
    )
    completions_df = complete_prefixes(
        docs_df, f"{tmp_path}/completions", completions=1
    ).filter("prefix LIKE 'o%'")
    assert_rows_equal(
        completions_df.select("prefix", "word"),
        [("o", "oar"), ("oa", "oar"), ("oak", "oak"), ("oar", "oar")],
    )


def test_cold_days_is_empty_when_all_temperatures_are_equal(spark):
    observations_df = table(
        spark,
        "obs_year int, obs_month int, obs_day int, mean_temp double",
        [(2024, 7, 1, 0.1)] * 3,
    )
    assert_rows_equal(cold_days(observations_df, new_temp_table(spark, "cold")), [])


def test_invalid_messages_are_quarantined_with_raw_payload_and_error_type(
    spark, tmp_path
):
    valid_payload = b'{"ride_id":"r","ride_status":"pickup","latitude":1,"longitude":-2.5e0,"passenger_count":3,"more":[]}'
    # Synthetic test data: intentionally malformed payloads.
    invalid_cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"\xc3(", "encoding"),
        (valid_payload + b"}", "syntax"),
        (b"[]", "syntax"),
    ]
    invalid_cases += [
        (valid_payload.replace(b'"r"', b"null"), "missing"),
        (valid_payload.replace(b"ride_id", b"Ride_id"), "missing"),
    ]
    invalid_cases += [
        (valid_payload.replace(b":3", invalid_value), "type")
        for invalid_value in (b':"3"', b":3.0", b":2147483648")
    ]
    payloads = enumerate([valid_payload, *[payload for payload, _ in invalid_cases]])
    messages_df = table(
        spark, "msg_offset long, payload binary", [*payloads, (0, valid_payload)]
    )
    metadata_exprs = [
        "'t' AS topic",
        "0L AS partition_id",
        "timestamp_seconds(0) AS record_time",
    ]
    valid_df, quarantined_df = route_messages(
        messages_df.selectExpr("*", *metadata_exprs), str(tmp_path)
    )
    assert_rows_equal(
        valid_df.select("ride_id", "latitude", "longitude", "passenger_count"),
        [("r", 1.0, -2.5, 3)],
    )
    assert_rows_equal(quarantined_df.select("payload", "error"), invalid_cases)
