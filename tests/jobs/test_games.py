"""Tests for game jobs: parse error handling, and window panes compared with a Python reference implementation."""

from datetime import timedelta
from itertools import groupby

import pytest

from rillway.jobs.games import leaderboards, log, queries, scores
from rillway.operators.windows import fixed_windows
from rillway.sources.catalog import new_temp_table
from rillway.streaming.feeds import replay_table
from rillway.streaming.output import new_temp_output
from rillway.streaming.panes import WindowingStrategy
from rillway.streaming.triggers import AfterCount, Never, Repeat, at_window_end
from rillway.streaming.watermarks import DROPPED_LATE_METRIC
from tests.comparing import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    utc,
)
from tests.sessions import table

HOUR_START_SECONDS = 1_709_510_400
# Synthetic test data: the last four lines are intentionally malformed.
LINES = [
    f"ada,red,5,{HOUR_START_SECONDS}000,x",
    f"ada,blue,-2,{HOUR_START_SECONDS}001,2024-03-03 16:00:00.001",
    f" ada,red,1,{HOUR_START_SECONDS + 3600}000,",
]
LINES += [
    "",
    "ada,red",
    f"ada,red,n/a,{HOUR_START_SECONDS}000,x",
    f",red,1,{HOUR_START_SECONDS}000,x",
]


def test_user_scores_from_files_count_parse_errors(spark, tmp_path):
    (tmp_path / "log.txt").write_text("\n".join(LINES))
    result = scores.total_user_scores(spark, f"{tmp_path}/log.txt", f"{tmp_path}/out")
    assert_rows_equal(result.rows, [("ada", 3), (" ada", 1)])
    assert result.metrics == {"parse_errors": 4}


def test_team_scores_exclude_both_range_bounds(spark):
    lines_df = table(spark, "line string", [(line,) for line in [*LINES, None]])
    result = scores.total_team_scores(
        lines_df,
        new_temp_table(spark, "teams"),
        utc(HOUR_START_SECONDS),
        utc(HOUR_START_SECONDS + 3600),
    )
    assert (collect_rows(result.rows), result.metrics) == (
        [(utc(HOUR_START_SECONDS), "blue", -2)],
        {"parse_errors": 5},
    )


def test_rerun_overwrites_only_scores_in_its_range(spark):
    lines_df = table(spark, "line string", [(line,) for line in LINES])
    teams_table = new_temp_table(spark, "teams")
    scores.total_team_scores(
        lines_df,
        teams_table,
        utc(HOUR_START_SECONDS + 1),
        utc(HOUR_START_SECONDS + 7200),
    )
    for _ in range(2):
        # Simulate a new session in which the table is not registered in the catalog.
        spark.sql(f"DROP TABLE {teams_table.name}")
        result = scores.total_team_scores(
            lines_df,
            teams_table,
            utc(HOUR_START_SECONDS),
            utc(HOUR_START_SECONDS + 3600),
        )
        assert_rows_equal(
            result.rows,
            [
                (utc(HOUR_START_SECONDS), "blue", -2),
                (utc(HOUR_START_SECONDS + 3600), "red", 1),
            ],
        )


def test_every_message_has_client_timestamp_or_error(spark):
    parsed_df = log.parse_client_timestamps(
        table(spark, "message_id long, line string", enumerate([*LINES, None]))
    )
    assert_rows_equal(
        parsed_df.filter("error IS NULL").selectExpr("string(local_time)"),
        [("2024-03-03 16:00:00.001",)],
    )
    assert parsed_df.filter("error IS NOT NULL AND local_time IS NULL").count() == len(
        LINES
    )


@pytest.mark.parametrize(
    ("trigger", "minutes_per_tick", "sql"),
    [
        (Repeat(AfterCount(1)), 10, queries.FLAGGED_TEAM_SCORE_PANES_SQL),
        (at_window_end(), 1, queries.ON_TIME_AND_LATE_PANES_SQL),
        (Never(), 10, queries.PANES_AT_EXPIRY_SQL),
    ],
    ids=["every slot", "on time and late", "at expiry"],
)
def test_generic_triggers_match_sql_firing_schedules(
    spark, tiny_dir, trigger, minutes_per_tick, sql
):
    strategy = WindowingStrategy(
        fixed_windows(timedelta(hours=1)),
        trigger,
        timedelta(hours=2),
        tick=timedelta(minutes=minutes_per_tick),
    )
    stream = leaderboards.write_team_score_panes(
        replay_table(spark, tiny_dir, "game_log", "line"),
        new_temp_output(spark),
        strategy,
    )
    assert_matches_sql(stream.wait(), sql, tiny_dir)
    dropped_late_sql = f"FROM ({queries.SCORE_EVENTS_SQL}) WHERE arrival_time >= window_start + INTERVAL 3 HOUR"
    assert (
        stream.counters()[DROPPED_LATE_METRIC]
        == query_duckdb(dropped_late_sql, tiny_dir).num_rows
        > 0
    )


def get_arrivals_per_minute(data_dir, *keys, condition="true"):
    """Map each key to a list of (minute end, event count, total score), one for each minute in which events arrived."""
    sql = f"""
        SELECT {", ".join(keys)}, time_bucket(INTERVAL 1 MINUTE, arrival_time) + INTERVAL 1 MINUTE, count(*),
               sum(score)::BIGINT
        FROM ({queries.SCORE_EVENTS_SQL}) WHERE {condition} GROUP BY ALL ORDER BY ALL
    """
    by_key = groupby(collect_rows(query_duckdb(sql, data_dir)), lambda row: row[:-3])
    return {key: [row[-3:] for row in group] for key, group in by_key}


def test_delayed_early_and_late_panes(spark, tiny_dir):
    expected = []
    within_allowed_lateness = "arrival_time < window_start + INTERVAL 3 HOUR"
    for (start, team), arrivals in get_arrivals_per_minute(
        tiny_dir, "window_start", "team", condition=within_allowed_lateness
    ).items():
        end, panes = start + timedelta(hours=1), {}
        for minute, _, score in arrivals:
            if not panes or minute > max(panes):
                delay, deadline = (
                    (5, end) if minute <= end else (10, end + timedelta(hours=2))
                )
                panes[min(minute + timedelta(minutes=delay), deadline)] = 0
            panes[max(panes)] += score
        if min(panes) < end:
            panes.setdefault(end, 0)
        for index, (fire_time, score) in enumerate(sorted(panes.items())):
            expected.append(
                (
                    start,
                    team,
                    index,
                    fire_time,
                    index == 0,
                    fire_time == end + timedelta(hours=2),
                    score,
                )
            )
    assert_rows_equal(
        queries.delayed_early_and_late_panes(spark, tiny_dir).drop(
            "timing", "total_score"
        ),
        expected,
    )


def test_all_time_panes(spark, tiny_dir):
    expected = []
    for (team,), arrivals in get_arrivals_per_minute(tiny_dir, "team").items():
        pending_count, total, totals = 0, 0, []
        for minute, event_count, score in arrivals:
            pending_count, total = pending_count + event_count, total + score
            if pending_count >= 25:
                pending_count = 0
                totals.append((minute, total))
        expected += [
            (team, index, fire_time, fire_time is None, score)
            for index, (fire_time, score) in enumerate([*totals, (None, total)])
        ]
    panes_df = queries.all_time_panes(spark, tiny_dir)
    assert_rows_equal(
        panes_df.select("team", "pane_index", "fire_time", "is_last", "total_score"),
        expected,
    )
