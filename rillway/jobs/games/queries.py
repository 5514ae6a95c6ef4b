"""Game queries over the ``game_log`` table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.times import DAY, HOUR, MINUTE
from rillway.jobs.games import leaderboards, log, scores, sessions, spam
from rillway.operators.windows import fixed_windows
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import load_table
from rillway.streaming.feeds import ARRIVAL_COLUMN, replay_table, stream_table
from rillway.streaming.output import new_temp_output
from rillway.streaming.panes import WindowingStrategy
from rillway.streaming.repeats import deduplicate
from rillway.streaming.schedules import on_time_then_every, once_after
from rillway.streaming.triggers import AfterCount, AfterDelay, Repeat, at_window_end

GAME_DAY = datetime(2024, 3, 4, tzinfo=UTC)

SCORE_EVENTS_SQL = f"""
SELECT fields[1] AS user_name, fields[2] AS team, try_cast(fields[3] AS BIGINT) AS score,
       epoch_ms(try_cast(fields[4] AS BIGINT)) AT TIME ZONE 'UTC' AS event_time,
       time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, gap_seconds, arrival_time
FROM (SELECT *, string_split(line, ',') AS fields FROM game_log WHERE regexp_matches(line, '{log.SCORE_LINE_PATTERN}'))
"""


def hourly_team_scores(
    spark: SparkSession, data_dir: str, day: datetime = GAME_DAY
) -> DataFrame:
    """Return each team's hourly scores for the given day."""
    lines = load_table(spark, data_dir, "game_log")
    return scores.total_team_scores(
        lines, new_temp_table(spark, "team_scores"), day, day + DAY
    ).rows


HOURLY_TEAM_SCORES_SQL = f"""
SELECT window_start, team, sum(score)::BIGINT AS total_score
FROM ({SCORE_EVENTS_SQL})
WHERE event_time > '2024-03-04 00:00:00+00' AND event_time < '2024-03-05 00:00:00+00'
GROUP BY ALL
"""


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's all-time score at the end of the stream."""
    return leaderboards.user_leaderboard(
        stream_table(spark, data_dir, "game_log")
    ).drain(spark)


USER_LEADERBOARD_SQL = f"""
SELECT user_name, sum(score)::BIGINT AS total_score, count(*) AS events FROM ({SCORE_EVENTS_SQL}) GROUP BY ALL
"""


def team_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team scores at the end of the stream, with two hours of allowed lateness."""
    return leaderboards.team_leaderboard(
        replay_table(spark, data_dir, "game_log", "line")
    ).drain(spark)


TEAM_LEADERBOARD_SQL = f"""
SELECT window_start, team, sum(score)::BIGINT AS total_score,
       count(*) FILTER (arrival_time >= window_start + INTERVAL 1 HOUR) AS late_events
FROM ({SCORE_EVENTS_SQL})
WHERE arrival_time < window_start + INTERVAL 3 HOUR
GROUP BY ALL
"""


def team_score_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly team scores after each ten-minute interval in which events arrive."""
    return leaderboards.team_score_panes(
        replay_table(spark, data_dir, "game_log", "line")
    ).drain(spark)


_PANES_BY_FIRE_TIME_SQL = f"""
WITH panes AS (
    SELECT window_start, team, $fire_time AS fire_time, sum(score)::BIGINT AS pane_score
    FROM ({SCORE_EVENTS_SQL})
    WHERE arrival_time < window_start + INTERVAL 3 HOUR
    GROUP BY ALL
)
SELECT window_start, team, (row_number() OVER in_order - 1)::INT AS pane_index, fire_time,
       CASE sign(epoch(fire_time - window_start) - 3600) WHEN -1 THEN 'EARLY' WHEN 0 THEN 'ON_TIME' ELSE 'LATE' END
           AS timing,
       pane_index = 0 AS is_first, fire_time >= window_start + INTERVAL 3 HOUR AS is_last,
       pane_score, (sum(pane_score) OVER in_order)::BIGINT AS total_score
FROM panes
WINDOW in_order AS (PARTITION BY window_start, team ORDER BY fire_time)
"""

FLAGGED_TEAM_SCORE_PANES_SQL = _PANES_BY_FIRE_TIME_SQL.replace(
    "$fire_time", "time_bucket(INTERVAL 10 MINUTE, arrival_time) + INTERVAL 10 MINUTE"
)
TEAM_SCORE_PANES_SQL = (
    f"SELECT * EXCLUDE (is_first, is_last) FROM ({FLAGGED_TEAM_SCORE_PANES_SQL})"
)


def _run_team_score_panes(
    spark: SparkSession, data_dir: str, strategy: WindowingStrategy
) -> DataFrame:
    stream = replay_table(spark, data_dir, "game_log", "line")
    return leaderboards.write_team_score_panes(
        stream, new_temp_output(spark), strategy
    ).wait()


def on_time_and_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit team scores at the end of each hour, and again after each minute in which late events arrive."""
    stream = replay_table(spark, data_dir, "game_log", "line")
    return leaderboards.scheduled_team_scores(stream, on_time_then_every(MINUTE)).drain(
        spark
    )


ON_TIME_AND_LATE_PANES_SQL = _PANES_BY_FIRE_TIME_SQL.replace(
    "$fire_time",
    "greatest(time_bucket(INTERVAL 1 MINUTE, arrival_time) + INTERVAL 1 MINUTE, window_start + INTERVAL 1 HOUR)",
)


def panes_at_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one score per team and hourly window, once the allowed lateness has elapsed."""
    stream = replay_table(spark, data_dir, "game_log", "line")
    return leaderboards.scheduled_team_scores(stream, once_after(2 * HOUR)).drain(spark)


PANES_AT_EXPIRY_SQL = _PANES_BY_FIRE_TIME_SQL.replace(
    "$fire_time", "window_start + INTERVAL 3 HOUR"
)


def delayed_early_and_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit early, on-time and late panes of hourly team scores.

    Early panes fire five minutes after their first event, and late panes fire after ten.
    """
    trigger = at_window_end(early=AfterDelay(5 * MINUTE), late=AfterDelay(10 * MINUTE))
    return _run_team_score_panes(
        spark,
        data_dir,
        WindowingStrategy(fixed_windows(HOUR), trigger, lateness=2 * HOUR, tick=MINUTE),
    )


def all_time_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each team's all-time score whenever it has at least 25 new events, and when the stream ends."""
    strategy = WindowingStrategy(
        None, Repeat(AfterCount(25)), tick=MINUTE, closing_pane=True
    )
    return _run_team_score_panes(spark, data_dir, strategy).drop("window_start")


def spam_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose hourly score exceeds 2.5 times that hour's mean."""
    return spam.spam_users(load_table(spark, data_dir, "game_log"))


SPAM_USERS_SQL = f"""
SELECT *, avg(total_score) OVER all_users AS mean_score
FROM (SELECT window_start, user_name, sum(score)::BIGINT AS total_score FROM ({SCORE_EVENTS_SQL}) GROUP BY ALL)
WINDOW all_users AS (PARTITION BY window_start)
QUALIFY 2 * total_score * count(*) OVER all_users > 5 * sum(total_score) OVER all_users
"""


def spam_filtered_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly team scores from the stream, excluding each hour's spammers."""
    return spam.clean_team_scores(stream_table(spark, data_dir, "game_log")).drain(
        spark
    )


CLEAN_TEAM_SCORES_SQL = f"""
SELECT window_start, team, sum(score)::BIGINT AS total_score
FROM ({SCORE_EVENTS_SQL}) ANTI JOIN ({SPAM_USERS_SQL}) USING (window_start, user_name)
GROUP BY ALL
"""

_SESSIONS_OF_SPANS_SQL = """
SELECT user_name, min(event_time) AS session_start, max(span_end) AS session_end,
       count(*) AS events, sum(score)::BIGINT AS total_score
FROM (
    SELECT *, count(*) FILTER (covered IS NOT TRUE) OVER (PARTITION BY user_name ORDER BY event_time) AS session
    FROM (
        SELECT *, event_time < max(span_end) OVER (
            PARTITION BY user_name ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM spans
    )
)
GROUP BY user_name, session
"""


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of the play sessions that end in each 30-minute window."""
    return sessions.session_lengths(stream_table(spark, data_dir, "game_log")).drain(
        spark
    )


SESSION_LENGTHS_SQL = f"""
WITH spans AS (SELECT *, event_time + INTERVAL 5 MINUTE AS span_end FROM ({SCORE_EVENTS_SQL}))
SELECT time_bucket(INTERVAL 30 MINUTE, session_end - INTERVAL 1 MICROSECOND) AS window_start, count(*) AS sessions,
       avg(epoch(session_end - session_start)) AS mean_duration
FROM ({_SESSIONS_OF_SPANS_SQL})
GROUP BY ALL
"""


def dynamic_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events using a dynamic, per-event gap."""
    return sessions.requested_gap_sessions(load_table(spark, data_dir, "game_log"))


REQUESTED_GAP_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT *, event_time + to_seconds(if(gap_seconds > 0, gap_seconds, 10)) AS span_end FROM ({SCORE_EVENTS_SQL})
)
{_SESSIONS_OF_SPANS_SQL}
"""


def deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by message id, dropping duplicates that arrive within ten minutes of a retained message."""
    stream = replay_table(spark, data_dir, "game_log", "message_id", "line")
    return (
        deduplicate(stream, ["message_id"], 10 * MINUTE)
        .drain(spark)
        .select("message_id", ARRIVAL_COLUMN, "line")
    )


DEDUPLICATED_MESSAGES_SQL = """
WITH RECURSIVE kept AS (
    SELECT message_id, min(arrival_time) AS arrival_time FROM game_log GROUP BY message_id
    UNION ALL
    SELECT g.message_id, min(g.arrival_time)
    FROM kept k JOIN game_log g ON g.message_id = k.message_id AND g.arrival_time >= k.arrival_time + INTERVAL 10 MINUTE
    GROUP BY g.message_id
)
SELECT DISTINCT message_id, arrival_time, line FROM kept JOIN game_log USING (message_id, arrival_time)
"""


def client_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log message's local timestamp in Python, recording the exception on failure."""
    return log.parse_client_timestamps(load_table(spark, data_dir, "game_log"))
