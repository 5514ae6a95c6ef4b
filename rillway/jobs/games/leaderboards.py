"""Streaming user and team leaderboards."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import HOUR, MINUTE
from rillway.jobs.games.log import parse_scores, try_parse_scores
from rillway.operators.windows import fixed_windows
from rillway.streaming.feeds import (
    ARRIVAL_COLUMN,
    ArrivalOrderedStream,
    Stream,
    drop_heartbeats,
)
from rillway.streaming.flows import Flow, MergeFlow, UpsertFlow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.panes import WindowingStrategy, fire_panes
from rillway.streaming.schedules import every, emit_scheduled_panes
from rillway.streaming.sinks import append_to_files
from rillway.streaming.tables import TableView
from rillway.streaming.watermarks import DROPPED_LATE_METRIC, is_expired


def user_leaderboard(log: Stream) -> Flow:
    """Compute each user's all-time score and event count."""
    per_user = parse_scores(drop_heartbeats(log)).groupBy("user_name")
    return UpsertFlow(
        per_user.agg(F.sum("score").alias("total_score"), F.count("*").alias("events")),
        ["user_name"],
    )


def team_leaderboard(
    log: Stream, size: timedelta = HOUR, lateness: timedelta = 2 * HOUR
) -> Flow:
    """Publish running team scores per window, updating them for late events within the allowed ``lateness``.

    Later events are dropped and counted in ``dropped_as_late``. Totals are merged in the output table instead of
    Spark's state store, where one client with a clock far ahead could advance the watermark past every open window.
    """
    windows = fixed_windows(size)
    window_end = windows.end("event_time")
    is_late = F.col(ARRIVAL_COLUMN) >= window_end
    is_dropped = is_expired(window_end, lateness)
    measures = {
        "total_score": F.when(~is_dropped, F.col("score")),
        "late_events": (is_late & ~is_dropped).cast("long"),
        "dropped_events": is_dropped.cast("long"),
    }
    scores = parse_scores(drop_heartbeats(log)).withColumn(
        "window_start", windows.start("event_time")
    )
    return MergeFlow(
        scores.withColumns(measures),
        keys=["window_start", "team"],
        merge={name: f"sum({name})" for name in measures},
        shown=TableView(
            ["window_start", "team", "total_score", "late_events"],
            "total_score IS NOT NULL",
        ),
        counters={DROPPED_LATE_METRIC: "sum(dropped_events)"},
    )


def team_score_panes(
    log: ArrivalOrderedStream,
    size: timedelta = HOUR,
    slot: timedelta = 10 * MINUTE,
    lateness: timedelta = 2 * HOUR,
) -> Flow:
    """Append each team's early, on-time and late panes per window, with incremental scores and running totals."""
    panes = scheduled_team_scores(log, every(slot), size, lateness)
    return panes.shown_as(lambda df: df.drop("is_first", "is_last"))


def scheduled_team_scores(
    log: ArrivalOrderedStream,
    fire_time: Column,
    size: timedelta = HOUR,
    lateness: timedelta = 2 * HOUR,
) -> Flow:
    """Emit team score panes on the schedule defined by ``fire_time``."""
    # Keep malformed lines in the stream, since their arrival times also advance the clock.
    events = try_parse_scores(log).drop("user_name")
    score_sum = MergeableAggregate("sum", "score")
    panes = emit_scheduled_panes(
        events,
        ["team"],
        "event_time",
        fixed_windows(size),
        fire_time,
        lateness,
        score=score_sum,
    )
    return panes.shown_as(lambda df: df.drop("window_end"))


def write_team_score_panes(
    log: ArrivalOrderedStream, out: StreamOutput, strategy: WindowingStrategy
) -> LiveResult:
    """Append team score panes to files using the given windowing strategy."""
    panes = fire_panes(
        parse_scores(log),
        ["team"],
        "event_time",
        strategy,
        score=MergeableAggregate("sum", "score"),
    )
    pane_columns = [
        "window_start",
        "team",
        "pane_index",
        "fire_time",
        "timing",
        "is_first",
        "is_last",
    ]
    return append_to_files(
        panes.select(*pane_columns, "pane_score", "total_score").fillna(
            {"pane_score": 0}
        ),
        out,
    )
