"""Per-ride position tracking and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate, latest
from rillway.functions.times import MINUTE
from rillway.jobs.rides.decoding import decode
from rillway.operators.ordered import add_running_totals
from rillway.operators.sessions import tag_sessions
from rillway.plans.chunks import materialize_if_large
from rillway.streaming.feeds import HEARTBEAT_COLUMN, Stream, is_heartbeat
from rillway.streaming.flows import Flow
from rillway.streaming.revisions import RevisionFlow, RevisionScope, TimerFlow


def last_positions(messages: DataFrame) -> DataFrame:
    """Return the latest position and its timestamp for each ride."""
    fields = ["ride_id", "latitude", "longitude"]
    positions = decode(messages, *fields).dropna(subset=fields)
    latest_position = latest(
        F.struct("record_time", "latitude", "longitude"), "record_time"
    )
    return (
        positions.groupBy("ride_id")
        .agg(latest_position.alias("last"))
        .select("ride_id", "last.*")
    )


def ride_legs(
    messages: Stream, silence: timedelta = 5 * MINUTE, ended: bool = False
) -> Flow:
    """Sessionize rides into legs, each closed by a drop-off or an inactivity gap of ``silence``.

    Each leg includes its distinct timestamp count and statuses. Messages may arrive out of order, and timestamps are
    exact. Each leg has an end-time timer that every message resets. The leg is published once any ride's event time
    reaches that end time, or immediately if the stream has ``ended``.
    """
    fields = ["ride_id", "ride_status"]
    events = decode(messages, *fields).select(
        *fields, "record_time", is_heartbeat(messages).alias(HEARTBEAT_COLUMN)
    )
    valid_events = events.filter(
        f"{HEARTBEAT_COLUMN} OR (ride_id IS NOT NULL AND ride_status IS NOT NULL)"
    )
    timers = RevisionFlow(
        valid_events,
        lambda df: _sessionize_legs(df, silence),
        RevisionScope(["ride_id"]),
    )
    return TimerFlow(timers, due="ended", clock="record_time", ended=ended)


def _sessionize_legs(events: DataFrame, silence: timedelta) -> DataFrame:
    """Split each ride into trips by the running count of prior drop-offs, then sessionize each trip into legs."""
    # A drop-off belongs to the leg it closes, so it sorts after other events with the same timestamp.
    statuses = materialize_if_large(
        events.distinct().withColumn(
            "drops_off", F.expr("int(ride_status = 'dropoff')")
        )
    )
    trips = add_running_totals(
        statuses,
        ["ride_id"],
        ["record_time", "drops_off"],
        trip=MergeableAggregate("sum", "drops_off", False),
    )
    sessionized = tag_sessions(
        materialize_if_large(trips.fillna({"trip": 0})),
        ["ride_id", "trip"],
        "record_time",
        silence,
    )
    return sessionized.groupBy("ride_id", F.col("session_start").alias("started")).agg(
        F.expr("if(max(drops_off) = 1, max(record_time), max(session_end)) AS ended"),
        F.count_distinct("record_time").alias("instants"),
        F.array_join(F.sort_array(F.collect_set("ride_status")), ",").alias("statuses"),
        F.expr("if(max(drops_off) = 1, 'dropoff', 'silence') AS outcome"),
    )
