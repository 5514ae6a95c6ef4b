"""Message stream monitoring: user-defined windowed SQL aggregations, inactivity alerts and late data audits."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Annotated

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import MINUTE, SECOND, floor_time, shift_time
from rillway.jobs.rides.decoding import decode
from rillway.operators.ordered import add_running_totals
from rillway.operators.sql import run_sql
from rillway.operators.windows import assign_windows, fixed_windows
from rillway.plans.sizing import broadcast_if_small
from rillway.sources.messages import MESSAGE_ID_COLUMNS, to_json_payload
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.delivery import DeduplicatedMessageFlow
from rillway.streaming.feeds import HEARTBEAT_COLUMN, StreamInput, Stream, is_heartbeat
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.revisions import RevisionFlow, Reviser, RevisionScope, TimerFlow
from rillway.streaming.tables import BatchTable

STATUS_TOTALS = """
SELECT window_start, window_end, ride_status, count(*) AS num_rides, sum(passenger_count) AS total_passengers
FROM rides
WHERE ride_status <> 'enroute'
GROUP BY window_start, window_end, ride_status
"""
_LATENESS_STATUSES = ("on_time", "late", "dropped")


def status_windows(
    messages: Stream, sql: str = STATUS_TOTALS, size: timedelta = 15 * SECOND
) -> Flow:
    """Run a user-defined aggregation per window and publish each result as a JSON message with RFC 3339 window bounds.

    The SQL reads deduplicated messages from ``rides(window_start, window_end, ride_status, passenger_count)`` and must
    group by at least ``window_start``. All batch SQL features are supported: a window is recomputed when it receives
    new messages, and the new results replace the old ones. The job returns the published messages, decoded.
    """
    fields = ["ride_status", "passenger_count"]
    columns = ["window_start", "window_end", *fields]
    rides = (
        assign_windows(decode(messages, *fields), "record_time", fixed_windows(size))
        .select(*columns, *MESSAGE_ID_COLUMNS)
        .dropna()
    )

    def aggregate_to_messages(stored_rides: DataFrame) -> DataFrame:
        return run_sql(sql, {"rides": stored_rides}).select(
            "window_start", to_json_payload("*").alias("payload")
        )

    empty_rides = messages.sparkSession.createDataFrame(
        [], rides.select(*columns).schema
    )
    decoded = F.from_json(
        F.col("payload").cast("string"), run_sql(sql, {"rides": empty_rides}).schema
    ).alias("result")
    report_flow = _WindowReports(DeduplicatedMessageFlow(rides), aggregate_to_messages)
    return report_flow.shown_as(
        lambda published: published.select(decoded).select("result.*")
    )


@dataclass(frozen=True)
class _WindowReports(Flow):
    """Appends deduplicated messages to a table sorted by window and recomputes the windows each micro-batch affects."""

    messages: DeduplicatedMessageFlow
    report: Transform

    def compute(self) -> DataFrame:
        return self.report(self.messages.compute().drop(*MESSAGE_ID_COLUMNS))

    def publish(self, out: StreamOutput) -> LiveResult:
        rides_table = BatchTable(
            self.messages.messages.sparkSession,
            out.path("rides"),
            sorted_by="window_start",
        )
        reviser = Reviser(
            rides_table, self.report, RevisionScope(["window_start"]), out.path()
        )
        query = self.messages.start(
            out,
            lambda batch, new_messages: reviser.add(
                batch, new_messages.drop(*MESSAGE_ID_COLUMNS)
            ),
        )
        return LiveResult(query, reviser.results.read)


def inactivity_alerts(
    messages: Stream, silence: timedelta = 5 * MINUTE, ended: bool = False
) -> Flow:
    """Alert when a ride is inactive for ``silence``, using a timer that each message resets and a drop-off clears.

    Timers are persisted across restarts. A timer fires once any ride's event time reaches its deadline, or immediately
    if the stream has ``ended``. A late message can still retract an alert.
    """
    # Bucket by the timeout duration: only the last message in a bucket can time out, as the others are followed sooner.
    activity = (
        decode(messages, "ride_id", "ride_status")
        .filter(F.isnotnull("ride_id") | is_heartbeat(messages))
        .select(
            is_heartbeat(messages).alias(HEARTBEAT_COLUMN),
            "ride_id",
            floor_time("record_time", silence).alias("period"),
            F.col("record_time").alias("first_seen"),
            F.col("record_time").alias("last_seen"),
            F.expr("if(ride_status = 'dropoff', record_time, NULL) AS last_dropoff"),
        )
    )

    def compute_timers(periods: DataFrame) -> DataFrame:
        deadline = shift_time("last_seen", silence)
        is_reset = (
            F.lead("first_seen").over(Window.partitionBy("ride_id").orderBy("period"))
            < deadline
        )
        timers = periods.withColumns({"alert_time": deadline, "reset": is_reset})
        active_timers = timers.filter(
            "reset IS NOT TRUE AND NOT last_dropoff <=> last_seen"
        )
        return active_timers.select("ride_id", "last_seen", "alert_time")

    aggregations = {
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
        "last_dropoff": "max(last_dropoff)",
    }
    pending_timers = RevisionFlow(
        activity,
        compute_timers,
        RevisionScope(["ride_id"]),
        ["ride_id", "period"],
        aggregations,
    )
    return TimerFlow(pending_timers, due="alert_time", clock="last_seen", ended=ended)


def audit_lateness(
    messages: Annotated[DataFrame, StreamInput("msg_offset")],
    delay: timedelta = MINUTE,
    size: timedelta = MINUTE,
    lateness: timedelta = 30 * MINUTE,
) -> Flow:
    """Track a watermark per broker partition and count on-time, late and dropped messages.

    The watermark is the maximum record time at earlier offsets, minus ``delay``. The state is one row per partition.
    """
    partition_keys = ["topic", "partition_id"]

    def update_state(context: MicroBatchContext) -> DataFrame:
        batch_df = context.rows.select(*MESSAGE_ID_COLUMNS, "record_time")
        if context.state is not None:
            last_offsets = broadcast_if_small(
                context.state.selectExpr(*partition_keys, "msg_offset AS reached")
            )
            new_messages = batch_df.join(last_offsets, partition_keys, "left").filter(
                "reached IS NULL OR msg_offset > reached"
            )
            batch_df = new_messages.drop("reached")
        # Each partition's state row sorts first and summarizes all previously processed messages.
        batch_df = context.with_carried(
            batch_df.withColumns(
                dict.fromkeys(_LATENESS_STATUSES, F.lit(None).cast("long"))
            )
        )
        running_max_df = add_running_totals(
            batch_df,
            partition_keys,
            ["msg_offset"],
            newest=MergeableAggregate("max", "record_time", with_own_row=False),
            previous_offset=MergeableAggregate("max", "msg_offset", with_own_row=False),
        ).filter("msg_offset IS DISTINCT FROM previous_offset")
        watermark = shift_time("newest", -delay)
        window_end = fixed_windows(size).end("record_time")
        status = F.when(watermark >= shift_time(window_end, lateness), "dropped").when(
            watermark >= window_end, "late"
        )
        counts = {
            name: F.coalesce(name, (status.otherwise("on_time") == name).cast("long"))
            for name in _LATENESS_STATUSES
        }
        return running_max_df.groupBy(*partition_keys).agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max("record_time").alias("record_time"),
            *[F.sum(count).alias(name) for name, count in counts.items()],
        )

    final_watermark = shift_time("record_time", -delay).alias("final_watermark")
    return Stepped(
        messages,
        update_state,
        lambda state: state.select(
            *partition_keys, *_LATENESS_STATUSES, final_watermark
        ),
        appends=False,
    )
