"""Sessionization of game events by user."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.columns import named
from rillway.functions.numbers import to_wide_decimal
from rillway.functions.times import MICROSECOND, MINUTE, SECOND, micros, shift_time
from rillway.jobs.games.log import parse_scores
from rillway.operators.sessions import (
    CELL_COLUMNS,
    CELL_BOUNDS,
    assign_cells,
    merge_cells,
    sessionize,
)
from rillway.operators.windows import WindowSpec, fixed_windows
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.tables import MergedTable, TableView

_SESSION_LENGTH_AGGREGATES = {
    "sessions": "sum(sessions)",
    "micros": "CAST(sum(micros) AS decimal(28,0))",
    "mean_duration": "try_divide(double(sum(micros)), sum(sessions)) / 1e6",
}
_MEAN_DURATION_PROJECTION = TableView(
    ["window_start", "sessions", "mean_duration"], "sessions > 0"
)


def requested_gap_sessions(
    log: DataFrame, default_gap: timedelta = 10 * SECOND
) -> DataFrame:
    """Sessionize each user's events with a dynamic gap: ``gap_seconds`` if positive, otherwise ``default_gap``."""
    gap_micros = F.col("gap_seconds").cast("long") * micros(SECOND)
    return sessionize(
        parse_scores(log.select("line", "gap_seconds")),
        ["user_name"],
        "event_time",
        F.when(gap_micros > 0, gap_micros).otherwise(micros(default_gap)),
        events=MergeableAggregate("sum", F.lit(1)),
        total_score=MergeableAggregate("sum", "score"),
    )


def session_lengths(
    log: Stream, gap: timedelta = 5 * MINUTE, size: timedelta = 30 * MINUTE
) -> Flow:
    """Compute the count and mean duration in seconds of the sessions that end in each window."""
    events = parse_scores(log.select("line")).select("user_name", "event_time")
    return _SessionLengths(events, gap, fixed_windows(size))


@dataclass(frozen=True)
class _SessionLengths(Flow):
    """Incrementally aggregate session counts and durations per window.

    A late event can extend a session, move it to another window or merge it with the next session. Each batch
    therefore retracts the previous contributions of its users' sessions and adds the updated ones.
    """

    events: DataFrame
    gap: timedelta
    windows: WindowSpec

    def compute(self) -> DataFrame:
        sessions = sessionize(
            self.events, ["user_name"], "event_time", self.gap
        ).withColumn("sign", F.lit(1))
        return _MEAN_DURATION_PROJECTION(
            self._contributions(sessions)
            .groupBy("window_start")
            .agg(*named(**_SESSION_LENGTH_AGGREGATES))
        )

    def publish(self, out: StreamOutput) -> LiveResult:
        spark = self.events.sparkSession
        cells = MergedTable(
            spark, out.path("cells"), ["user_name", *CELL_COLUMNS], CELL_BOUNDS
        )
        lengths = MergedTable(
            spark,
            out.path(),
            ["window_start"],
            _SESSION_LENGTH_AGGREGATES,
            _MEAN_DURATION_PROJECTION,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            cells.add(batch_id, batch_df)
            affected_users = (
                cells.added(batch_id).select("user_name").distinct()
                if cells.has_batches(batch_id - 1)
                else None
            )
            deltas = cells.read(batch_id, among=affected_users).withColumn(
                "sign", F.lit(1)
            )
            if affected_users is not None:
                deltas = deltas.unionByName(
                    cells.before(batch_id, among=affected_users).withColumn(
                        "sign", F.lit(-1)
                    )
                )
            lengths.add(
                batch_id,
                self._contributions(merge_cells(deltas, ["user_name", "sign"])),
            )

        return LiveResult(
            out.each_batch(
                assign_cells(self.events, "event_time", self.gap), process_batch
            ),
            lengths.published,
        )

    def _contributions(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            self.windows.start(shift_time("session_end", -MICROSECOND)).alias(
                "window_start"
            ),
            F.col("sign").alias("sessions"),
            to_wide_decimal(
                F.expr("sign * (unix_micros(session_end) - unix_micros(session_start))")
            ).alias("micros"),
        )
