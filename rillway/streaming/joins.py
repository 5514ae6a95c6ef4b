"""Stream-stream joins where either side may arrive first. Each row is stored once rather than rewritten per batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillway.functions.columns import named
from rillway.functions.times import shift_time
from rillway.operators.joins import tagged_union
from rillway.operators.windows import WindowRule
from rillway.plans.lineage import cached, materialize
from rillway.plans.skew import skew_join
from rillway.streaming.feeds import ARRIVAL_COLUMN, HEARTBEAT_COLUMN, is_heartbeat
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.progress import ProgressLog
from rillway.streaming.tables import BatchTable, PendingRowsTable

JoinKind = Literal["inner", "left", "right", "full"]


@dataclass(frozen=True)
class ManyToOneJoin(Flow):
    """Joins each row of ``many`` to the unique row of ``one`` with the same join keys, as soon as both have arrived.

    Without a time bound, Spark's stream-stream join would keep both sides in state indefinitely and process a hot
    key in a single task. Instead, ``one`` is stored in a lookup table and unmatched rows of ``many`` in a second table.
    Each batch looks up only its own keys in both. ``finish`` is applied to the joined rows before they are appended.
    """

    many: DataFrame
    one: DataFrame
    keys: Sequence[str]
    finish: Transform

    def compute(self) -> DataFrame:
        return self.finish(skew_join(self.many, self.one, self.keys))

    def publish(self, output: StreamOutput) -> LiveResult:
        results_table = BatchTable(self.many.sparkSession, output.path())
        return LiveResult(self.start(output, results_table.add), results_table.read)

    def start(
        self, output: StreamOutput, sink: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        """Pass each batch's ID and the output of ``finish`` to ``sink``, which must be idempotent per batch ID."""
        spark = self.many.sparkSession
        join_keys = list(self.keys)
        lookup_table, unmatched_table = (
            BatchTable(spark, output.path(name), sorted_by=join_keys[0])
            for name in ("partners", "early")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            lookup_table.add(
                batch_id, batch_df.filter("one IS NOT NULL").select("one.*")
            )
            many_df = (
                batch_df.filter("many IS NOT NULL")
                .select("many.*")
                .dropna(subset=join_keys)
            )
            lookup_df = new_lookup_df = lookup_table.added(batch_id)
            if lookup_table.has_batches(batch_id - 1):
                lookup_df = materialize(
                    lookup_table.read(
                        batch_id, among=many_df.select(*join_keys).distinct()
                    )
                )
            with cached(
                skew_join(
                    many_df,
                    lookup_df.withColumn("_found", F.lit(True)),
                    join_keys,
                    "left",
                )
            ) as joined_df:
                matched_df = joined_df.filter("_found").drop("_found")
                if (
                    buffered_df := unmatched_table.before(
                        batch_id, among=new_lookup_df.select(*join_keys)
                    )
                ) is not None:
                    matched_df = matched_df.unionByName(
                        skew_join(materialize(buffered_df), new_lookup_df, join_keys)
                    )
                sink(batch_id, self.finish(matched_df))
                unmatched_table.add(
                    batch_id,
                    joined_df.filter("_found IS NULL").select(*many_df.columns),
                )

        return output.each_batch(
            tagged_union(many=self.many, one=self.one), process_batch
        )


@dataclass(frozen=True)
class WindowedStream:
    """An arrival-ordered stream whose rows are assigned to ``windows`` by the event-time column ``time``."""

    rows: DataFrame
    time: str
    windows: WindowRule


@dataclass(frozen=True)
class WindowJoin(Flow):
    """Joins two streams on ``keys`` and window, emitting the result when the window closes.

    A window closes when both streams have advanced ``delay`` past its end. Its rows are then joined once, tolerating
    any key skew in ``right``, and evicted. Late rows are dropped and counted in ``dropped_left`` or
    ``dropped_right``. ``how`` is the join type. ``finish`` receives ``window_start``, the join keys and the
    structs ``left`` and ``right``, one of which is null for an unmatched row.
    """

    left: WindowedStream
    right: WindowedStream
    keys: Sequence[str]
    delay: timedelta
    finish: Transform
    how: JoinKind = "inner"

    def __post_init__(self) -> None:
        if self.left.windows != self.right.windows:
            raise ValueError("streams can only be joined in the same windows")

    def compute(self) -> DataFrame:
        return self._joined(self._placed().filter(_is_on_time()))

    def publish(self, output: StreamOutput) -> LiveResult:
        spark = self.left.rows.sparkSession
        pending_table = PendingRowsTable(spark, output.path("open"), "closes")
        results_table = BatchTable(spark, output.path())
        progress_log = ProgressLog(spark, output)
        side_filters = {side: F.col(side).isNotNull() for side in ("left", "right")}
        clocks = {
            side: F.when(is_from_side, F.col(ARRIVAL_COLUMN))
            for side, is_from_side in side_filters.items()
        }
        late_counters = {
            f"dropped_{side}": is_from_side & ~_is_on_time()
            for side, is_from_side in side_filters.items()
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            now = progress_log.advance(batch_id, batch_df, clocks, late_counters).now
            pending_table.add(
                batch_id, batch_df.filter(_is_on_time()).drop(ARRIVAL_COLUMN)
            )
            results_table.add(
                batch_id,
                self._joined(
                    pending_table.falling_due(
                        batch_id, progress_log.after(batch_id - 1).now, now
                    )
                ),
            )

        return LiveResult(
            output.each_batch(self._placed(), process_batch),
            results_table.read,
            progress_log.counters,
        )

    def _placed(self) -> DataFrame:
        """Assign windows and union both streams, producing one row per input row and window.

        Heartbeats and rows with a null event time are kept so that they advance the clock.
        """
        windowed_dfs = []
        for side, stream in (("left", self.left), ("right", self.right)):
            windows = F.inline_outer(
                F.when(~is_heartbeat(stream.rows), stream.windows(F.col(stream.time)))
            )
            payload = F.struct(
                *stream.rows.drop(HEARTBEAT_COLUMN, ARRIVAL_COLUMN, *self.keys).columns
            ).alias(side)
            windowed_dfs.append(
                stream.rows.select(*self.keys, ARRIVAL_COLUMN, payload, windows)
            )
        union_df = windowed_dfs[0].unionByName(
            windowed_dfs[1], allowMissingColumns=True
        )
        return union_df.select(
            "*", *named(closes=shift_time("window_end", self.delay))
        ).drop("window_end")

    def _joined(self, df: DataFrame) -> DataFrame:
        join_keys = ["window_start", "closes", *self.keys]
        left_df, right_df = (
            df.filter(F.col(side).isNotNull()).select(*join_keys, side)
            for side in ("left", "right")
        )
        joined_df = skew_join(
            right_df,
            left_df,
            join_keys,
            "left" if self.how in ("right", "full") else "inner",
        )
        if self.how in ("left", "full"):
            unmatched_df = left_df.join(
                right_df.select(*join_keys).distinct(), join_keys, "left_anti"
            )
            joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        return self.finish(joined_df.drop("closes"))


def _is_on_time() -> Column:
    return F.col(ARRIVAL_COLUMN) < F.col("closes")
