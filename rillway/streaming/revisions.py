"""Incremental updates for results that late rows can change arbitrarily, by recomputing the parts each batch affects."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.functions.times import micros
from rillway.operators.windows import WindowSpec
from rillway.plans.lineage import cached, materialize
from rillway.plans.sizing import fits_broadcast, prevent_oversized_broadcast
from rillway.plans.skew import null_safe_join
from rillway.streaming.feeds import END_OF_STREAM, drop_heartbeats
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.progress import ProgressLog
from rillway.streaming.tables import BatchTable, MergedTable, UpsertTable


@dataclass(frozen=True)
class RevisionScope:
    """The key columns by which a result is recomputed. Result rows depend on the aggregates with the same key."""

    columns: Sequence[str]

    def touched_by(self, aggregates_df: DataFrame) -> DataFrame:
        return aggregates_df.select(*self.columns).distinct()

    def needed_for(self, affected_df: DataFrame) -> DataFrame:
        return affected_df

    def complete(self, revised_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        return revised_df


@dataclass(frozen=True)
class SlidingRevisionScope:
    """Scope for results keyed by ``window_start`` and built from one-period slice aggregates keyed by ``slice_start``."""

    windows: WindowSpec
    columns = ("window_start",)

    def __post_init__(self) -> None:
        if self.windows.size % self.windows.period:
            raise ValueError("a window must last a whole number of periods")

    def touched_by(self, aggregates_df: DataFrame) -> DataFrame:
        return self._reach(aggregates_df, "slice_start", "window_start", -1)

    def needed_for(self, affected_df: DataFrame) -> DataFrame:
        return self._reach(affected_df, "window_start", "slice_start", 1)

    def complete(self, revised_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Filter out neighbouring windows, which are incomplete because only some of their slices were read."""
        return null_safe_join(revised_df, affected_df, self.columns, "left_semi")

    def _reach(
        self, df: DataFrame, source_column: str, target_column: str, direction: int
    ) -> DataFrame:
        origin = F.unix_micros(source_column)
        step = direction * micros(self.windows.period)
        start_times = F.sequence(
            origin,
            origin + direction * micros(self.windows.size) - step,
            F.lit(step).cast("long"),
        )
        exploded_df = (
            df.select(source_column)
            .distinct()
            .select(F.explode(start_times).alias(target_column))
        )
        return exploded_df.distinct().select(
            F.timestamp_micros(target_column).alias(target_column)
        )


@dataclass(frozen=True)
class RevisionFlow(Flow):
    """Maintains a result that streaming queries can't compute directly, such as a ranking, with unbounded lateness.

    Each batch is merged by ``keys`` into stored aggregates. ``report`` then runs on the aggregates of the affected
    scopes, and its output replaces the rows published for those scopes. Nothing is held in memory between batches.

    Without ``merge``, the raw rows are stored. Set ``condenses`` to pre-aggregate each batch with ``report``; this is
    valid only if rerunning the report on its partial results gives the same answer, as it does for maximums. Set
    ``rereads`` if the report reads its input more than once, to materialize the affected aggregates once per batch.
    """

    rows: DataFrame
    report: Transform
    scope: RevisionScope | SlidingRevisionScope
    keys: Sequence[str] = ()
    merge: Mapping[str, str] = field(default_factory=dict)
    condenses: bool = False
    rereads: bool = False

    def compute(self) -> DataFrame:
        df = drop_heartbeats(self.rows)
        return self.report(
            df.groupBy(*self.keys).agg(*named(**self.merge)) if self.merge else df
        )

    def publish(self, output: StreamOutput) -> LiveResult:
        reviser = self.reviser(output, output.path())

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            reviser.add(batch_id, self.report(batch_df) if self.condenses else batch_df)

        return LiveResult(
            output.each_batch(drop_heartbeats(self.rows), process_batch),
            reviser.results.read,
        )

    def reviser(self, output: StreamOutput, results_path: str) -> "Reviser":
        spark = self.rows.sparkSession
        path = output.path("totals")
        if self.merge:
            state_table = MergedTable(spark, path, self.keys, self.merge)
        else:
            state_table = BatchTable(spark, path, self.scope.columns[0])
        return Reviser(state_table, self.report, self.scope, results_path, self.rereads)


class Reviser:
    """Adds each batch to ``state_table`` and upserts the recomputed ``report`` rows into the table at ``results_path``."""

    def __init__(
        self,
        state_table: BatchTable,
        report: Transform,
        scope: RevisionScope | SlidingRevisionScope,
        results_path: str,
        rereads: bool = False,
    ) -> None:
        self._totals = state_table
        self._report = report
        self._scope = scope
        self._rereads = rereads
        self.results = UpsertTable(state_table.spark, results_path, scope.columns)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        self._totals.add(batch_id, batch_df)
        if not self._totals.has_batches(batch_id - 1):
            self.results.add(batch_id, self._report(self._totals.read()))
            return
        affected_df = _materialize_unless_small(self.touched_by(batch_id))
        input_df = self._totals.read(among=self._scope.needed_for(affected_df))
        revised_df = self._report(materialize(input_df) if self._rereads else input_df)
        self.results.add(
            batch_id, self._scope.complete(revised_df, affected_df), cleared=affected_df
        )

    def touched_by(self, batch_id: int) -> DataFrame:
        """Return the scopes affected by the latest batch."""
        return self._scope.touched_by(self._totals.added(batch_id))


@dataclass(frozen=True)
class TimerFlow(Flow):
    """Publishes each row of a revised result once the stream's clock reaches its ``due`` timestamp.

    Each row acts as a timer. Timers are persisted separately from the results, so they survive restarts, and late input
    can reschedule or retract one even after it has fired. The clock is the maximum of the input's ``clock`` column,
    including heartbeats. If ``ended`` is set, the stream is treated as finished and all timers fire immediately.
    """

    timers: RevisionFlow
    due: str
    clock: str
    ended: bool = False

    def compute(self) -> DataFrame:
        return self.timers.compute()

    def publish(self, output: StreamOutput) -> LiveResult:
        spark = self.timers.rows.sparkSession
        due_time = F.col(self.due)
        reviser = self.timers.reviser(output, output.path("timers"))
        progress_log = ProgressLog(spark, output)
        timers_table = reviser.results
        fired_table = UpsertTable(spark, output.path(), self.timers.scope.columns)
        clocks = {self.clock: F.lit(END_OF_STREAM) if self.ended else F.col(self.clock)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as cached_df:
                now = progress_log.advance(batch_id, cached_df, clocks).time
                reviser.add(batch_id, drop_heartbeats(cached_df))
            affected_df = None
            if timers_table.has_batches(batch_id - 1):
                newly_due_df = timers_table.keys_with(
                    (due_time > progress_log.after(batch_id - 1).time)
                    & (due_time <= now),
                    batch_id - 1,
                )
                affected_df = (
                    reviser.touched_by(batch_id).union(newly_due_df).distinct()
                )
            fired_table.add(
                batch_id,
                timers_table.read(batch_id, among=affected_df).filter(due_time <= now),
                cleared=affected_df,
            )

        return LiveResult(
            output.each_batch(self.timers.rows, process_batch), fired_table.read
        )


def _materialize_unless_small(scopes_df: DataFrame) -> DataFrame:
    """Materialize scopes too large to broadcast, since a revision would otherwise rescan the batch each time it uses them."""
    return (
        scopes_df
        if fits_broadcast(scopes_df)
        else prevent_oversized_broadcast(materialize(scopes_df))
    )
