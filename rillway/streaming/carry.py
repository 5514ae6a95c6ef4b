"""Stateful stream processing with table-backed state.

Spark's keyed state processes all rows for a key in one task. A step written with DataFrames can instead split a hot
key like any batch job. State is stored as rows with columns of any type: scalars, lists, sets, maps or timers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.plans.lineage import cached
from rillway.streaming.feeds import ARRIVAL_COLUMN, drop_heartbeats
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.progress import FAR_FUTURE, ProgressLog
from rillway.streaming.tables import BatchTable, UpsertTable

TIMER_COLUMN = "timer"


@dataclass(frozen=True)
class MicroBatchContext:
    """A micro-batch and the state from the previous batch. ``state`` is None for the first batch.

    ``now`` is the latest arrival time seen so far. Later batches may contain the same timestamp, but no earlier one.
    """

    batch: int
    arrived: DataFrame
    state: DataFrame | None
    now: Column

    @property
    def rows(self) -> DataFrame:
        return drop_heartbeats(self.arrived)

    def with_carried(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Union ``df`` with the state rows matching ``condition``, projected to the columns of ``df``."""
        return (
            df
            if self.state is None
            else self.state.filter(condition).select(*df.columns).unionByName(df)
        )


@dataclass(frozen=True)
class Stepped(Flow):
    """Stores ``step(context)`` as the new state after each micro-batch and appends ``emit(state)`` to the results.

    Results are derived from the stored state, so a retried batch publishes the same rows even if the step is
    nondeterministic. If ``appends`` is False, they overwrite earlier results. ``counters`` are summed over all rows.

    Without ``keys``, every step processes the full state, so it should hold only pending data. With ``keys``, a step
    reads and replaces only the state of keys that appear in the batch or have a state row whose ``TIMER_COLUMN``
    has expired since the previous batch. All other state is neither read nor rewritten.
    """

    rows: DataFrame
    step: Callable[[MicroBatchContext], DataFrame]
    emit: Transform
    keys: Sequence[str] = ()
    counters: Mapping[str, Column] = field(default_factory=dict)
    appends: bool = True

    def compute(self) -> DataFrame:
        return self.emit(
            self.step(
                MicroBatchContext(
                    0, self.rows, None, F.timestamp_micros(F.lit(FAR_FUTURE))
                )
            )
        )

    def shown_as(self, transform: Transform) -> "Stepped":
        """Return a copy of this flow that applies ``transform`` to the rows each batch publishes."""
        return replace(self, emit=lambda state_df: transform(self.emit(state_df)))

    def publish(self, output: StreamOutput) -> LiveResult:
        spark = self.rows.sparkSession
        results_table = BatchTable(spark, output.path())
        progress_log = ProgressLog(spark, output)
        clocks = {
            ARRIVAL_COLUMN: (
                F.col(ARRIVAL_COLUMN)
                if ARRIVAL_COLUMN in self.rows.columns
                else F.lit(None).cast("timestamp")
            )
        }
        state_table = (
            UpsertTable(spark, output.path("state"), self.keys)
            if self.keys
            else BatchTable(spark, output.path("state"))
        )

        def update_full_state(df: DataFrame, batch_id: int, now: Column) -> DataFrame:
            state_table.replace(
                batch_id,
                self.step(
                    MicroBatchContext(batch_id, df, state_table.before(batch_id), now)
                ),
            )
            return state_table.read(batch_id)

        def update_keyed_state(df: DataFrame, batch_id: int, now: Column) -> DataFrame:
            active_keys_df = None
            if state_table.has_batches(batch_id - 1):
                due_keys_df = state_table.keys_with(
                    (F.col(TIMER_COLUMN) > progress_log.after(batch_id - 1).time)
                    & (F.col(TIMER_COLUMN) <= now),
                    batch_id - 1,
                )
                active_keys_df = (
                    drop_heartbeats(df).select(*self.keys).union(due_keys_df).distinct()
                )
            state_table.add(
                batch_id,
                self.step(
                    MicroBatchContext(
                        batch_id,
                        df,
                        state_table.before(batch_id, among=active_keys_df),
                        now,
                    )
                ),
                cleared=active_keys_df,
            )
            return state_table.added(batch_id)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as cached_df:
                now = progress_log.advance(
                    batch_id, cached_df, clocks, self.counters
                ).time
                state_df = (update_keyed_state if self.keys else update_full_state)(
                    cached_df, batch_id, now
                )
            (results_table.add if self.appends else results_table.replace)(
                batch_id, self.emit(state_df)
            )

        return LiveResult(
            output.each_batch(self.rows, process_batch),
            results_table.read,
            progress_log.counters,
        )
