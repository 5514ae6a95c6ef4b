"""Gathering each key's arrivals: into panes by count or delay, or into lists of a fixed size.

Results don't depend on how the stream is cut into micro-batches, and hot keys are processed in chunks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate, array_agg
from rillway.functions.columns import as_column
from rillway.functions.numbers import divide_toward_zero
from rillway.functions.times import MICROSECOND, shift_time
from rillway.operators.batching import assign_batch_numbers
from rillway.operators.ordered import add_row_numbers
from rillway.plans.skew import null_safe_join
from rillway.streaming.carry import TIMER_COLUMN, Stepped, MicroBatchContext
from rillway.streaming.feeds import ARRIVAL_COLUMN, END_OF_STREAM, ArrivalOrderedStream
from rillway.streaming.flows import Flow


def group_into_panes(
    stream_df: ArrivalOrderedStream,
    keys: Sequence[str],
    *,
    max_wait: timedelta,
    max_rows: int | None = None,
    tiebreak: Sequence[str] = (),
    numbered: bool = True,
    **aggregates: MergeableAggregate,
) -> Flow:
    """Fire a key's pane when it reaches ``max_rows`` rows or ``max_wait`` after its first row, whichever comes first.

    Each pane has an ``opened`` timestamp, a ``rows`` count and the ``aggregates``. Rows with the same arrival time are
    ordered by ``tiebreak``. ``numbered`` adds ``pane_index`` from a per-key counter that is only accessed by batches
    involving that key. An open pane is kept in state as one row of partial aggregates, regardless of its size.
    """
    value_cols = [
        as_column(aggregate.value).alias(name) for name, aggregate in aggregates.items()
    ]

    def update_state(context: MicroBatchContext) -> DataFrame:
        new_df = context.rows.select(
            *keys,
            ARRIVAL_COLUMN,
            *tiebreak,
            *value_cols,
            F.lit(1).alias("rows"),
            _status("waiting"),
        )
        pending_df = context.with_carried(new_df, "status IN ('open', 'waiting')")
        # Defer rows at the latest timestamp: the next micro-batch may contain ties that sort before them.
        is_deferred = (
            (F.col("status") == "waiting") & (F.col(ARRIVAL_COLUMN) >= context.now)
            if tiebreak
            else F.lit(False)
        )
        assigned_df = assign_batch_numbers(
            pending_df.filter(~is_deferred),
            keys,
            [ARRIVAL_COLUMN, "status", *tiebreak],
            budget=max_rows,
            weight="rows",
            wait=max_wait,
            clock=ARRIVAL_COLUMN,
        )
        panes_df = assigned_df.groupBy(*keys, "batch_no").agg(
            F.min(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN),
            F.sum("rows").alias("rows"),
            *[aggregate.of(name).alias(name) for name, aggregate in aggregates.items()],
        )
        should_fire = (shift_time(ARRIVAL_COLUMN, max_wait) <= context.now) | F.col(
            "rows"
        ).eqNullSafe(max_rows)
        panes_df = panes_df.withColumns(
            {
                "status": F.when(should_fire, "fired").otherwise("open"),
                TIMER_COLUMN: F.when(
                    ~should_fire, shift_time(ARRIVAL_COLUMN, max_wait)
                ),
            }
        )
        deferred_df = pending_df.filter(is_deferred).withColumn(
            TIMER_COLUMN, shift_time(ARRIVAL_COLUMN, MICROSECOND)
        )
        return (
            _continue_batch_numbers(panes_df, context, keys) if numbered else panes_df
        ).unionByName(deferred_df, allowMissingColumns=True)

    def emit_panes(state_df: DataFrame) -> DataFrame:
        index_cols = [F.col("batch_no").alias("pane_index")] if numbered else []
        return state_df.filter("status = 'fired'").select(
            *keys,
            *index_cols,
            F.col(ARRIVAL_COLUMN).alias("opened"),
            "rows",
            *aggregates,
        )

    return Stepped(stream_df, update_state, emit_panes, keys if numbered else ())


def group_into_batches(
    stream_df: ArrivalOrderedStream,
    keys: Sequence[str],
    value_col: str,
    batch_size: int,
) -> Flow:
    """Emit each key's ``values`` in lists of ``batch_size`` as they fill, and flush the rest when the stream ends.

    Rows may arrive in any order. Until the flush, a partial list is only accessed by micro-batches that add to it.
    """

    def update_state(context: MicroBatchContext) -> DataFrame:
        pending_df = context.rows.select(*keys, value_col, F.lit(True).alias("fresh"))
        if context.state is not None:
            buffered_df = context.state.filter("status = 'open'").select(
                *keys, F.explode("values").alias(value_col)
            )
            pending_df = pending_df.unionByName(buffered_df, allowMissingColumns=True)
        batch_no = divide_toward_zero(F.col("row_no") - 1, F.lit(batch_size)).alias(
            "batch_no"
        )
        grouped_by_batch = add_row_numbers(
            pending_df, keys, ["fresh", value_col], "row_no"
        ).groupBy(*keys, batch_no)
        should_fire = (F.size("values") == batch_size) | (context.now >= END_OF_STREAM)
        batches_df = grouped_by_batch.agg(
            array_agg(value_col, "row_no").alias("values")
        ).withColumns(
            {
                "status": F.when(should_fire, "fired").otherwise("open"),
                TIMER_COLUMN: F.when(~should_fire, F.lit(END_OF_STREAM)),
            }
        )
        return _continue_batch_numbers(batches_df, context, keys)

    def emit_batches(state_df: DataFrame) -> DataFrame:
        return state_df.filter("status = 'fired'").select(*keys, "batch_no", "values")

    return Stepped(stream_df, update_state, emit_batches, keys)


def _status(name: str) -> Column:
    return F.lit(name).alias("status")


def _continue_batch_numbers(
    groups_df: DataFrame, context: MicroBatchContext, keys: Sequence[str]
) -> DataFrame:
    """Offset each key's ``batch_no`` to follow its last fired batch, and keep that batch's number in the state."""
    if context.state is None:
        return groups_df
    last_fired_df = (
        context.state.filter("status IN ('fired', 'last')")
        .groupBy(*keys)
        .agg(F.max("batch_no").alias("_last"))
    )
    renumbered_df = null_safe_join(groups_df, last_fired_df, keys, "left").withColumn(
        "batch_no", F.expr("batch_no + nvl(_last + 1, 0)")
    )
    counters_df = last_fired_df.select(
        *keys, F.col("_last").alias("batch_no"), _status("last")
    )
    return renumbered_df.drop("_last").unionByName(
        counters_df, allowMissingColumns=True
    )
