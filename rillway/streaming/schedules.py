"""Panes whose fire time depends only on each row's arrival time and window.

This covers the most common triggers without Python UDFs, since a pane is just a group of rows with the same fire time.
For triggers that depend on other rows, see ``panes``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.columns import as_column
from rillway.functions.times import floor_time, shift_time
from rillway.operators.sessions import merge_cells, sessionize
from rillway.operators.windows import WindowRule, assign_windows
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.feeds import ARRIVAL_COLUMN, ArrivalOrderedStream
from rillway.streaming.flows import Flow
from rillway.streaming.watermarks import DROPPED_LATE_METRIC, is_expired


def every(interval: timedelta) -> Column:
    """Fire at the end of each arrival-time interval that contains rows."""
    return shift_time(floor_time(ARRIVAL_COLUMN, interval), interval)


def on_time_then_every(interval: timedelta) -> Column:
    """Fire at the window's end, then at the end of each interval that contains late rows."""
    return F.when(
        F.col(ARRIVAL_COLUMN) < F.col("window_end"), F.col("window_end")
    ).otherwise(every(interval))


def once_after(lateness: timedelta) -> Column:
    """Fire once, ``lateness`` after the window's end, to allow for late rows."""
    return shift_time("window_end", lateness)


def emit_scheduled_panes(
    stream: ArrivalOrderedStream,
    keys: Sequence[str],
    time: str,
    windows: WindowRule,
    fire_time: Column,
    lateness: timedelta,
    **aggregates: MergeableAggregate,
) -> Flow:
    """Append each pane when the clock reaches its ``fire_time``, which must be later than its rows' arrival times.

    A pane contains the window bounds, the keys, ``pane_index``, ``fire_time``, ``timing``, ``is_first`` and ``is_last``
    (true if the window can't fire again). Each of ``aggregates`` produces ``pane_<name>`` over the pane's own rows and
    a cumulative ``total_<name>``. Rows arriving ``lateness`` or more after a window's end are dropped from it and
    counted. Rows with a null ``time`` only advance the clock. State holds one row per pane of each open window.
    """
    window_keys = ["window_start", "window_end", *keys]
    by_fire_time = Window.partitionBy(*window_keys).orderBy("fire_time")
    timing_sql = "CASE WHEN fire_time < window_end THEN 'EARLY' WHEN fire_time = window_end THEN 'ON_TIME' ELSE 'LATE' END"

    def update_state(context: MicroBatchContext) -> DataFrame:
        unexpired_df = assign_windows(context.rows, time, windows).filter(
            ~is_expired(F.col("window_end"), lateness)
        )
        value_columns = [
            as_column(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        new_df = unexpired_df.select(
            *window_keys,
            fire_time.alias("fire_time"),
            F.lit(False).alias("fired"),
            *value_columns,
        )
        panes_df = (
            context.with_carried(new_df, "open")
            .groupBy(*window_keys, "fire_time")
            .agg(
                F.max("fired").alias("fired_before"),
                *[agg.of(name).alias(name) for name, agg in aggregates.items()],
            )
        )
        state_expiry = F.greatest(
            shift_time("window_end", lateness),
            F.max("fire_time").over(Window.partitionBy(*window_keys)),
        )
        return panes_df.withColumns(
            {
                "fired": F.col("fire_time") <= context.now,
                "open": state_expiry > context.now,
            }
        )

    def emit(state_df: DataFrame) -> DataFrame:
        pane_index = F.row_number().over(by_fire_time) - 1
        columns = {
            "pane_index": pane_index,
            "fire_time": F.col("fire_time"),
            "timing": F.expr(timing_sql),
        }
        columns |= {
            "is_first": pane_index == 0,
            "is_last": F.col("fire_time") >= shift_time("window_end", lateness),
        }
        for name, agg in aggregates.items():
            columns |= {
                f"pane_{name}": F.col(name),
                f"total_{name}": agg.of(name).over(by_fire_time),
            }
        return (
            state_df.withColumns(columns)
            .filter("fired AND NOT fired_before")
            .select(*window_keys, *columns)
        )

    expired_windows = F.filter(
        windows(F.col(time)), lambda bounds: is_expired(bounds["window_end"], lateness)
    )
    return Stepped(
        stream,
        update_state,
        emit,
        counters={DROPPED_LATE_METRIC: F.array_size(expired_windows)},
    )


def emit_closed_windows(
    stream: ArrivalOrderedStream,
    keys: Sequence[str],
    time: str,
    windows: WindowRule,
    delay: timedelta,
    **aggregates: MergeableAggregate,
) -> Flow:
    """Append ``aggregates`` once per key and window, when the watermark (arrival time minus ``delay``) closes the window.

    A row counts toward each of its windows that is still open, however old its event time is.
    """
    panes = emit_scheduled_panes(
        stream, keys, time, windows, once_after(delay), delay, **aggregates
    )
    total_exprs = [f"total_{name} AS {name}" for name in aggregates]
    return panes.shown_as(
        lambda df: df.selectExpr(*keys, "window_start", "window_end", *total_exprs)
    )


def emit_closed_sessions(
    stream: ArrivalOrderedStream,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    delay: timedelta,
    **aggregates: MergeableAggregate,
) -> Flow:
    """Sessionize by key and append each session with its ``aggregates`` once, when no more rows can be merged into it.

    A row is dropped and counted as late if the watermark (arrival time minus ``delay``) is ``gap`` past its ``time``.
    """
    is_too_late = is_expired(shift_time(time, gap), delay)

    def update_state(context: MicroBatchContext) -> DataFrame:
        partials_df = context.with_carried(
            sessionize(
                context.rows.filter(~is_too_late), keys, time, gap, **aggregates
            ),
            "NOT closed",
        )
        sessions_df = merge_cells(
            partials_df,
            keys,
            *[agg.of(name).alias(name) for name, agg in aggregates.items()],
        )
        return sessions_df.withColumn(
            "closed", shift_time("session_end", gap + delay) <= context.now
        )

    def emit(state_df: DataFrame) -> DataFrame:
        return state_df.filter("closed").selectExpr(
            *keys, "session_start window_start", "session_end window_end", *aggregates
        )

    return Stepped(
        stream, update_state, emit, counters={DROPPED_LATE_METRIC: is_too_late}
    )
