"""Windows that fire more than once: early, on time and late, each under its own trigger.

Spark's triggers belong to a query, and an append-mode window fires once. Here every key and window has a trigger
of its own, on Spark's keyed state and event-time timeouts.

The clock is a column, and it is read in ticks: rows count as arrived at the end of their tick. So the panes don't
depend on how the stream is cut into micro-batches, and each task can total its rows per key, window and tick before
the shuffle. State and the task of a hot key only ever see those totals.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain
from operator import add, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.columns import as_column
from rillway.functions.times import (
    EPOCH,
    MILLISECOND,
    ZERO_DURATION,
    SECOND,
    floor_time,
    format_interval,
    micros,
    shift_time,
)
from rillway.operators.windows import SessionWindows, WindowRule, window_bounds
from rillway.plans.chunks import coalesce_batches
from rillway.sources.formats import TIMESTAMP_OPTIONS
from rillway.streaming.feeds import ARRIVAL_COLUMN, END_OF_STREAM, is_heartbeat
from rillway.streaming.triggers import (
    Progress,
    Trigger,
    at_window_end,
    flatten_progress,
    round_up,
)
from rillway.streaming.watermarks import drop_expired

# Spark's watermark starts at the epoch, so rows timestamped at or before the epoch would be dropped.
_MILLISECOND_MICROS = micros(MILLISECOND)
_END_OF_STREAM_MICROS = micros(END_OF_STREAM - EPOCH)
_COMBINE_FUNCTIONS = {"sum": add, "min": min, "max": max}
_ACCUMULATION_MODES = ("pane", "total")
_PANE_METADATA_SCHEMA = (
    "key string, start long, end long, index int, at long, timing string, last boolean"
)
_STATE_SCHEMA_TEMPLATE = """
windows array<struct<
    key: string, start: long, end: long, index: int, wake: long, pane: {values}, total: {values},
    progress: array<struct<rows: long, since: long, done: boolean>>
>>,
waiting array<struct<key: string, tick: long, start: long, end: long, values: {values}>>
"""


@dataclass(frozen=True)
class WindowingStrategy:
    """Window and trigger settings. If ``windows`` is None, a single global window ends with the stream.

    The watermark is the clock minus ``watermark_delay``. A window expires ``lateness`` after the watermark passes
    its end. Any rows not yet emitted then fire in a final pane; with ``closing_pane``, that pane fires even if empty.
    A trigger that fires at the window's end emits an on-time pane even without new rows. A window whose first row is
    late has no on-time pane: its trigger starts in the state it would have after that pane.
    """

    windows: WindowRule | SessionWindows | None
    trigger: Trigger = at_window_end()
    lateness: timedelta = ZERO_DURATION
    watermark_delay: timedelta = ZERO_DURATION
    tick: timedelta = SECOND
    closing_pane: bool = False

    def __post_init__(self) -> None:
        if self.tick <= ZERO_DURATION or self.tick % MILLISECOND:
            raise ValueError("a tick must be a positive number of whole milliseconds")


def fire_panes(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    strategy: WindowingStrategy,
    clock: str = ARRIVAL_COLUMN,
    state_group: Column | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Return a stream of panes: keys, window bounds, ``pane_index``, ``fire_time``, ``timing``, ``is_first``, ``is_last``.

    The row count and each of ``aggregates`` produce two columns: ``pane_<name>`` over the rows since the previous pane,
    and ``total_<name>`` over all of the window's rows so far. The global window's final pane fires when the stream
    ends, with a null ``window_end`` and ``fire_time``.

    Each state entry costs Spark milliseconds per batch. With many low-traffic keys, pass ``state_group`` so that several
    keys share one entry. It must be an expression over the keys that maps a bounded number of them to each value.
    """
    aggregates = {"rows": MergeableAggregate("sum", F.lit(1)), **aggregates}
    arrivals_df = _prepare_arrivals(
        stream, keys, time, clock, strategy, aggregates, state_group
    )
    agg_kinds = {name: agg.kind for name, agg in aggregates.items()}
    value_schema = arrivals_df.select(*aggregates).schema
    per_tick_df = (
        arrivals_df.mapInArrow(
            lambda batches: _aggregate_per_tick(batches, agg_kinds), arrivals_df.schema
        )
        .withColumns({f"has_{name}": F.isnotnull(name) for name in aggregates})
        # A null would make pandas convert the whole column to floating point and lose precision.
        .fillna(0)
        .withColumn("group", F.coalesce("group", "key"))
        .withColumn(
            "tick_start",
            F.timestamp_micros(
                F.greatest(
                    F.col("tick") - micros(strategy.tick), F.lit(_MILLISECOND_MICROS)
                )
            ),
        )
        # Spark drops rows exactly at the watermark, so keep it just behind the latest tick.
        .withWatermark("tick_start", format_interval(MILLISECOND))
    )
    agg_ddl = ", ".join(
        f"{mode}_{field.name} {field.dataType.simpleString()}"
        for mode in _ACCUMULATION_MODES
        for field in value_schema
    )
    pane_schema = DataType.fromDDL(f"{_PANE_METADATA_SCHEMA}, {agg_ddl}")
    fired_df = per_tick_df.groupBy("group").applyInPandasWithState(
        _KeyedWindowProcessor(strategy, agg_kinds, pane_schema.names).update,
        pane_schema,
        _STATE_SCHEMA_TEMPLATE.format(values=value_schema.simpleString()),
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    panes_df = fired_df.withColumn(
        "key", F.from_json("key", stream.select(*keys).schema, TIMESTAMP_OPTIONS)
    ).selectExpr(
        "key.*",
        "timestamp_micros(start) AS window_start",
        f"timestamp_micros(if(end < {_END_OF_STREAM_MICROS}, end, NULL)) AS window_end",
        "index AS pane_index",
        f"timestamp_micros(if(at < {_END_OF_STREAM_MICROS}, at, NULL)) AS fire_time",
        "timing",
        "index = 0 AS is_first",
        "last AS is_last",
        *[f"{mode}_{name}" for name in aggregates for mode in _ACCUMULATION_MODES],
    )
    return panes_df.fillna({"pane_rows": 0})


def _prepare_arrivals(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    clock: str,
    strategy: WindowingStrategy,
    aggregates: dict[str, MergeableAggregate],
    state_group: Column | None,
) -> DataFrame:
    """Explode each row into its unexpired windows. Heartbeats are kept, with a null key, to advance the clock."""
    windows = strategy.windows
    heartbeat = is_heartbeat(stream)
    cell = F.col("window_start")
    if windows is None:
        bounds = F.array(window_bounds(F.lit(EPOCH), F.lit(END_OF_STREAM)))
    elif isinstance(windows, SessionWindows):
        bounds = F.array(window_bounds(F.col(time), shift_time(time, windows.gap)))
        cell = floor_time(time, windows.gap)
    else:
        bounds = windows(F.col(time))
    windowed_df = stream.select("*", F.inline_outer(F.when(~heartbeat, bounds))).where(
        heartbeat | F.col("window_start").isNotNull()
    )
    unexpired_df = drop_expired(
        windowed_df,
        F.col("window_end"),
        strategy.watermark_delay + strategy.lateness,
        clock,
    )
    values_df = stream.select(
        *[as_column(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    widened_types = {
        name: "long" if dtype.endswith("int") else "double"
        for name, dtype in values_df.dtypes
    }
    return unexpired_df.select(
        F.lit(state_group).cast("string").alias("group"),
        F.when(~heartbeat, F.to_json(F.struct(*keys), TIMESTAMP_OPTIONS)).alias("key"),
        F.unix_micros(cell).alias("cell"),
        (F.unix_micros(floor_time(clock, strategy.tick)) + micros(strategy.tick)).alias(
            "tick"
        ),
        F.unix_micros("window_start").alias("start"),
        F.unix_micros("window_end").alias("end"),
        *[
            as_column(agg.value).cast(widened_types[name]).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _aggregate_per_tick(
    batches: Iterator[pa.RecordBatch], agg_kinds: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    group_columns = ["group", "key", "cell", "tick"]
    aggregates = {"start": "min", "end": "max", **agg_kinds}
    for table in coalesce_batches(batches):
        aggregated = table.group_by(group_columns, use_threads=False).aggregate(
            list(aggregates.items())
        )
        reordered = aggregated.select(
            [*group_columns, *[f"{name}_{kind}" for name, kind in aggregates.items()]]
        )
        yield from reordered.rename_columns(table.column_names).to_batches()


# (key, tick end, window start, window end, values): the partial aggregates for one key, window and tick.
_Arrival = tuple[str, int, int, int, tuple]
_get_tick = itemgetter(1)


@dataclass(slots=True, eq=False)
class _WindowState:
    """State of an open window. ``pane`` holds the aggregates not yet emitted; ``wake`` is the next trigger or expiry time."""

    key: str
    start: int
    end: int
    index: int
    wake: int
    pane: tuple
    total: tuple
    progress: Progress

    def stored(self) -> tuple:
        return (
            self.key,
            self.start,
            self.end,
            self.index,
            self.wake,
            self.pane,
            self.total,
            flatten_progress(self.progress),
        )


class _KeyedWindowProcessor:
    """Tracks each key's open windows and buffers arrivals until their tick is complete."""

    def __init__(
        self, strategy: WindowingStrategy, agg_kinds: dict[str, str], columns: list[str]
    ) -> None:
        self.trigger = strategy.trigger
        self.merging = isinstance(strategy.windows, SessionWindows)
        self.cell = micros(strategy.windows.gap) if self.merging else 1
        self.closing_pane = strategy.closing_pane
        self.tick, self.delay, self.lateness = map(
            micros, (strategy.tick, strategy.watermark_delay, strategy.lateness)
        )
        self.kinds = agg_kinds
        self.nothing = (None,) * len(agg_kinds)
        self.columns = columns
        self.operations = [_COMBINE_FUNCTIONS[kind] for kind in agg_kinds.values()]

    def update(
        self, group_key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_windows, buffered_arrivals = state.get if state.exists else ([], [])
        windows_by_key = defaultdict(list)
        for *fields, progress in stored_windows:
            windows_by_key[fields[0]].append(
                _WindowState(*fields, self.trigger.restore(progress))
            )
        arrivals = self._in_order(
            chain(buffered_arrivals, chain.from_iterable(map(self._read, pdf_iter)))
        )
        now = self._clock(state.getCurrentWatermarkMs(), arrivals)
        num_complete = bisect_right(arrivals, now, key=_get_tick)

        panes = []
        for arrival in arrivals[:num_complete]:
            self._add(windows_by_key[arrival[0]], arrival, panes)
        open_windows = [
            window
            for window in chain(*windows_by_key.values())
            if self._fire_through(window, now, panes)
        ]

        self._save(state, open_windows, arrivals[num_complete:])
        if panes:
            yield pd.DataFrame(
                np.array(panes, object), columns=self.columns, dtype=object
            )

    def _read(self, pdf: pd.DataFrame) -> Iterable[_Arrival]:
        if pdf.empty:
            return []
        values = [
            np.where(pdf[f"has_{name}"], pdf[name].to_numpy(object), None).tolist()
            for name in self.kinds
        ]
        metadata = [pdf[name].tolist() for name in ("key", "tick", "start", "end")]
        return [
            row
            for row in zip(*metadata, zip(*values, strict=True), strict=True)
            if row[0] is not None
        ]

    def _in_order(self, arrivals: Iterable[_Arrival]) -> list[_Arrival]:
        """Merge partial aggregates from all tasks into one arrival per key, cell and tick, sorted by tick and start."""
        merged = {}
        for arrival in arrivals:
            key, tick, start, end, values = arrival
            merge_key = key, tick, start // self.cell
            if (other := merged.setdefault(merge_key, arrival)) is not arrival:
                *_, other_start, other_end, other_values = other
                merged[merge_key] = (
                    key,
                    tick,
                    min(start, other_start),
                    max(end, other_end),
                    self._combine(values, other_values),
                )
        return sorted(merged.values(), key=itemgetter(1, 2))

    def _save(
        self,
        state: GroupState,
        windows: list[_WindowState],
        buffered_arrivals: list[_Arrival],
    ) -> None:
        if wake_times := [
            *(window.wake for window in windows),
            *map(_get_tick, buffered_arrivals),
        ]:
            state.update(([window.stored() for window in windows], buffered_arrivals))
            # A timeout fires only after the watermark passes it, and the watermark lags the clock by one millisecond.
            state.setTimeoutTimestamp(max(min(wake_times) // 1000 - 2, 1))
        elif state.exists:
            state.remove()

    def _clock(self, watermark_ms: int, arrivals: list[_Arrival]) -> float:
        """Return the time up to which all ticks are complete. The group's latest tick may be ahead of the watermark."""
        watermark_clock = (watermark_ms + 1) * 1000 if watermark_ms else -math.inf
        now = (
            max(watermark_clock, _get_tick(arrivals[-1]) - self.tick)
            if arrivals
            else watermark_clock
        )
        return math.inf if now + self.tick > _END_OF_STREAM_MICROS else now

    def _add(
        self, windows: list[_WindowState], arrival: _Arrival, panes: list[tuple]
    ) -> None:
        """Fire the panes due before the arrival, then add it to its window, merging any overlapping sessions."""
        key, tick, start, end, values = arrival
        matching_windows = []
        for window in windows.copy():
            if window.wake < tick and not self._fire_through(window, tick - 1, panes):
                windows.remove(window)
            elif self.merging:
                if start < window.end and window.start < end:
                    matching_windows.append(window)
            elif window.start == start and window.end == end:
                matching_windows.append(window)
        pane = total = values
        index, progress = 0, None
        for window in matching_windows:
            windows.remove(window)
            start = min(start, window.start)
            end = max(end, window.end)
            index = max(index, window.index)
            pane = self._combine(pane, window.pane)
            total = self._combine(total, window.total)
            progress = (
                self.trigger.merge(progress, window.progress)
                if progress
                else window.progress
            )
        delayed_end = end + self.delay
        progress = progress or self._start(delayed_end, tick)
        self.trigger.observe(progress, values[0], tick)
        wake_time = round_up(
            min(
                max(self.trigger.due(progress, delayed_end), tick),
                delayed_end + self.lateness,
            ),
            self.tick,
        )
        windows.append(
            _WindowState(key, start, end, index, wake_time, pane, total, progress)
        )

    def _start(self, delayed_end: int, tick: int) -> Progress:
        """Return the initial trigger state. A late window skips its on-time firing, unless that would finish the trigger."""
        progress = self.trigger.start()
        if (
            tick - self.tick >= delayed_end
            and self.trigger.due(progress, delayed_end) <= delayed_end
        ):
            self.trigger.fire(progress, delayed_end, delayed_end)
            if progress.done:
                return self.trigger.start()
        return progress

    def _fire_through(
        self, window: _WindowState, time: float, panes: list[tuple]
    ) -> bool:
        """Append the panes due at or before ``time`` and return whether the window is still open."""
        trigger = self.trigger
        progress = window.progress
        delayed_end = window.end + self.delay
        on_time_tick = round_up(delayed_end, self.tick)
        expiry = round_up(delayed_end + self.lateness, self.tick)
        while (fire_time := window.wake) <= time:
            is_last = fire_time == expiry
            # Before expiry, a window's timer fires only when its trigger is due.
            due_on_time = fire_time == on_time_tick and (
                not is_last or trigger.due(progress, delayed_end) <= fire_time
            )
            if (
                window.pane != self.nothing
                or due_on_time
                or (is_last and self.closing_pane)
            ):
                timing = (
                    "EARLY"
                    if fire_time < on_time_tick
                    else "ON_TIME" if fire_time == on_time_tick else "LATE"
                )
                metadata = (
                    window.key,
                    window.start,
                    window.end,
                    window.index,
                    fire_time,
                    timing,
                    is_last,
                )
                panes.append(metadata + window.pane + window.total)
                window.pane, window.index = self.nothing, window.index + 1
            if is_last:
                return False
            trigger.fire(progress, delayed_end, fire_time)
            # A trigger that is immediately due again has nothing to emit until more rows arrive.
            window.wake = (
                round_up(due, self.tick)
                if fire_time < (due := trigger.due(progress, delayed_end)) < expiry
                else expiry
            )
        return True

    def _combine(self, first: tuple, second: tuple) -> tuple:
        return (
            first
            if second == self.nothing
            else tuple(map(_combine_ignoring_nulls, self.operations, first, second))
        )


def _combine_ignoring_nulls(
    operation: Callable, first: float | None, second: float | None
) -> float | None:
    return (
        first
        if second is None
        else second if first is None else operation(first, second)
    )
