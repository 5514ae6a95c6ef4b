"""Gap-based sessionization.

Each event covers the interval ``[time, time + gap)``. A key's overlapping intervals merge into one session; intervals
that only share an endpoint don't.

Events are pre-aggregated into cells: time buckets one gap wide, whose events always share a session. This happens
before the shuffle, so the ordered merge sees at most one row per key and cell, however many events a key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.numbers import floor_divide
from rillway.functions.times import micros
from rillway.plans.skew import join_group_results

CELL_COLUMNS = ["cell_gap", "cell_no"]
CELL_BOUNDS = {"session_start": "min(session_start)", "session_end": "max(session_end)"}

# A fixed duration for all rows, or a column of positive durations in microseconds.
Gap = timedelta | Column


def assign_cells(events: DataFrame, time: str, gap: Gap) -> DataFrame:
    """Add each event's cell and interval bounds, dropping events with a null timestamp.

    To build the input for ``merge_cells``, group by the keys and ``CELL_COLUMNS`` and aggregate with ``CELL_BOUNDS``.
    """
    gap_micros = (F.lit(micros(gap)) if isinstance(gap, timedelta) else gap).cast(
        "long"
    )
    event_micros = F.unix_micros(time)
    return events.filter(F.col(time).isNotNull()).withColumns(
        {
            "cell_gap": gap_micros,
            "cell_no": floor_divide(event_micros, gap_micros),
            "session_start": F.col(time),
            "session_end": F.timestamp_micros(event_micros + gap_micros),
        }
    )


def merge_cells(cells_df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Merge cells into one row per session, with ``session_start``, ``session_end`` and ``aggs`` over its cells."""
    session_groups = _with_session_start(cells_df, keys).groupBy(*keys, "session_start")
    return session_groups.agg(F.max("session_end").alias("session_end"), *aggs)


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: Gap,
    /,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Return one row per key and session, with the session bounds and the aggregates in ``aggs``."""
    cells_df = _cells(
        assign_cells(events, time, gap),
        keys,
        *[a.of(a.value).alias(name) for name, a in aggs.items()],
    )
    return merge_cells(
        cells_df, keys, *[agg.of(name).alias(name) for name, agg in aggs.items()]
    )


def tag_sessions(
    events: DataFrame, keys: Sequence[str], time: str, gap: Gap
) -> DataFrame:
    """Add session bounds to each event. The join key includes the cell, which splits hot keys across time buckets."""
    assigned_df = assign_cells(events, time, gap)
    running_window = Window.partitionBy(*keys).orderBy("session_start")
    sessions_df = _with_session_start(_cells(assigned_df, keys), keys).withColumn(
        "session_end", F.max("session_end").over(running_window)
    )
    return join_group_results(
        assigned_df.drop(*CELL_BOUNDS), sessions_df, [*keys, *CELL_COLUMNS]
    ).drop(*CELL_COLUMNS)


def _cells(assigned_df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    bounds = [F.expr(expr).alias(name) for name, expr in CELL_BOUNDS.items()]
    return assigned_df.groupBy(*keys, *CELL_COLUMNS).agg(*bounds, *aggs)


def _with_session_start(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each cell's start time with the start time of its session."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(max_prior_end > F.col("session_start"), None).otherwise(
        F.col("session_start")
    )
    latest_start = F.max("_opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        cells_df.withColumn("_opening", new_session_start)
        .withColumn("session_start", latest_start)
        .drop("_opening")
    )
