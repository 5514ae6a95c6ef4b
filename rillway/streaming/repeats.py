"""Streaming deduplication by key, with a time-to-live (TTL) in arrival time or event time.

Each emitted row starts its key's TTL. Dropped duplicates don't extend it, and the key is evicted when it expires.
Results are independent of batch boundaries, whereas Spark's ``dropDuplicatesWithinWatermark`` only guarantees a minimum TTL.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import MINUTE, ZERO_DURATION, floor_time, shift_time
from rillway.operators.batching import assign_batch_numbers
from rillway.operators.ordered import add_running_totals
from rillway.plans.lineage import materialize
from rillway.plans.skew import join_group_results, skew_join
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.feeds import (
    ARRIVAL_COLUMN,
    ArrivalOrderedStream,
    drop_heartbeats,
)
from rillway.streaming.flows import Flow, Transform
from rillway.streaming.progress import FAR_FUTURE


def deduplicate(
    stream: ArrivalOrderedStream, keys: Sequence[str], duration: timedelta
) -> Flow:
    """Drop rows that arrive within ``duration`` of the last emitted row with the same key."""

    def update_state(context: MicroBatchContext) -> DataFrame:
        candidates_df = context.with_carried(
            context.rows.withColumn("_batch", F.lit(context.batch).cast("long")),
            "_remembered",
        )
        deduped_df = _throttle_per_key(
            candidates_df,
            keys,
            [ARRIVAL_COLUMN, "_batch"],
            ARRIVAL_COLUMN,
            ARRIVAL_COLUMN,
            duration,
        )
        flags = {
            "_fresh": F.col("_batch") == context.batch,
            "_remembered": shift_time(ARRIVAL_COLUMN, duration) > context.now,
        }
        return deduped_df.withColumns(flags)

    return Stepped(
        stream,
        update_state,
        lambda state_df: state_df.filter("_fresh").drop(
            "_batch", "_fresh", "_remembered"
        ),
    )


def deduplicate_by_event_time(
    stream: ArrivalOrderedStream,
    keys: Sequence[str],
    time: str,
    duration: timedelta,
    delay: timedelta = ZERO_DURATION,
) -> Flow:
    """Emit a key's row, then drop its duplicates until the watermark is ``duration`` past that row's ``time``.

    A row's watermark is the maximum ``time`` of all rows that arrived strictly before it, minus ``delay``. Among rows
    with the same key and arrival time, only the one with the earliest ``time`` can be emitted. Rows are never dropped
    for being late, but rows with a null ``time`` are dropped.

    A key's first row is emitted regardless of the watermark, and most duplicates are eliminated using the watermark at
    the end of their arrival minute. The exact watermark is looked up only for the remaining keys.
    """
    ttl = duration + delay

    def update_state(context: MicroBatchContext) -> DataFrame:
        input_df = context.with_carried(
            context.rows.filter(F.col(time).isNotNull()), "_status = 'waiting'"
        )
        # Buffer rows at the latest arrival time, since the next batch may contain more with that timestamp.
        pending_df = input_df.filter(F.col(ARRIVAL_COLUMN) >= context.now)
        ready_df = input_df.filter(F.col(ARRIVAL_COLUMN) < context.now)
        times_df = context.with_carried(
            ready_df.select(ARRIVAL_COLUMN, time), "_status = 'newest'"
        )
        watermarks = _WatermarkTracker(times_df, time)

        new_df = watermarks.at_most(ready_df).withColumn(
            "_batch", F.lit(context.batch).cast("long")
        )
        candidates_df = context.with_carried(new_df, "_status = 'remembered'")
        deduped_df = _throttle_per_key(
            candidates_df,
            keys,
            [ARRIVAL_COLUMN, time],
            time,
            "_met",
            ttl,
            watermarks.exactly,
        )
        max_times_df = watermarks.newest
        status = F.when(
            shift_time(time, ttl) > max_times_df.select(time).scalar(), "remembered"
        ).otherwise("forgotten")
        state_df = deduped_df.withColumns(
            {"_status": status, "_fresh": F.col("_batch") == context.batch}
        )
        for status_name, rows in (("waiting", pending_df), ("newest", max_times_df)):
            state_df = state_df.unionByName(
                rows.withColumn("_status", F.lit(status_name)), allowMissingColumns=True
            )
        return state_df

    return Stepped(
        stream,
        update_state,
        lambda state_df: state_df.filter("_fresh").select(
            *drop_heartbeats(stream).columns
        ),
    )


class _WatermarkTracker:
    """Adds ``_met`` to each row: the maximum ``time`` among the rows of ``times_df`` that arrived strictly before it.

    To avoid a global sort, this is computed as the greater of two running maximums: one over the earlier minutes and
    one within the row's own minute.
    """

    def __init__(self, times_df: DataFrame, time: str) -> None:
        self._time = time
        self._so_far = MergeableAggregate("max", time, with_own_row=False)
        self._minute = floor_time(ARRIVAL_COLUMN, MINUTE).alias("_minute")
        self._instants = materialize(
            times_df.groupBy(ARRIVAL_COLUMN).agg(F.max(time).alias(time))
        ).select("*", self._minute)
        max_exprs = [
            F.max(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN),
            F.max(time).alias(time),
        ]
        per_minute_df = materialize(
            self._instants.groupBy("_minute")
            .agg(*max_exprs)
            .withColumn("_all", F.lit(0))
        )
        self._minutes = materialize(
            add_running_totals(
                per_minute_df, ["_all"], ["_minute"], _before=self._so_far
            )
        )
        self.newest = self._minutes.agg(*max_exprs)

    def at_most(self, rows: DataFrame) -> DataFrame:
        """Set ``_met`` to an upper bound, its value at the end of the row's minute, using only the small per-minute table."""
        bounds_df = self._minutes.select(
            "_minute", F.greatest("_before", self._time).alias("_met")
        )
        return skew_join(rows.select("*", self._minute), bounds_df, ["_minute"]).drop(
            "_minute"
        )

    def exactly(self, rows: DataFrame) -> DataFrame:
        """Set ``_met`` to its exact value at each row's arrival, or to ``-FAR_FUTURE`` if no row arrived earlier."""
        prior_max_df = self._minutes.select("_minute", "_before")
        running_max_df = add_running_totals(
            self._instants, ["_minute"], [ARRIVAL_COLUMN], _within=self._so_far
        ).select(ARRIVAL_COLUMN, "_within")
        joined_df = skew_join(
            rows.select("*", self._minute), prior_max_df, ["_minute"], "left"
        )
        max_time = F.greatest(
            "_before", "_within", F.timestamp_micros(F.lit(-FAR_FUTURE))
        )
        return materialize(
            skew_join(joined_df, running_max_df, [ARRIVAL_COLUMN], "left")
            .withColumn("_met", max_time)
            .select(*rows.columns)
        )


def _throttle_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    since: str,
    clock: str,
    wait: timedelta,
    with_exact_clock: Transform = lambda rows: rows,
) -> DataFrame:
    """Keep each key's first row by ``order``, then each arrival whose ``clock`` is ``wait`` past the last kept ``since``.

    Nearly all keys keep only their first row, which one aggregation detects. Only the other keys are scanned in order.
    For that check ``clock`` may be an upper bound, which ``with_exact_clock`` replaces before the scan.
    """
    first_row = F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("_first")
    per_key_df = rows.groupBy(*keys).agg(
        first_row,
        F.max(clock).alias("_last"),
        F.max(ARRIVAL_COLUMN).alias("_last_arrival"),
    )
    recurs_after_ttl = (F.col("_last_arrival") > F.col(ARRIVAL_COLUMN)) & (
        F.col("_last") >= shift_time(since, wait)
    )
    first_rows_df = per_key_df.select("_first.*", "_last", "_last_arrival")
    first_rows_df = materialize(
        first_rows_df.select(*rows.columns, recurs_after_ttl.alias("_returns"))
    )
    recurring_df = join_group_results(
        rows, materialize(first_rows_df.filter("_returns").select(*keys)), keys
    )
    per_arrival_df = materialize(
        recurring_df.groupBy(*keys, ARRIVAL_COLUMN).agg(first_row).select("_first.*")
    )
    batched_df = assign_batch_numbers(
        with_exact_clock(per_arrival_df),
        keys,
        [ARRIVAL_COLUMN],
        wait=wait,
        clock=clock,
        since=since,
    )
    return (
        first_rows_df.filter("NOT _returns")
        .drop("_returns")
        .unionByName(batched_df.filter("opens_batch").select(*rows.columns))
    )
