"""Cumulative and rolling aggregates over each key's ordered rows.

A standard window function sorts all of a key's rows in one task. These operators produce the same results while
splitting hot keys into chunks, and fall back to standard window functions when there are no hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rillway.functions.aggregates import MergeableAggregate, array_agg
from rillway.functions.columns import ColumnOrName, as_column
from rillway.functions.numbers import floor_divide
from rillway.functions.times import micros
from rillway.plans.chunks import (
    CHUNK_COLUMN,
    Chunks,
    split_hot_keys,
    materialize_if_large,
)
from rillway.plans.skew import find_hot_keys, join_group_results, get_split_count


@dataclass(frozen=True)
class _CumulativeAggregate:
    """An aggregate over ``frame`` within a chunk plus all preceding chunks (following chunks if ``backward``)."""

    total: MergeableAggregate
    frame: WindowSpec
    backward: bool = False


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add cumulative ``aggregates`` per key. Ties in ``order`` are broken arbitrarily."""
    return _running(split_hot_keys(rows, keys, order), aggregates).drop(CHUNK_COLUMN)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 64-bit row number, starting at 1 for each key."""
    return add_running_totals(
        rows, keys, order, **{name: MergeableAggregate("sum", F.lit(1))}
    )


def add_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int,
    after: int = 0,
    position: str = "row_no",
    skewed: bool = True,
) -> Chunks:
    """Add row numbers and window columns that read at most ``before`` preceding and ``after`` following rows.

    Each chunk of a hot key is padded with that many rows from adjacent chunks while the columns are computed.
    """
    chunks = split_hot_keys(rows, keys, order, skewed=skewed)
    row_numbers = {position: F.row_number().over(chunks.window).cast("long")}
    unsplit_df = chunks.whole.withColumns(
        {**row_numbers, **build_columns(chunks.window)}
    )
    if chunks.split is None:
        return Chunks(keys, [position], unsplit_df, None, shuffled=True)

    numbered_df = _running(
        replace(chunks, whole=chunks.split.limit(0)),
        {position: MergeableAggregate("sum", F.lit(1))},
    )
    chunk_size = F.lit(
        max(chunks.split.count() // get_split_count(rows) + 1, before, after)
    )
    first_chunk, owner_chunk, last_chunk = (
        floor_divide(F.col(position) + offset, chunk_size)
        for offset in (-after, 0, before)
    )
    padded_df = numbered_df.drop(CHUNK_COLUMN).withColumn(
        CHUNK_COLUMN,
        F.explode(F.sequence(first_chunk.cast("int"), last_chunk.cast("int"))),
    )
    split_df = padded_df.withColumns(
        build_columns(Window.partitionBy(*chunks.ids).orderBy(position))
    ).filter(F.col(CHUNK_COLUMN) == owner_chunk)
    return Chunks(keys, [position], unsplit_df, split_df)


def add_rolling_row_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    window_size: int,
    position: str,
    skewed: bool = True,
    **aggregates: Column,
) -> DataFrame:
    """Add row numbers and ``aggregates`` over the current row and the ``window_size - 1`` preceding rows."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.over(window.rowsBetween(1 - window_size, 0))
            for name, agg in aggregates.items()
        }

    chunks = add_bounded_window_columns(
        rows,
        keys,
        order,
        build_columns,
        before=window_size - 1,
        position=position,
        skewed=skewed,
    )
    return chunks.rows.drop(CHUNK_COLUMN)


def add_rolling_time_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    duration: timedelta,
    skewed: bool = True,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add ``aggregates`` per key over ``(time - duration, time]``, including all rows with the same timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time is bucketed into
    periods of ``duration``, so every frame is a prefix of one period plus a suffix of the previous one. Each row is
    duplicated one period later, then a forward and a backward running aggregate compute all frames in linear time.
    """
    if skewed and find_hot_keys(rows, [*keys, time]) is not None:
        partials_df = rows.groupBy(*keys, time).agg(
            *[agg.of(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        merge_aggs = {
            name: MergeableAggregate(agg.kind, name) for name, agg in aggregates.items()
        }
        rolling_df = _compute_rolling_totals(
            materialize_if_large(partials_df), keys, time, duration, skewed, merge_aggs
        )
        return join_group_results(rows, rolling_df, [*keys, time])
    return _compute_rolling_totals(rows, keys, time, duration, skewed, aggregates)


def rank_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    descending: bool = False,
    name: str = "rank",
) -> DataFrame:
    """Add SQL ``RANK`` per key: one plus the number of rows that sort strictly before the current row."""
    order = [F.desc(order_col) if descending else F.asc(order_col)]
    if find_hot_keys(rows, keys) is None:
        return rows.withColumn(
            name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        )
    counts_df = rows.groupBy(*keys, order_col).agg(F.count("*").alias("_peers"))
    cumulative_df = add_running_totals(
        materialize_if_large(counts_df),
        keys,
        order,
        _through=MergeableAggregate("sum", "_peers"),
    )
    return join_group_results(
        rows,
        cumulative_df.selectExpr(*keys, order_col, f"_through - _peers + 1 AS {name}"),
        [*keys, order_col],
    )


def collect_sorted_pages(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Collect each key's values, including nulls, in ascending ``order`` into arrays sequenced by ``page``.

    Only hot keys are split into multiple pages, which keeps every array small enough for one task.
    """
    return _collect_pages(split_hot_keys(rows, keys, order), value, name)


def collect_sorted_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Collect one sorted array per key. Hot keys are sorted in parallel, but each final array must fit in one row."""
    chunks = split_hot_keys(rows, keys, order)
    pages_df = _collect_pages(chunks, value, name)
    if chunks.split is None:
        return pages_df.drop("page")
    return pages_df.groupBy(*keys).agg(F.flatten(array_agg(name, "page")).alias(name))


def _collect_pages(chunks: Chunks, value: ColumnOrName, name: str) -> DataFrame:
    pages_df = chunks.rows.groupBy(*chunks.ids).agg(
        array_agg(value, *chunks.order).alias(name)
    )
    return pages_df.withColumnRenamed(CHUNK_COLUMN, "page")


def _compute_rolling_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    duration: timedelta,
    skewed: bool,
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    is_shifted = F.col("_echo")
    time_micros = F.unix_micros(time) + F.when(is_shifted, micros(duration)).otherwise(
        0
    )
    duplicated_df = rows.withColumn(
        "_echo", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumns(
        {
            "_instant": time_micros,
            "_period": floor_divide(time_micros, F.lit(micros(duration))),
        }
    )
    chunks = split_hot_keys(
        duplicated_df, [*keys, "_period"], ["_instant"], split_ties=False, skewed=skewed
    )
    prefix_frame = chunks.window.rangeBetween(Window.unboundedPreceding, 0)
    suffix_frame = (
        Window.partitionBy(*chunks.ids)
        .orderBy(F.desc("_instant"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_aggs = {}
    for name, agg in aggregates.items():
        value = as_column(agg.value)
        cumulative_aggs[f"_newer_{name}"] = _CumulativeAggregate(
            MergeableAggregate(agg.kind, F.when(~is_shifted, value)), prefix_frame
        )
        cumulative_aggs[f"_older_{name}"] = _CumulativeAggregate(
            MergeableAggregate(agg.kind, F.when(is_shifted, value)),
            suffix_frame,
            backward=True,
        )
    rolling_columns = [
        aggregate.combine(F.col(f"_newer_{name}"), F.col(f"_older_{name}")).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return (
        _apply_cumulative_aggregates(chunks, cumulative_aggs)
        .filter(~is_shifted)
        .select(*rows.drop(*aggregates).columns, *rolling_columns)
    )


def _running(chunks: Chunks, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
    def build_frame(agg: MergeableAggregate) -> WindowSpec:
        return chunks.window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.with_own_row else -1
        )

    return _apply_cumulative_aggregates(
        chunks,
        {
            name: _CumulativeAggregate(agg, build_frame(agg))
            for name, agg in aggregates.items()
        },
    )


def _apply_cumulative_aggregates(
    chunks: Chunks, aggregates: dict[str, _CumulativeAggregate]
) -> DataFrame:
    local_columns = {
        name: agg.total.of(agg.total.value).over(agg.frame)
        for name, agg in aggregates.items()
    }
    if chunks.split is None:
        return chunks.rows.withColumns(local_columns)

    def build_carry_frame(agg: _CumulativeAggregate) -> WindowSpec:
        order = F.desc(CHUNK_COLUMN) if agg.backward else F.asc(CHUNK_COLUMN)
        return (
            Window.partitionBy(*chunks.keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
    carry_df = (
        chunks.split.groupBy(*chunks.ids)
        .agg(
            *[
                agg.total.of(agg.total.value).alias(carry_col)
                for carry_col, agg in carry_aggs.items()
            ]
        )
        .withColumns(
            {
                carry_col: agg.total.of(carry_col).over(build_carry_frame(agg))
                for carry_col, agg in carry_aggs.items()
            }
        )
    )
    combined_columns = {
        name: agg.total.combine(F.col(name), F.col(f"_carry_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        chunks.with_context(carry_df)
        .rows.withColumns(local_columns)
        .withColumns(combined_columns)
        .drop(*carry_aggs)
    )
