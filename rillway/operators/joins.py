"""Skew-aware joins, co-grouping, as-of joins and side input joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from rillway.functions.aggregates import MergeableAggregate
from rillway.functions.times import MICROSECOND, shift_time
from rillway.operators.ordered import add_running_totals
from rillway.operators.windows import WindowSpec
from rillway.plans.sizing import repartition_for_runtime_stats
from rillway.plans.skew import skew_join


def left_join_with_defaults(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Left-join and fill unmatched rows with ``defaults``. Nulls in matched rows are preserved."""
    joined_df = skew_join(
        left_df, right_df.withColumn("_matched", F.lit(True)), keys, "left"
    )
    filled_columns = {
        name: F.when(F.col("_matched"), F.col(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return joined_df.withColumns(filled_columns).drop("_matched")


def tagged_union(keys: Sequence[str] = (), /, **inputs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames with different schemas.

    The result has ``keys`` and one struct per input, named after its keyword and null in rows from other inputs.
    """
    tagged_dfs = [
        df.select(*keys, F.struct(*df.columns).alias(tag)) for tag, df in inputs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def co_group(keys: Sequence[str], /, **inputs: DataFrame) -> GroupedData:
    """Group several inputs by ``keys`` in one shuffle, treating null as a regular key.

    Aggregates reference an input's columns as ``<keyword>.<column>``. Partial aggregation runs before the shuffle,
    so a key's rows are only collected if the caller aggregates them into a list.
    """
    return tagged_union(keys, **inputs).groupBy(*keys)


def side_value(df: DataFrame, aggregate: Column) -> Column:
    """Aggregate ``df`` into a scalar subquery that can be used in expressions on any DataFrame."""
    return df.agg(aggregate).scalar()


def join_windowed_side(
    main_df: DataFrame,
    side_df: DataFrame,
    side_windows: WindowSpec,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each ``main_df`` window to the latest ``side_df`` window that contains its maximum timestamp."""
    max_timestamp = shift_time("window_end", -MICROSECOND)
    side_window_start = F.when(
        side_windows.end(max_timestamp) > max_timestamp,
        side_windows.start(max_timestamp),
    )
    lookup_df = side_df.drop("window_end").withColumnRenamed(
        "window_start", "side_window_start"
    )
    return main_df.withColumn("side_window_start", side_window_start).join(
        repartition_for_runtime_stats(lookup_df), [*keys, "side_window_start"], "left"
    )


def join_as_of(
    df: DataFrame,
    time_col: str,
    versions_df: DataFrame,
    valid_from_col: str,
    keys: Sequence[str],
    precedence_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the key's highest-precedence version from strictly before ``time_col``.

    A version with a null ``valid_from_col`` has no lower time bound. Rows and versions are unioned and scanned in
    time order rather than joined pairwise, so the work is linear even when a key has many of both.
    """
    value_columns = [
        column
        for column in versions_df.columns
        if column not in (*keys, valid_from_col, precedence_col)
    ]
    candidates_df = versions_df.dropna(subset=list(keys)).select(
        *keys,
        F.col(valid_from_col).alias(time_col),
        F.struct(precedence_col, *value_columns).alias("_offered"),
    )
    union_df = df.unionByName(candidates_df, allowMissingColumns=True)
    as_of_df = add_running_totals(
        union_df,
        keys,
        [time_col, F.col("_offered").isNotNull()],
        **{output_col: MergeableAggregate("max", "_offered")},
    )
    return as_of_df.filter(F.col("_offered").isNull()).drop("_offered")
