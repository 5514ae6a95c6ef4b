"""Hot-key detection and skew-aware joins. A hot key has too many rows for one task.

Two session settings tune detection. Neither affects results.

``rillway.skew.minBytes``
    Inputs estimated below this size are not checked for hot keys.
``rillway.skew.minRows``
    Keys with fewer rows than this are never considered hot.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.plans.sizing import (
    MEBIBYTE,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

MIN_BYTES_SETTING = "rillway.skew.minBytes"
MIN_ROWS_SETTING = "rillway.skew.minRows"

_SPLITS_PER_PARTITION = 4
_SAMPLE_ROWS_PER_HOT_KEY = 100


def may_be_skewed(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough for skew to matter. Smaller inputs fit in a single task."""
    return estimate_size_bytes(df) >= int(
        df.sparkSession.conf.get(MIN_BYTES_SETTING, str(MEBIBYTE))
    )


def get_split_count(df: DataFrame) -> int:
    """Return the number of splits to divide hot-key rows into."""
    return _SPLITS_PER_PARTITION * get_shuffle_partitions(df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that fill more than a quarter of an average shuffle partition, or None if there are none.

    There are therefore fewer than four hot keys per shuffle partition regardless of input size, so the result is
    safe to broadcast. It is estimated from a sample and collected to the driver, so every use sees the same keys.
    """
    if not may_be_skewed(df):
        return None
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / _get_min_hot_key_rows(df))
    sample_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    return _collect_most_frequent_keys(
        sample_counts_df, keys, F.col("_rows") / fraction
    )


def _collect_most_frequent_keys(
    counts_df: DataFrame, keys: Sequence[str], row_count: Column
) -> DataFrame | None:
    rows_per_split = counts_df.agg(
        F.sum(row_count) / get_split_count(counts_df)
    ).scalar()
    hot_keys_df = counts_df.filter(
        row_count > F.greatest(rows_per_split, F.lit(_get_min_hot_key_rows(counts_df)))
    ).select(*keys)
    hot_keys_table = hot_keys_df.toArrow()
    return (
        counts_df.sparkSession.createDataFrame(hot_keys_table, hot_keys_df.schema)
        if hot_keys_table.num_rows
        else None
    )


def _get_min_hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_ROWS_SETTING, "50000"))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. The key columns of ``left_df`` are kept."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def skew_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Equi-join ``many``, which may be arbitrarily skewed, to ``few``, which must have only a few rows per key.

    ``few`` is broadcast if it is small enough. Otherwise hot keys are salted to spread them across all shuffle
    partitions, and their rows in ``few`` are replicated for each salt value.
    """
    if fits_broadcast(few):
        return many.join(F.broadcast(few), list(keys), how)
    return _salted_join(many, few, keys, find_hot_keys(many, keys), how)


def skew_join_with_counts(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    count: str,
    *,
    total: int,
    largest: int,
) -> DataFrame:
    """Perform an inner ``skew_join`` using precomputed row counts instead of sampling.

    The ``count`` column of ``few`` holds each key's row count in ``many``. The sum (``total``) and maximum
    (``largest``) of those counts determine whether any key is hot. Only then is ``few`` scanned for the hot keys,
    with the filter pushed down to the scan.
    """
    if fits_broadcast(few):
        return many.join(F.broadcast(few.drop(count)), list(keys))
    threshold = max(total // get_split_count(few), _get_min_hot_key_rows(few))
    hot_keys_df = (
        _collect_most_frequent_keys(
            few.filter(F.col(count) > threshold), keys, F.col(count)
        )
        if largest > threshold
        else None
    )
    return _salted_join(many, few.drop(count), keys, hot_keys_df, "inner")


def _salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    how: str,
) -> DataFrame:
    if hot_keys_df is None:
        return many.join(few, list(keys), how)
    return (
        add_salt(many, hot_keys_df)
        .join(replicate_for_salts(few, hot_keys_df), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_group_results(
    df: DataFrame, results_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each group's single result row back to the group's rows, using a null-safe, skew-aware join."""
    group_key = F.struct(*keys).alias("_group")
    return skew_join(
        df.select("*", group_key),
        results_df.select("*", group_key).drop(*keys),
        ["_group"],
    ).drop("_group")


def add_salt(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add ``_salt``: hash-based for hot keys, otherwise 0. A retried task computes the same salt for the same input."""
    scalar_columns = [
        name for name, dtype in df.dtypes if "<" not in dtype and dtype != "variant"
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *scalar_columns),
        F.lit(get_shuffle_partitions(df)),
    )
    return (
        _flag_hot_keys(df, hot_keys_df)
        .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(0))
        .drop("_hot")
    )


def replicate_for_salts(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add ``_salt``, replicating each row for every salt value that ``add_salt`` can assign to its key."""
    max_salt = F.when(F.col("_hot"), get_shuffle_partitions(df) - 1).otherwise(0)
    return (
        _flag_hot_keys(df, hot_keys_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
        .drop("_hot")
    )


def _flag_hot_keys(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    return null_safe_join(
        df,
        F.broadcast(hot_keys_df.withColumn("_hot", F.lit(True))),
        hot_keys_df.columns,
        "left",
    )
