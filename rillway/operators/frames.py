"""Operations with pandas semantics: NaN counts as missing, and DataFrames align on column names and index columns."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, column: str) -> Column:
    """Return a predicate that is true where the column is null or NaN."""
    value = F.col(column)
    can_be_nan = isinstance(df.schema[column].dataType, FloatType | DoubleType)
    return value.isNull() | F.isnan(value) if can_be_nan else value.isNull()


def union_with_label(
    dfs: Mapping[str, DataFrame],
    label_col: str,
    join: Literal["outer", "inner"] = "outer",
) -> DataFrame:
    """Union DataFrames by column name, with each source's name in ``label_col``. "inner" keeps only common columns."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    common_columns = [
        column
        for column in union_df.columns
        if all(column in df.columns for df in labelled_dfs)
    ]
    return union_df if join == "outer" else union_df.select(*common_columns)


def join_on_index(
    dfs: Sequence[DataFrame],
    index: Sequence[str],
    join: Literal["outer", "inner"] = "outer",
) -> DataFrame:
    """Join DataFrames on a unique ``index`` using null-safe equality."""
    indexed_dfs = [df.withColumn("_index", F.struct(*index)).drop(*index) for df in dfs]
    joined_df = reduce(
        lambda left, right: left.join(right, "_index", join), indexed_dfs
    )
    return joined_df.select("_index.*", *joined_df.columns[1:])


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    value_aliases: Mapping[object, str],
    aggregate: Column,
) -> DataFrame:
    """Pivot to one column per ``pivot_col`` value in ``value_aliases``, dropping rows with other values.

    Listing the values up front fixes the schema and avoids an extra pass to collect them.
    """
    pivoted_df = (
        df.where(F.col(pivot_col).isin(*value_aliases))
        .groupBy(*index)
        .pivot(pivot_col, list(value_aliases))
        .agg(aggregate)
    )
    return pivoted_df.toDF(*index, *value_aliases.values())
