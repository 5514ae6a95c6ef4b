"""Top-N selection, globally and per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName
from rillway.operators.ordered import add_row_numbers
from rillway.plans.skew import null_safe_join

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    For small ``n``, Spark applies a window group limit to each input partition before the shuffle, so hot keys don't
    cause skew. At or above the threshold for that optimization, hot keys are numbered in chunks.
    """
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked_df.filter(F.col(rank_col) <= n)
    ranked_df = add_row_numbers(df, keys, order_by, rank_col).filter(
        F.col(rank_col) <= n
    )
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("int"))


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_with_ties(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the largest non-null values in ``column``, plus any rows tied at the cutoff."""
    top_values_df = df.select(column).orderBy(F.desc_nulls_last(column)).limit(n)
    return df.filter(F.col(column) >= top_values_df.agg(F.min(column)).scalar())


def get_max_rows_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with their key's maximum value. The join key includes ``column`` to reduce hot-key skew."""
    max_values_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.max(column).alias(column))
    )
    return null_safe_join(df, max_values_df, [*keys, column], "left_semi")
