"""Gap filling for irregular time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Forward-fill missing periods between each key's rows, flagging the generated rows with ``is_filled``.

    ``period_col`` is a date or integer column. Each key has at most one row per period, so its row count is bounded
    by the time range.
    """
    last_period = F.coalesce(
        F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - 1,
        period_col,
    )
    filled_df = df.withColumn("_last", last_period).withColumn(
        "_period", F.explode(F.sequence(period_col, "_last"))
    )
    flagged_df = filled_df.withColumns(
        {
            "is_filled": F.col("_period") != F.col(period_col),
            period_col: F.col("_period"),
        }
    )
    return flagged_df.select(*df.columns, "is_filled")
