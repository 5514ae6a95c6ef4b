"""Multiset (bag) operations on DataFrames, with duplicate rows counted and null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_only``, ``in_both`` and ``right_only`` counts per distinct row. Shuffles partial counts once."""
    tagged_df = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    common_count = F.least(left_count, right_count)
    return tagged_df.groupBy(*left.columns).agg(
        (left_count - common_count).alias("left_only"),
        common_count.alias("in_both"),
        (right_count - common_count).alias("right_only"),
    )
