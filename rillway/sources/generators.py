"""Generate timestamps (ticks) at fixed intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import floor_divide
from rillway.functions.times import micros
from rillway.plans.sizing import get_shuffle_partitions

_TICKS_PER_BLOCK = 10_000


def generate_ticks(
    ranges_df: DataFrame,
    start_column: str,
    stop_column: str,
    interval: timedelta,
    output_column: str = "tick",
) -> DataFrame:
    """Explode each row into timestamps spaced ``interval`` apart, from ``start_column`` to ``stop_column`` inclusive.

    Long ranges are split into blocks so that multiple tasks can generate them in parallel.
    """
    step_micros = F.lit(micros(interval)).cast("long")
    block_size = F.lit(_TICKS_PER_BLOCK)
    last_index = floor_divide(
        F.unix_micros(stop_column) - F.unix_micros(start_column), step_micros
    )
    blocks_df = ranges_df.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, block_size.cast("long")))
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + block_size - 1, last_index)
    )
    indexed_df = blocks_df.repartition(
        get_shuffle_partitions(ranges_df), start_column, "_first"
    ).withColumn("_number", F.explode(indices))
    timestamp = F.timestamp_micros(
        F.unix_micros(start_column) + F.col("_number") * step_micros
    )
    return indexed_df.select(*ranges_df.columns, timestamp.alias(output_column))
