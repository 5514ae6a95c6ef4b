"""Choose join strategies and partitioning based on input size."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.session import is_local_master, override_setting

MEBIBYTE = 1 << 20
SPLIT_BYTES = 128 * MEBIBYTE
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_ROW_OVERHEAD_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's file-based size estimate, which ignores filters and generators and multiplies across joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast threshold. Larger inputs fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_for_runtime_stats(aggregated_df: DataFrame) -> DataFrame:
    """Add a separate shuffle after an aggregate that will be joined back to its input.

    This lets adaptive query execution (AQE) see the aggregate's actual size and either broadcast it or split the
    other side's skewed partitions. AQE does neither for a join that reuses the aggregate's partitioning.
    """
    return aggregated_df.hint("rebalance")


def prevent_oversized_broadcast(df: DataFrame) -> DataFrame:
    """Avoid broadcasting a Parquet table that is small on disk but large in memory, as key tables often are."""
    if not fits_broadcast(df):
        return df
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    in_memory_bytes = df.count() * (
        _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    )
    return df.hint("merge") if in_memory_bytes > threshold else df


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Prefer shuffled hash joins over sort-merge joins within this context.

    A hash table can't spill, so adaptive query execution only switches after confirming that no build-side partition
    exceeds the session's advisory partition size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return override_setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def ensure_parallelism(
    df: DataFrame, size_reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition an input with too few file splits to use all cores. Call this before expensive per-row work.

    An input with enough splits is returned unchanged, so this never shuffles large tables. Streams have no size
    estimate, so pass a comparable table as ``size_reference_df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(
        df if size_reference_df is None else size_reference_df
    )
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_cores)
        if MEBIBYTE // 4 < size_bytes < num_cores * split_bytes // 2
        else df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which cluster admins tune to control task size."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks, allowing for executors that have not joined the cluster yet."""
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_master(spark.sparkContext.master):
        return num_cores
    return max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
