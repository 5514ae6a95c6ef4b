"""Build a Spark session tuned for the library's jobs."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if a downstream aggregate then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a hot key's session windows within each input partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches repeat the same plans, so let them reuse generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CLUSTER_SETTINGS = {
    # Keep keyed state on disk with changelog checkpointing so that it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, inputs are small and runtime is dominated by task startup and memory allocation.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.buffer.pageSize": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "rillway",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The settings only affect performance: job results are the same on any session."""
    deployment_settings = (
        LOCAL_SETTINGS if master and is_local_master(master) else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **deployment_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether the master URL specifies local mode."""
    return master.partition("[")[0] == "local"


@contextmanager
def override_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
