"""File-based streaming sources: watch a directory for new files, or replay a stored table in arrival order.

Jobs accept any streaming DataFrame. Inputs annotated with ``ArrivalOrderedStream`` require arrival times that never
decrease between micro-batches. Their clock is driven by the rows, so an idle or finished source advances it with a
heartbeat: a row with only the ``heartbeat`` flag and a timestamp. Jobs on a plain ``Stream`` expect no heartbeats.
"""

import json
import math
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Annotated

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillway.plans.lineage import new_temp_path
from rillway.plans.sizing import (
    MEBIBYTE,
    SPLIT_BYTES,
    estimate_size_bytes,
    ensure_parallelism,
    get_target_parallelism,
)
from rillway.sources.filesystem import FileSystem
from rillway.sources.tables import load_table, get_parquet_schema, table_path

ARRIVAL_COLUMN = "arrival_time"
HEARTBEAT_COLUMN = "heartbeat"
# A heartbeat with this timestamp marks the end of a stream. 2262 is the last year that pandas can represent.
END_OF_STREAM = datetime(2262, 1, 1, tzinfo=UTC)

_MS_BETWEEN_FILES = 10
_MTIME_RESOLUTION_SECONDS = 1


@dataclass(frozen=True)
class StreamInput:
    """Marks a job parameter as a stream and names the column it must be ordered by, if any."""

    order: str | None = None


Stream = Annotated[DataFrame, StreamInput()]
ArrivalOrderedStream = Annotated[DataFrame, StreamInput(ARRIVAL_COLUMN)]


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files as they appear, in micro-batches of about one split per core. ``schema`` is optional for Parquet."""
    reader = spark.readStream.format(file_format).schema(
        schema or get_parquet_schema(spark, path)
    )
    reader = reader.option(
        "maxBytesPerTrigger", SPLIT_BYTES * get_target_parallelism(spark)
    )
    # By default Spark ignores a new file that is a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and glob patterns, so turn a single file's path into a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.load(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, costly_rows: bool = False
) -> DataFrame:
    """Stream a table's files in arbitrary order. ``costly_rows`` spreads a table with few files across all cores."""
    stream_df = watch_folder(spark, table_path(data_dir, name))
    return (
        ensure_parallelism(stream_df, load_table(spark, data_dir, name))
        if costly_rows
        else stream_df
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Replay a table's ``columns`` and arrival times as a bounded stream in arrival order."""
    return replay(load_table(spark, data_dir, name).select(*columns, ARRIVAL_COLUMN))


def replay(
    table: DataFrame,
    order_col: str = ARRIVAL_COLUMN,
    *,
    folder: str | None = None,
    min_batches: int = 2,
    end: bool = True,
) -> DataFrame:
    """Replay a table as a stream in ascending order of ``order_col``.

    If ``order_col`` is a timestamp and ``end`` is set, an end-of-stream heartbeat follows the last row.
    The sorted rows are written to files under ``folder``, which later calls reuse without sorting again.
    The number of micro-batches scales with the table size to keep each batch bounded.
    """
    spark = table.sparkSession
    folder = folder or new_temp_path(spark, "replay")
    fs = FileSystem(spark, folder)
    manifest_path = f"{folder}/replay.json"
    replay_df = (
        with_heartbeat(table, order_col, END_OF_STREAM)
        if end and (order_col, "timestamp") in table.dtypes
        else table
    )
    if not fs.exists(manifest_path):
        size_bytes = estimate_size_bytes(table)
        parallelism = get_target_parallelism(spark)
        num_batches = max(
            min_batches, math.ceil(size_bytes / (parallelism * SPLIT_BYTES))
        )
        files_per_batch = max(
            1, min(parallelism, size_bytes // (num_batches * MEBIBYTE // 2))
        )
        path = fs.new_folder(folder, "sorted").path
        tagged_df = replay_df.withColumn("_origin", F.spark_partition_id())
        tagged_df.repartitionByRange(
            num_batches * files_per_batch, order_col, "_origin"
        ).drop("_origin").write.parquet(path)
        if not _set_ordered_mtimes(fs, part_files := fs.glob(f"{path}/part-*")):
            path = _copy_in_order(
                spark, part_files, files_per_batch, fs.new_folder(folder, "copied").path
            )
        fs.create_text(
            manifest_path,
            json.dumps({"path": path, "files_per_batch": files_per_batch}),
        )
    elif (
        replayed_count := spark.read.parquet(
            json.loads(fs.read_text(manifest_path))["path"]
        ).count()
    ) != replay_df.count():
        raise ValueError(
            f"the table has changed since {replayed_count} rows of it were replayed; start in a new folder"
        )
    manifest = json.loads(fs.read_text(manifest_path))
    reader = spark.readStream.schema(replay_df.schema).option(
        "maxFilesPerTrigger", manifest["files_per_batch"]
    )
    return reader.parquet(manifest["path"])


class StreamTerminator:
    """Signals the end of an unordered stream, which has no heartbeats of its own.

    Run the job on ``stream`` until it has consumed all rows, call ``end``, then let it process one more batch.
    """

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self._beat = with_heartbeat(
            rows.sparkSession.range(0).drop("id"), ARRIVAL_COLUMN, END_OF_STREAM
        )
        self._folder = folder
        heartbeat_df = watch_folder(
            rows.sparkSession, f"{folder}/*.parquet", self._beat.schema
        )
        self.stream = rows.unionByName(heartbeat_df, allowMissingColumns=True)

    def end(self) -> None:
        self._beat.write.mode("ignore").parquet(self._folder)


def with_heartbeat(rows: DataFrame, time_col: str, watermark: datetime) -> DataFrame:
    """Append a heartbeat to ``rows``, signaling that no later row has a ``time_col`` before ``watermark``."""
    heartbeat_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.lit(watermark).alias(time_col), F.lit(True).alias(HEARTBEAT_COLUMN)
    )
    return rows.unionByName(heartbeat_df, allowMissingColumns=True)


def is_heartbeat(rows: DataFrame) -> Column:
    """Return a predicate matching heartbeat rows. It is always false if there is no heartbeat column."""
    return (
        F.col(HEARTBEAT_COLUMN).eqNullSafe(True)
        if HEARTBEAT_COLUMN in rows.columns
        else F.lit(False)
    )


def drop_heartbeats(rows: DataFrame) -> DataFrame:
    """Filter out heartbeat rows and drop the heartbeat column."""
    return (
        rows.where(~is_heartbeat(rows)).drop(HEARTBEAT_COLUMN)
        if HEARTBEAT_COLUMN in rows.columns
        else rows
    )


def _set_ordered_mtimes(fs: FileSystem, paths: list[str]) -> bool:
    """Set increasing modification times on ``paths``, since Spark's file source reads the oldest files first.

    Return False if modification times can't be set, as on an object store.
    """
    first_mtime_ms = fs.modified_ms(paths[0]) - _MS_BETWEEN_FILES * len(paths)
    for index, path in enumerate(paths):
        fs.set_modified_ms(path, first_mtime_ms + _MS_BETWEEN_FILES * index)
        if index == 0 and fs.modified_ms(path) != first_mtime_ms:
            return False
    return True


def _copy_in_order(
    spark: SparkSession, paths: list[str], files_per_batch: int, folder: str
) -> str:
    """Copy files one micro-batch at a time so that later batches have later modification times."""
    for start in range(0, len(paths), files_per_batch):
        batch_df = spark.read.parquet(*paths[start : start + files_per_batch])
        batch_df.repartition(files_per_batch).write.mode("append").parquet(folder)
        time.sleep(_MTIME_RESOLUTION_SECONDS)
    return folder
