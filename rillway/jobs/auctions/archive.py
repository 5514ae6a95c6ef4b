"""Archive the event stream by event-time window."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillway.functions.times import DAY, HOUR, MINUTE, shift_time
from rillway.jobs.auctions.bids import BID_FIELDS
from rillway.operators.frames import union_with_label
from rillway.operators.windows import WindowSpec, fixed_windows
from rillway.plans.sizing import get_shuffle_partitions, repartition_for_runtime_stats
from rillway.sources.filesystem import FileSystem
from rillway.sources.formats import TIMESTAMP_OPTIONS
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.feeds import ArrivalOrderedStream, Stream, drop_heartbeats
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.tables import (
    BatchFolders,
    BatchTable,
    MergedTable,
    Segment,
    read_published,
)
from rillway.streaming.watermarks import DROPPED_LATE_METRIC, is_expired

_EVENTS_PER_SHARD = 100_000


def union_site_events(
    persons: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Union persons, auctions and bids into one table or stream with all their columns and a ``kind`` label."""
    return union_with_label(
        {"person": persons, "auction": auctions, "bid": bids}, "kind"
    )


def archive_events(
    events: Stream,
    size: timedelta = 5 * MINUTE,
    lateness: timedelta = DAY,
    max_shards: int = 25,
) -> Flow:
    """Write events as JSON Lines by window and shard, and maintain a file index with one row per window.

    The shard count scales with each window's volume, and late events are written to additional files. The index is
    updated after the files are complete, so it never references a partial file. The result summarizes the indexed files.
    """
    windows = fixed_windows(size)
    accepted_events = drop_heartbeats(events).filter(
        ~is_expired(windows.end("date_time"), lateness)
    )
    return _EventArchiver(accepted_events, windows, max_shards)


def archive_site(persons: Stream, auctions: Stream, bids: Stream) -> Flow:
    """Archive persons, auctions and bids as one event log indexed by window."""
    return archive_events(union_site_events(persons, auctions, bids))


@dataclass(frozen=True)
class _EventArchiver(Flow):
    events: DataFrame
    windows: WindowSpec
    max_shards: int

    def compute(self) -> DataFrame:
        return summarize_archive(
            self.events.withColumn("window_start", self.windows.start("date_time"))
        )

    def store(self, out: StreamOutput) -> DataFrame:
        if FileSystem(self.events.sparkSession, out.folder).exists(out.path("logs")):
            raise FileExistsError(out.path("logs"))
        self._batch_writer(out)(self.events, 0)
        return self._summary(out)

    def publish(self, out: StreamOutput) -> LiveResult:
        return LiveResult(
            out.each_batch(self.events, self._batch_writer(out)),
            lambda: self._summary(out),
        )

    def _summary(self, out: StreamOutput) -> DataFrame:
        return summarize_archive(
            read_archive(self.events.sparkSession, out, self.events.schema)
        )

    def _batch_writer(self, out: StreamOutput) -> Callable[[DataFrame, int], None]:
        spark = self.events.sparkSession
        logs = BatchFolders(spark, out.path("logs"))
        index = MergedTable(
            spark,
            out.path("index"),
            ["window_start"],
            {"files": "flatten(collect_list(files))"},
        )

        def write_batch(events: DataFrame, batch_id: int) -> None:
            folder = logs.write_once(
                Segment(batch_id), lambda: self._log_writer(events)
            )
            files = spark.read.load(
                folder, "binaryFile", recursiveFileLookup=True
            ).selectExpr(
                "timestamp_millis(bigint(regexp_extract(path, '=(-?[0-9]+)_shard[0-9]+/[^/]+$'))) AS window_start",
                "array(_metadata.file_path) AS files",
            )
            index.add(batch_id, files)

        return write_batch

    def _log_writer(self, events: DataFrame) -> DataFrameWriter:
        window = F.unix_millis(self.windows.start("date_time")).alias("window")
        num_shards = F.least(
            F.ceil(F.count("*") / _EVENTS_PER_SHARD), F.lit(self.max_shards)
        ).alias("shards")
        windowed = events.select(
            window, F.struct("*").alias("event"), F.spark_partition_id().alias("origin")
        )
        sharded = windowed.join(
            repartition_for_runtime_stats(events.groupBy(window).agg(num_shards)),
            "window",
        ).selectExpr(
            "concat(window, '_shard', pmod(hash(event, origin), shards)) AS log",
            "event",
        )
        partitioned = sharded.repartition(get_shuffle_partitions(events), "log")
        return (
            partitioned.select("log", F.to_json("event", TIMESTAMP_OPTIONS))
            .write.format("text")
            .partitionBy("log")
        )


def read_archive(
    spark: SparkSession, out: StreamOutput, schema: StructType
) -> DataFrame:
    """Read events from the indexed files, adding the ``window_start`` of each file's index entry."""
    indexed_files = read_published(spark, out.path("index")).select(
        "window_start", F.explode("files").alias("file")
    )
    folders = list(BatchFolders(spark, out.path("logs")).paths.values())
    events = (
        spark.read.schema(schema).option("recursiveFileLookup", "true").json(folders)
    )
    return (
        events.withColumn("file", F.col("_metadata.file_path"))
        .join(indexed_files, "file")
        .drop("file")
    )


def summarize_archive(events: DataFrame) -> DataFrame:
    """Aggregate the event count, total bid or reserve price in cents, and ``extra`` payload length by window and kind."""
    return events.groupBy("window_start", "kind").agg(
        F.expr("count(*) AS events"),
        F.expr("sum(coalesce(price, reserve, 0)) AS cents"),
        F.expr("sum(length(coalesce(extra, ''))) AS extra_chars"),
    )


def write_details_then_summaries(
    bids: ArrivalOrderedStream,
    out: StreamOutput,
    size: timedelta = HOUR,
    lateness: timedelta = 30 * MINUTE,
) -> LiveResult:
    """Store bids in a detail table, and append a window's summary once it has closed and all its details are stored.

    This guarantees that a window's details are complete by the time its summary row is visible to readers.
    """
    windows = fixed_windows(size)
    details = BatchTable(bids.sparkSession, out.path("details"))
    is_too_late = is_expired(windows.end("date_time"), lateness)

    def process_batch(ctx: MicroBatchContext) -> DataFrame:
        accepted_bids = ctx.rows.filter(~is_too_late)
        details.add(
            ctx.batch,
            accepted_bids.select(
                windows.start("date_time").alias("window_start"), *BID_FIELDS
            ),
        )
        stored_bids = details.added(ctx.batch).selectExpr(
            "window_start", "1L AS bid_count", "price AS price_sum"
        )
        return (
            ctx.with_carried(stored_bids, "NOT closed")
            .groupBy("window_start")
            .agg(
                F.sum("bid_count").alias("bid_count"),
                F.sum("price_sum").alias("price_sum"),
            )
            .withColumn(
                "closed", shift_time("window_start", size + lateness) <= ctx.now
            )
        )

    summaries = Stepped(
        bids,
        process_batch,
        lambda state: state.filter("closed").drop("closed"),
        counters={DROPPED_LATE_METRIC: is_too_late},
    )
    return summaries.publish(out)
