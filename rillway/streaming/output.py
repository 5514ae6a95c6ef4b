"""Output configuration and result handles for streaming jobs."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillway.functions.times import format_interval
from rillway.plans.lineage import temp_table_scope, new_temp_path
from rillway.plans.sizing import (
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    get_target_parallelism,
)
from rillway.session import override_setting
from rillway.sources.catalog import CatalogTable, LoadRejectedError
from rillway.sources.filesystem import FileSystem


@dataclass(frozen=True)
class StreamOutput:
    """A directory for a job's tables and checkpoint. A job restarted on the same directory resumes from the checkpoint.

    With ``every``, the job triggers at that interval until it is stopped. Without it, the job processes all available
    input and then stops. ``state_partitions`` overrides the session's number of shuffle partitions, which Spark
    fixes at a job's first start and never adapts for keyed state.
    """

    folder: str
    every: timedelta | None = None
    state_partitions: int | None = None

    def path(self, name: str = "results") -> str:
        return f"{self.folder}/{name}"

    def require_own(self, spark: SparkSession, table: CatalogTable) -> None:
        """Reject a non-empty table if there is no checkpoint, since batches that reuse earlier IDs would be skipped."""
        if (
            not FileSystem(spark, self.folder).exists(self.path("checkpoint"))
            and table.read(spark).inputFiles()
        ):
            raise LoadRejectedError(
                f"table {table.name} wasn't written by the job in {self.folder}"
            )

    def start(
        self,
        stream_df: DataFrame,
        start_query: Callable[[DataStreamWriter], StreamingQuery],
        mode: str = "append",
    ) -> StreamingQuery:
        """Configure a writer's trigger and checkpoint, then call ``start_query`` to choose a sink and start it."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        writer = stream_df.writeStream.outputMode(mode).trigger(**trigger)
        with override_setting(
            stream_df.sparkSession,
            SHUFFLE_PARTITIONS,
            self.state_partitions or get_shuffle_partitions(stream_df),
        ):
            return start_query(
                writer.option("checkpointLocation", self.path("checkpoint"))
            )

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. A batch may be retried after a failure."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temp_table_scope():
                process_batch(batch_df, batch_id)

        return self.start(
            stream_df,
            lambda writer: writer.foreachBatch(process_batch_with_cleanup).start(),
            mode,
        )


def new_temp_output(spark: SparkSession) -> StreamOutput:
    """Create a temporary output for a single run. It exists for the lifetime of the Spark application."""
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), get_target_parallelism(spark)
    )
    return StreamOutput(new_temp_path(spark, "stream"), state_partitions=num_partitions)


@dataclass(frozen=True)
class LiveResult:
    """Handle to a started job. ``read`` returns the rows published so far, and ``counted`` the stored counters."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    counted: Callable[[], Mapping[str, int]] = dict

    def wait(self) -> DataFrame:
        """Block until the query terminates and return its result."""
        self.query.awaitTermination()
        return self.read()

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveResult":
        """Return a handle to the same job that applies ``transform`` whenever the result is read."""
        return LiveResult(self.query, lambda: transform(self.read()), self.counted)

    def counters(self) -> Counter:
        """Return the stored counters, plus a ``batches`` count and the observed metrics.

        The batch count and observed metrics cover only the progress reports that Spark retains in ``recentProgress``.
        """
        totals = Counter(batches=0, **self.counted())
        for progress in self.query.recentProgress:
            totals["batches"] += "addBatch" in progress.durationMs
            totals.update(
                {name: values[0] for name, values in progress.observedMetrics.items()}
            )
        return totals
