"""Jobs that are defined once and run in either batch or streaming mode.

A job function returns a flow. For batch inputs, ``compute`` returns the result as a DataFrame. For streaming inputs,
``publish`` incrementally maintains the same result in an output directory with exactly-once semantics. Flow types
differ in how they update that result; more are defined in ``revisions``, ``carry``, ``joins`` and ``delivery``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.columns import named
from rillway.sources.tables import write_table
from rillway.streaming.output import LiveResult, StreamOutput, new_temp_output
from rillway.streaming.sinks import append_to_files
from rillway.streaming.tables import (
    FULL_VIEW,
    BEFORE_FIRST_BATCH,
    MergedTable,
    TableView,
    UpsertTable,
)

Transform = Callable[[DataFrame], DataFrame]


class Flow(ABC):
    """A job definition bound to its inputs."""

    @abstractmethod
    def compute(self) -> DataFrame:
        """Compute the result from batch inputs."""

    @abstractmethod
    def publish(self, output: StreamOutput) -> LiveResult:
        """Start or resume the job on streaming inputs."""

    def store(self, output: StreamOutput) -> DataFrame:
        """Compute the result from batch inputs and write it to a new output."""
        return write_table(self.compute(), output.path())

    def drain(self, spark: SparkSession) -> DataFrame:
        """Process all available streaming input into a temporary directory and return the result."""
        return self.publish(new_temp_output(spark)).wait()

    def shown_as(self, transform: Transform) -> "Flow":
        """Return a view of this flow that applies ``transform`` whenever the result is read."""
        return _ViewFlow(self, transform)


@dataclass(frozen=True)
class _ViewFlow(Flow):
    flow: Flow
    present: Transform

    def compute(self) -> DataFrame:
        return self.present(self.flow.compute())

    def publish(self, output: StreamOutput) -> LiveResult:
        return self.flow.publish(output).view(self.present)


@dataclass(frozen=True)
class AppendFlow(Flow):
    """An append-only flow whose rows are never updated once emitted."""

    rows: DataFrame

    def compute(self) -> DataFrame:
        return self.rows

    def publish(self, output: StreamOutput) -> LiveResult:
        return append_to_files(self.rows, output)


@dataclass(frozen=True)
class UpsertFlow(Flow):
    """An aggregation kept in Spark's state store, whose rows are upserted by ``keys`` whenever they change."""

    totals: DataFrame
    keys: Sequence[str]

    def compute(self) -> DataFrame:
        return self.totals

    def publish(self, output: StreamOutput) -> LiveResult:
        table = UpsertTable(self.totals.sparkSession, output.path(), self.keys)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.last_batch == batch_id:
                # Spark only commits a batch's state if its rows are consumed, so read them even if already published.
                batch_df.write.format("noop").mode("append").save()
            table.add(batch_id, batch_df)

        return LiveResult(
            output.each_batch(self.totals, process_batch, "update"), table.read
        )


@dataclass(frozen=True)
class MergeFlow(Flow):
    """Merges changes into a table with one row per key, optionally initialized from ``start``. See ``MergedTable``.

    ``counters`` are SQL aggregates over all stored rows, including those filtered out by the ``shown`` view.
    """

    changes: DataFrame
    keys: Sequence[str]
    merge: Mapping[str, str]
    start: DataFrame | None = None
    shown: TableView = FULL_VIEW
    counters: Mapping[str, str] = field(default_factory=dict)

    def compute(self) -> DataFrame:
        input_df = (
            self.changes
            if self.start is None
            else self._start().unionByName(self.changes)
        )
        return self.shown(input_df.groupBy(*self.keys).agg(*named(**self.merge)))

    def publish(self, output: StreamOutput) -> LiveResult:
        table = MergedTable(
            self.changes.sparkSession, output.path(), self.keys, self.merge, self.shown
        )
        if self.start is not None and not table.has_batches():
            table.replace(BEFORE_FIRST_BATCH, self._start())

        def compute_counters() -> dict[str, int]:
            totals = (
                table.read().agg(*named(**self.counters)).first()
                if self.counters and table.has_batches()
                else ()
            )
            return {
                name: total or 0
                for name, total in zip(self.counters, totals, strict=False)
            }

        query = output.each_batch(
            self.changes, lambda batch_df, batch_id: table.add(batch_id, batch_df)
        )
        return LiveResult(query, table.published, compute_counters)

    def _start(self) -> DataFrame:
        """Align the initial rows to the schema of the changes, filling missing columns with nulls."""
        return self.start.to(
            self.changes.select(*self.keys, *self.merge).schema.toNullable()
        )
