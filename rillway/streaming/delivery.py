"""Deduplicate broker messages, no matter how often or how late they are redelivered.

Spark's ``dropDuplicates`` would keep one state entry per message indefinitely. Offsets are dense, so seen offsets
are stored as bitmaps with one bit per message, and each batch looks up only the offset range that it covers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillway.plans.lineage import cached
from rillway.sources.catalog import CatalogTable
from rillway.sources.messages import MESSAGE_ID_COLUMNS
from rillway.streaming.flows import Flow
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.sinks import CatalogBatchSink
from rillway.streaming.tables import BatchTable, MergedTable

_BITMAP_KEY_COLUMNS = ["offset_word", "topic", "partition_id"]


@dataclass(frozen=True)
class DeduplicatedMessageFlow(Flow):
    """Appends messages, deduplicated across batches by topic, partition and offset."""

    messages: DataFrame

    def compute(self) -> DataFrame:
        return self.messages.dropDuplicates(MESSAGE_ID_COLUMNS)

    def publish(self, output: StreamOutput) -> LiveResult:
        results_table = BatchTable(self.messages.sparkSession, output.path())
        return LiveResult(self.start(output, results_table.add), results_table.read)

    def publish_to(
        self, output: StreamOutput, table: CatalogTable, schema: str
    ) -> LiveResult:
        """Publish to a catalog table with one partition per batch, creating the table with ``schema`` if missing."""
        sink = CatalogBatchSink(self.messages.sparkSession, output, table, schema)
        return LiveResult(self.start(output, sink.add), sink.read)

    def start(
        self, output: StreamOutput, sink: Callable[[int, DataFrame], None]
    ) -> StreamingQuery:
        """Pass each batch's ID and new messages to ``sink``, which must be idempotent per batch ID."""
        offsets_table = MergedTable(
            self.messages.sparkSession,
            output.path("offsets"),
            _BITMAP_KEY_COLUMNS,
            {"seen": "bit_or(seen)"},
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                _add_offset_bitmap_columns(batch_df.dropDuplicates(MESSAGE_ID_COLUMNS))
            ) as messages_df:
                unseen_df = messages_df
                if (
                    seen_df := offsets_table.before(
                        batch_id,
                        among=messages_df.select(*_BITMAP_KEY_COLUMNS).distinct(),
                    )
                ) is not None:
                    unseen_df = messages_df.join(
                        seen_df, _BITMAP_KEY_COLUMNS, "left"
                    ).filter("coalesce(seen, 0) & offset_bit = 0")
                sink(batch_id, unseen_df.select(*batch_df.columns))
                offsets_table.add(
                    batch_id, messages_df.withColumnRenamed("offset_bit", "seen")
                )

        return output.each_batch(self.messages, process_batch)


def _add_offset_bitmap_columns(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {
            "offset_word": F.expr("msg_offset >> 6"),
            "offset_bit": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )
