"""Exactly-once sinks that append a stream to files or to a catalog table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rillway.sources.catalog import CatalogTable
from rillway.sources.formats import TIMESTAMP_OPTIONS
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.tables import BatchTable


def append_to_files(
    stream: DataFrame,
    output: StreamOutput,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> LiveResult:
    """Append using Spark's file sink, partitioned by the ``partition_by`` columns."""
    partition_columns = list(partition_by) or None
    query = output.start(
        stream,
        lambda writer: writer.start(
            output.path(),
            file_format,
            partitionBy=partition_columns,
            **TIMESTAMP_OPTIONS
        ),
    )
    return LiveResult(
        query,
        lambda: stream.sparkSession.read.load(
            output.path(), file_format, stream.schema
        ),
    )


def append_to_table(
    stream: DataFrame, output: StreamOutput, table: CatalogTable, schema: str
) -> LiveResult:
    """Append to a catalog table, creating it with ``schema`` if it doesn't exist."""
    spark = stream.sparkSession
    table.located(output.path()).create(spark, schema)
    output.require_own(spark, table)
    cast_columns = [
        F.col(field.name).cast(field.dataType)
        for field in spark.table(table.name).schema
    ]
    query = output.start(
        stream.select(*cast_columns),
        lambda writer: writer.toTable(table.name, table.file_format),
    )
    return LiveResult(query, lambda: table.read(spark))


class CatalogBatchSink:
    """Writes each micro-batch as one partition of a catalog table, creating the table with ``schema`` if needed.

    Intended for jobs that process their own micro-batches. Adding a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: StreamOutput,
        table: CatalogTable,
        schema: str,
    ) -> None:
        self._spark = spark
        self._table = table.located(output.path())
        self._schema = DataType.fromDDL(schema)
        self._batches = BatchTable(spark, self._table.location)
        # Disable compaction, since the catalog's partitions point directly at the batch directories.
        self._batches.compact_every = None
        self._table.create(spark, schema, partition="batch")
        # Re-register partitions from earlier runs, which an in-memory catalog loses on restart.
        self._table.add_partitions(spark, "batch", self._batches.folders())
        output.require_own(spark, self._table)

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        self._batches.add(batch_id, batch_df.to(self._schema))
        self._table.add_partitions(
            self._spark, "batch", {batch_id: self._batches.folders()[batch_id]}
        )

    def added(self, batch_id: int) -> DataFrame:
        return self._batches.added(batch_id)

    def read(self) -> DataFrame:
        return self._table.read(self._spark).drop("batch")
