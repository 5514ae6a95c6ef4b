"""Helpers for feeding micro-batches to a streaming job and simulating crash recovery."""

import os
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rillway.streaming.feeds import ARRIVAL_COLUMN, END_OF_STREAM, HEARTBEAT_COLUMN
from rillway.streaming.output import LiveResult, StreamOutput


class Inbox:
    """A streaming file source that reads each delivered table as one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: pa.Schema) -> None:
        folder.mkdir(parents=True)
        self._folder, self.delivered = folder, 0
        reader = spark.readStream.schema(from_arrow_schema(schema)).option(
            "maxFilesPerTrigger", 1
        )
        self.stream: DataFrame = reader.parquet(str(folder))

    def deliver(self, *batches: pa.Table) -> None:
        for batch in batches:
            self.delivered += 1
            staging_path = self._folder / "_writing"
            pq.write_table(batch, staging_path)
            os.utime(staging_path, (1_700_000_000 + self.delivered,) * 2)
            staging_path.rename(self._folder / f"wave-{self.delivered}.parquet")


def cut(table: pa.Table, num_batches: int = 3) -> list[pa.Table]:
    bounds = np.linspace(0, table.num_rows, num_batches + 1).astype(int)
    return [table.slice(start, end - start) for start, end in pairwise(bounds)]


def shuffled(table: pa.Table, num_batches: int = 2, seed: int = 0) -> list[pa.Table]:
    return cut(
        table.take(np.random.default_rng(seed).permutation(table.num_rows)), num_batches
    )


def append_final_heartbeat(
    table: pa.Table, time_column: str = ARRIVAL_COLUMN
) -> pa.Table:
    """Sort the table by ``time_column`` and append the end-of-stream heartbeat."""
    heartbeat = pa.table(
        {
            time_column: pa.array([END_OF_STREAM], table[time_column].type),
            HEARTBEAT_COLUMN: [True],
        }
    )
    return pa.concat_tables(
        [table.sort_by(time_column), heartbeat], promote_options="default"
    )


def delete_last_commit(output: StreamOutput) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output.path("checkpoint")) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc", f"{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_crash(
    spark: SparkSession,
    folder: Path,
    start_job: Callable[..., LiveResult],
    *inputs: Sequence[pa.Table],
) -> DataFrame:
    """Run ``start_job(*streams, output)`` on each input's first batch, simulate a crash, and resume with the rest."""
    output = StreamOutput(str(folder / "out"))
    inboxes = [
        Inbox(spark, folder / f"inbox{index}", batches[0].schema)
        for index, batches in enumerate(inputs)
    ]
    for inbox, batches in zip(inboxes, inputs, strict=True):
        inbox.deliver(batches[0])
    start_job(*[inbox.stream for inbox in inboxes], output).query.awaitTermination()
    delete_last_commit(output)
    for inbox, batches in zip(inboxes, inputs, strict=True):
        inbox.deliver(*batches[1:])
    return start_job(*[inbox.stream for inbox in inboxes], output).wait()
