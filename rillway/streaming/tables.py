"""Parquet tables with exactly-once streaming writes, stored as one directory per micro-batch.

Each batch attempt writes to a new directory, which is committed only once it has Spark's _SUCCESS marker. A batch
retried after a failure finds its committed directory and skips the write, and readers never see a partial batch.

The cost of a batch scales with the batch size, not the table size. Keyed tables use merge-on-read, their files are
sorted so that key lookups can skip data, and compaction is size-tiered: every 8th batch compacts the last 8, every
64th the last 64, and so on. A row is therefore rewritten once each time the table grows by a factor of 8.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.operators.ranking import get_max_rows_per_key
from rillway.plans.sizing import fits_broadcast
from rillway.plans.skew import null_safe_join
from rillway.sources.filesystem import FileSystem, OwnFolder

BEFORE_FIRST_BATCH = -1
_METADATA_FILE = "_table.json"
_KEY_CELLS, _KEY_RANGES = 1024, 32


class Segment(NamedTuple):
    """The output of the ``span`` batches ending at ``batch`` (inclusive), or a full snapshot if ``span`` is None."""

    batch: int
    span: int | None = 1

    @classmethod
    def named(cls, name: str) -> "Segment":
        prefix, batch_id, *span = name.split("_")
        return (
            cls(int(batch_id), None)
            if prefix == "through"
            else cls(int(batch_id), *map(int, span))
        )

    @property
    def name(self) -> str:
        if self.span is None:
            return f"through_{self.batch}"
        return (
            f"batch_{self.batch}"
            if self.span == 1
            else f"batches_{self.batch}_{self.span}"
        )


class TableView(NamedTuple):
    """The SQL projection and filter applied to a merged table's stored rows before they are exposed to readers."""

    columns: Sequence[str] = ("*",)
    where: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.where).selectExpr(*self.columns)


FULL_VIEW = TableView()


class BatchFolders:
    """Tracks the committed segment directories of one streaming output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.files = FileSystem(spark, folder)
        self.paths: dict[Segment, str] = {}
        self._folder = folder
        self._own: dict[Segment, OwnFolder] = {}
        for marker in self.files.glob(f"{folder}/*/_SUCCESS"):
            path = marker.removesuffix("/_SUCCESS")
            self.paths.setdefault(
                Segment.named(path.rpartition("/")[2].rpartition("-")[0]), path
            )

    def write_once(
        self, segment: Segment, writer_factory: Callable[[], DataFrameWriter]
    ) -> str:
        """Write the segment with ``writer_factory()`` unless it is already committed, and return its path."""
        if segment not in self.paths:
            folder = self.files.new_folder(self._folder, segment.name)
            writer_factory().option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(folder.path)
            self.paths[segment], self._own[segment] = folder.path, folder
        return self.paths[segment]

    def current(self, through: int | None = None) -> list[Segment]:
        """Return the fewest segments that cover the output as of batch ``through``, oldest first."""
        selected = []
        for segment in sorted(
            self.paths,
            key=lambda segment: (segment.batch, segment.span or np.inf),
            reverse=True,
        ):
            if through is None or segment.batch <= through:
                selected.append(segment)
                if segment.span is None:
                    break
                through = segment.batch - segment.span
        return selected[::-1]

    def release(self, segments: Iterable[Segment]) -> None:
        """Stop tracking ``segments`` and delete those written by this run. Directories from earlier runs are kept."""
        for segment in list(segments):
            del self.paths[segment]
            if segment in self._own:
                self._own.pop(segment).remove()


class BatchTable:
    """A table that each batch appends to or overwrites. Files are sorted on the lookup column ``sorted_by``."""

    compact_every: int | None = 8

    def __init__(
        self, spark: SparkSession, folder: str, sorted_by: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._sorted_by = sorted_by
        self._folders = BatchFolders(spark, folder)
        self._schema = None

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` to the table. Idempotent per batch."""
        self._write(Segment(batch_id), rows)
        span = 1
        while self.compact_every and (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        if span > 1:
            to_compact = [
                segment
                for segment in self._folders.current(batch_id)
                if segment.batch > batch_id - span
            ]
            self._write(
                Segment(batch_id, to_compact[0].span and span),
                self._merged(self._scan(to_compact)),
            )

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Idempotent per batch."""
        self._write(Segment(batch_id, None), rows)

    @property
    def last_batch(self) -> int | None:
        return max((segment.batch for segment in self._folders.paths), default=None)

    def has_batches(self, through: int | None = None) -> bool:
        return bool(self._folders.current(through))

    def read(
        self, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through`` (default: latest), optionally filtered to the keys in ``among``."""
        if not (segments := self._folders.current(through)):
            raise LookupError(f"no batch has been written to {self.folder} yet")
        rows = self._scan(segments)
        if among is not None:
            candidate_rows = (
                rows
                if fits_broadcast(rows)
                else rows.filter(_build_key_range_filter(among))
            )
            rows = null_safe_join(candidate_rows, among, among.columns, "left_semi")
        return rows if len(segments) == 1 else self._merged(rows)

    def before(self, batch_id: int, among: DataFrame | None = None) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, or return None for the first batch."""
        return (
            self.read(batch_id - 1, among) if self.has_batches(batch_id - 1) else None
        )

    def added(self, batch_id: int) -> DataFrame:
        """Return the rows appended by ``batch_id``, which should be the latest batch."""
        return self._scan([Segment(batch_id)])

    def folders(self) -> dict[int, str]:
        """Map each batch ID to the path of its appended rows, omitting batches that have been compacted away."""
        return {
            segment.batch: path
            for segment, path in self._folders.paths.items()
            if segment.span == 1
        }

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows

    def _description(self) -> dict:
        return {}

    def _scan(self, segments: list[Segment]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*[self._folders.paths[segment] for segment in segments])

    def _write(self, segment: Segment, rows: DataFrame) -> None:
        metadata_path = f"{self.folder}/{_METADATA_FILE}"
        if (
            self._schema is None
            and self._description()
            and not self._folders.files.exists(metadata_path)
        ):
            self._folders.files.create_text(
                metadata_path, json.dumps(self._description())
            )
        self._schema = rows.schema
        sorted_rows = (
            rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        )
        self._folders.write_once(segment, lambda: sorted_rows.write.format("parquet"))
        if segment.span != 1:
            # Retain the previous batch's snapshot for retries of this batch and for in-flight readers.
            retained = self._folders.current(segment.batch - 1)
            self._folders.release(
                old
                for old in self._folders.paths
                if old.batch < segment.batch and old not in retained
            )


class MergedTable(BatchTable):
    """A table aggregated to one row per key.

    ``merge`` maps each non-key column to a SQL aggregate, which must be safe to reapply to its own partial results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Mapping[str, str],
        shown: TableView = FULL_VIEW,
    ) -> None:
        super().__init__(spark, folder, sorted_by=keys[0])
        self.keys = list(keys)
        self.merge = dict(merge)
        self.shown = TableView(*shown)

    def published(self) -> DataFrame:
        return self.shown(self.read())

    def add(self, batch_id: int, rows: DataFrame) -> None:
        super().add(batch_id, self._merged(rows))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*named(**self.merge))

    def _description(self) -> dict:
        return {"keys": self.keys, "merge": self.merge, "shown": self.shown}


class UpsertTable(BatchTable):
    """A table in which the latest batch containing a key replaces all rows for that key. Keys need not be unique."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder, sorted_by=keys[0])
        self.keys = list(keys)

    def add(
        self, batch_id: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``. Keys in ``cleared`` get tombstones that delete their older rows even without new ones."""
        versioned_rows = self._versions(batch_id, rows, present=True)
        if cleared is not None:
            versioned_rows = versioned_rows.unionByName(
                self._versions(batch_id, cleared, present=False),
                allowMissingColumns=True,
            )
        super().add(batch_id, versioned_rows)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        super().replace(batch_id, self._versions(batch_id, rows, present=True))

    def read(
        self, through: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        return self._present(super().read(through, among))

    def added(self, batch_id: int) -> DataFrame:
        return self._present(super().added(batch_id))

    def keys_with(self, condition: Column, through: int) -> DataFrame:
        """Return the keys with a current or superseded row matching ``condition``.

        Filtering the unmerged row versions allows predicate pushdown.
        """
        return (
            self._scan(self._folders.current(through))
            .filter(condition)
            .select(*self.keys)
        )

    def _versions(self, batch_id: int, rows: DataFrame, present: bool) -> DataFrame:
        return rows.withColumns(
            {"_present": F.lit(present), "_version": F.lit(batch_id).cast("long")}
        )

    def _present(self, versioned_rows: DataFrame) -> DataFrame:
        return versioned_rows.filter("_present").drop("_present", "_version")

    def _merged(self, rows: DataFrame) -> DataFrame:
        return get_max_rows_per_key(rows, self.keys, "_version")

    def _description(self) -> dict:
        return {"keys": self.keys}


class PendingRowsTable(BatchTable):
    """Buffers rows until the clock reaches their ``due`` timestamp.

    A batch's directory is released once all of its rows are past due.
    """

    compact_every = None

    def __init__(self, spark: SparkSession, folder: str, due: str) -> None:
        super().__init__(spark, folder, sorted_by=due)
        self._last_due: dict[Segment, float] = {}

    def falling_due(self, batch_id: int, after: int, through: int) -> DataFrame:
        """Return the rows due in ``(after, through]``, the clock times before and after the batch in microseconds."""
        due_col = F.col(self._sorted_by)
        previous_segments = self._folders.current(batch_id - 1)
        for segment in set(previous_segments) - self._last_due.keys():
            max_due = (
                self._scan([segment]).agg(F.unix_micros(F.max(due_col))).first()[0]
            )
            self._last_due[segment] = -np.inf if max_due is None else max_due
        self._folders.release(
            segment for segment in previous_segments if self._last_due[segment] <= after
        )
        bounds = (F.timestamp_micros(F.lit(bound)) for bound in (after + 1, through))
        return self._scan(self._folders.current(batch_id)).filter(
            due_col.between(*bounds)
        )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of a streaming output table. Intended for consumers outside the job."""
    fs = FileSystem(spark, folder)
    metadata_path = f"{folder}/{_METADATA_FILE}"
    if fs.exists(f"{folder}/_spark_metadata"):
        return spark.read.parquet(folder)
    if not fs.exists(metadata_path):
        return BatchTable(spark, folder).read()
    metadata = json.loads(fs.read_text(metadata_path))
    if "merge" in metadata:
        return MergedTable(spark, folder, **metadata).published()
    return UpsertTable(spark, folder, **metadata).read()


def _build_key_range_filter(keys: DataFrame) -> Column:
    """Build a filter of a few ranges covering the first column of ``keys``, so large scans can skip Parquet pages.

    Timestamps, offsets and IDs within a batch are usually clustered. The largest gaps between them are excluded, so a
    few late rows don't widen the range to the table's entire history.
    """
    key_name, dtype = keys.dtypes[0]
    if dtype not in ("int", "bigint", "timestamp", "date", "string"):
        return F.lit(True)
    key = F.col(key_name)
    numeric_key = {
        "timestamp": F.unix_micros(key),
        "date": F.unix_date(key),
        "string": F.ascii(key),
    }.get(dtype, key)
    non_null_keys = keys.filter(key.isNotNull()).select(
        key, numeric_key.cast("double").alias("place")
    )
    bounds = (
        non_null_keys.agg(agg_func("place")).scalar() for agg_func in (F.min, F.max)
    )
    buckets = non_null_keys.groupBy(
        F.width_bucket("place", *bounds, F.lit(_KEY_CELLS)).alias("cell")
    )
    buckets = (
        buckets.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .toArrow()
        .sort_by("cell")
        .to_pylist()
    )
    gaps = np.diff([bucket["cell"] or 0 for bucket in buckets])
    split_points = sorted(
        i + 1 for i in np.argsort(-gaps)[: _KEY_RANGES - 1] if gaps[i] > 1
    )
    bucket_groups = [
        group for group in np.split(np.array(buckets), split_points) if len(group)
    ]
    return reduce(
        or_,
        [key.between(group[0]["low"], group[-1]["high"]) for group in bucket_groups],
        key.isNull(),
    )
