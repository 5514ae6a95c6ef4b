"""Order-dependent processing of keys with too many rows for one task.

A hot key is split into chunks of consecutive rows. An operator summarizes each chunk, uses the summaries to compute
the context each chunk needs from the others, and then processes all chunks in parallel. Every other key forms a
single chunk and incurs none of this overhead.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rillway.functions.columns import ColumnOrName
from rillway.plans.lineage import materialize
from rillway.plans.skew import (
    find_hot_keys,
    null_safe_join,
    may_be_skewed,
    get_split_count,
)

CHUNK_COLUMN = "_chunk"
_LARGE_TABLE_BYTES = 4 << 20

# Takes a table of complete, sorted, concatenated chunks and the start offset of each chunk.
ChunkFunction = Callable[[pa.Table, np.ndarray], dict[str, pa.Array]]


@dataclass(frozen=True)
class Chunks:
    """Rows tagged with a chunk ID. ``split`` holds the hot-key rows, if any, and ``whole`` holds the rest.

    ``shuffled`` indicates that each chunk's rows are already colocated in one partition.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    whole: DataFrame
    split: DataFrame | None
    shuffled: bool = False

    @property
    def ids(self) -> list[str]:
        return [*self.keys, CHUNK_COLUMN]

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.split is None
            else self.whole.unionByName(self.split, allowMissingColumns=True)
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.ids).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Chunks":
        return replace(
            self,
            whole=func(self.whole),
            split=None if self.split is None else func(self.split),
        )

    def with_context(self, context_df: DataFrame) -> "Chunks":
        """Join ``context_df``, which has one row per hot-key chunk, to those chunks, replacing same-named columns.

        There are fewer than eight such chunks per shuffle partition, which bounds the broadcast size.
        """
        stale_columns = [
            column for column in context_df.columns if column not in self.ids
        ]
        return replace(
            self,
            split=null_safe_join(
                self.split.drop(*stale_columns), F.broadcast(context_df), self.ids
            ),
        )

    def relay(
        self,
        summarize: ChunkFunction,
        summary_ddl: str,
        compute_context: Callable[[pa.Table], dict[str, list]],
        context_ddl: str,
    ) -> "Chunks":
        """Propagate context between the chunks of each hot key.

        ``summarize`` returns the ``summary_ddl`` columns, one value per chunk. ``compute_context`` takes one key's
        summaries in chunk order and returns the integer ``context_ddl`` columns, which are joined to each chunk's rows.
        """
        if self.split is None:
            return self
        id_columns = self.ids
        id_schema = self.split.select(*id_columns).schema

        def summarize_chunks(table: pa.Table, starts: np.ndarray) -> pa.Table:
            return _append_columns(
                table.select(id_columns).take(starts), summarize(table, starts)
            )

        def compute_key_context(summaries: pa.Table) -> pa.Table:
            sorted_summaries = summaries.sort_by(CHUNK_COLUMN)
            context_columns = {
                name: pa.array(values, pa.int64())
                for name, values in compute_context(sorted_summaries).items()
            }
            return _append_columns(sorted_summaries.select(id_columns), context_columns)

        partitioned_df = self.split.repartition(*id_columns)
        summaries_df = map_sorted_groups(
            partitioned_df,
            id_columns,
            self.order,
            summarize_chunks,
            _extend_schema(id_schema, summary_ddl),
        )
        return self.with_context(
            materialize(
                summaries_df.groupBy(*self.keys).applyInArrow(
                    compute_key_context, _extend_schema(id_schema, context_ddl)
                )
            )
        )

    def label(self, compute_columns: ChunkFunction, columns_ddl: str) -> DataFrame:
        """Return all rows with the ``columns_ddl`` columns appended. ``compute_columns`` returns one value per row."""

        def append_computed_columns(table: pa.Table, starts: np.ndarray) -> pa.Table:
            return _append_columns(table, compute_columns(table, starts))

        df = self.rows if self.shuffled else self.rows.repartition(*self.ids)
        return map_sorted_groups(
            df,
            self.ids,
            self.order,
            append_computed_columns,
            _extend_schema(df.schema, columns_ddl),
        ).drop(CHUNK_COLUMN)


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    split_ties: bool = True,
    skewed: bool = True,
) -> Chunks:
    """Split hot keys into chunks, assigning chunk IDs that follow the ``order_by`` sort order within each key.

    With ``split_ties``, tied rows can also be split, using their input partition ID as a tiebreaker. Pass
    ``skewed=False`` to skip hot-key detection when the input is known to have no hot keys.
    """
    hot_keys_df = find_hot_keys(df, keys) if skewed else None
    if hot_keys_df is None:
        return Chunks(keys, order_by, df.withColumn(CHUNK_COLUMN, F.lit(0)), None)
    unsplit_df = null_safe_join(
        df, F.broadcast(hot_keys_df), keys, "left_anti"
    ).withColumn(CHUNK_COLUMN, F.lit(0))
    range_partitioned_df = (
        null_safe_join(df, F.broadcast(hot_keys_df), keys, "left_semi")
        .withColumn(CHUNK_COLUMN, F.spark_partition_id() if split_ties else F.lit(0))
        .repartitionByRange(get_split_count(df), *keys, *order_by, CHUNK_COLUMN)
    )
    # Range boundaries are sampled, so materialize the chunk IDs before anything depends on them.
    return Chunks(
        keys,
        order_by,
        unsplit_df,
        materialize(
            range_partitioned_df.withColumn(CHUNK_COLUMN, F.spark_partition_id())
        ),
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it is large enough to be checked for skew.

    Use this on ``split_hot_keys`` inputs that require a shuffle, because splitting reads its input up to four times.
    """
    return materialize(df) if may_be_skewed(df) else df


def map_sorted_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to sorted groups of bounded size.

    Unlike ``applyInArrow``, this passes many groups per call, which keeps the overhead of small groups low.
    ``df`` must already be partitioned so that each group is in a single partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_chunks(batches, group_keys):
            yield from func(table, find_group_starts(table, group_keys)).to_batches()

    return df.sortWithinPartitions(*group_keys, *order_by).mapInArrow(
        process_partition, schema
    )


def find_group_starts(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return the offsets of the first row and of each row that differs from the previous one in any of ``columns``."""
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    is_group_start[:1] = True
    for name in columns:
        codes = pc.dictionary_encode(
            table[name].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_group_start)


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of bounded size, large enough to be worth aggregating before a shuffle."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _LARGE_TABLE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if any(batch.num_rows for batch in buffer):
        yield pa.Table.from_batches(buffer)


def _align_batches_to_chunks(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches on chunk boundaries, buffering at most one chunk and one batch at a time."""
    buffer: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        last_start = find_group_starts(table, group_keys)[-1]
        if last_start:
            yield pa.concat_tables([*buffer, table.slice(0, last_start)])
            buffer = []
        buffer.append(table.slice(last_start))
    if buffer:
        yield pa.concat_tables(buffer)


def _append_columns(table: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    for name, values in columns.items():
        table = table.append_column(name, values)
    return table


def _extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    return StructType([*schema.fields, *DataType.fromDDL(columns_ddl).fields])
