"""Lookups by key in a Parquet table that is sorted by that key."""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillway.operators.lookups import LookupStore
from rillway.sources.tables import write_table

_ROW_GROUP_BYTES = 8 << 20


class SortedFiles(LookupStore):
    """Lookup store with one shard per file. Files and row groups are pruned by their min/max key range."""

    def __init__(self, table: DataFrame, key: str) -> None:
        self._schema = table.schema
        self._key = key
        grouped_by_file = table.groupBy(F.col("_metadata.file_path").alias("file"))
        self._ranges = (
            grouped_by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
            .dropna()
            .toArrow()
        )

    @classmethod
    def write(cls, df: DataFrame, key: str, tiebreak: str, path: str) -> "SortedFiles":
        """Write ``df`` sorted by ``key`` for lookups. ``tiebreak`` allows a hot key to span multiple files."""
        return cls(
            write_table(
                df.orderBy(key, tiebreak),
                path,
                **{"parquet.block.size": _ROW_GROUP_BYTES}
            ),
            key,
        )

    @property
    def schema(self) -> StructType:
        return self._schema

    def locate(self, keys: pa.Array) -> Iterator[tuple[str, pa.Array]]:
        keys = keys.sort()
        sorted_keys = keys.to_numpy(zero_copy_only=False)
        starts = sorted_keys.searchsorted(self._ranges["low"].to_numpy(), side="left")
        ends = sorted_keys.searchsorted(self._ranges["high"].to_numpy(), side="right")
        for file_index in (starts < ends).nonzero()[0]:
            yield self._ranges["file"][file_index].as_py(), keys[
                starts[file_index] : ends[file_index]
            ]

    def fetch(self, shard: str, keys: pa.Array) -> Iterator[pa.RecordBatch]:
        key_field = ds.field(self._key)
        key_filter = (
            (key_field >= pc.min(keys))
            & (key_field <= pc.max(keys))
            & key_field.isin(keys)
        )
        path = (
            unquote(shard.removeprefix("file:")) if shard.startswith("file:") else shard
        )
        dataset = ds.dataset(
            path, format="parquet", schema=to_arrow_schema(self._schema)
        )
        yield from dataset.to_batches(filter=key_filter, use_threads=False)
