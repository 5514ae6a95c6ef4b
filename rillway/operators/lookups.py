"""Lookup joins against stores that support key lookups but not scans."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rillway.plans.lineage import materialize
from rillway.plans.sizing import get_shuffle_partitions
from rillway.plans.skew import find_hot_keys, skew_join


class LookupStore(ABC):
    """A user-defined store client. Each task calls ``setup``, runs lookups, then calls ``teardown``, even on error."""

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The schema of the returned rows, including the key column."""

    def setup(self) -> None:
        """Open connections. No-op by default."""

    def teardown(self) -> None:
        """Release resources acquired in ``setup``. No-op by default."""

    def locate(self, keys: pa.Array) -> Iterator[tuple[str, pa.Array]]:
        """Yield ``(shard, keys)`` for each shard to query. A key in multiple shards is fetched by multiple tasks."""
        yield "", keys

    @abstractmethod
    def fetch(self, shard: str, keys: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield all rows in ``shard`` that match ``keys``."""


def lookup_join(
    df: DataFrame, join_key: str, store: LookupStore, keys_per_call: int = 10_000
) -> DataFrame:
    """Inner-join ``df`` to the store on ``join_key``. Each distinct key is looked up once."""

    def locate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _opened(store):
            for batch in batches:
                for shard, keys in store.locate(batch[join_key]):
                    yield pa.record_batch(
                        {join_key: keys, "_shard": pa.repeat(shard, len(keys))}
                    )

    def fetch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _opened(store):
            for batch in batches:
                for shard in pc.unique(batch["_shard"]):
                    keys = batch[join_key].filter(pc.equal(batch["_shard"], shard))
                    for start in range(0, len(keys), keys_per_call):
                        yield from store.fetch(
                            shard.as_py(), keys.slice(start, keys_per_call)
                        )

    keys_df = df.select(join_key).dropna().distinct()
    shard_keys_df = keys_df.mapInArrow(
        locate_shards,
        StructType([keys_df.schema[join_key]]).add("_shard", StringType()),
    )
    # Set the partition count explicitly so AQE doesn't coalesce partitions: a few keys may fan out to many rows.
    partitioned_df = shard_keys_df.repartition(
        get_shuffle_partitions(df),
        "_shard",
        F.when(F.col("_shard") == "", F.col(join_key)),
    )
    # Materialize the lookup results because the join reads them twice, once to detect hot keys.
    fetched_df = materialize(
        partitioned_df.sortWithinPartitions("_shard", join_key).mapInArrow(
            fetch_rows, store.schema
        )
    )
    skewed_df, other_df = (
        (fetched_df, df) if find_hot_keys(df, [join_key]) is None else (df, fetched_df)
    )
    return skew_join(skewed_df, other_df, [join_key]).select(
        *fetched_df.columns, *df.drop(join_key).columns
    )


@contextmanager
def _opened(store: LookupStore) -> Iterator[None]:
    store.setup()
    try:
        yield
    finally:
        store.teardown()
