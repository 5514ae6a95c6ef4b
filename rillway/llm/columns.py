"""Column expressions and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.llm.ragged import iter_chunks
from rillway.plans.sizing import MEBIBYTE

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can always decode the text."""
    return F.make_valid_utf8(text_or_empty(text))


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_bytes: int = MEBIBYTE,
) -> Column:
    """Apply a vectorised function to chunks of roughly ``chunk_bytes`` bytes to bound its memory usage."""

    @F.arrow_udf(return_type)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_bytes))

    return chunked_udf(column)


def deduplicate_by_key(df: DataFrame, key: Column, priority: Column) -> DataFrame:
    """Keep the highest-``priority`` row per key (nulls rank lowest), using partial aggregation before the shuffle.

    Ties are broken by a content hash, so task retries are deterministic.
    """
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    sort_key = F.struct(
        priority.alias("preference"), F.xxhash64(*hashable_cols).alias("contents")
    )
    keyed_df = df.select(
        F.struct("*").alias("row"), key.alias("key"), sort_key.alias("order")
    )
    return (
        keyed_df.groupBy("key")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def seeded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows deterministically, regardless of partitioning. Intended for narrow rows."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    fraction = 4 * max_rows / max(df.count(), 1)
    sampled_df = (
        df if fraction >= 1 else df.filter(row_hash < (fraction - 0.5) * 2.0**64)
    )
    return sampled_df.distinct().orderBy(row_hash).limit(max_rows)
