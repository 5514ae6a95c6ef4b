"""Fixed-size sampling without replacement.

Rows are ordered by a hash of their ID and the seed, so samples are deterministic across retries and partitionings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.operators.ranking import top_n, top_n_per_key


def sample_per_key(
    df: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of ``size`` rows per key, numbered from 1 in ``slot``."""
    sampled_df = top_n_per_key(
        df.withColumn("_lot", _lot(id_col, seed)), keys, ["_lot", id_col], size, "slot"
    )
    return sampled_df.drop("_lot")


def sample_overall(df: DataFrame, id_col: str, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``size`` rows, numbered from 1 in ``slot``."""
    return top_n(
        df.withColumn("_lot", _lot(id_col, seed)), ["_lot", id_col], size, "slot"
    ).drop("_lot")


def take_arbitrary_rows(df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Return ``size`` arbitrary rows, numbered from 1 in ``slot``. Cheap, but neither uniform nor deterministic."""
    return top_n(df.limit(size), [id_col], size, "slot")


def _lot(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_col)
