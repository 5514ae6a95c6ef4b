"""Split-block Bloom filters built and probed using only DataFrame functions.

A filter is a table of 64-bit words. Each hash selects one word and sets one bit in each 16-bit lane, so building is a
``bit_or`` aggregation and probing is a single lookup. All-zero words are not stored.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.plans.lineage import materialize

MAX_WORDS = 1 << 21
_BITS_PER_HASH = 4


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter stored in at most ``size`` rows of ``words``. ``max_words`` caps ``size`` to bound the broadcast.

    Overfilling the filter raises the false positive rate but never causes false negatives.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_all(
        cls, df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the 64-bit hash of every row."""
        size = _floor_power_of_two(max_words)
        return cls._folded(_add_bit_positions(df, hash_col, size), size)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, hash_col: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every hash that occurs in more than one row.

        All hashes are inserted into a distributed filter with one to two words per row. A duplicate sets no new bits,
        so only words with at most ``_BITS_PER_HASH * (insertions - 1)`` set bits can contain one. The rest are dropped.
        """
        size = _floor_power_of_two(2 * df.count())
        word_stats = (
            _add_bit_positions(df, hash_col, size)
            .groupBy("word")
            .agg(*named(bits="bit_or(bits)", insertions="count(*)"))
        )
        candidate_words = word_stats.filter(
            F.bit_count("bits") <= _BITS_PER_HASH * (F.col("insertions") - 1)
        )
        return cls._folded(candidate_words, min(size, _floor_power_of_two(max_words)))

    @classmethod
    def _folded(cls, words: DataFrame, size: int) -> "BloomFilter":
        folded_words = words.groupBy((F.col("word") % size).alias("word")).agg(
            F.bit_or("bits").alias("set_bits")
        )
        return cls(materialize(folded_words), size)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        probe_df = _add_bit_positions(
            df, hash_col, self.size, F.struct("*").alias("row")
        )
        joined_df = probe_df.join(F.broadcast(self.words), "word", "left")
        might_contain = F.coalesce("set_bits", F.lit(0)).bitwiseAND(
            F.col("bits")
        ) == F.col("bits")
        return joined_df.filter(might_contain).select("row.*"), joined_df.filter(
            ~might_contain
        ).select("row.*")


def _add_bit_positions(
    df: DataFrame, hash_col: Column, size: int, *passthrough_cols: Column
) -> DataFrame:
    """Derive the ``bits`` mask from the low 16 bits of each hash and the ``word`` index from the remaining bits."""
    bit_offsets = [
        F.shiftrightunsigned("hash", 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(_BITS_PER_HASH)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    ]
    position_cols = {
        "word": F.shiftrightunsigned("hash", 16) % size,
        "bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), masks),
    }
    return (
        df.select(*passthrough_cols, hash_col.alias("hash"))
        .withColumns(position_cols)
        .drop("hash")
    )


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit.bit_length() - 1, 0)
