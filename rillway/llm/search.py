"""Exact top-k search by inner product, for any number of queries against any number of vectors.

Vectors are partitioned into shards and queries into blocks, both at random so that duplicates can't cause skew. Each
task searches one shard's ball tree for one query block. Shards are processed in rounds of increasing size. Each round
uses every query's k-th best score so far as a lower bound, so later shards prune early and return few rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rillway.functions.columns import ColumnOrName, as_column, named
from rillway.llm.ball_tree import NO_ID, BallTree, TopKResults
from rillway.llm.ragged import flatten_numbers
from rillway.operators.ranking import top_n_per_key
from rillway.plans.lineage import materialize

_WAVE_GROWTH_FACTOR = 16


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Non-finite components become null."""
    doubles = as_column(vector).cast("array<double>")
    return F.transform(
        doubles, lambda value: F.when(_is_finite(value), F.floor(value * float(scale)))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id. Scores are exact longs if both inputs have integer vectors, and doubles otherwise.
    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate rows in ``vectors`` are separate results. Queries are deduplicated by id, keeping the maximum vector.
    """
    if k < 1:
        raise ValueError("k has to be positive")
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    element_type = "long" if is_integral else "double"
    unique_queries = _filter_valid_vectors(
        queries, vec_id, vector, element_type
    ).groupBy(F.col("vec_id").alias("query_id"))
    unique_queries = _materialize_with_random_key(
        unique_queries.agg(F.max("vector").alias("vector"))
    )
    corpus = _materialize_with_random_key(
        _filter_valid_vectors(vectors, vec_id, vector, element_type)
    )
    num_blocks = max(math.ceil(unique_queries.count() / block_size), 1)
    num_shards = max(math.ceil(corpus.count() / shard_size), 1)
    unique_queries = unique_queries.select(
        "query_id",
        "vector",
        F.pmod("draw", F.lit(num_blocks)).cast("int").alias("block"),
    )
    corpus = corpus.select(
        "vec_id", "vector", F.pmod("draw", F.lit(num_shards)).cast("int").alias("shard")
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    schema = f"query_id long, vec_id long, score {element_type}"
    top_k = queries.sparkSession.createDataFrame([], f"{schema}, rank int").limit(0)
    start = 0
    while start < num_shards:
        stop = min(max(start * _WAVE_GROWTH_FACTOR, 1), num_shards)
        round_queries = unique_queries.join(
            top_k.filter(F.col("rank") == k), "query_id", "left"
        ).withColumn("shard", _explode_range(start, stop))
        round_vectors = corpus.filter(
            F.col("shard").between(start, stop - 1)
        ).withColumn("block", _explode_range(0, num_blocks))
        cogrouped = round_queries.groupBy("block", "shard").cogroup(
            round_vectors.groupBy("block", "shard")
        )
        candidates = cogrouped.applyInArrow(search_shard, schema).unionByName(
            top_k.drop("rank")
        )
        top_k = materialize(
            top_n_per_key(
                candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
        )
        start = stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, vec_id: str, vector: str, element_type: str
) -> DataFrame:
    typed = df.select(
        *named(
            vec_id=F.col(vec_id).cast("long"),
            vector=F.col(vector).cast(f"array<{element_type}>"),
        )
    )
    return typed.filter(F.col("vec_id").isNotNull() & F.forall("vector", _is_finite))


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf


def _materialize_with_random_key(df: DataFrame) -> DataFrame:
    """Add a random key to each row and materialize it, so shard assignment is stable across task retries."""
    return materialize(
        df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return the top matches that outrank each query's current k-th result, given in ``block`` (null if none yet)."""
    min_score = -NO_ID if pa.types.is_integer(block["score"].type) else -math.inf
    query_ids = block["query_id"].to_numpy()
    top_k = TopKResults(
        k,
        block["score"].fill_null(min_score).to_numpy(),
        block["vec_id"].fill_null(NO_ID).to_numpy(),
    )
    if block.num_rows and shard.num_rows:
        queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])
        BallTree(shard["vec_id"].to_numpy(), vectors).search(
            queries, top_k, query_ids if exclude_own_id else None
        )
    match_indices = top_k.found.nonzero()
    return pa.table(
        {
            "query_id": query_ids[match_indices[0]],
            "vec_id": top_k.ids[match_indices],
            "score": top_k.scores[match_indices],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    flattened = [flatten_numbers(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in flattened)
    matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in flattened
    ]
    for matrix, (values, offsets) in zip(matrices, flattened, strict=True):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
