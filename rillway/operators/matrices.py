"""Sparse matrices stored as ``(row_id, column_id, value)`` rows, and vectors stored as ``(row_id, entry)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.plans.lineage import materialize
from rillway.plans.skew import replicate_for_salts, add_salt, find_hot_keys

_STEPS_PER_CHECKPOINT = 5


def multiply_by_power(matrix: DataFrame, vector: DataFrame, exponent: int) -> DataFrame:
    """Compute ``matrix^exponent * vector``. The result includes every index of ``vector``, defaulting to 0.

    The matrix is partitioned by column once, with hot columns salted, and persisted, so each iteration shuffles
    only the vector and the partial sums.
    """
    if exponent < 0:
        raise ValueError("the exponent must not be negative")
    matrix = materialize(matrix)
    hot_keys = find_hot_keys(matrix, ["column_id"])
    join_keys = ["column_id"] if hot_keys is None else ["column_id", "_salt"]
    partitioned_matrix = (
        (matrix if hot_keys is None else add_salt(matrix, hot_keys))
        .repartition(*join_keys)
        .persist()
    )
    try:
        product = vector
        for step in range(1, exponent + 1):
            factors = product.withColumnRenamed("row_id", "column_id")
            terms = partitioned_matrix.join(
                (
                    factors
                    if hot_keys is None
                    else replicate_for_salts(factors, hot_keys)
                ).hint("shuffle_hash"),
                join_keys,
            )
            product = terms.groupBy("row_id").agg(F.expr("sum(value * entry) AS entry"))
            if step % _STEPS_PER_CHECKPOINT == 0 or step == exponent:
                product = materialize(product)
    finally:
        partitioned_matrix.unpersist()
    zeros = vector.select("row_id", F.lit(0.0).alias("entry"))
    return (
        product.unionByName(zeros).groupBy("row_id").agg(F.sum("entry").alias("entry"))
    )
