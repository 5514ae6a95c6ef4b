"""Small test corpora with edge-case rows. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sessions import table

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "order",
    "hash",
    "word",
    "bits",
    "size",
    "draw",
    "fingerprint",
    "label",
    "score",
    "spans",
    "words",
    "contents",
    "origin",
    "digest",
    "licenses",
    "col",
    "cut",
    "weight",
    "positive",
    "_salt",
    "_group",
    "a.b",
)


def generate_text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(words)
    )


LONG_TEXT = generate_text(10**6, 250_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇODE 日本語 🙂 x",
    "same text",
    "same text",
    "a" * 100_000,
    LONG_TEXT,
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` and an unhashable map column."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        table(spark, schema, rows)
        .repartition(3)
        .select("*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("map"))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
