"""Word count jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import prevent_filter_pushdown
from rillway.functions.regex import find_all
from rillway.functions.text import (
    ASCII_WORD,
    WORD_CHARACTERS,
    to_delimited_string,
    upper_case,
    words,
)
from rillway.operators.frames import union_with_label
from rillway.operators.metrics import Outcome, counter, observed
from rillway.operators.routing import split_by_tags
from rillway.operators.sketches import CountMinSketch
from rillway.plans.lineage import cached, materialize
from rillway.plans.sizing import ensure_parallelism
from rillway.sources.catalog import CatalogTable
from rillway.sources.text import read_lines, write_lines
from rillway.streaming.feeds import Stream
from rillway.streaming.output import LiveResult, StreamOutput
from rillway.streaming.sinks import append_to_table


def count_words(spark: SparkSession, text_files: str, output: str) -> Outcome:
    """Count words in text files, write ``word: count`` lines, and report the blank line count and mean word length."""
    # Count blank lines under an empty-string sentinel key.
    tokens = F.when(
        F.col("line").rlike(r"\S"), find_all("line", WORD_CHARACTERS)
    ).otherwise(F.array(F.lit("")))
    counts, metrics = observed(
        read_lines(spark, text_files)
        .select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .count(),
        blank_lines=counter("count", F.col("word") == ""),
        mean_word_length=F.try_divide(
            F.expr("sum(length(word) * count)"), counter("count", F.col("word") != "")
        ),
    )
    _write_counts(counts.filter("word <> ''"), output)
    return Outcome(read_counts(spark, output, "occurrences"), metrics.get)


def search_words(documents: DataFrame, pattern: str, output: str) -> Outcome:
    """Count words containing a regex match, and report the number of matched and unmatched occurrences."""
    # Count unmatched words under an empty-string sentinel key.
    group_key = (
        F.when(F.col("word").rlike(pattern), F.col("word")).otherwise("").alias("word")
    )
    counts, metrics = observed(
        documents.select(words("text", WORD_CHARACTERS).alias("word"))
        .groupBy(group_key)
        .count(),
        matched_words=counter("count", F.col("word") != ""),
        unmatched_words=counter("count", F.col("word") == ""),
    )
    _write_counts(counts.filter("word <> ''"), output)
    return Outcome(
        read_counts(documents.sparkSession, output, "occurrences"), metrics.get
    )


def split_word_counts(
    documents: DataFrame, output: str, longest_short_word: int = 3
) -> DataFrame:
    """Count ``short`` words, ``long`` words and ``chars`` in a single scan, and write each to its own directory."""
    spark = documents.sparkSession
    # Count characters under an empty-string sentinel key so that one aggregation produces all three outputs.
    with_char_count = documents.withColumn(
        "chars",
        prevent_filter_pushdown(
            F.length("text") - F.regexp_count("text", F.lit("[\r\n]"))
        ),
    )
    tokens = with_char_count.select(
        F.explode(F.array_append(find_all("text", ASCII_WORD), "")).alias("word"),
        "chars",
    )
    counts = (
        tokens.unionByName(spark.range(1).selectExpr("'' AS word", "0 AS chars"))
        .groupBy("word")
        .agg(F.expr("sum(if(word = '', chars, 1)) AS count"))
    )
    tag_conditions = {
        "chars": F.length("word") == 0,
        "long": F.length("word") > longest_short_word,
    }
    with cached(counts):
        outputs = split_by_tags(counts, tag_conditions, rest="short")
        for tag, df in outputs.items():
            _write_counts(df, f"{output}/{tag}")
    return union_with_label(
        {tag: read_counts(spark, f"{output}/{tag}", "total") for tag in outputs}, "tag"
    )


def extract_words(
    documents: Stream, out: StreamOutput, table: CatalogTable
) -> LiveResult:
    """Tokenize a stream of documents and append the uppercased words to a table."""
    occurrences = documents.select(words("text").alias("word")).select(
        upper_case("word").alias("string_field")
    )
    return append_to_table(occurrences, out, table, "string_field string")


def estimate_word_counts(documents: DataFrame, error: float = 1e-4) -> DataFrame:
    """Estimate the count of each distinct word using a fixed-size count-min sketch."""
    sketch = CountMinSketch(error)
    occurrences = ensure_parallelism(documents.select("text")).select(
        words("text").alias("word")
    )
    counters = materialize(sketch.summarize(occurrences, "word"))
    return sketch.estimate(counters, occurrences, "word").withColumn(
        "total_words", sketch.total(counters)
    )


def deduplicate_lines(spark: SparkSession, text_files: str, output: str) -> DataFrame:
    """Deduplicate lines across text files and write the result."""
    write_lines(read_lines(spark, text_files).distinct(), "line", output)
    return read_lines(spark, output)


def read_counts(spark: SparkSession, pattern: str, count_col: str) -> DataFrame:
    """Parse ``word: count`` lines into a ``word`` column and a count column named by ``count_col``."""
    lines = read_lines(spark, pattern)
    return lines.selectExpr(
        "split_part(line, ': ', 1) AS word",
        f"bigint(split_part(line, ': ', 2)) AS {count_col}",
    )


def _write_counts(counts: DataFrame, path: str) -> None:
    write_lines(counts, to_delimited_string("word", "count", delimiter=": "), path)
