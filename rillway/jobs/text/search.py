"""Document search tables: TF-IDF weights, autocomplete suggestions and an inverted index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.aggregates import string_agg
from rillway.functions.columns import prevent_filter_pushdown
from rillway.functions.regex import find_all, split
from rillway.functions.text import ASCII_WORD, LETTERS, lower_case, words
from rillway.operators.joins import side_value
from rillway.operators.metrics import Outcome, counter, observed
from rillway.operators.ranking import top_n_per_key
from rillway.plans.lineage import materialize
from rillway.plans.sizing import prefer_shuffled_hash_joins, ensure_parallelism
from rillway.plans.skew import skew_join_with_counts
from rillway.sources.catalog import CatalogTable, WriteMode
from rillway.sources.tables import write_table


def compute_tf_idf(documents: DataFrame, output: str) -> DataFrame:
    """Compute and write the unsmoothed TF-IDF weight of each word in each document."""
    term_freqs = materialize(
        _term_frequencies(ensure_parallelism(documents.select("doc_id", "text")))
    )
    idf = F.ln(side_value(documents, F.count("*")) / F.col("count")).alias("idf")
    doc_freqs, skew_stats = observed(
        term_freqs.groupBy("word").count(),
        total=F.zeroifnull(F.sum("count")),
        largest=F.zeroifnull(F.max("count")),
    )
    # Materialize the vocabulary so the join strategy is based on its actual size. Its counts identify hot keys.
    vocabulary = materialize(doc_freqs.select("word", "count", idf))
    weighted = skew_join_with_counts(
        term_freqs, vocabulary, ["word"], "count", **skew_stats.get
    )
    with prefer_shuffled_hash_joins(documents.sparkSession):
        return write_table(
            weighted.selectExpr("doc_id", "word", "tf * idf AS tf_idf"), output
        )


def complete_prefixes(
    documents: DataFrame, output: str, completions: int = 5
) -> DataFrame:
    """Write one JSON line per word prefix with its most frequent completions."""
    counts = (
        ensure_parallelism(documents.select("text"))
        .select(words("text", ASCII_WORD).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = top_words_per_prefix(
        counts.withColumnRenamed("count", "occurrences"),
        [],
        "word",
        "occurrences",
        completions,
    )
    by_prefix = top_words.groupBy("prefix").agg(
        F.expr("sort_array(collect_list(struct(place, word, occurrences))) completions")
    )
    by_prefix.write.json(output)
    return documents.sparkSession.read.json(output, by_prefix.schema).select(
        "prefix", F.inline("completions")
    )


def top_words_per_prefix(
    counts: DataFrame, keys: Sequence[str], word: str, count: str, completions: int
) -> DataFrame:
    """Return the most frequent words per ``prefix``, with their rank in ``place``. Break ties by word, descending."""
    prefix_lengths = counts.withColumn(
        "prefix", F.explode(F.sequence(F.lit(1), F.length(word)))
    )
    candidates = prefix_lengths.withColumn("prefix", F.left(word, "prefix"))
    return top_n_per_key(
        candidates, [*keys, "prefix"], [F.desc(count), F.desc(word)], completions
    )


def index_long_words(
    documents: DataFrame, table: CatalogTable, min_length: int = 9
) -> Outcome:
    """Build an inverted index from long words to their sources, and count the occurrences skipped as too short."""
    texts = ensure_parallelism(
        documents.filter("source <> ''").select("source", "text")
    )
    # Count short words under an empty-string sentinel key.
    long_word = (
        F.when(F.length("word") >= min_length, F.col("word"))
        .otherwise("")
        .alias("word")
    )
    counts = (
        texts.select("source", words("text").alias("word"))
        .groupBy(long_word, "source")
        .count()
    )
    sources_agg = string_agg(F.when(F.col("word") != "", F.col("source"))).alias(
        "sources"
    )
    entries, metrics = observed(
        counts.groupBy("word").agg(sources_agg, F.sum("count").alias("count")),
        short_words=counter("count", F.col("word") == ""),
    )
    index = entries.filter("word <> ''").drop("count")
    return Outcome(
        table.load(index, "word string, sources string", WriteMode.TRUNCATE),
        metrics.get,
    )


def _term_frequencies(documents: DataFrame) -> DataFrame:
    """Compute term frequencies from run lengths in each row's sorted word array to avoid shuffling every word."""
    normalized_text = lower_case(F.array_join(find_all("text", LETTERS), " "))
    return (
        documents.select(
            "doc_id",
            prevent_filter_pushdown(F.sort_array(split(normalized_text, " "))).alias(
                "words"
            ),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            "filter(sequence(1, size(words)), n -> NOT words[n - 1] <=> get(words, n)) AS run_ends",
        )
        .selectExpr(
            "doc_id",
            """inline(transform(run_ends, (n, run) ->
                struct(words[n - 1] AS word, (n - coalesce(get(run_ends, run - 1), 0)) / size(words) AS tf)))""",
        )
    )
