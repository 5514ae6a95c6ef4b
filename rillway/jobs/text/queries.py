"""Queries that run the text jobs on the ``documents`` and ``pages`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.text import counting, pages, privacy, search
from rillway.plans.lineage import new_temp_path
from rillway.plans.sizing import ensure_parallelism
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import load_table
from rillway.streaming.feeds import stream_table
from rillway.streaming.output import new_temp_output


def split_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short words, long words and total characters."""
    texts = ensure_parallelism(load_table(spark, data_dir, "documents").select("text"))
    return counting.split_word_counts(texts, new_temp_path(spark, "counts"))


ASCII_WORD_COUNTS_SQL = """
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM documents)
GROUP BY word
"""

SPLIT_WORD_COUNTS_SQL = rf"""
SELECT if(length(word) <= 3, 'short', 'long') AS tag, word, occurrences AS total FROM ({ASCII_WORD_COUNTS_SQL})
UNION ALL
SELECT 'chars', '', coalesce(sum(length(regexp_replace(text, '[\r\n]', '', 'g'))), 0)::BIGINT FROM documents
"""


def searched_words(
    spark: SparkSession, data_dir: str, pattern: str = "ing"
) -> DataFrame:
    """Count the words that contain a match for ``pattern``."""
    texts = ensure_parallelism(load_table(spark, data_dir, "documents").select("text"))
    return counting.search_words(texts, pattern, new_temp_path(spark, "counts")).rows


SEARCHED_WORDS_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{N}_'']+')) AS word FROM documents)
WHERE contains(word, 'ing')
GROUP BY word
"""


def stored_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uppercased words into a table, and count the table's rows per word."""
    documents = stream_table(spark, data_dir, "documents", costly_rows=True)
    table = counting.extract_words(
        documents, new_temp_output(spark), new_temp_table(spark, "words")
    ).wait()
    return (
        table.groupBy("string_field").count().withColumnRenamed("count", "stored_rows")
    )


def estimated_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each word's count using a count-min sketch."""
    return counting.estimate_word_counts(
        ensure_parallelism(load_table(spark, data_dir, "documents").select("text"))
    )


def word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each document."""
    return search.compute_tf_idf(
        load_table(spark, data_dir, "documents"), new_temp_path(spark, "weights")
    )


WORD_WEIGHTS_SQL = r"""
SELECT doc_id, word,
       uses / sum(uses) OVER (PARTITION BY doc_id)
           * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS tf_idf
FROM (
    SELECT doc_id, word, count(*) AS uses
    FROM (SELECT doc_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM documents)
    GROUP BY ALL
)
"""


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent completions for each word prefix."""
    return search.complete_prefixes(
        load_table(spark, data_dir, "documents"), new_temp_path(spark, "completions")
    )


PREFIX_COMPLETIONS_SQL = f"""
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY occurrences DESC, word DESC))::INT AS place,
       word, occurrences
FROM (SELECT *, left(word, unnest(generate_series(1, length(word)))) AS prefix FROM ({ASCII_WORD_COUNTS_SQL}))
QUALIFY place <= 5
"""


def long_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from words of at least nine letters to their sources."""
    return search.index_long_words(
        load_table(spark, data_dir, "documents"), new_temp_table(spark, "word_index")
    ).rows


LONG_WORD_INDEX_SQL = r"""
SELECT word, string_agg(DISTINCT source, ',' ORDER BY source) AS sources
FROM (SELECT source, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents WHERE source <> '')
WHERE length(word) >= 9
GROUP BY word
"""


def sensitive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, phone numbers, IP addresses and card numbers in the documents."""
    return privacy.inspect_text(load_table(spark, data_dir, "documents"))


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with every character of detected PII masked."""
    return privacy.mask_text(load_table(spark, data_dir, "documents"))


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's documents into batches of at most 20,000 bytes."""
    return privacy.batch_requests(load_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and plain text of each page."""
    return pages.extract_text(load_table(spark, data_dir, "pages"))


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse .com and .org page URLs into their components."""
    return pages.parse_urls(load_table(spark, data_dir, "pages"))


URL_FIELDS_SQL = f"""
SELECT page_id, scheme, host, path, [piece FOR piece IN string_split(path, '/') IF piece <> ''] AS segments,
       regexp_extract_all(query, '{pages.QUERY_KEY_PATTERN}', 1) AS query_keys,
       regexp_replace(path, '[0-9]+', 'N') AS first_masked, regexp_replace(path, '[0-9]+', 'N', 'g') AS all_masked
FROM (
    SELECT page_id, unnest(regexp_extract(url, '^{pages.COM_OR_ORG_URL_PATTERN}$', ['scheme', 'host', 'path', 'query']))
    FROM pages
    WHERE regexp_full_match(url, '{pages.COM_OR_ORG_URL_PATTERN}')
)
"""
