"""Run the wiki jobs against a data directory containing the ``wiki_edits`` table."""

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs.wiki import edits
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import load_table
from rillway.streaming.feeds import stream_table
from rillway.streaming.output import new_temp_output

PARSED_EDITS_SQL = """
SELECT if(json_type(edit, '$.comment') = 'VARCHAR', edit ->> '$.comment', NULL) AS comment,
       if(json_type(edit, '$.contributor_username') = 'VARCHAR', edit ->> '$.contributor_username', NULL) AS user_name,
       try_cast(edit ->> '$.timestamp' AS DOUBLE) AS seconds
FROM (SELECT if(json_valid(line), line, '{}') AS edit FROM wiki_edits)
WHERE json_type(edit, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND seconds BETWEEN 0 AND 1e10
"""


def comment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in streamed comments over two-minute tumbling windows."""
    export = stream_table(spark, data_dir, "wiki_edits", costly_rows=True)
    return edits.count_comment_words(
        export, new_temp_output(spark), new_temp_table(spark, "word_counts")
    ).wait()


COMMENT_WORD_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, word, count(*) AS occurrences
FROM (
    SELECT to_timestamp(floor(seconds / 120) * 120) AS window_start,
           unnest(regexp_extract_all(comment, '[A-Za-z'']+')) AS word
    FROM ({PARSED_EDITS_SQL})
)
GROUP BY ALL
"""


def hashtag_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per prefix over one-day windows that slide every six hours."""
    return edits.complete_hashtags(
        stream_table(spark, data_dir, "wiki_edits", costly_rows=True)
    ).drain(spark)


HASHTAG_COMPLETIONS_SQL = f"""
WITH tags AS (
    SELECT seconds, unnest(regexp_extract_all(comment, '{edits.HASHTAG_PATTERN}', 1)) AS tag FROM ({PARSED_EDITS_SQL})
), windowed AS (
    SELECT to_timestamp((floor(seconds / 21600) - unnest(range(4))) * 21600) AS window_start, tag FROM tags
), counted AS (
    SELECT window_start, prefix, tag, count(*) AS uses
    FROM (SELECT *, left(tag, unnest(generate_series(1, length(tag)))) AS prefix FROM windowed)
    GROUP BY ALL
)
SELECT window_start, prefix,
       (row_number() OVER (PARTITION BY window_start, prefix ORDER BY uses DESC, tag DESC))::INT AS place, tag, uses
FROM counted
QUALIFY place <= 5
"""


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent checksum for each export file."""
    return edits.compute_file_checksums(load_table(spark, data_dir, "wiki_edits"))


FILE_CHECKSUMS_SQL = """
SELECT export_file, count(*) AS records,
       (sum(coalesce(('0x' || md5(line)[:15])::BIGINT, 0)) % (1::HUGEINT << 60))::BIGINT AS checksum
FROM wiki_edits
GROUP BY ALL
"""
