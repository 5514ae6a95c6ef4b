import hashlib

import pytest
from pyspark.sql import functions as F

from rillway.llm import queries
from rillway.llm.bloom import BloomFilter
from rillway.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import LONG_TEXT, documents, get_executed_plan

ROWS = [
    (1, "a"),
    (2, "a"),
    (3, "A"),
    (4, "a "),
    (5, None),
    (6, ""),
    (7, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "!"),
    (10, "twice"),
    (10, "twice"),
    (None, "a"),
    (None, "no id"),
    (1, "id taken"),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("max_filter_words", [1, 1 << 20])
def test_maps_every_row_to_its_canonical_document(spark, either_plan, max_filter_words):
    expected = [
        (1, 2, 3, False, "a"),
        (2, 2, 3, True, "a"),
        (None, 2, 3, False, "a"),
        (3, 3, 1, True, "A"),
        (4, 4, 1, True, "a "),
        (5, 6, 2, False, ""),
        (6, 6, 2, True, ""),
        (7, 8, 2, False, LONG_TEXT),
        (8, 8, 2, True, LONG_TEXT),
        (9, 9, 1, True, LONG_TEXT + "!"),
        (10, 10, 2, True, "twice"),
        (10, 10, 2, False, "twice"),
        (None, None, 1, True, "no id"),
        (1, 1, 1, True, "id taken"),
    ]
    result = find_exact_duplicates(
        documents(spark, ROWS), max_filter_words=max_filter_words
    )
    assert_rows_equal(result, [(*row[:4], sha256(row[4])) for row in expected])


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [ROWS[index] for index in (1, 2, 3, 5, 7, 8, 9, 12, 13)],
    )
    assert "Python" not in get_executed_plan(deduplicated_df)


def test_empty_input_returns_empty_output(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN 0 WHEN id < 10300 THEN id div 3 ELSE id END v"
    )
    candidates_df, unique_df = BloomFilter.of_repeated(df, F.xxhash64("v")).split(
        df, F.xxhash64("v")
    )
    assert unique_df.count() == unique_df.distinct().count() > 19_000
    assert candidates_df.count() + unique_df.count() == 30_000
    assert "Exchange hashpartitioning" not in get_executed_plan(unique_df)


def test_exact_duplicate_groups_match_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, small_dir),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        small_dir,
    )
