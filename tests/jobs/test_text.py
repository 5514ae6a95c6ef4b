"""Tests comparing text jobs with Python reference implementations on sample and edge-case documents."""

import math
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from rillway.functions.text import upper_case
from rillway.jobs.text import counting, pages, queries, search
from rillway.sources.catalog import new_temp_table
from rillway.sources.tables import table_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.sessions import make_arrow_table, override_settings, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
PII_PATTERNS = {
    "EMAIL_ADDRESS": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}",
    "PHONE_NUMBER": r"[+]1 [(][0-9]{3}[)] [0-9]{3}-[0-9]{4}",
    "IP_ADDRESS": r"[0-9]{1,3}([.][0-9]{1,3}){3}",
    "CREDIT_CARD_NUMBER": r"[0-9]{13,19}",
}
# Synthetic test data: none of these addresses or numbers belongs to a real person.
EDGE_CASE_TEXTS = [
    None,
    "",
    "📦 ada@example.com #1 ada@example.com",
    "0000111122223333@192.0.2.1.example and +1 (555) 010-00001111222233334444555566667777888899",
    "a@example.com_b@example.org@example.net 192.0.2.1.2.3.4.5",
    "Straße ΟΔΟΣ İ ǅ " + "ü" * 11_000,
]


@pytest.fixture(scope="module")
def documents(tiny_dir):
    edge_cases = make_arrow_table(
        DOCUMENT_SCHEMA,
        [(-n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)],
    )
    return pa.concat_tables(
        [
            pq.read_table(
                table_path(tiny_dir, "documents"), columns=edge_cases.column_names
            ),
            edge_cases,
        ]
    )


@pytest.fixture(scope="module")
def data_dir(documents, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("documents"))
    pq.write_table(documents, table_path(directory, "documents"))
    return directory


@pytest.fixture(scope="module")
def words(documents):
    return {
        doc_id: regex.findall(r"\p{L}+", text or "")
        for doc_id, text, _ in collect_rows(documents)
    }


def test_pii_detection_and_masking(spark, documents, data_dir):
    expected_findings, expected_masked = [], []
    for doc_id, text, _ in collect_rows(documents):
        matches = [
            (name, match)
            for name, pattern in PII_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
        ]
        expected_findings += [
            (doc_id, name, match.start() + 1, match[0]) for name, match in matches
        ]
        masked_offsets = {i for _, match in matches for i in range(*match.span())}
        expected_masked.append(
            (
                doc_id,
                text
                and "".join(
                    "#" if i in masked_offsets else c for i, c in enumerate(text)
                ),
                len(masked_offsets),
            )
        )
    assert_rows_equal(queries.sensitive_values(spark, data_dir), expected_findings)
    assert_rows_equal(queries.masked_documents(spark, data_dir), expected_masked)


def test_request_batches(spark, documents, data_dir):
    batches_by_source = {}
    for doc_id, text, source in sorted(collect_rows(documents)):
        batches, size = batches_by_source.setdefault(source, []), len(
            (text or "").encode()
        )
        if not batches or sum(batches[-1].values()) + size > 20_000:
            batches.append({})
        batches[-1][doc_id] = size
    expected = [
        (source, index, min(batch), max(batch), len(batch), sum(batch.values()))
        for source, batches in batches_by_source.items()
        for index, batch in enumerate(batches)
    ]
    assert_rows_equal(queries.request_batches(spark, data_dir), expected)


def test_streamed_words_use_full_unicode_uppercase_mapping(spark, words, data_dir):
    expected = Counter(
        word.upper() for doc_words in words.values() for word in doc_words
    )
    assert_rows_equal(queries.stored_word_rows(spark, data_dir), expected.items())


def test_tf_idf_uses_full_unicode_lowercase_mapping(spark, words, data_dir):
    counts_by_doc = {
        doc_id: Counter(word.lower() for word in doc_words)
        for doc_id, doc_words in words.items()
    }
    doc_freqs = Counter(
        word for term_counts in counts_by_doc.values() for word in term_counts
    )
    expected = [
        (
            doc_id,
            word,
            count
            / term_counts.total()
            * math.log(len(counts_by_doc) / doc_freqs[word]),
        )
        for doc_id, term_counts in counts_by_doc.items()
        for word, count in term_counts.items()
    ]
    assert_rows_equal(queries.word_weights(spark, data_dir), expected)


def test_estimated_word_counts_are_within_error_bounds(spark, words, data_dir):
    exact_counts = Counter(word for doc_words in words.values() for word in doc_words)
    estimates = collect_rows(queries.estimated_word_counts(spark, data_dir))
    assert_rows_equal(
        [(word, total) for word, _, total in estimates],
        [(word, exact_counts.total()) for word in exact_counts],
    )
    errors = [estimate - exact_counts[word] for word, estimate, _ in estimates]
    assert min(errors) >= 0 and sum(
        error <= exact_counts.total() / 10_000 for error in errors
    ) >= 0.99 * len(exact_counts)


def test_word_count_reads_glob_writes_text_and_reports_metrics(spark, tmp_path):
    for name, content in {
        "a.txt": "it's x_1\n\n \nit's",
        "b.txt": "Öl",
        "skipped.md": "no",
    }.items():
        (tmp_path / name).write_text(content)
    result = counting.count_words(spark, f"{tmp_path}/*.txt", f"{tmp_path}/out")
    output_lines = [
        line
        for part in Path(tmp_path, "out").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(output_lines) == ["it's: 2", "x_1: 1", "Öl: 1"]
    assert result.metrics == {"blank_lines": 2, "mean_word_length": 13 / 4}


def test_character_count_is_zero_for_null_text(spark, tmp_path):
    assert_rows_equal(
        counting.split_word_counts(
            table(spark, "text string", [(None,)]), str(tmp_path)
        ),
        [("chars", "", 0)],
    )


def test_index_reports_short_word_count(spark):
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a a longenough", "y"), (2, "longenough", "x"), (3, "b longenough", "")],
    )
    result = search.index_long_words(docs_df, new_temp_table(spark, "index"))
    assert (collect_rows(result.rows), result.metrics) == (
        [("longenough", "x,y")],
        {"short_words": 2},
    )


def test_extracts_text_from_malformed_html(spark):
    # Synthetic test data: intentionally truncated and misnested markup, mapped to its expected (title, content).
    expected = {
        None: (None, None),
        "": (None, ""),
        "<TITLE lang=x> A <b>&amp;amp;</b>\n B</title><p>C": (
            "A &amp; B",
            "A &amp; B C",
        ),
        "<!-- <title>no</title> --><title></title>a<!-- x -->b<title>2</title>": (
            "",
            "ab 2",
        ),
        "a<script>'</p><!--'</SCRIPT >b<style>c": (None, "ab"),
        "<scripts>a</scripts><title>open": (None, "a open"),
        "1 < 2 <3 &lt;b&gt; &amp &ampx; &#65;&#x1F4E6;&#10;&nbsp;<a": (
            None,
            "1 < 2 <3 <b> &amp &ampx; A📦 \xa0<a",
        ),
    }
    pages_df = table(
        spark,
        "page_id long, url string, html string",
        [(0, html, html) for html in expected],
    )
    assert_rows_equal(
        pages.extract_text(pages_df),
        [(0, html, *fields, html is None) for html, fields in expected.items()],
    )


def test_strips_all_markup_from_sample_pages(spark, tiny_dir):
    for _, _, title, content, failed in collect_rows(
        queries.page_texts(spark, tiny_dir)
    ):
        assert (
            not failed
            and content.startswith(title)
            and not re.search("</|track[(]|&copy;|  ", content)
        )


def test_pii_detection_avoids_window_and_hash_shuffle(spark, tiny_dir, capsys):
    queries.sensitive_values(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "hashpartitioning" not in plan


def test_small_vocabulary_is_broadcast_regardless_of_term_row_count(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(search, "write_table", lambda df, path: df)
    documents = spark.range(30_000).selectExpr(
        "xxhash64(id) AS doc_id", "'few different words' AS text"
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        search.compute_tf_idf(documents, str(tmp_path)).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_vocabulary_is_scanned_only_for_join_without_hot_keys(spark, tmp_path, scans):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        search.compute_tf_idf(
            table(spark, DOCUMENT_SCHEMA, [(1, "few different words", None)]),
            f"{tmp_path}/out",
        )
    assert [scan.columns for scan in scans] == [
        ["word"],
        ["doc_id", "word", "tf"],
        ["word", "idf"],
    ]


@pytest.mark.parametrize(
    ("partition_size", "join"), [("1m", "ShuffledHashJoin"), ("1b", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_if_vocabulary_is_too_large_for_hash_join(
    spark, tmp_path, monkeypatch, capsys, hot_keys_split, partition_size, join
):
    monkeypatch.setattr(
        search, "write_table", lambda df, path: (df.collect(), df.explain())
    )
    documents = spark.range(300).selectExpr(
        "id AS doc_id", "'few different words' AS text"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size}
    ):
        search.compute_tf_idf(documents, str(tmp_path))
    assert join in capsys.readouterr().out.partition("Initial Plan")[0]


def test_tf_idf_handles_hot_keys_and_null_or_duplicate_ids(
    spark, tmp_path, either_plan
):
    edge_cases = [
        (1, "a b b", None),
        (1, "a b b", None),
        (None, "A c", None),
        (2, None, None),
        (3, "42", None),
    ]
    documents = table(
        spark, DOCUMENT_SCHEMA, edge_cases + [(n, "a", None) for n in range(10, 25)]
    )
    idf_a, idf_b, idf_c = (math.log(20 / doc_freq) for doc_freq in (18, 2, 1))
    expected = [(1, "a", idf_a / 3), (1, "b", idf_b * 2 / 3)] * 2 + [
        (None, "a", idf_a / 2),
        (None, "c", idf_c / 2),
    ]
    assert_rows_equal(
        search.compute_tf_idf(documents, f"{tmp_path}/all"),
        expected + [(n, "a", idf_a) for n in range(10, 25)],
    )
    assert_rows_equal(
        search.compute_tf_idf(
            documents.filter("doc_id IN (2, 3)"), f"{tmp_path}/wordless"
        ),
        [],
    )
    assert_rows_equal(
        search.compute_tf_idf(documents.limit(0), f"{tmp_path}/empty"), []
    )


def test_case_mapping_is_locale_independent(spark, tmp_path):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        weights_df = search.compute_tf_idf(
            table(spark, DOCUMENT_SCHEMA, [(1, "LINÉ", None)]).repartition(2),
            f"{tmp_path}/out",
        )
        assert_rows_equal(
            weights_df.select("word", upper_case("word")), [("liné", "LINÉ")]
        )
    finally:
        locale_class.setDefault(original_locale)
