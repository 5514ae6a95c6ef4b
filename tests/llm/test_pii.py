"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillway.llm import queries
from rillway.llm.deobfuscation import DIGIT_OR_AT_PREFILTER
from rillway.llm.pii import find_pii, find_pii_spans
from rillway.llm.spans import format_spans, redact_spans
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit << i % 2)))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    rules = REFERENCE_RULES.items()
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"a@._-+ 1(é",
    "b.c",
    "a@b.c",
    "1.2",
    ".256",
    "0000",
    "4111 1111",
    "4111111111111111",
    "+1 555",
    " at ",
    " dot ",
    "[at]",
    "_AT_",
    " AT ",
    "b.org",
    "(dot)",
    "one",
    "One ",
    "plus ",
    "１",
    "＠",
    "​",
    "о",
    "O",
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text)
    assert [
        (span.kind, span.start, span.end) for span in spans if span.base
    ] == find_reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), DIGIT_OR_AT_PREFILTER).as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "bob [at] example [dot] org"),
        ("email", "bob dot ray(AT)mail{DOT}example.org"),
        ("email", "bob at mail dot example dot org"),
        ("email", "bob.42 at mail3.example.com"),
        ("email", "bob.ray at example.com"),
        ("email", "bob AT example.com"),
        ("email", "bob @ example . org"),
        ("email", "bоb＠ехаmple．org"),
        ("email", "bo​b@exam­ple.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("ip", "١٩٢.٠.٢.١"),
        ("card", "four one one one " + "one " * 11 + "ONE"),
        ("card", "４１１１–１１１１–１１１１–１１１１"),
        ("card", "4l11 1I11 1111 111l"),
        ("phone", "plus one (five five five) 555-zero one zero zero"),
        ("phone", "＋𝟏 555 555 0100"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    text = f"ﬁrst 🙂​ seven, then: {disguised}, thanks"
    obfuscated_matches = [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if not span.base
    ]
    assert obfuscated_matches == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at noon.",
        "One or two at a time. Dot the i.",
        "Привет, мир.",
        "plus one for v1.2.3",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    pathological_texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "0" * 5000 + ".0.0.256",
        "1 " * 100_000,
    ]
    clean_rows = list(enumerate([*EDGE_CASE_TEXTS, *pathological_texts]))
    rows = [
        *clean_rows,
        (None, LONG_TEXT + " ann (at) example.org!"),
        *[(50, "+1 192.0.2.1 2345, 192.0.2.1")] * 2,
    ]
    redacted = find_pii(documents(spark, rows)).select(
        "doc_id", redact_spans("text", "spans")
    )
    expected = [
        *[(n, text or "") for n, text in clean_rows],
        (None, LONG_TEXT + " [EMAIL]!"),
        *[(50, "[PHONE], [IP]")] * 2,
    ]
    assert_rows_equal(redacted, expected)
    assert find_pii(documents(spark, [])).collect() == []


def test_query_matches_reference_without_false_positives(spark, small_dir):
    expected = []
    for doc_id, text in collect_rows(
        query_duckdb("SELECT doc_id, text FROM documents", small_dir)
    ):
        spans = find_reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
                0,
            )
        )
    assert_rows_equal(queries.personal_data_findings(spark, small_dir), expected)


def test_detects_escaped_and_multilingual_pii(spark):
    obfuscated_cases = [
        ("email", "&#98;ob&#x40;example&period;org"),
        ("email", "bob&commat;example.org"),
        ("email", "bob%40example.org"),
        ("email", "ana (arroba) example (punto) org"),
        ("email", "luc [arobase] example [point] org"),
        ("email", "one six six six two [at] example.org"),
        ("phone", "plus vier neun drei null FÜNF fünf fünf null eins"),
        ("phone", "+tres-cuatro cinco cinco cinco cero uno dos"),
        ("phone", "+33 un cinq cinq cinq zéro un six"),
    ]
    clean_texts = ["un point, dos puntos &amp; 100%40", "+33 15550 un deux"]
    texts = [f"é {text} !" for _, text in obfuscated_cases] + clean_texts
    scanned = find_pii(documents(spark, list(enumerate(texts))))
    expected = [f"{kind}:2:{2 + len(text)}" for kind, text in obfuscated_cases] + [
        ""
    ] * len(clean_texts)
    assert sorted(
        collect_rows(scanned.select("doc_id", format_spans("spans")))
    ) == list(enumerate(expected))
