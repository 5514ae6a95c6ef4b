"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rillway.llm import queries
from rillway.llm.crf import compute_marginals, viterbi
from rillway.llm.secret_examples import inject_synthetic_secrets
from rillway.llm.secret_scan import (
    find_secrets,
    generate_synthetic_examples,
    train_secret_tagger,
)
from rillway.llm.spans import redact_spans
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(path: tuple, emissions: np.ndarray, transitions: np.ndarray) -> float:
    return (
        emissions[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()
    )


@pytest.fixture(scope="module")
def tagger(spark, small_dir):
    return train_secret_tagger(
        generate_synthetic_examples(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 9])
def test_viterbi_finds_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=(length, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    paths = product(range(3), repeat=length)
    best_path = max(
        paths,
        key=lambda path: transitions[0, path[0]]
        + path_score(path, emissions, transitions),
    )
    assert tuple(viterbi(emissions, transitions)) == best_path


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    paths = list(product(range(3), repeat=5))
    weights = np.exp([path_score(path, emissions, transitions) for path in paths])
    one_hot = np.eye(3)[paths]
    token_marginals, transition_counts = compute_marginals(
        emissions[:, None], transitions
    )
    assert token_marginals[:, 0] == pytest.approx(
        np.einsum("n,npa->pa", weights / weights.sum(), one_hot)
    )
    assert transition_counts == pytest.approx(
        np.einsum(
            "n,npa,npb->ab", weights / weights.sum(), one_hot[:, :-1], one_hot[:, 1:]
        )
    )


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(tagger):
    examples = [
        inject_synthetic_secrets(generate_text(seed, 200), seed, 3)
        for seed in range(400)
    ]
    tagged = tagger.tag(pa.array([text for text, _ in examples]))
    predicted = {
        (row, span.start, span.end)
        for row, spans in enumerate(tagged)
        for span in spans
    }
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.9 * len(expected) and len(
        predicted & expected
    ) > 0.9 * len(predicted)


def test_tagger_detects_secrets_missed_by_regex_rules(spark, tagger):
    rows = [
        (
            "é🙂 so my passphrase is Walnut482! for now",
            "é🙂 so my passphrase is [TAGGED] for now",
        ),
        (
            "send Authorization: Bearer q8ZtR2mV7xLp04Ka to it",
            "send Authorization: Bearer [TAGGED] to it",
        ),
        (
            "they left demo_Zq8tR2mV7xLp04KaB9wYc3NfH6uJ in there",
            "they left [TAGGED] in there",
        ),
    ]
    clean_texts = [
        "room Walnut482 is on floor 3",
        "the password is required",
        "call getUserNameFromCache",
    ]
    rows += zip(clean_texts, clean_texts, strict=True)
    result = find_secrets(
        documents(spark, [(n, text) for n, (text, _) in enumerate(rows)]), tagger
    )
    assert_rows_equal(result.select("text", redact_spans("text", "spans")), rows)


def test_base_spans_match_reference_on_edge_case_rows(spark, tagger):
    texts = [
        None,
        "",
        " \n",
        "\0",
        "a" * 100_000,
        LONG_TEXT + " é TOKEN = '" + "0f" * 20 + "'",
        "to\u212aen=12345678 token=1234567",
        "secret=token=12345678",
        "apikey:x password=  AKIA" + "X" * 12,
        "AKIA" + "X" * 11,
        "0" * 31,
    ]
    rows = [*enumerate(texts), (None, texts[5]), (8, texts[8])]
    results = collect_rows(
        find_secrets(documents(spark, rows), tagger).select("doc_id", "spans")
    )
    base_spans = [
        (
            n,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["base"]
            ],
        )
        for n, spans in results
    ]
    assert_rows_equal(
        base_spans, [(n, find_reference_spans(text or "")) for n, text in rows]
    )


def test_training_handles_empty_and_edge_case_input(spark):
    empty_docs = documents(spark, [])
    edge_case_docs = documents(spark, [(None, "a"), (1, None), (1, ""), (2, LONG_TEXT)])
    assert train_secret_tagger(generate_synthetic_examples(empty_docs).limit(0)).tag(
        pa.array(["token x1Y2z3"])
    ) == [[]]
    assert (
        find_secrets(
            empty_docs,
            train_secret_tagger(
                generate_synthetic_examples(edge_case_docs, max_documents=9)
            ),
        ).collect()
        == []
    )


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
    assert_rows_equal(queries.secret_findings(spark, small_dir), expected)
