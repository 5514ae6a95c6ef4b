"""Detect passwords, tokens and keys with three regex rules, plus a conditional random field (CRF) for what they miss.

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, the surrounding tokens and the file
type. The scan is a single pass with no shuffle. Null and empty texts have no spans.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.columns import apply_in_chunks, to_valid_utf8, seeded_sample
from rillway.llm.crf import LinearChainCRF, fit_linear_chain, viterbi
from rillway.llm.ragged import flatten_bytes, concat_ranges, iter_row_groups
from rillway.llm.secret_examples import inject_synthetic_secrets
from rillway.llm.secret_features import FEATURE_COUNT, TEMPLATES, Tokens
from rillway.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    spans_to_arrow,
    add_uncovered_spans,
)
from rillway.plans.sizing import MEBIBYTE, ensure_parallelism

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED_KIND = "tagged"
RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        lambda match: len(match[1]) >= 8,
    ),
    Rule("access", re.compile(r"(AKIA[A-Z0-9]{12,})")),
    Rule("hex", re.compile(r"([0-9a-f]{32,})")),
)

_KINDS = [*(rule.kind for rule in RULES), TAGGED_KIND]
_WINDOW_SIZE = 32


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF tagger, small enough to serialize in task closures.

    Secrets are far rarer in a real corpus than in the training data, so ``caution`` is applied as a log-odds penalty
    for starting a secret span.
    """

    chain: LinearChainCRF
    caution: float = 1.5

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, using Viterbi decoding."""
        tokens = Tokens(texts)
        emissions = self.chain.emissions(tokens.features())
        emissions[tokens.offsets[1:] - 1, BEGIN:] = -np.inf
        transitions = self.chain.transitions.copy()
        transitions[OUTSIDE, BEGIN:] -= self.caution
        tags = viterbi(emissions, transitions)
        is_span_start = (tags == BEGIN) | (
            (tags == INSIDE) & (np.roll(tags, 1) == OUTSIDE)
        )
        rows, starts, _ = tokens.locate(np.flatnonzero(is_span_start))
        *_, ends = tokens.locate(
            np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
        )
        spans_by_row = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            spans_by_row[row].append(Span(TAGGED_KIND, start, end, base=False))
        return spans_by_row


def find_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    *,
    text: ColumnOrName = "text",
    output_col: str = "spans",
) -> DataFrame:
    """Add a column of all ``RULES`` matches and any tagger spans they don't cover, sorted by start and then kind."""

    def scan(texts: pa.Array) -> pa.Array:
        rule_spans = [[] for _ in range(len(texts))]
        for rule in RULES:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern.pattern)
            ).to_pylist():
                rule_spans[row] += rule.find(texts[row].as_py())
        combined_spans = map(add_uncovered_spans, rule_spans, tagger.tag(texts))
        return spans_to_arrow(
            sorted(spans, key=_span_sort_key) for spans in combined_spans
        )

    return ensure_parallelism(docs).withColumn(
        output_col, apply_in_chunks(scan, to_valid_utf8(text), SPANS_TYPE)
    )


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    max_documents: int = 1500,
    snippets_per_doc: int = 8,
    seed: int = 0,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Generate labelled training examples (``text``, ``secrets``) from an unlabelled corpus.

    Injects ``snippets_per_doc`` synthetic secrets and hard negatives into each document of a seeded sample, and also
    labels rule matches. About ``max_documents / 3`` snippet-only texts, which resemble config files, are added so
    that the result is never empty.
    """

    def inject_secrets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                inject_synthetic_secrets(row["text"], row["draw"], snippets_per_doc)
                for row in batch.to_pylist()
            ]
            secret_spans = pa.array(
                [_add_rule_matches(*example) for example in examples],
                pa.list_(pa.list_(pa.int64())),
            )
            yield pa.record_batch(
                {
                    "text": pa.array([text for text, _ in examples], pa.string()),
                    "secrets": secret_spans,
                }
            )

    texts = docs.select(*named(doc_id=F.col(doc_id), text=to_valid_utf8(text)))
    sampled_ids = seeded_sample(texts.select("doc_id"), max_documents, seed)
    sampled_docs = (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    empty_docs = docs.sparkSession.range(max_documents // 3 + 1).select("id", F.lit(""))
    seeded_docs = sampled_docs.union(empty_docs).select(
        "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    return seeded_docs.mapInArrow(
        inject_secrets, "text string, secrets array<array<long>>"
    )


def train_secret_tagger(
    examples: DataFrame, *, max_windows: int = 12_000, epochs: int = 6, seed: int = 0
) -> SecretTagger:
    """Train a tagger on ``text`` labelled with ``secrets``, a list of (start, end) offsets in code points.

    Spark splits the examples into 32-token windows, and the CRF is fitted on the driver using a seeded sample of up
    to ``max_windows``. With no examples, the resulting tagger finds nothing.
    """
    labelled = examples.select(to_valid_utf8("text").alias("text"), "secrets")
    windows = labelled.mapInArrow(_build_training_windows, "window binary").orderBy(
        F.xxhash64(F.lit(seed), "window")
    )
    sample, _ = flatten_bytes(
        windows.limit(max_windows).toArrow()["window"].combine_chunks()
    )
    if not len(sample):
        return SecretTagger(
            LinearChainCRF(np.zeros((FEATURE_COUNT, 3), np.float32), np.zeros((3, 3)))
        )
    training_data = sample.view("<i4").reshape(-1, _WINDOW_SIZE, len(TEMPLATES) + 1).T
    crf = fit_linear_chain(
        training_data[1:],
        training_data[0],
        feature_count=FEATURE_COUNT,
        tag_count=3,
        epochs=epochs,
        seed=seed,
    )
    return SecretTagger(crf)


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, _KINDS.index(span.kind)


def _add_rule_matches(
    text: str, injected_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Add rule-matched values that don't overlap an injected secret. Require a digit to filter out placeholders."""
    matches = [
        match
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if rule.accepts(match)
    ]
    value_spans = {match.span(1) for match in matches if re.search("[0-9]", match[1])}
    non_overlapping = [
        span
        for span in value_spans
        if all(span[1] <= start or end <= span[0] for start, end in injected_spans)
    ]
    return injected_spans + sorted(non_overlapping)


def _build_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield windows of token tags and features. Uninformative windows (no digit or secret) are downsampled to ~10%."""
    for chunk in (
        batch[group]
        for batch in batches
        for group in iter_row_groups(flatten_bytes(batch["text"])[1], MEBIBYTE // 2)
    ):
        tokens = Tokens(chunk["text"])
        tags = _spans_to_tags(tokens, chunk["secrets"].to_pylist())
        # Windows never cross text boundaries. Each text's last window is padded with its sentinel token.
        padded_lengths = -(-np.diff(tokens.offsets) // _WINDOW_SIZE) * _WINDOW_SIZE
        token_indices = np.minimum(
            concat_ranges(tokens.offsets[:-1], padded_lengths),
            np.repeat(tokens.offsets[1:] - 1, padded_lengths),
        )
        token_indices = token_indices.reshape(-1, _WINDOW_SIZE)
        is_informative = ((tags != OUTSIDE) | tokens.has_digit())[token_indices].any(
            axis=1
        )
        sampled_indices = token_indices[
            is_informative | (tokens.locate(token_indices[:, 0])[2] % 10 == 0)
        ]
        windows = np.stack(
            [values[sampled_indices] for values in (tags, *tokens.features())], axis=2
        ).astype("<i4")
        yield pa.record_batch(
            {"window": pa.array([window.tobytes() for window in windows], pa.binary())}
        )


def _spans_to_tags(tokens: Tokens, secret_spans: list[list | None]) -> np.ndarray:
    _, starts, ends = tokens.locate(np.arange(len(tokens)))
    tags = np.full(len(tokens), OUTSIDE)
    for first, stop, spans in zip(
        tokens.offsets[:-1], tokens.offsets[1:] - 1, secret_spans, strict=True
    ):
        for start, end in spans or []:
            token_indices = first + np.flatnonzero(
                (ends[first:stop] > start) & (starts[first:stop] < end)
            )
            tags[token_indices], tags[token_indices[:1]] = INSIDE, BEGIN
    return tags
