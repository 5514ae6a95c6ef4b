"""Detection of email addresses, IPv4 addresses, card numbers and phone numbers, including obfuscated ones.

The rules run on both the original and the deobfuscated text. Matches found only after deobfuscation are mapped back to
source offsets, so ``spans.redact_spans`` removes all of ``bob [at] example [dot] org``. The scan is a single pass with
no shuffle and runs in time linear in the text length. Null or empty text has no spans.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from rillway.functions.columns import ColumnOrName
from rillway.llm.columns import apply_in_chunks, to_valid_utf8
from rillway.llm.deobfuscation import (
    DEOBFUSCATORS,
    DIGIT_OR_AT_PREFILTER,
    RewrittenText,
)
from rillway.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    spans_to_arrow,
    add_uncovered_spans,
)


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = [int(character) for character in reversed(match[0]) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: re.Match) -> bool:
    return 8 <= sum(map(str.isdigit, match[0])) <= 15


_IN_USER = "[A-Za-z0-9._%+-]"
_IN_DOMAIN = "[A-Za-z0-9-]"

# The lookbehinds don't affect the matches. They prevent retrying a long non-matching run from every position in it.
RULES = (
    Rule(
        "email",
        regex.compile(
            rf"(?:\G|(?<!{_IN_USER})){_IN_USER}++@{_IN_DOMAIN}++(?:\.{_IN_DOMAIN}++)++"
        ),
    ),
    Rule("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ip_address),
    Rule("card", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    Rule("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)


def find_pii(
    docs: DataFrame, *, text: ColumnOrName = "text", name: str = "spans"
) -> DataFrame:
    """Add a column of the PII spans in each row's text, sorted by kind (in ``RULES`` order), then by start and end."""
    return docs.withColumn(
        name, apply_in_chunks(_scan_texts, to_valid_utf8(text), SPANS_TYPE)
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, including deobfuscated matches not covered by a span of the same kind."""
    deobfuscated = RewrittenText(text, DEOBFUSCATORS)
    spans = []
    for rule in RULES:
        matches = rule.find(deobfuscated.text) if deobfuscated.text != text else ()
        remapped = [
            Span(rule.kind, *deobfuscated.source_span(span.start, span.end), base=False)
            for span in matches
        ]
        spans += sorted(add_uncovered_spans(rule.find(text), remapped))
    return spans


def _scan_texts(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, DIGIT_OR_AT_PREFILTER).to_pylist()
    rows = zip(texts, candidate_mask, strict=True)
    return spans_to_arrow(
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in rows
    )
