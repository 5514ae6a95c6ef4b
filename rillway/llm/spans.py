"""Text spans detected by the scanners. Offsets are zero-based code point indices, and end offsets are exclusive."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.llm.columns import to_valid_utf8

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)


@dataclass(frozen=True, order=True)
class Span:
    """A detected span. ``base`` is true if a regex rule matched it in the unmodified text."""

    kind: str
    start: int
    end: int
    base: bool = True


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds the leftmost non-overlapping matches of ``pattern``.

    Matches rejected by ``accepts`` are dropped without trying a shorter match.
    """

    kind: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        return (
            Span(self.kind, *match.span())
            for match in self.pattern.finditer(text)
            if self.accepts(match)
        )


def add_uncovered_spans(base: Iterable[Span], added: Iterable[Span]) -> list[Span]:
    """Return all ``base`` spans, plus the ``added`` spans that aren't contained in another span."""
    result, max_end = [], 0
    for span in sorted(
        [*base, *added], key=lambda span: (span.start, -span.end, not span.base)
    ):
        if span.base or span.end > max_end:
            result.append(span)
            max_end = max(max_end, span.end)
    return result


def spans_to_arrow(spans_by_row: Iterable[Iterable[Span]]) -> pa.Array:
    """Convert per-row spans to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(
        [list(map(vars, spans)) for spans in spans_by_row], _ARROW_SPANS_TYPE
    )


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans_by_row.to_pylist()), pa.string()
        )

    return redact(to_valid_utf8(text), as_column(spans))


def _redact_text(text: str, spans: list[dict] | None) -> str:
    parts, max_end = [], 0
    for span in sorted(spans or [], key=lambda span: span["start"]):
        if span["start"] >= max_end:
            parts += [text[max_end : span["start"]], f"[{span['kind'].upper()}]"]
        max_end = max(max_end, span["end"])
    return "".join([*parts, text[max_end:]])
