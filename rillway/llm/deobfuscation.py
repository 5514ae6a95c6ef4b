"""Transducers that reverse common identifier obfuscations while tracking character offsets into the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

import regex


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces each match of ``pattern`` with ``rewrite(match)``."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]


class RewrittenText:
    """Applies transducers to ``source`` in order and exposes the result as ``text``."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        self._alignments = [
            edits for transducer in transducers if (edits := self._apply(transducer))
        ]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the source text."""
        for edits in reversed(self._alignments):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> list[tuple[int, int, int, int]]:
        """Rewrite ``text`` and return the edits as ``(output_start, output_end, input_start, input_end)`` tuples."""
        edits, shift = [], 0

        def rewrite_and_record(match: re.Match) -> str:
            nonlocal shift
            if (output := transducer.rewrite(match)) != match[0]:
                edits.append(
                    (
                        match.start() + shift,
                        match.start() + shift + len(output),
                        *match.span(),
                    )
                )
                shift += len(output) - len(match[0])
            return output

        self.text = transducer.pattern.sub(rewrite_and_record, self.text)
        return edits


def _origin(edits: list[tuple[int, int, int, int]], position: int) -> tuple[int, int]:
    num_preceding = bisect_right(edits, position, key=itemgetter(0))
    _, output_end, input_start, input_end = (
        edits[num_preceding - 1] if num_preceding else (0, 0, 0, 0)
    )
    input_position = input_end + position - output_end
    return (
        (input_start, input_end)
        if position < output_end
        else (input_position, input_position + 1)
    )


# Maps Cyrillic letters, Greek letters and symbols to their ASCII lookalikes.
_HOMOGLYPH_TABLE = {
    **str.maketrans("аеорсухіјѕԁһԛԝӏкмтп", "aeopcyxijsdhqwlkmtn"),
    **str.maketrans("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS"),
    **str.maketrans("αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeikvoptuxABEZHIKMNOPTYX"),
    **str.maketrans("。·∙−➕", "...-+"),
}
_DIGIT_HOMOGLYPH_TABLE = str.maketrans("OoIl", "0011")
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
# German, Spanish and French digit names. Several are also common words, so only runs of three or more are matched.
_NON_ENGLISH_DIGIT_NAMES = (
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
)
_NON_ENGLISH_DIGITS = {
    name: str(digit)
    for names in _NON_ENGLISH_DIGIT_NAMES
    for digit, name in enumerate(names)
}
_NON_ENGLISH_DIGIT_NAME_PATTERN = "|".join(
    [
        *_NON_ENGLISH_DIGITS,
        *(name.upper() for name in _NON_ENGLISH_DIGITS if not name.isascii()),
    ]
)
_NON_ENGLISH_DIGIT_RUN_PATTERN = rf"\b(?:{_NON_ENGLISH_DIGIT_NAME_PATTERN})(?:[ -](?:{_NON_ENGLISH_DIGIT_NAME_PATTERN})){{2,}}\b"
_PLAIN_DOMAIN_PATTERN = r"(?![\w.-]*@)[\w.-]+\.[A-Za-z]{2}"
# Names for "@" and "." in English, German, Spanish and French.
_SYMBOLS_BY_NAME = {
    **dict.fromkeys(["@", "at", "arroba", "arobase"], "@"),
    **dict.fromkeys([".", "dot", "punkt", "punto", "point"], "."),
}
_SYMBOL_NAME_PATTERN = "|".join(map(re.escape, _SYMBOLS_BY_NAME))


def _normalize_character(match: re.Match) -> str:
    """Drop invisible characters and convert Unicode digits, dashes, and full-width or styled forms to ASCII."""
    character = match[0]
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    if category in ("Nd", "Pd"):
        return str(unicodedata.digit(character, "-"))
    normalized = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_TABLE)
    return normalized if normalized.isascii() else character


def _replace_non_english_digits(match: re.Match) -> str:
    """Convert digit names to digits. Runs of only "six" are skipped, as they may be part of a longer English run."""
    names = re.split("[ -]", match[0].lower())
    return (
        match[0]
        if set(names) == {"six"}
        else "".join(_NON_ENGLISH_DIGITS[name] for name in names)
    )


def _pattern(source: str) -> re.Pattern:
    return re.compile(source, re.ASCII | re.IGNORECASE)


ESCAPES = (
    Transducer(
        _pattern(r"&(?:#\d{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);"),
        lambda match: html.unescape(match[0]),
    ),
    Transducer(_pattern(rf"%40(?={_PLAIN_DOMAIN_PATTERN})"), lambda match: "@"),
)
HOMOGLYPHS = (
    # Accented Latin letters are ordinary text and are skipped.
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\u017f]"), _normalize_character),
    Transducer(
        re.compile(r"(?<=[0-9])[OoIl]+(?=[ .-]?[0-9]|\b)"),
        lambda match: match[0].translate(_DIGIT_HOMOGLYPH_TABLE),
    ),
)
SPELLED_DIGITS = (
    Transducer(_pattern(_NON_ENGLISH_DIGIT_RUN_PATTERN), _replace_non_english_digits),
    Transducer(
        _pattern(
            rf"\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    Transducer(_pattern(r"\bplus ?(?=[0-9])|\+ (?=[0-9])"), lambda match: "+"),
)
AT_AND_DOT = (
    Transducer(
        _pattern(rf" ?[\[({{<_] ?({_SYMBOL_NAME_PATTERN}) ?[\])}}>_] ?"),
        lambda match: _SYMBOLS_BY_NAME[match[1].lower()],
    ),
    # A bare "at" is a common word. Replace it before an obfuscated domain, but before a plain domain only if it is
    # uppercase or follows what looks like a username.
    Transducer(
        _pattern(r" (?<=\w )(?:at (?=[a-z0-9.-]+ dot [a-z])|@ (?=\w))"),
        lambda match: "@",
    ),
    Transducer(
        regex.compile(
            rf"(?a) (?:AT |at (?<=(?:[0-9]|\w[._]\w+) at ))(?={_PLAIN_DOMAIN_PATTERN})"
        ),
        lambda match: "@",
    ),
    Transducer(_pattern(r" (?<=\w )(?:dot|\.) (?=\w)"), lambda match: "."),
)
DEOBFUSCATORS = (*ESCAPES, *HOMOGLYPHS, *SPELLED_DIGITS, *AT_AND_DOT)

# RE2 syntax. A text that doesn't match contains no digit or @, either before or after applying ``DEOBFUSCATORS``.
DIGIT_OR_AT_PREFILTER = "|".join(
    [
        r"[0-9@]|&commat;",
        r"[^\x00-\x7f\xc0-\x{17f}]",
        rf"(?i:\b(?:{_DIGIT_NAME_PATTERN}|dot)\b|{_NON_ENGLISH_DIGIT_RUN_PATTERN})",
        r"(?i:[\[({<_] ?(?:at|arroba|arobase)| at [\w.-]+\.\w)",
    ]
)
