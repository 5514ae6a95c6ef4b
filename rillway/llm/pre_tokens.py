"""Regex pre-tokenization for BPE. Byte pairs are only merged within a pre-token.

Which characters a pattern treats as letters or digits depends on the Unicode version of the installed ``regex``.
To match ``tiktoken``, characters added after Unicode 16 are treated as unassigned.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points added after Unicode 16: letters first, then digits.
_NEWER_UNICODE_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_UNICODE_PATTERN = re.compile(
    "["
    + re.sub(
        r"(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES.strip()
    )
    + "]"
)
_NONCHARACTER = "\uffff"


def pre_tokenize(texts: pa.Array, pattern: "regex.Pattern") -> pa.ListArray:
    """Split each text into pre-tokens, one per match of ``pattern``."""
    newer_unicode_mask = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN.pattern
    ).to_pylist()
    pre_tokens = [
        (
            _extract_matches(text, pattern)
            if has_newer_unicode or pattern.groups
            else pattern.findall(text, concurrent=False)
        )
        for text, has_newer_unicode in zip(
            texts.to_pylist(), newer_unicode_mask, strict=True
        )
    ]
    return pa.array(pre_tokens, pa.list_(pa.string()))


def _extract_matches(text: str, pattern: "regex.Pattern") -> list[str]:
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(_NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text))
    ]
