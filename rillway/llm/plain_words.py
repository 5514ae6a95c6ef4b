"""Fast path for plain words, which need almost no preprocessing before a word-level BPE model encodes them.

A tokenizer spends more time on normalization and pre-tokenization than on BPE merges. A plain word consists of Latin-1
or Cyrillic letters with optional trailing ASCII punctuation. The usual lowercasing tokenizer with an end-of-word suffix
only lowercases it and splits off the punctuation, so the letters can go directly to the model and "Word," reuses the
work done for "word". All other words, and all other tokenizers, use the full tokenization pipeline.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from rillway.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
)

_SMALL_LETTERS = "a-zß-öø-ÿа-џ"
_CAPITALS = "A-ZÀ-ÖØ-ÞЀ-Я"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def get_word_end_ids(tokenizer_json: str) -> np.ndarray | None:
    """Return the ids of the end-of-word tokens, or None if the tokenizer doesn't support the fast path."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    is_supported = (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(token["special"] for token in config.get("added_tokens", []))
        and suffix == "</w>"
        and all(byte + suffix in model["vocab"] for byte in ByteLevel.alphabet())
    )
    return (
        np.array(
            [
                token_id
                for token, token_id in model["vocab"].items()
                if token.endswith(suffix)
            ]
        )
        if is_supported
        else None
    )


def split_plain_words(words: pa.Array) -> pa.ListArray:
    """Split each plain word into its lowercased letters and any trailing punctuation. Leave other words intact."""
    is_plain = pc.match_substring_regex(
        words, f"^[{_SMALL_LETTERS}{_CAPITALS}]+[[:punct:]]*$"
    )
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
    # Lowercasing these letters doesn't change their UTF-8 byte length.
    data, offsets = flatten_bytes(pc.if_else(is_plain, pc.utf8_lower(words), words))
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    has_punctuation = stem_ends < offsets[1:]
    pieces = to_binary_array(
        data,
        np.insert(
            offsets, np.flatnonzero(has_punctuation) + 1, stem_ends[has_punctuation]
        ),
    )
    return to_list_array(
        pieces.cast(pa.string()), lengths_to_offsets(1 + has_punctuation)
    )


def is_normalized(pieces: pa.Array) -> np.ndarray:
    """Return a mask of the pieces that contain only lowercase Latin-1 or Cyrillic letters."""
    return pc.match_substring_regex(pieces, f"^[{_SMALL_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def build_whitespace_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Build a tokenizer that applies the same model to already normalized, whitespace-separated pieces."""
    whitespace_tokenizer = Tokenizer(tokenizer.model)
    whitespace_tokenizer.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return whitespace_tokenizer
