"""Vectorized tokenization and feature extraction for the secret tagger."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillway.llm.hashing import ByteWindows, hash_to_buckets
from rillway.llm.ragged import flatten_bytes

_LOWER, _UPPER, _DIGIT, _UNDERSCORE, _FOREIGN, _SIGN = (1 << bit for bit in range(6))
_BITS_PER_TEMPLATE = 13
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 5, 7, 11, 15, 19, 23, 31, 39, 63], np.arange(65)
)

# Feature templates: (token attribute, offset from the current token).
TEMPLATES = (
    *[("shape", offset) for offset in (-2, -1, 0, 1, 2)],
    *[("ending", offset) for offset in (-4, -3, -2, -1, 0)],
    ("beginning", 0),
    ("randomness", 0),
    ("file", 0),
)
FEATURE_COUNT = len(TEMPLATES) << _BITS_PER_TEMPLATE


def _classify_byte(byte: bytes) -> int:
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _LOWER if byte.islower() else _UPPER
    if not byte.isascii():
        return _FOREIGN
    return 0 if byte.isspace() else _UNDERSCORE if byte == b"_" else _SIGN


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)
_IS_CODE_SYMBOL = np.array([chr(byte) in "={}[];$\\" for byte in range(256)])


class Tokens:
    """A tokenized batch of texts.

    A token is a run of letters, digits and underscores, or a single symbol. Each text ends with a sentinel token.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.cast(pa.string())
        self._data, self._text_starts = flatten_bytes(
            pc.binary_join_element_wise(self._texts, "\0\n", "\n")
        )
        self._classes = _BYTE_CLASSES.take(self._data)
        is_symbol = self._classes == _SIGN
        is_space = self._classes == 0
        is_delimiter = np.pad(is_symbol | is_space, 1, constant_values=True)
        self._starts = np.flatnonzero(~is_space & (is_symbol | is_delimiter[:-2]))
        self._ends = np.flatnonzero(~is_space & (is_symbol | is_delimiter[2:])) + 1
        self._continuations = np.flatnonzero(self._data >> 6 == 0b10)
        self.offsets = self._starts.searchsorted(self._text_starts)

    def __len__(self) -> int:
        return len(self._starts)

    def locate(
        self, token_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index, and its start and end offsets within that text in code points."""
        text_indices = self.offsets.searchsorted(token_indices, side="right") - 1
        byte_offsets = np.stack(
            [
                self._text_starts[text_indices],
                self._starts[token_indices],
                self._ends[token_indices],
            ]
        )
        text_starts, starts, ends = byte_offsets - self._continuations.searchsorted(
            byte_offsets
        )
        return text_indices, starts - text_starts, ends - text_starts

    def has_digit(self) -> np.ndarray:
        return np.bitwise_or.reduceat(self._classes, self._starts) & _DIGIT != 0

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature ids for each template. Features never cross text boundaries."""
        attributes = self._attributes()
        starts = self.offsets[:-1, None]
        stops = self.offsets[1:, None]
        for template_index, (name, offset) in enumerate(TEMPLATES):
            feature_ids = np.roll(attributes[name], -offset)
            pad_offsets = np.arange(abs(offset))
            feature_ids[
                np.clip(
                    starts + pad_offsets if offset < 0 else stops - 1 - pad_offsets,
                    starts,
                    stops - 1,
                )
            ] = 0
            feature_ids += template_index << _BITS_PER_TEMPLATE
            yield feature_ids

    def _attributes(self) -> dict[str, np.ndarray]:
        starts = self._starts
        ends = self._ends
        first_bytes = self._data[self._starts]
        classes = np.bitwise_or.reduceat(self._classes, starts)
        length_bucket = _LENGTH_BUCKETS[np.minimum(ends - starts, 64)]
        # Whitespace before the token: 0 = none, 1 = space, 2 = newline.
        leading_whitespace = (self._classes[starts - 1] == 0).astype(np.int64) + (
            self._data[starts - 1] == ord("\n")
        )
        shape = np.where(classes == _SIGN, first_bytes, length_bucket) << 8 | classes
        # Generated keys switch between lowercase, uppercase and digits far more often than words or identifiers do.
        class_changes = np.add.reduceat(
            np.diff(self._classes, append=np.uint8(0)) != 0, starts, dtype=np.int32
        )
        windows = ByteWindows(self._data)
        raw_attributes = {
            "shape": [shape << 2 | leading_whitespace],
            "ending": [windows.tails(starts, ends, 3) | np.uint64(0x202020)],
            "beginning": [windows.heads(starts, ends, 4)],
            "randomness": [
                shape << 8 | 6 * (class_changes - 1).clip(0) // (ends - starts)
            ],
            "file": [
                np.repeat(self._file_kinds(first_bytes), np.diff(self.offsets)) << 16
                | shape
            ],
        }
        return {
            name: hash_to_buckets(_BITS_PER_TEMPLATE, *values)
            for name, values in raw_attributes.items()
        }

    def _file_kinds(self, first_bytes: np.ndarray) -> np.ndarray:
        """Return a bit field per text: code/config symbol density, a long-text flag and a ``PRIVATE KEY`` flag."""
        token_counts = np.diff(self.offsets)
        code_symbol_ratio = (
            np.add.reduceat(
                _IS_CODE_SYMBOL.take(first_bytes), self.offsets[:-1], dtype=np.int64
            )
            / token_counts
        )
        has_key = pc.match_substring_regex(self._texts, "PRIVATE KEY").to_numpy(
            zero_copy_only=False
        )
        return (
            np.searchsorted([0.01, 0.05], code_symbol_ratio) << 2
            | (token_counts > 200) << 1
            | has_key
        )
