"""What the tokenizing operators share: the two column forms of token ids, and a memo of encoded words."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillway.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_numbers,
    lengths_to_offsets,
)

_MAX_CACHE_BYTES = 32 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_type(as_bytes: bool) -> str:
    """Ids are a list of integers or, cheaper to move and to hash, little-endian unsigned 32-bit integers as bytes."""
    return "binary" if as_bytes else "array<int>"


def ids_to_arrow(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    return (to_binary_array if as_bytes else to_list_array)(
        ids.astype("<i4", copy=False), offsets
    )


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids and offsets of a column in either form."""
    if hasattr(column.type, "value_type"):
        return flatten_numbers(column)
    data, offsets = flatten_bytes(column)
    return data.view("<i4"), offsets // 4


class EncodingCache:
    """Encodes each distinct piece of text once per task. When it is full it keeps what came first, the common ones."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The flat ids and the offsets of texts that are given as lists of pieces."""
        known = len(self._pieces)
        numbered = pa.concat_arrays(
            [self._pieces, texts.flatten().cast(pa.string())]
        ).dictionary_encode()
        table = pa.concat_arrays([self._ids, self._encode(numbered.dictionary[known:])])
        if numbered.dictionary.nbytes + table.nbytes <= _MAX_CACHE_BYTES:
            self._pieces, self._ids = numbered.dictionary, table
        # Arrow would keep the memory of its hash table, and a reused worker would hold that through later stages.
        pa.default_memory_pool().release_unused()
        ids, piece_offsets = flatten_numbers(table.take(numbered.indices[known:]))
        return (
            ids,
            piece_offsets[lengths_to_offsets(pc.list_value_length(texts).to_numpy())],
        )
