"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

A regex splits text into pre-tokens. Within each, the adjacent pair with the lowest merge rank is merged, leftmost
first, until no mergeable pair remains. The bytes of all uncached pre-tokens in a batch share one linked list, and a
``RankQueue`` tracks pair positions, so all pairs of a given rank are merged in a single vectorised step. Runtime is
roughly linear even for multi-megabyte pre-tokens, where rescanning for the best pair would be quadratic.

Null text encodes to no tokens, and null ids decode to empty bytes. Special tokens are treated as plain text.
"""

import base64
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from rillway.functions.columns import ColumnOrName, as_column
from rillway.llm.columns import apply_in_chunks, to_valid_utf8
from rillway.llm.pre_tokens import pre_tokenize
from rillway.llm.ragged import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    iter_chunks,
)
from rillway.llm.rank_queue import RankQueue
from rillway.llm.token_ids import EncodingCache, flatten_ids, ids_to_arrow, ids_type
from rillway.plans.sizing import MEBIBYTE

# GPT-2-style pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_TEXT_BYTES_PER_BATCH = 4 * MEBIBYTE


class BytePairCodec:
    """BPE codec whose token ids are merge ranks. It is serialised with each task, so executors need no vocabulary file."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._merges = _MergeTable(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._merges.none)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: ColumnOrName, as_bytes: bool = False) -> Column:
        """Encode the full text to token ids, as an array or packed as little-endian unsigned 32-bit integers."""
        encode_batch = partial(
            self._encode, EncodingCache(self.encode_pieces), as_bytes
        )
        return apply_in_chunks(
            encode_batch, to_valid_utf8(text), ids_type(as_bytes), _TEXT_BYTES_PER_BATCH
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids, in array or packed form, to bytes. Out-of-vocabulary ids raise an error."""
        return apply_in_chunks(self._decode, as_column(ids), "binary")

    def round_trip(self, text: ColumnOrName, as_bytes: bool = False) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        cache = EncodingCache(self.encode_pieces)

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode(cache, as_bytes, texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode(ids)], ["ids", "decoded"]
            )

        return apply_in_chunks(
            encode_and_decode,
            to_valid_utf8(text),
            f"ids {ids_type(as_bytes)}, decoded binary",
            _TEXT_BYTES_PER_BATCH,
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pre-tokens. An exact vocabulary match maps directly to its id, even if merging would not produce it."""
        whole = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens)
            .fill_null(self._merges.none)
            .to_numpy()
        )
        return _TokenLinkedList(self._merges, *flatten_bytes(pieces), whole).merged()

    def _encode(
        self, cache: EncodingCache, as_bytes: bool, texts: pa.Array
    ) -> pa.Array:
        pieces = pa.concat_arrays(
            [
                pre_tokenize(chunk, self._pattern)
                for chunk in iter_chunks(texts, MEBIBYTE // 8)
            ]
        )
        return ids_to_arrow(*cache.encode(pieces), as_bytes)

    def _decode(self, column: pa.Array) -> pa.Array:
        ids, offsets = flatten_ids(column)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[offsets])


class _MergeTable:
    """Maps token pairs to the rank of their merged token. ``none`` is a no-token sentinel greater than every rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.none = max(ranks.values()) + 1
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merge_rules = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array([*merge_rules, (self.none,) * 3], np.int32).T
        order = np.argsort(self._key(left, right))
        self._keys = self._key(left, right)[order]
        self._ranks = merged[order]
        self.of_byte_pair = self.rank(self.of_byte[:, None], self.of_byte[None, :])
        self.part_of_lower_rank = np.zeros(self.none, bool)
        self.part_of_lower_rank[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self.none)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _TokenLinkedList:
    """Pre-tokens stored as doubly linked lists indexed by byte position, sharing a single sentinel end node."""

    def __init__(
        self,
        merges: _MergeTable,
        data: np.ndarray,
        offsets: np.ndarray,
        whole: np.ndarray,
    ) -> None:
        self._merges = merges
        self._offsets = offsets
        self._end = len(data)
        lengths = np.diff(offsets)
        starts = offsets[:-1][lengths > 0]
        whole = whole[lengths > 0]
        lengths = lengths[lengths > 0]
        tails = starts + lengths - 1
        in_vocab = whole != merges.none

        self._token = np.append(merges.of_byte[data], np.int32(merges.none))
        self._next, self._previous = np.arange(1, self._end + 2), np.arange(
            -1, self._end
        )
        self._next[tails] = self._previous[starts] = self._next[self._end] = self._end
        self._pair = np.full(self._end + 1, merges.none, np.int32)
        self._pair[: max(self._end - 1, 0)] = merges.of_byte_pair[data[:-1], data[1:]]

        in_vocab_positions = np.flatnonzero(np.repeat(in_vocab, lengths))
        self._pair[tails] = self._pair[in_vocab_positions] = self._token[
            in_vocab_positions
        ] = merges.none
        self._token[starts[in_vocab]] = whole[in_vocab]
        self._queue = RankQueue(merges.none)

    def merged(self) -> pa.ListArray:
        self._enqueue(np.arange(self._end))
        while self._queue:
            rank, positions = self._queue.pop()
            # Skip stale entries whose pair was changed by an adjacent merge after they were enqueued.
            positions = np.sort(positions[self._pair[positions] == rank])
            if len(positions):
                self._merge(rank, self._due(rank, self._without_overlaps(positions)))
                self._enqueue(positions[self._pair[positions] == rank])
        token_positions = np.flatnonzero(self._token != self._merges.none)
        return to_list_array(
            self._token[token_positions], token_positions.searchsorted(self._offsets)
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        positions = positions[self._pair[positions] != self._merges.none]
        self._queue.push(self._pair[positions], positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as in ``aaaa``."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions to merge now. A merge that creates a lower-rank pair defers the rest of its pre-token."""
        if not self._merges.part_of_lower_rank[rank]:
            return positions
        piece_idx = self._offsets.searchsorted(positions, side="right")
        if not (piece_idx[1:] == piece_idx[:-1]).any():
            return positions
        successors = self._next[self._next[positions]]
        merged = np.full(len(positions), rank)
        left = np.where(
            np.append(False, successors[:-1] == positions[1:]),
            rank,
            self._token[self._previous[positions]],
        )
        creates_lower_rank = (
            np.minimum(
                self._merges.rank(left, merged),
                self._merges.rank(merged, self._token[successors]),
            )
            < rank
        )
        prefix_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        return positions[
            prefix_counts == prefix_counts[piece_idx.searchsorted(piece_idx)]
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._token[right_positions] = self._pair[right_positions] = self._merges.none
        self._token[positions], self._next[positions], self._previous[successors] = (
            rank,
            successors,
            positions,
        )
        predecessors = self._previous[positions]
        predecessors[1:][predecessors[1:] == positions[:-1]] = self._end
        changed = np.concatenate([predecessors[predecessors != self._end], positions])
        self._pair[changed] = self._merges.rank(
            self._token[changed], self._token[self._next[changed]]
        )
        self._enqueue(changed)
