"""Token shard file format: indexed blocks of token ids, bit-packed at a fixed, minimal width.

All numbers are little-endian.

=========  ============================================================================================
blocks     each has one ``DOCUMENT_DTYPE`` record per document, then ids, LSB first, in groups of 64
index      one ``BLOCK_DTYPE`` record per block
footer     one ``FOOTER_DTYPE`` record
=========  ============================================================================================

The last group of a block is zero-padded. A group always fills a whole number of 64-bit words, so any id can be located
with an index search and a multiplication.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rillway.llm.ragged import lengths_to_offsets

MAGIC = b"RWTOKEN1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("ids", "<u4")])
BLOCK_DTYPE = np.dtype(
    [("byte_offset", "<i8"), ("start", "<i8"), ("ids", "<i8"), ("documents", "<i8")]
)
FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("bits", "<i8"), ("magic", "S8")])

_GROUP_SIZE = 64
_GROUPS_PER_BATCH = 1024


def required_bits(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` at a width of ``bits``, zero-padded to a multiple of 64 ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id doesn't fit into {bits} bits")
    word_idx, shift, straddles = _packing_layout(bits)
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    words = np.empty((len(groups), bits), "<u8")
    for batch_start in range(0, len(groups), _GROUPS_PER_BATCH):
        rows = slice(batch_start, batch_start + _GROUPS_PER_BATCH)
        ids_u64 = groups[rows].astype(np.uint64)
        words[rows] = np.bitwise_or.reduceat(
            ids_u64 << shift, word_idx.searchsorted(np.arange(bits)), axis=1
        )
        words[rows, word_idx[straddles] + 1] |= ids_u64[:, straddles] >> (
            64 - shift[straddles]
        )
    return words.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack ids produced by ``pack``, including the padding."""
    word_idx, shift, straddles = _packing_layout(bits)
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    groups = np.empty((len(words), _GROUP_SIZE), np.int32)
    for batch_start in range(0, len(words), _GROUPS_PER_BATCH):
        rows = slice(batch_start, batch_start + _GROUPS_PER_BATCH)
        ids_u64 = words[rows].take(word_idx, axis=1) >> shift
        ids_u64[:, straddles] |= words[rows, word_idx[straddles] + 1] << (
            64 - shift[straddles]
        )
        groups[rows] = ids_u64 & np.uint64((1 << bits) - 1)
    return groups.ravel()


def _packing_layout(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id in a group, return its starting word index, its bit shift and whether it crosses a word boundary."""
    if not 1 <= bits <= 31:
        raise ValueError("ids have to have 1 to 31 bits")
    word_idx, shift = np.divmod(np.arange(_GROUP_SIZE) * bits, 64)
    return word_idx, shift.astype(np.uint64), shift + bits > 64


class ShardWriter:
    """Streams blocks of documents into one shard; only the index stays in memory."""

    def __init__(self, file: pa.NativeFile, bits: int) -> None:
        self._file, self._bits = file, bits
        self._index: list[tuple[int, int, int, int]] = []
        self.documents = self.ids = 0

    def append(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        records = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        records["doc_id"] = doc_ids.fill_null(0).to_numpy()
        records["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        records["ids"] = np.diff(offsets)
        self._index.append((self._file.tell(), self.ids, len(ids), len(records)))
        self._file.write(records.tobytes() + pack(ids, self._bits))
        self.documents, self.ids = self.documents + len(records), self.ids + len(ids)

    def finish(self) -> None:
        footer = np.array((len(self._index), self._bits, MAGIC), FOOTER_DTYPE)
        self._file.write(
            np.array(self._index, BLOCK_DTYPE).tobytes() + footer.tobytes()
        )


class ShardReader:
    """Sequential and random access to one shard. Does not require Spark, so a training data loader can use it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - FOOTER_DTYPE.itemsize
        num_blocks, self.bits, magic = (
            self._records(FOOTER_DTYPE, 1, footer_offset)[0].item()
            if footer_offset >= 0
            else (0, 0, b"")
        )
        if magic != MAGIC:
            raise ValueError("this is not a complete token shard")
        self._index = self._records(
            BLOCK_DTYPE, num_blocks, footer_offset - num_blocks * BLOCK_DTYPE.itemsize
        )

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, token ids and offsets of each block, in write order."""
        for block in self._index:
            records = self._records(
                DOCUMENT_DTYPE, int(block["documents"]), int(block["byte_offset"])
            )
            doc_ids = pa.array(records["doc_id"].copy(), mask=records["has_id"] == 0)
            yield doc_ids, self._ids(block, 0, int(block["ids"])), lengths_to_offsets(
                records["ids"]
            )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clamped to the shard's bounds. Reads only the required bytes."""
        starts = self._index["start"]
        overlapping = self._index[
            max(starts.searchsorted(start, side="right") - 1, 0) : starts.searchsorted(
                stop
            )
        ]
        chunks = [
            self._ids(block, start - int(block["start"]), stop - int(block["start"]))
            for block in overlapping
        ]
        return np.concatenate([np.empty(0, np.int32), *chunks])

    def _ids(self, block: np.void, start: int, stop: int) -> np.ndarray:
        start = max(start, 0)
        stop = min(stop, int(block["ids"]))
        if start >= stop:
            return np.empty(0, np.int32)
        first_group = start // _GROUP_SIZE
        group_bytes = 8 * self.bits
        offset = (
            int(block["byte_offset"] + block["documents"] * DOCUMENT_DTYPE.itemsize)
            + first_group * group_bytes
        )
        packed = self._file.read_at(
            (-(-stop // _GROUP_SIZE) - first_group) * group_bytes, offset
        )
        return unpack(packed, self.bits)[
            start - first_group * _GROUP_SIZE : stop - first_group * _GROUP_SIZE
        ]

    def _records(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)
