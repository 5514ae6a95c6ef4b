"""Vectorized feature hashing of words, computed directly on the raw text bytes."""

import numpy as np

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ByteWindows:
    """Reads up to eight bytes at any offset in ``data`` as a little-endian integer."""

    def __init__(self, data: np.ndarray) -> None:
        self._numbers = np.ndarray(
            len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1
        )

    def heads(self, starts: np.ndarray, ends: np.ndarray, width: int = 8) -> np.ndarray:
        """Return the first ``width`` bytes of each word, or the whole word if it is shorter."""
        return self._numbers[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, width)]

    def tails(self, starts: np.ndarray, ends: np.ndarray, width: int = 8) -> np.ndarray:
        """Return the last ``width`` bytes of each word, or the whole word if it is shorter."""
        return self.heads(np.maximum(starts, ends - width), ends)


def hash_to_buckets(num_bits: int, *key_parts: np.ndarray) -> np.ndarray:
    """Combine the ``key_parts`` arrays element-wise and hash each key to one of ``2 ** num_bits`` buckets."""
    hashes = np.uint64(0)
    for part in key_parts:
        hashes = (
            hashes ^ (hashes >> np.uint64(29)) ^ part.astype(np.uint64, copy=False)
        ) * _MULTIPLIER
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
