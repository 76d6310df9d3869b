"""Words, word hashes and batch handling shared by the corpus operators.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return, which is what `bytes.split()` yields on UTF-8; its
`lower()` changes A to Z only. Words are hashed to 64 bits, so whole batches of
documents are handled as flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 400_000


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, NULL as no bytes."""
    return [b"" if v is None else v for v in column.cast(pa.large_binary()).to_pylist()]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) of consecutive rows with about `max_bytes` of text, one row at least."""
    start, size, part = 0, 0, []
    for step in range(0, len(column), 512):
        for value in text_bytes(column.slice(step, 512)):
            if part and size + len(value) > max_bytes:
                yield start, part
                start, size, part = start + len(part), 0, []
            part.append(value)
            size += len(value)
    if part:
        yield start, part


class WordHashes(dict):
    """Word to unsigned 64-bit hash; forgets all words when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value
        return value

    def flat(self, words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a batch in order, and the number of words of each document."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.uint64,
                             int(counts.sum()))
        return hashes, counts


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, smallest where they are sorted or small; `unpack` restores them."""
    # All first bytes, then all second bytes and so on: equal ones lie side by side.
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], size, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, size // width).T.copy().view(kind).ravel()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive values, runs across documents included."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out = hashes[: len(hashes) - size + 1]
    for k in range(1, size):
        out = mix(out) + hashes[k: len(hashes) - size + 1 + k]
    return mix(out)


def per_document(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of a flat array's values over each document."""
    ends = np.cumsum(counts)
    total = np.concatenate(([0], np.cumsum(values)))
    return total[ends] - total[ends - counts]
