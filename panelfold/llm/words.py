"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A batch of texts is one byte array with the offset of each text.  Words are
runs of word bytes; each gets a 64-bit hash, and so does each window of
consecutive words.  All of it is vectorised, so a task spends nanoseconds, not
microseconds, on a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

WORDS_AT_ONCE = 1 << 19
SHARD_BYTES = 4 << 20
_random = np.random.default_rng(20_240_229)
_BYTE_VALUES = _random.integers(1, 1 << 64, 256, dtype=np.uint64)
_BYTE_BASE, _WORD_BASE, _MIX = (int(x) | 1 for x in _random.integers(1 << 62, 1 << 64, 3, dtype=np.uint64))


def byte_class(inside: str) -> np.ndarray:
    """A table of 256 flags, true for the characters of ``inside`` and every byte above 127."""
    table = np.zeros(256, dtype=bool)
    table[128:] = True
    table[list(inside.encode())] = True
    return table


NOT_WHITE = byte_class("".join(chr(c) for c in range(128) if c not in (32, *range(9, 14))))


@dataclass
class Words:
    """Byte range and hash of each word, and the number of words before each text (one more entry than texts)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and the offsets of the texts; missing texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``most_bytes`` of text, a longer text being a part of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = False) -> Words:
    """The words of all texts; with ``lower``, A-Z count as a-z."""
    is_word = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], is_word])
    after = np.concatenate([is_word, [False]])
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    values = _BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    values[~inside] = 0
    hashes = np.empty(len(start), dtype=np.uint64)
    for a in range(0, len(start), WORDS_AT_ONCE):
        b = min(a + WORDS_AT_ONCE, len(start))
        first, last = start[a], end[b - 1]
        own = start[a:b] - first
        place = np.arange(last - first) - np.repeat(own, np.diff(own, append=last - first))
        longest = int((end[a:b] - start[a:b]).max())
        power = np.cumprod(np.full(longest, _BYTE_BASE, dtype=np.uint64))
        part = np.add.reduceat(values[data[first:last]] * power[np.minimum(place, longest - 1)], own)
        hashes[a:b] = (part ^ (part >> np.uint64(29))) * np.uint64(_MIX)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive word hashes, built from windows of doubling length."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    n = len(words) - length + 1
    found, done, piece, size = np.zeros(n, dtype=np.uint64), 0, words, 1

    def power(k: int) -> np.uint64:
        return np.uint64(pow(_WORD_BASE, k, 1 << 64))

    while True:
        if length & size:
            found = found + power(done) * piece[done : done + n]
            done += size
        if done == length:
            return found ^ (found >> np.uint64(31))
        piece = piece[:-size] + power(size) * piece[size:]
        size *= 2


def squeeze(numbers: np.ndarray) -> bytes:
    """Integers as compressed bytes, bytes of equal weight together."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(packed: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind)
