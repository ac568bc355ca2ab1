"""Words of whole texts as 64-bit hashes, computed for a block of texts at a time.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so words are
found and hashed on the bytes of an Arrow column without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of a worker whatever a batch holds.
BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
#: Everything in ASCII but letters; with these breaks, words are runs of letters.
NON_LETTERS = np.arange(256) < 128
NON_LETTERS[65:91] = NON_LETTERS[97:123] = False
_BASE = 0x9E3779B97F4A7C17 | 3
_BYTE = np.random.default_rng(20240607).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        out = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (out[0], out[1])
    return _powers


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into pieces holding about ``size`` bytes of text, with nulls as ''.

    A text longer than ``size`` is a piece of its own and stays whole.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to


class Words:
    """The words of a block of texts.

    ``hashes`` holds one value per word in text order; text ``i`` owns the ``counts[i]``
    words from ``first[i]``.  ``start`` and ``end`` are byte positions in ``data``, and
    ``offsets`` are those of the texts.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACES):
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        self.data, self.offsets = data, offsets - offsets[0]
        n = len(data)
        space = breaks[data]
        edge = np.ones(n + 1, dtype=bool)
        edge[1:n] = space[:-1]
        edge[self.offsets] = True
        self.start = np.flatnonzero(edge[:n] & ~space)
        edge = np.ones(n + 1, dtype=bool)
        edge[:n] = space
        edge[self.offsets] = True
        self.end = np.flatnonzero(edge[1:] & ~space) + 1
        power, inverse = _power_tables(n + 1)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * power[:n], out=self._sums[1:])
        self._inverse = inverse
        self.hashes = self.span_hashes(self.start, self.end)
        bounds = np.searchsorted(self.start, self.offsets)
        self.first, self.counts = bounds[:-1], np.diff(bounds)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to before ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Which text each byte position is in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, with their first and count.

        A text with fewer words, but any, has one run: its whole sequence.
        """
        n = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        runs = np.zeros(n, np.uint64)
        for j in range(size):
            runs = runs * _STEP + padded[j:j + n]
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if len(short):
            value = np.zeros(len(short), np.uint64)
            for j in range(size - 1):
                inside = self.counts[short] > j
                value = np.where(inside, value * _STEP + padded[self.first[short] + j], value)
            runs[self.first[short]] = value + self.counts[short].astype(np.uint64)
        return mix(runs), self.first, np.where(self.counts >= size, self.counts - size + 1,
                                               np.minimum(self.counts, 1))


def char_counts(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Per text, how many bytes are marked in the 256-entry table ``wanted``."""
    total = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(wanted[data], out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
