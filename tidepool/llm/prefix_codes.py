"""Canonical Huffman codes with a length limit, written and read with numpy.

A code is known by its lengths alone: values are numbered by length, then by themselves.
Beside the bits of a block stands the bit position of every ``STEP``-th value.  Decoding
starts at all of these positions at once, and may start at any of them.
"""

from __future__ import annotations

import numpy as np

#: Longest code, as long as it is enough to tell all values apart.
MOST_BITS = 16
#: Values between two noted bit positions.
STEP = 64


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each value's code: the cheapest for these counts with none above ``most``.

    By package-merge.  ``counts`` are all above 0.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    most = max(most, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = merged = np.asarray(counts, np.int64)[order]
    is_leaf = [np.ones(n, bool)]
    for _ in range(most - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        is_leaf.append(rank < n)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for level in reversed(is_leaf):
        found = int(level[:taken].sum())
        lengths[:found] += 1
        taken = 2 * (taken - found)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class PrefixCode:
    """The canonical code of ``values``, given the length of each one's code."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((values, lengths))
        values, lengths = np.asarray(values)[order].astype(np.uint32), np.asarray(lengths)[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        # every code owns the table entries that start with it, one after the other
        share = np.int64(1) << (self.width - lengths)
        first = np.cumsum(share) - share
        share[-1:] += (1 << self.width) - share.sum()  # a lone value has half of the table to spare
        self._value, self._bits = np.repeat(values, share), np.repeat(lengths.astype(np.uint8), share)
        self._code = np.zeros(int(values.max(initial=0)) + 1, np.uint64)
        self._length = np.zeros(len(self._code), np.int64)
        self._code[values], self._length[values] = first >> (self.width - lengths), lengths

    def encode(self, values: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``values``, and the position of the first of every ``STEP`` of them."""
        if not len(values):
            return b"", np.zeros(0, np.uint32)
        lengths = self._length[values]
        ends = np.cumsum(lengths)
        start = ends - lengths
        # each code lies in one or two words of 32 bits
        placed = self._code[values] << (64 - lengths - (start & 31)).astype(np.uint64)
        word = start >> 5
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[firsts]] = np.add.reduceat(placed >> np.uint64(32), firsts)
        out[word[firsts] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), firsts)
        return out.astype(">u4").tobytes()[:-(-int(ends[-1]) // 8)], start[::STEP].astype(np.uint32)

    def decode(self, data: bytes, positions: np.ndarray, n: int) -> np.ndarray:
        """``n`` values from the first of ``positions`` on, which holds those that ``encode`` gave."""
        raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)]).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = np.array(positions, np.int64), len(data) * 8
        out = np.empty((min(STEP, n), len(at)), np.uint32)
        for row in out:
            key = window[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.width)
            row[:] = self._value[key]
            at += self._bits[key]
            # the last of the runs may be a short one
            at[-1] = min(at[-1], last)
        return out.T.ravel()[:n]
