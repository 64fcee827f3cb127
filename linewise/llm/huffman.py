"""Canonical, length-limited Huffman codes over arrays of integer ids.

Streams are written bit by bit in NumPy and read back many at a time: every
stream has a checkpoint (the offset of a bit) each ``STRIDE`` ids, and all the
stretches between checkpoints are decoded side by side through one table.
"""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each id's code, at most ``limit``, for the shortest total (package-merge); 0 for unused ids."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, is_leaf = np.zeros(0), []
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        is_leaf.append(order < len(weights))
        both = both[order][:len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    take = 2 * len(used) - 2
    for leaves in reversed(is_leaf):
        n = int(leaves[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code given by its lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, dtype=np.uint8)
        self.bits = int(self.lengths.max(initial=1))
        used = np.flatnonzero(self.lengths)
        used = used[np.argsort(self.lengths[used], kind="stable")]
        span = 1 << (self.bits - self.lengths[used].astype(np.int64))
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), dtype=np.uint64)
        self.codes[used] = first >> (self.bits - self.lengths[used].astype(np.int64))
        self.table = np.zeros(1 << self.bits, dtype=np.uint32)
        self.table[:int(span.sum())] = np.repeat(used, span)
        self.steps = self.lengths[self.table]

    def encode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Streams of the id ranges given by ``at``, each from a whole byte on.

        Returns the bytes, where each stream begins in them, and the bit offset
        of each id within its stream.
        """
        size = self.lengths[ids].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        stream_bits = total[at[1:]] - total[at[:-1]]
        begins = np.concatenate([[0], np.cumsum((stream_bits + 7) // 8)])
        within = total[:-1] - np.repeat(total[at[:-1]], np.diff(at))
        position = within + np.repeat(begins[:-1] * 8, np.diff(at))
        word = position >> 5
        placed = self.codes[ids] << (64 - (position & 31) - size).astype(np.uint64)
        words = int(begins[-1] // 4 + 2)
        # codes fill separate bits, so their sums below 2**32 are exact in floating point
        out = np.bincount(word, placed >> np.uint64(32), words) + np.bincount(
            word + 1, placed & np.uint64(0xFFFFFFFF), words)
        return out.astype(np.uint32).astype(">u4").view(np.uint8)[:begins[-1]], begins, within

    def decode(self, data: np.ndarray, bit: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The ids of stretches that begin at ``bit`` in ``data`` and hold ``count`` ids each, in order."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        ends = np.cumsum(count)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
        order = np.argsort(-count, kind="stable")
        bit, target, count = bit[order].copy(), (ends - count)[order], count[order]
        for step in range(int(count[0]) if len(count) else 0):
            live = np.searchsorted(-count, -step, side="left")
            at = bit[:live]
            key = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[target[:live] + step] = self.table[key]
            bit[:live] += self.steps[key]
        return out
