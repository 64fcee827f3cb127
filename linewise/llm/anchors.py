"""Anchors that cut texts into pieces, so that equal passages meet in one place.

Every string of ``LENGTH`` bytes has an anchor: the ``GRAM`` bytes in it with the
least hash, the leftmost of equals.  Equal strings have equal anchors at equal
places.  Neighbouring strings mostly share theirs, so a text falls into pieces of
consecutive starts with one anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from linewise.llm.buffers import SpanHashes, mix, row_slices

LENGTH, GRAM = 50, 20
#: Places that an anchor can take within a string; also the most starts in a piece.
PLACES = LENGTH - GRAM + 1
_POSITION = np.uint64((1 << 24) - 1)
#: Bytes looked at together; a longer text is cut into overlapping parts.
PART = 1 << 20


def parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes, offsets of texts within them, number of the first text, and the place where it is entered."""
    for low, high in row_slices(offsets, PART):
        begin, end = int(offsets[low]), int(offsets[high])
        if high - low > 1 or end - begin <= 2 * PART:
            yield data[begin:end], offsets[low:high + 1] - begin, low, 0
            continue
        for at in range(begin, end - LENGTH + 1, PART):
            stop = min(end, at + PART + LENGTH - 1)
            yield data[at:stop], np.array([0, stop - at]), low, at - begin


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of some texts: first start, last start, place of the anchor, hash of the anchor, text."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    hashes = SpanHashes(data)
    begin = np.arange(len(data) - GRAM + 1)
    grams = hashes(begin, begin + GRAM)
    least = (grams & ~_POSITION) | begin.astype(np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < PLACES:
        least = np.minimum(least[:width - PLACES], least[PLACES - width:])
    anchor = (least & _POSITION).astype(np.int64)
    # starts whose string would cross into the next text belong to no piece
    inside = np.zeros(len(anchor) + 1, dtype=np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(len(anchor) + 1, dtype=bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | ~inside[:-1] | ~inside[1:]
    starts = np.flatnonzero(new)
    first, last = starts[:-1], starts[1:] - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    text = np.searchsorted(offsets, first, side="right") - 1
    return first, last, anchor[first], mix(grams[anchor[first]]), text
