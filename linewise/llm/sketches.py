"""Word shingles of texts and their SuperMinHash signatures, for whole Arrow batches.

SuperMinHash gives each element one random permutation of the signature's slots
and one random fraction per step: the element offers ``step + fraction`` to the
slot its permutation names at that step, and a slot keeps its least offer.  Two
sets agree in a slot with the probability of their Jaccard similarity, with less
variance than independent hashes.  A text is finished once no slot can still be
beaten, which for most texts is after one or two steps.
"""

from __future__ import annotations

import numpy as np

from linewise.llm.buffers import distinct, hashed_words, mix

_STEP = np.uint64(1 << 32)
_LOW = np.uint64(0xFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A shingle is ``width`` consecutive words; a text of fewer words is one
    shingle; a text without words has none.
    """
    words, at = hashed_words(data, offsets)
    sets = []
    for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
        own = words[low:high]
        size = min(width, high - low)
        if size:
            joined = own[: len(own) - size + 1].copy()
            for k in range(1, size):
                joined = mix(joined) ^ own[k: len(own) - size + 1 + k]
            own = distinct(mix(joined + np.uint64(size)))
        sets.append(own)
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends


def signatures(elements: np.ndarray, at: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set."""
    sets = len(at) - 1
    sign = np.full(sets * slots, np.uint64(slots) * _STEP, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(at))
    order = None  # each element's permutation so far
    for step in range(slots):
        drawn = mix(elements + np.uint64((step + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        pick = (((drawn >> np.uint64(32)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64) + step
        if step == 0:
            slot = first = pick
        elif step == 1:
            slot = np.where(pick == first, 0, pick)
        else:
            if order is None:
                rows = np.arange(len(elements))
                order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
                order[rows, second], order[:, 1] = order[:, 1].copy(), order[rows, second]
            slot = order[rows, pick]
            order[rows, pick] = order[:, step]
            order[:, step] = slot
        second = pick
        np.minimum.at(sign, owner * slots + slot, np.uint64(step) * _STEP + (drawn & _LOW))
        beatable = sign.reshape(sets, slots).max(axis=1) >= np.uint64(step + 1) * _STEP
        keep = beatable[owner]
        if not keep.all():
            elements, owner = elements[keep], owner[keep]
            first, second = first[keep], second[keep]
            if order is not None:
                order, rows = order[keep], np.arange(len(elements))
        if not len(elements):
            break
    return sign.reshape(sets, slots)


def band_keys(sign: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots, different between bands."""
    bands = sign.reshape(len(sign), -1, rows)
    key = np.arange(bands.shape[1], dtype=np.uint64)[None, :] * np.uint64(0xA24BAED4963EE407)
    for k in range(rows):
        key = mix(key ^ bands[:, :, k])
    return key.view(np.int64)
