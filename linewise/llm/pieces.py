"""Encoding texts with a byte-level tokenizer, each distinct piece of text once.

Such a tokenizer cuts a text into words before it merges bytes, and its ids for a
text are those of the words in order.  Here texts are cut at places where it
always cuts: before a single space, around a single line break, and between an
ASCII letter and a mark after it.  Pieces that were seen before take their ids
from a table of fixed size; only new ones go through the tokenizer.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from linewise.llm.buffers import IS_SPACE, row_slices, span_hashes

#: Slots of the table of known pieces; a later piece takes the slot of an earlier one.
SLOTS = 1 << 20
#: Ids that the table may refer to before it starts anew.
POOL_IDS = 3 << 20
#: Pieces that go through the tokenizer in one string.
JOINED = 4096

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?)\"#$%&*|"])
#: First bytes of all white space beyond ASCII; texts that hold some go through the tokenizer whole.
_MAYBE_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_WIDE_SPACE = re.compile("[\x85\xa0  -     　]")


class PieceEncoder:
    """Ids of whole texts, as the tokenizer in ``file`` gives them without adding special tokens.

    Texts that contain an added token, such as an end mark, go through the tokenizer whole.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added)) if added else None
        line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_break = line_break[0] if len(line_break) == 1 else None
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, dtype=np.uint64)
        self.begins = np.zeros(SLOTS, dtype=np.int32)
        self.lengths = np.zeros(SLOTS, dtype=np.int32)
        self.pool, self.used = np.zeros(POOL_IDS, dtype=np.uint32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a buffer and where each text's begin."""
        starts, ends, hashes = [], [], []
        for low, high in row_slices(offsets):
            begin, part = offsets[low], data[offsets[low]:offsets[high]]
            cut = self._cuts(part, offsets[low:high + 1] - begin)
            stop = np.append(cut[1:], len(part)) if len(cut) else cut
            starts.append(cut + begin)
            ends.append(stop + begin)
            hashes.append(span_hashes(part, cut, stop))
        starts, ends, hashes = map(np.concatenate, (starts, ends, hashes))
        begins, lengths = self._look_up(data, starts, ends, hashes)
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = self.pool[np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: at every text and at the safe places within."""
        space = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        if len(data) > 2:
            alone = ~space[:-2] & space[1:-1] & ~space[2:]
            middle = data[1:-1]
            begins[1:-2] = alone & ((middle == 32) | (middle == 10))
            begins[2:-1] |= alone & (middle == 10)
            begins[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        if _MAYBE_WIDE_SPACE[data].any():
            wide = np.flatnonzero(_MAYBE_WIDE_SPACE[data])
            for row in np.unique(np.searchsorted(offsets, wide, side="right") - 1):
                low, high = offsets[row], offsets[row + 1]
                if _WIDE_SPACE.search(data[low:high].tobytes().decode()):
                    begins[low:high] = False
        for found in self.added.finditer(data.tobytes()) if self.added else ():
            row = np.searchsorted(offsets, found.start(), side="right") - 1
            begins[offsets[row]:offsets[row + 1]] = False
        begins[offsets] = True
        return np.flatnonzero(begins[:-1])

    def _look_up(self, data, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self.keys[slot] != hashes)
        new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        longest = int((ends - starts)[missing[first]].sum())  # a piece has no more ids than bytes
        if self.used + longest > len(self.pool):
            self._clear()
            self.pool = np.zeros(max(POOL_IDS, 2 * int((ends - starts).sum())), dtype=np.uint32)
            if len(missing) < len(hashes):
                return self._look_up(data, starts, ends, hashes)
        begins, lengths = self.begins[slot], self.lengths[slot]
        if len(new):
            at = missing[first]
            ids, size = self._encode_new(data, starts[at], ends[at])
            self.pool[self.used:self.used + len(ids)] = ids
            begin = self.used + np.cumsum(size) - size
            self.used += len(ids)
            self.keys[slot[at]], self.begins[slot[at]], self.lengths[slot[at]] = new, begin, size
            begins[missing], lengths[missing] = begin[which], size[which]
        return begins, lengths

    def _encode_new(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and how many each has.  Most are joined by line breaks, where the tokenizer cuts too."""
        raw = data.tobytes() if len(starts) > 1000 else None
        texts = [(raw[a:b] if raw else data[a:b].tobytes()).decode() for a, b in zip(starts.tolist(), ends.tolist())]
        odd = IS_SPACE[data[ends - 1]] | (IS_SPACE[data[starts]] & IS_SPACE[data[np.minimum(starts + 1, ends - 1)]])
        single = [k for k, text in enumerate(texts) if odd[k] or "\n" in text or self.line_break is None
                  or _WIDE_SPACE.search(text) or self.added and self.added.search(text.encode())] if len(texts) else []
        apart = set(single)
        joined = [k for k in range(len(texts)) if k not in apart]
        groups = [joined[k:k + JOINED] for k in range(0, len(joined), JOINED)]
        found: list[np.ndarray] = [None] * len(texts)
        for k, one in zip(single, self._batch([texts[k] for k in single])):
            found[k] = one
        size = np.zeros(len(texts), dtype=np.int64)
        flat, order = [], []
        for group, ids in zip(groups, self._batch(["\n".join([texts[k] for k in group]) for group in groups])):
            breaks = np.flatnonzero(ids == self.line_break)
            size[group] = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
            flat.append(np.delete(ids, breaks))
            order += group
        for k in single:
            size[k] = len(found[k])
            flat.append(found[k])
            order.append(k)
        ids = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
        # back to the order of the pieces
        order = np.array(order, dtype=np.int64)
        begin = np.zeros(len(texts), dtype=np.int64)
        begin[order] = np.cumsum(size[order]) - size[order]
        target = np.cumsum(size) - size
        return ids[np.repeat(begin - target, size) + np.arange(int(size.sum()))], size

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
