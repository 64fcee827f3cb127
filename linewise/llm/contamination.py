"""Passages of test questions and answers inside documents.

The normalised words of the test items are cut into seeds: non-overlapping runs
of words, short enough that every window of an item contains one whole seed.  One
Aho-Corasick automaton over the seeds scans each text once; around a match the
words are compared with the item's, which gives exactly the occurrences of its
windows.  Words keep their offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.buffers import LOWER, row_slices, text_buffer, word_spans

#: Bytes of item text in one automaton (its nodes take about 50 times as much memory).
#: More items than that are scanned for in several automata, one after the other.
BLOCK_BYTES = 4 << 20

#: Every ASCII character but letters and digits separates words.
IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def find_items(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Add to ``docs`` (text, ...) the words that occur in windows of ``items`` (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole of an item
    with fewer.  Words are runs of ASCII letters and digits and of all other
    characters above 0x7F; A-Z equals a-z.  New columns:

    - n_words: words of the text
    - n_hit: those inside an occurrence of a window
    - hits: where they stand, as [start, end) in UTF-8 bytes of the original text
    - items: ids of the items found, as sorted distinct strings

    A null text has no words; null or wordless items and items without an id are
    never found; rows that repeat an id count as one item.  Columns of ``docs``
    with those four names are replaced.
    """
    items = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    docs = docs.drop("n_words", "n_hit", "hits", "items").withColumns(
        {"_text": F.col("text").cast("string"), "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
         "hits": F.lit(None).cast("array<struct<start:int,end:int>>"), "items": F.lit(None).cast("array<string>")})
    for k in range(blocks):
        texts = [(r.id, r.text) for r in items.filter(block == k).collect()]
        docs = docs.mapInArrow(_scanner(texts, window), docs.schema)
    return docs.drop("_text")


def is_contaminated(n_words="n_words", n_hit="n_hit"):
    """True where at least one word in twenty stands in a passage of a test item."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


class Automaton:
    """The seeds of some items, with the places in the items where each stands."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.seed = window, (window + 1) // 2
        self.items = []
        places = defaultdict(list)
        for item, text in items:
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            text, starts, ends, _ = normalised(data, np.array([0, len(data)]))
            words = [text[a:b] for a, b in zip(starts, ends)]
            size = self.seed if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size) if words else ():
                places[" ".join(["", *words[at:at + size], ""])].append((len(self.items), at, size))
            self.items.append((item, words))
        self.trie = ahocorasick.Automaton()
        for seed, where in places.items():
            self.trie.add_word(seed, where)
        if places:
            self.trie.make_automaton()

    def occurrences(self, text: str, starts: np.ndarray, ends: np.ndarray, words_at: np.ndarray):
        """(item, first word, last word + 1) of each stretch of whole windows in normalised texts."""
        if not len(self.trie):
            return
        reach = self.window - self.seed
        for end, where in self.trie.iter(text):
            last = int(np.searchsorted(starts, end)) - 1
            row = int(np.searchsorted(words_at, last, side="right")) - 1
            for number, at, size in where:
                item, words = self.items[number]
                low = first = last - size + 1
                high = last + 1
                if len(words) >= self.window:
                    least, most = max(words_at[row], first - min(reach, at)), min(words_at[row + 1], high + reach)
                    while low > least and text[starts[low - 1]:ends[low - 1]] == words[at - (first - low) - 1]:
                        low -= 1
                    most = min(most, high + len(words) - at - size)
                    while high < most and text[starts[high]:ends[high]] == words[at + high - first]:
                        high += 1
                    if high - low < self.window:
                        continue
                yield row, item, low, high


def normalised(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words of some texts as one string, single-spaced, with a line break between texts.

    Also returns the words' starts and ends in it and their starts in ``data``.
    Each character of the string is one byte, so equal strings are equal words.
    """
    data = LOWER[data]
    begin, end = word_spans(data, IS_GAP, offsets)
    length = end - begin
    row = np.searchsorted(offsets, begin, side="right") - 1
    starts = np.concatenate([[0], np.cumsum(length)])[:-1] + np.arange(len(begin)) + 1 + 2 * row
    out = np.full(int(length.sum()) + len(begin) + 2 * len(offsets) + 2, 32, dtype=np.uint8)
    letters = np.repeat(begin - np.concatenate([[0], np.cumsum(length)])[:-1], length) + np.arange(int(length.sum()))
    out[np.repeat(starts - begin, length) + letters] = data[letters]
    changes = np.flatnonzero(np.diff(row)) + 1
    out[starts[changes] - 2] = 10
    return out.tobytes().decode("latin-1"), starts, starts + length, begin


def _scanner(texts: list[tuple[str, str]], window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_in = Automaton(texts, window)
        for batch in batches:
            data, offsets = text_buffer(batch.column("_text"))
            for low, high in row_slices(offsets):
                yield _scanned(batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                               offsets[low:high + 1] - offsets[low], found_in)
    return scan


def _scanned(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, found_in: Automaton) -> pa.RecordBatch:
    text, starts, ends, begin = normalised(data, offsets)
    words_at = np.searchsorted(begin, offsets)
    places, items = defaultdict(list), defaultdict(set)
    for row, item, low, high in found_in.occurrences(text, starts, ends, words_at):
        places[row].append((low - words_at[row], high - words_at[row]))
        items[row].add(item)
    hits, n_hit = batch.column("hits").to_pylist(), batch.column("n_hit").to_pylist()
    names = batch.column("items").to_pylist()
    for row, spans in places.items():
        own = begin[words_at[row]:words_at[row + 1]] - offsets[row]
        length = (ends - starts)[words_at[row]:words_at[row + 1]]
        marked = np.zeros(len(own) + 2, dtype=np.int8)
        for low, high in spans:
            marked[low + 1:high + 1] = 1
        for span in hits[row] or ():
            marked[np.searchsorted(own, span["start"]) + 1:np.searchsorted(own, span["end"]) + 1] = 1
        edges = np.flatnonzero(np.diff(marked)).reshape(-1, 2)
        hits[row] = [{"start": int(own[a]), "end": int(own[b - 1] + length[b - 1])} for a, b in edges]
        n_hit[row] = int(marked.sum())
        names[row] = sorted(items[row].union(names[row] or ()))
    new = {"n_words": np.diff(words_at).astype(np.int64), "n_hit": n_hit,
           "hits": [x or [] for x in hits], "items": [x or [] for x in names]}
    return pa.RecordBatch.from_arrays(
        [pa.array(new[f.name], type=f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
        schema=batch.schema)


