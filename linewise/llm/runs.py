"""Runs of words that repeat with a period, such as a phrase pasted many times in a row.

A run starts at a word from which the text agrees with itself one period later.  So its
first two periods begin two suffixes with a long common prefix.  The suffixes of a text
are united in order of their common prefixes, longest first, as Kruskal's algorithm does
with edges.  Each class keeps its positions in order.  Two positions that become
neighbours and are no further apart than their common prefix lie one period apart.

Every repetition that is long enough holds a group of words twice.  Most texts hold none,
and only the words in such groups are sorted and united.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.buffers import IS_SPACE, mix, row_slices, span_hashes, text_buffer, word_spans

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Periodic runs in each text of ``docs`` (doc_id, text), and the text with one period of each.

    A run is a stretch of at least ``least`` words and two periods that cannot be
    extended.  Words are separated by white space and numbered from 0.  One row per
    input row: doc_id, runs (start, length and smallest period, by start and then
    period) and collapsed (the words that no run repeats, joined by single spaces).

    A null text is empty: it has no runs and collapses to empty text.  Rows that repeat a
    doc_id are searched one by one.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_slices(offsets):
                begin, end = int(offsets[low]), int(offsets[high])
                runs, texts = _search(data[begin:end], offsets[low:high + 1] - begin, least)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), runs, texts],
                                                 names=["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(searched, f"doc_id {doc_id}, runs {RUNS}, collapsed string")


def _search(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[pa.Array, pa.Array]:
    starts, ends = word_spans(data, IS_SPACE, offsets)
    edges = np.searchsorted(starts, offsets)
    words = span_hashes(data, starts, ends)
    start, length, period = periodic_runs(words, edges, least)
    text = np.searchsorted(edges, start, side="right") - 1
    counts = np.searchsorted(text, np.arange(len(edges))).astype(np.int32)
    fields = [pa.array(x) for x in (start - edges[text], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(fields, fields=list(_RUN)))

    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    return runs, _joined(data, offsets, starts, ends, edges, np.cumsum(repeated[:-1]) == 0)


def _joined(data, offsets, starts, ends, edges, kept) -> pa.Array:
    """The kept words of each text, separated by single spaces."""
    own = np.flatnonzero(kept)
    text = np.searchsorted(edges, own, side="right") - 1
    followed = np.zeros(len(own), dtype=bool)
    followed[:-1] = text[1:] == text[:-1]
    # a word that another one follows brings the first byte of the gap behind it along
    taken = np.zeros(len(data) + 2, dtype=np.int8)
    taken[starts[own]] += 1
    np.add.at(taken, ends[own] + followed, -1)
    taken = np.cumsum(taken[:-2], dtype=np.int8) > 0
    spaced = np.where(IS_SPACE[data], np.uint8(32), data)[taken]
    at = np.concatenate([[0], np.cumsum(taken)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(at), pa.py_buffer(spaced)])


def periodic_runs(words: np.ndarray, edges: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the runs in some texts, ordered by start and period.

    ``words`` are hashes of the words of all texts and ``edges`` the places where texts begin
    and end in them.
    """
    group = least // 2
    text = np.repeat(np.arange(len(edges) - 1, dtype=np.uint64), np.diff(edges))
    symbols = words ^ mix(text)  # texts have no symbol in common
    again = _repeated_groups(symbols, edges, group)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + group, -1)
    place = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
    if not len(place):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    # stretches of such words side by side, each behind a symbol that occurs only once
    new = np.ones(len(place), dtype=bool)
    new[1:] = np.diff(place) > 1
    at = np.arange(len(place)) + np.cumsum(new)
    ids = np.unique(symbols[place], return_inverse=True)[1]
    row = np.arange(len(place) + int(new.sum()) + 1, dtype=np.int64) + len(place)
    row[at] = ids
    origin = np.zeros(len(row), dtype=np.int64)
    origin[at] = place

    first, gap, common = _near_repeats(*sorted_suffixes(row), group)
    fits = (gap + common >= least) & (row[first - 1] != row[first + gap - 1])
    start, length, period = origin[first[fits]], (gap + common)[fits], gap[fits]
    start, period, length = _least_last(start, period, -length)  # neighbours in a small class meet again in a larger one
    start, length, period = _least_last(start, length, period)  # a multiple of the period covers the same stretch
    order = np.lexsort((period, start))
    return start[order], -length[order], period[order]


def _least_last(*columns: np.ndarray) -> list[np.ndarray]:
    """The rows, each with the least value of the last column among those that agree in the others."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns[:-1]], axis=0)
    return [c[new] for c in columns]


def _repeated_groups(symbols: np.ndarray, edges: np.ndarray, group: int) -> np.ndarray:
    """Places where ``group`` words begin that stand elsewhere in the same text too."""
    n = len(symbols) - group + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(group):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + symbols[k:k + n]
    hashes = mix(hashes)
    inside = np.ones(n, dtype=bool)
    for k in range(1, group):  # groups that begin shortly before the end of a text
        inside[edges[1:][(edges[1:] >= k) & (edges[1:] - k < n)] - k] = False
    own = np.flatnonzero(inside)
    order = own[np.argsort(hashes[own])]
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return np.flatnonzero(again)


def sorted_suffixes(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``row`` in order, and the common prefix of each with the next one.

    Ranks of prefixes of 1, 2, 4, ... symbols are made from those of half the length
    until all differ; agreeing ranks add up to the common prefix.
    """
    ranks, width = [], 1
    rank = np.unique(row, return_inverse=True)[1]
    while True:
        ranks.append(np.append(rank, -1).astype(np.int32))
        behind = np.zeros(len(rank), dtype=np.int64)
        behind[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + behind
        order = np.argsort(key)
        steps = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = steps
        width *= 2
        if steps[-1] == len(order) - 1:
            break
    one, two = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][one] == ranks[k][two]
        one[same] += 1 << k
        two[same] += 1 << k
    return order, one - order[:-1]


def _near_repeats(order: np.ndarray, common: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, distance and common prefix of suffixes that meet as neighbours, no further apart than they agree.

    Classes are ranges of the sorted suffixes, so each is found by either of its ends.
    """
    edges = np.flatnonzero(common >= group)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    ranks = np.unique(np.concatenate([edges, edges + 1]))
    classes = {k: [x] for k, x in zip(ranks.tolist(), order[ranks].tolist())}
    other_end = dict(zip(classes, classes))
    found = []
    for k, agree in zip(edges.tolist(), common[edges].tolist()):
        small, large = classes[k], classes[k + 1]
        if len(small) > len(large):
            small, large = large, small
        for x in small:
            at = bisect(large, x)
            if at and x - large[at - 1] <= agree:
                found.append((large[at - 1], x - large[at - 1], agree))
            if at < len(large) and large[at] - x <= agree:
                found.append((x, large[at] - x, agree))
            large.insert(at, x)
        low, high = other_end[k], other_end[k + 1]
        other_end[low], other_end[high] = high, low
        classes[low] = classes[high] = large
    return tuple(np.array(found, dtype=np.int64).reshape(-1, 3).T)
