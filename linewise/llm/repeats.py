"""Passages that stand in an earlier document, found by sorting the suffixes of all texts together.

1. Texts are cut into pieces at anchors (see ``anchors``).  Only pieces whose anchor
   stands in several texts can hold a repeated passage; the others end here.
2. Pieces with equal anchors meet in one partition, each distinct piece once.
3. There the suffixes of all pieces are sorted column by column: each round puts
   one more symbol in front of every piece.  The symbols in front of the sorted
   suffixes are the Burrows-Wheeler transform of that column and give the next
   order; the common prefixes of neighbours are updated with it.  Pieces are laid
   side by side at their anchors, so equal passages are suffixes of one column.
4. Neighbours with a common prefix of the full length are one passage, and the least
   doc_id among them decides who keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.anchors import LENGTH, PLACES, parts, pieces
from linewise.llm.buffers import SpanHashes, distinct, mix, text_buffer
from linewise.llm.storage import saved

COLUMNS = PLACES - 1 + LENGTH
#: Pieces sorted together, about.
TASK_PIECES = 150_000
NO_DOC = np.iinfo(np.int64).max
#: From its ``at``-th passage on, a piece belongs to ``doc``.
RUN = np.dtype([("at", "u1"), ("doc", "<i8")])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) each byte of a 50-byte string that also starts in an earlier document.

    Earlier means a smaller doc_id, and all strings are judged on the input.  One
    row per input row: doc_id, n_bytes (of the UTF-8 text), n_removed, removed
    (runs as [start, end) bytes), kept_sha256 (of the remaining bytes) and kept (the
    remaining bytes, only where some were removed; they may begin or end inside a
    character).

    A null text is empty.  Rows that repeat a doc_id take nothing from each other.
    A row without doc_id keeps all its text, and others keep what they share with it.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    marks = docs.filter("doc_id is not null").mapInArrow(lambda b: _marks(b, partitions), PACKED)
    shared = marks.repartition(partitions, "bucket").mapInArrow(lambda b: _shared(b, partitions), PACKED)
    shared = shared.repartition(partitions, "bucket").mapInArrow(_by_text, "doc_id long, anchors binary")
    opened = saved(docs.join(shared, "doc_id", "left").mapInArrow(
        _opened, "doc_id long, version long, n_bytes long, sha256 string, text binary, anchors binary, n_anchors long"))

    candidates = opened.filter("n_anchors > 0")
    tasks = max(partitions, -(-(candidates.agg(F.sum("n_anchors")).first()[0] or 0) // TASK_PIECES))
    cut = candidates.select("doc_id", "text", "anchors").mapInArrow(
        _cut, "piece_a long, piece_b long, anchor long, shift int, bytes binary, least long, most long")
    distinct_pieces = cut.repartition(tasks, "anchor").groupBy("piece_a", "piece_b", "anchor", "shift").agg(
        F.first("bytes").alias("bytes"), F.min("least").alias("least"), F.max("most").alias("most"))
    owners = saved(distinct_pieces.mapInArrow(_sorted_columns, "piece_a long, piece_b long, owners binary"))

    places = candidates.select("doc_id", "version", "text", "anchors").mapInArrow(
        _places, "piece_a long, piece_b long, doc_id long, version long, start long")
    runs = places.join(owners, ["piece_a", "piece_b"]).select("doc_id", "version", "start", "owners").mapInArrow(
        _repeated, "doc_id long, version long, runs binary").groupBy("doc_id", "version").agg(
        F.collect_list("runs").alias("runs"))
    changed = candidates.select("doc_id", "version", "n_bytes", "text").join(runs, ["doc_id", "version"], "left").mapInArrow(
        _kept, RESULT)
    same = opened.filter("n_anchors = 0").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"),
        F.array().cast("array<struct<start:long,end:long>>").alias("removed"),
        F.col("sha256").alias("kept_sha256"), F.lit(None).cast("binary").alias("kept"))
    return same.unionByName(changed)


#: Many marks and their documents in one row for each bucket.
PACKED = "bucket int, marks binary, docs binary, sizes binary"
RESULT = ("doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, "
          "kept_sha256 string, kept binary")


def _marks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each text as 32-bit marks, dealt into buckets."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        doc = batch.column("doc_id").to_numpy()
        for part, at, row, _ in parts(data, offsets):
            *_, anchor, text = pieces(part, at)
            order = np.lexsort((anchor, text))
            anchor, text = anchor[order], text[order]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            anchor, text = anchor[new], text[new]
            bucket = ((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            yield from _packed(bucket[order], anchor[order].astype(np.uint32), doc[row + text[order]])


def _packed(bucket: np.ndarray, mark: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Marks with their documents, given in order of buckets, as one row for each bucket."""
    if not len(bucket):
        return
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        first = np.flatnonzero(np.concatenate([[True], doc[a + 1:b] != doc[a:b - 1]]))
        # differences of ids are small, so they compress
        rows.append((int(bucket[a]), mark[a:b].tobytes(), np.diff(doc[a:b][first], prepend=0).tobytes(),
                     np.diff(first, append=b - a).astype(np.uint32).tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + 3 * [pa.binary()])],
                                     names=["bucket", "marks", "docs", "sizes"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, mark and document of all marks in a partition."""
    buckets, marks, docs = [np.zeros(0, np.int32)], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for batch in batches:
        for bucket, mark, doc, size in zip(*(batch.column(c) for c in ("bucket", "marks", "docs", "sizes"))):
            mark, size = (np.frombuffer(x.as_buffer(), np.uint32) for x in (mark, size))
            buckets.append(np.full(len(mark), bucket.as_py(), np.int32))
            marks.append(mark)
            docs.append(np.repeat(np.cumsum(np.frombuffer(doc.as_buffer(), np.int64)), size))
    return np.concatenate(buckets), np.concatenate(marks), np.concatenate(docs)


def _shared(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Of the marks in a partition, those of several texts, dealt into buckets by text."""
    bucket, mark, doc = _unpacked(batches)
    key = mark.astype(np.uint64) | bucket.astype(np.uint64) << np.uint64(32)
    order = np.argsort(key, kind="stable")
    near = key[order][1:] == key[order][:-1]
    several = np.zeros(len(key), dtype=bool)
    several[order[1:][near]] = several[order[:-1][near]] = True
    mark, doc = mark[several], doc[several]
    bucket = (mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.lexsort((doc, bucket))
    yield from _packed(bucket[order], mark[order], doc[order])


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All marks of each text in a partition, in one row."""
    _, mark, doc = _unpacked(batches)
    order = np.argsort(doc, kind="stable")
    mark, doc = mark[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, int)
    stop = np.append(new[1:], len(doc))
    for low in range(0, len(new), 10_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[new[low:low + 10_000]]),
             pa.array([mark[a:b].tobytes() for a, b in zip(new[low:low + 10_000], stop[low:low + 10_000])], pa.binary())],
            names=["doc_id", "anchors"])


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with shared anchors stay; of the others only size and digest."""
    for batch in batches:
        anchors = [x or b"" for x in batch.column("anchors").to_pylist()]
        texts = [x.as_buffer() for x in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("version"), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([None if a else hashlib.sha256(t).hexdigest() for a, t in zip(anchors, texts)], pa.string()),
            pa.array([t.to_pybytes() if a else None for a, t in zip(anchors, texts)], pa.binary()),
            pa.array(anchors, pa.binary()), pa.array([len(a) // 4 for a in anchors], pa.int64())],
            names=["doc_id", "version", "n_bytes", "sha256", "text", "anchors", "n_anchors"])


def _shared_pieces(batch: pa.RecordBatch):
    """For the pieces at shared anchors: bytes, first and last start, place and hash of the anchor, row, entry."""
    data, offsets = text_buffer(batch.column("text"))
    marks, marks_at = text_buffer(batch.column("anchors"))
    marks, marks_at = marks[marks_at[0]:marks_at[-1]].view(np.uint32), (marks_at - marks_at[0]) // 4
    wanted = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(marks_at)) << np.uint64(32) | marks
    wanted = distinct(wanted)
    for part, at, row, entry in parts(data, offsets):
        first, last, place, anchor, text = pieces(part, at)
        key = (text + row).astype(np.uint64) << np.uint64(32) | (anchor & np.uint64(0xFFFFFFFF))
        found = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
        first, last, place, anchor, text = (x[found] for x in (first, last, place, anchor, text))
        hashes = SpanHashes(part)
        # the anchor's place in a piece tells apart equal bytes that are laid out differently
        shift = first - (place - (PLACES - 1))
        one = mix(hashes(first, last + LENGTH) + shift.astype(np.uint64))
        two = mix(hashes(first, first + LENGTH) ^ mix(hashes(last, last + LENGTH) + (last - first).astype(np.uint64)))
        yield part, first, last, shift, anchor, one.view(np.int64), two.view(np.int64), text + row, entry - at[text]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces at shared anchors with the least and greatest document that has them, once for each part of a batch."""
    for batch in batches:
        doc = batch.column("doc_id").to_numpy()
        for part, first, last, shift, anchor, one, two, row, _ in _shared_pieces(batch):
            raw = part.tobytes()
            order = np.lexsort((two, one))
            new = np.flatnonzero(np.concatenate([[True], (one[order][1:] != one[order][:-1]) | (
                two[order][1:] != two[order][:-1])])) if len(one) else np.zeros(0, int)
            if not len(new):
                continue
            least, most = (f.reduceat(doc[row[order]], new) for f in (np.minimum, np.maximum))
            own = order[new]
            yield pa.RecordBatch.from_arrays([
                pa.array(one[own]), pa.array(two[own]), pa.array(anchor[own].view(np.int64)),
                pa.array(shift[own].astype(np.int32)),
                pa.array([raw[a:b] for a, b in zip(first[own].tolist(), (last[own] + LENGTH).tolist())], pa.binary()),
                pa.array(least), pa.array(most)],
                names=["piece_a", "piece_b", "anchor", "shift", "bytes", "least", "most"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, version = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        for _, first, _, _, _, one, two, row, entry in _shared_pieces(batch):
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), pa.array(doc[row]), pa.array(version[row]), pa.array(first + entry)],
                names=["piece_a", "piece_b", "doc_id", "version", "start"])


def _sorted_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least document with each passage of each piece, for pieces where some document has to give one up."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    shift, least, most = (table.column(c).to_numpy() for c in ("shift", "least", "most"))
    data, at = text_buffer(table.column("bytes"))
    size = np.diff(at)
    symbols = np.zeros((COLUMNS, len(size)), dtype=np.uint8)
    within = np.arange(size.sum()) - np.repeat(at[:-1] - at[0], size)
    symbols[within + np.repeat(shift, size), np.repeat(np.arange(len(size)), size)] = data[at[0]:at[-1]]
    owners = first_owners(symbols, shift, shift + size - LENGTH, least)
    given = np.flatnonzero(((owners < most) & (owners != NO_DOC)).any(axis=0))
    for low in range(0, len(given), 10_000):
        rows = given[low:low + 10_000]
        own = owners[:, rows].T
        # where the owner changes, from the first passage to one past the last
        change = np.column_stack([own[:, :1] != NO_DOC, own[:, 1:] != own[:, :-1], own[:, -1:] != NO_DOC])
        row, column = np.nonzero(change)
        runs = np.zeros(len(row), dtype=RUN)
        runs["at"] = column - shift[rows][row]
        runs["doc"] = np.column_stack([own, np.full(len(own), NO_DOC)])[row, column]
        edges = np.searchsorted(row, np.arange(len(rows) + 1))
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(pa.array(rows)) for c in ("piece_a", "piece_b")),
             pa.array([runs[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
            names=["piece_a", "piece_b", "owners"])


def first_owners(symbols: np.ndarray, first: np.ndarray, last: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each column and piece, the least ``doc`` with the LENGTH symbols from there on.

    ``symbols`` has a row per column.  Piece k has passages from column ``first[k]``
    to ``last[k]``; elsewhere the result is NO_DOC.
    """
    n = symbols.shape[1]
    owners = np.full((PLACES, n), NO_DOC, dtype=np.int64)
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.uint8)
    for column in range(COLUMNS - 1, -1, -1):
        front = symbols[column][order]
        moved = np.argsort(front, kind="stable")
        same = np.flatnonzero(front[moved[1:]] == front[moved[:-1]]) + 1
        updated = np.zeros(n + 1, dtype=np.uint8)
        if len(same):
            # neighbours now were in the same order before: the least common prefix between them still holds
            spans = np.column_stack([moved[same - 1] + 1, moved[same] + 1]).ravel()
            updated[same] = np.minimum.reduceat(common, spans)[::2] + 1
        order, common = order[moved], updated
        if column < PLACES:
            present = (first[order] <= column) & (column <= last[order])
            passage = common[:-1] < LENGTH
            passage[:1] = True
            least = np.minimum.reduceat(np.where(present, doc[order], NO_DOC), np.flatnonzero(passage))
            owners[column, order] = np.where(present, least[np.cumsum(passage) - 1], NO_DOC)
    return owners


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the bytes of passages that belong to an earlier document, as pairs of start and end."""
    for batch in batches:
        doc, version, start = (batch.column(c).to_numpy() for c in ("doc_id", "version", "start"))
        data, offsets = text_buffer(batch.column("owners"))
        runs = data[offsets[0]:offsets[-1]].view(RUN)
        row = np.repeat(np.arange(len(doc)), np.diff(offsets) // RUN.itemsize)
        taken = np.flatnonzero(runs["doc"] < doc[row])  # the last run of a piece has NO_DOC, so another one follows
        row = row[taken]
        spans = np.column_stack([start[row] + runs["at"][taken], start[row] + runs["at"][taken + 1] + LENGTH - 1]) \
            if len(taken) else np.zeros((0, 2), np.int64)
        order = np.lexsort((version[row], doc[row]))
        row, spans = row[order], spans[order].astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (doc[row][1:] != doc[row][:-1]) | (
            version[row][1:] != version[row][:-1])])) if len(row) else np.zeros(0, int)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row[new]]), pa.array(version[row[new]]),
             pa.array([spans[a:b].tobytes() for a, b in zip(new, np.append(new[1:], len(row)))], pa.binary())],
            names=["doc_id", "version", "runs"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            text = text.as_buffer()
            runs = np.frombuffer(b"".join(runs or ()), np.int64).reshape(-1, 2)
            runs = runs[np.argsort(runs[:, 0], kind="stable")]
            end = np.maximum.accumulate(runs[:, 1]) if len(runs) else runs[:, 1]
            new = np.flatnonzero(np.concatenate([[True], runs[1:, 0] > end[:-1]])) if len(runs) else np.zeros(0, int)
            merged = [(int(runs[a, 0]), int(end[b - 1])) for a, b in zip(new, np.append(new[1:], len(runs)))]
            edges = [0, *(x for run in merged for x in run), len(text)]
            kept = b"".join(text[a:b].to_pybytes() for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(text) - len(kept), [{"start": a, "end": b} for a, b in merged],
                        hashlib.sha256(kept).hexdigest(), kept if merged else None))
        removed, runs, digest, kept = zip(*out) if out else ((), (), (), ())
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(runs, spans),
             pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "removed", "kept_sha256", "kept"])
