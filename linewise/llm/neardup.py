"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, union-find.

1. Each text becomes its set of word shingles and a signature of that set.
   Texts with equal sets are one node from here on, so exact copies cost nothing.
2. Nodes that agree in a whole band of their signatures share a bucket.  Each
   node is compared with the least and the greatest node of its buckets, on full sets.
3. Buckets that still hold several groups are searched for links between groups: nodes
   with a similar signature in another group are found first, and their full sets are
   then compared side by side.

No step makes all pairs of a bucket: the first comparisons are two per node, and the
search returns the links that join groups, fewer than there are groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.buffers import mix, row_slices, text_buffer
from linewise.llm.grouping import components
from linewise.llm.sketches import band_keys, shingle_sets, signatures
from linewise.llm.storage import saved

SLOTS, BAND_ROWS = 96, 4
#: A pair is compared on full sets if its signatures agree at most this much less often than the sets must:
#: about five standard deviations of the estimate.
SLACK = 0.2
#: Members of a bucket that are compared in one task, and shingles they may have; larger buckets are split into blocks.
BLOCK, BLOCK_SHINGLES = 2048, 4_000_000


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets are alike.

    Two documents are linked if their sets of ``width``-word shingles share at
    least ``percent`` in 100 of their union.  Returns one row per input row:
    doc_id, n_shingles, component_id (least doc_id that can be reached over links)
    and kept (true for that document).

    A null or wordless text has no shingles and no links.  Rows that repeat a
    doc_id each get a row, and kept is true for each.  A row without doc_id joins
    the group of an equal text, or has a null component_id and is kept.  Columns
    other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(
        lambda batches: _sketches(batches, width),
        "doc_id long, n_shingles long, set_a long, set_b long, signature binary"))
    nodes = saved(sketches.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    named = nodes.filter("node is not null")

    members = named.select("node", "signature").mapInArrow(_bands, "bucket long, node long")
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("other_hub"), F.count("*").alias("members"))
    members = saved(members.join(sizes.filter("members > 1"), "bucket"))
    hubs = members.groupBy("node").agg(F.min("hub").alias("low"), F.max("other_hub").alias("high"))
    pairs = saved(hubs.select("node", F.explode(F.array("low", "high")).alias("hub")).filter("node != hub").select(
        F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct())

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(docs.join(wanted, "doc_id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, width), "node long, shingles binary"))
    links = saved(_confirmed(pairs, sets, percent))
    groups = components(links)

    found = saved(_between_groups(members, named, groups, sets, percent))
    if not found.isEmpty():
        groups = components(links.union(found))

    roots = nodes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("root", "node").alias("component_id"))
    out = sketches.drop("signature").join(roots, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      (component.isNull() | component.eqNullSafe(F.col("doc_id"))).alias("kept"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are alike."""
    ours = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    theirs = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(ours, "a").join(theirs, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        lambda batches: _alike(batches, percent), "a long, b long").distinct()


def _between_groups(members: DataFrame, nodes: DataFrame, groups: DataFrame, sets: DataFrame,
                    percent: int) -> DataFrame:
    """Links (a, b) that join different groups of one bucket.

    Within a bucket, the nodes outside its main group (that of its hub) are
    compared with all its nodes.  Both sides are dealt into blocks, so neither a
    large group nor many small ones meet in one task.
    """
    rooted = members.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"))
    main = rooted.groupBy("bucket").agg(
        F.min_by("root", "node").alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
    rooted = rooted.join(main.filter("low != high"), "bucket").join(nodes.select("node", "n_shingles", "signature"), "node")
    rooted = saved(rooted.select("bucket", "node", "root", "n_shingles", "signature",
                                 (F.col("root") != F.col("main")).alias("outside")))

    def blocks(which):
        return F.ceil(F.greatest(F.count_if(which) / BLOCK, F.sum(F.when(which, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")

    dealt = rooted.groupBy("bucket").agg(
        blocks(F.lit(True)).alias("blocks"), blocks(F.col("outside")).alias("outer_blocks"))
    open_members = rooted.join(dealt, "bucket")
    spread = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    inner = open_members.withColumns({
        "outer": F.lit(False), "i": spread(F.col("blocks")),
        "j": F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1))})
    outer = open_members.filter("outside").withColumns({
        "outer": F.lit(True), "i": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        "j": spread(F.col("outer_blocks"))})
    cell = ["bucket", "i", "j"]
    similar = inner.unionByName(outer).select(*cell, "outer", "node", "root", "signature").repartition(
        *cell).sortWithinPartitions(*cell).mapInArrow(
        lambda batches: _similar(batches, percent / 100 - SLACK), "bucket long, i int, j int, outer boolean, node long, root long")
    return saved(similar).join(sets, "node").repartition(*cell).sortWithinPartitions(*cell, "node").mapInArrow(
        lambda batches: _joining_links(batches, percent), "a long, b long").distinct()


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slices(offsets):
            shingles, at = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], width)
            sign = signatures(shingles, at, SLOTS)
            short = (mix(sign) >> np.uint64(32)).astype(np.uint32)
            sums = []
            for salt in (0, 1):
                total = np.zeros(len(shingles) + 1, dtype=np.uint64)
                np.cumsum(mix(shingles + np.uint64(salt)), out=total[1:])
                sums.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(low, high - low), pa.array(np.diff(at).astype(np.int64)),
                pa.array(sums[0]), pa.array(sums[1]), _rows_as_binary(short)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.itemsize * matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())])


def _signature_matrix(column: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(column)
    return data[offsets[0]:offsets[-1]].view(np.uint32).reshape(-1, SLOTS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_signature_matrix(batch.column("signature")).astype(np.uint64), BAND_ROWS)
        nodes = np.repeat(batch.column("node").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], names=["bucket", "node"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slices(offsets):
            shingles, at = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], width)
            column = pa.Array.from_buffers(pa.large_binary(), high - low, [
                None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(shingles.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), column.cast(pa.binary())], names=["node", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ours, theirs = batch.column("set_a"), batch.column("set_b")
        linked = []
        for k in range(len(batch)):
            a, b = (np.frombuffer(side[k].as_buffer(), dtype=np.uint64) for side in (ours, theirs))
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch], agreement: float) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that have a similar signature on its other side, in another group."""
    for cell in _runs(batches, ["bucket", "i", "j"]):
        outer, root = cell.column("outer").to_numpy(), cell.column("root").to_numpy()
        sign = _signature_matrix(cell.column("signature"))
        inner = np.flatnonzero(~outer)
        inner_root, inner_sign = root[inner], sign[inner]
        wanted = np.zeros(len(outer), dtype=bool)
        for k in np.flatnonzero(outer):
            close = ((inner_sign == sign[k]).sum(axis=1) >= agreement * SLOTS) & (inner_root != root[k])
            wanted[inner[close]] = True
            wanted[k] = close.any()
        yield from cell.drop_columns("signature").filter(pa.array(wanted)).to_batches()


def _joining_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the full sets of the outer with the inner nodes of each cell; return one link for each two groups joined."""
    for cell in _runs(batches, ["bucket", "i", "j"]):
        outer, node, group = (cell.column(c).to_numpy().copy() for c in ("outer", "node", "root"))
        inner = np.flatnonzero(~outer)
        if len(inner) in (0, len(outer)):
            continue
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in cell.column("shingles")]
        size = np.array([len(x) for x in sets])
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(number, np.cumsum(size)[:-1])
        inner_numbers = np.concatenate([numbers[k] for k in inner])
        starts = np.cumsum(size[inner]) - size[inner]
        present = np.zeros(number.max() + 1, dtype=np.int64)
        found = []
        for k in np.flatnonzero(outer):
            present[numbers[k]] = 1
            both = np.add.reduceat(present[inner_numbers], starts)
            present[numbers[k]] = 0
            linked = 100 * both >= percent * (size[k] + size[inner] - both)
            linked = inner[linked & (group[inner] != group[k])]
            joined, first = np.unique(group[linked], return_index=True)
            found += [(max(node[k], x), min(node[k], x)) for x in node[linked[first]]]
            group[np.isin(group, joined)] = group[k]
        if found:
            a, b = np.array(found, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys, one at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if kept and any(kept[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(kept).combine_chunks()
            kept = []
        edges = [0, *cuts.tolist(), len(batch)]
        for low, high in zip(edges[:-1], edges[1:]):
            kept.append(batch.slice(low, high - low))
            if high < len(batch):
                yield pa.Table.from_batches(kept).combine_chunks()
                kept = []
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()
