"""Repair of conversations whose turns are missing, repeated, empty, cut off or have the wrong role.

A sound conversation is ``Dialogue = [system] Exchange*`` with ``Exchange = user assistant``.
The repair is a generalised LR parse that may also delete a turn, give it another role or
insert one.  What lies below the top of a stack never changes what may follow in this
grammar, so all stacks with equal tops are merged into one node, which keeps the cheapest
edits that lead to it.

Long conversations are split: turns are put in order over all tasks, blocks of them are
parsed side by side from every top that they can be entered with, and their results
are joined like links of a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved

#: Tops of a stack: nothing yet, a system turn, an open exchange, a complete one.
EMPTY, SYSTEM, OPEN, COMPLETE = range(4)
#: The top after shifting a turn of a role (by its initial).  A completed exchange is reduced at once.
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): COMPLETE, (COMPLETE, "u"): OPEN}
ACCEPTED = (EMPTY, COMPLETE)
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Turns parsed together, at most; ordered turns are dealt into blocks of ``1 << BLOCK_BITS``.
CHUNK, BLOCK_BITS = 128, 12

# cheapest edits by entry and exit: (cost, initials of the edits)
Paths = dict[tuple[int, int], tuple[int, str]]


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, unnumbered ones first, ties by role and text.  A turn is
    blank without any visible character, else duplicate if an earlier one has the same
    role and text, else truncated if its last visible character is none of ``.!?``.
    Keeping a turn costs 0, deleting it 4, another role 3, and inserting an empty one 3.
    Blank and duplicate turns are always deleted; a truncated one costs 3 unless deleted.

    Returns two tables.  The first has a row per conv_id: gaps (missing numbers between
    the first and last turn), blank, duplicate and truncated (turns by their fault), illegal
    (neighbouring roles that cannot follow each other), cost and audit (initials of the
    cheapest edits in order: Keep, Rerole, Delete, Insert; of equally cheap ones the
    first by alphabet).  The second has the repaired turns: conv_id, part and n (their order),
    edit, role and text.

    Null roles and texts are empty.  Rows without conv_id make up one conversation.
    """
    ordered = saved(_in_order(turns))
    again = ordered.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    marked = ordered.select("conv_id", "place", "turn", "initial", "visible", "ends").join(again, "place", "left")
    fault = F.when(~F.col("visible"), "b").when(F.col("first").isNull(), "d").when(~F.col("ends"), "t").otherwise("-")
    cells = F.sort_array(F.collect_list(F.struct("place", "turn", "initial", fault.alias("fault"))))
    blocks = saved(marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(cells.alias("cells"))
                   .select("conv_id", F.col("cells")[0]["place"].alias("head"), "cells"))
    parsed = blocks.mapInArrow(_parsed, f"conv_id {_type(blocks, 'conv_id')}, head long, turns array<long>, {_COUNTS}, paths string")
    links = F.sort_array(F.collect_list(F.struct("head", "turns", *_FAULTS, "initials", "paths")))
    chained = saved(parsed.groupBy("conv_id").agg(links.alias("links")).mapInArrow(
        _chained, f"conv_id {_type(blocks, 'conv_id')}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                  "cost long, audit string, pieces array<struct<head:long,top:int,edits:string>>"))

    pieces = chained.select(F.explode("pieces").alias("piece")).select("piece.*")
    edited = pieces.join(blocks, "head", "left").mapInArrow(
        _edited, f"conv_id {_type(blocks, 'conv_id')}, part long, n long, edit string, new_role string, place long")
    repaired = edited.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "part", "n", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return chained.drop("pieces"), repaired


_FAULTS = ("blank", "duplicate", "truncated", "illegal")
_COUNTS = "blank long, duplicate long, truncated long, illegal long, initials string"


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns, numbered by ``place`` in the order of their conversations."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    visible = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    key = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.repartitionByRange(*key).sortWithinPartitions(*key).select(
        "*", F.monotonically_increasing_id().alias("place"), F.substring("role", 1, 1).alias("initial"),
        F.xxhash64("role", "text").alias("content"), (visible != "").alias("visible"),
        F.substring(visible, -1, 1).isin(".", "!", "?").alias("ends"))


def _inserted(tops: Paths) -> Paths:
    """``tops`` with those that are cheaper to reach by inserting turns."""
    tops, todo = dict(tops), list(tops)
    while todo:
        entry, top = todo.pop()
        cost, edits = tops[entry, top]
        for role in ROLES:
            after = SHIFT.get((top, role))
            found = (cost + INSERT, edits + "I")
            if after is not None and found < tops.get((entry, after), (found[0] + 1, "")):
                tops[entry, after] = found
                todo.append((entry, after))
    return tops


@lru_cache(maxsize=1 << 14)
def parse(initials: str, faults: str) -> Paths:
    """Cheapest edits of some turns from each top to each top."""
    tops: Paths = {(top, top): (0, "") for top in range(4)}
    for initial, fault in zip(initials, faults):
        before, tops = _inserted(tops), {}
        for (entry, top), (cost, edits) in before.items():
            steps = [(top, cost + DELETE, "D")]
            if fault in "-t":
                cost += CUT_OFF * (fault == "t")
                steps.append((SHIFT.get((top, initial)), cost, "K"))
                steps += [(SHIFT.get((top, role)), cost + REROLE, "R") for role in ROLES]
            for after, total, edit in steps:
                found = (total, edits + edit)
                if after is not None and found < tops.get((entry, after), (total + 1, "")):
                    tops[entry, after] = found
    return tops


def joined(one: Paths, two: Paths) -> Paths:
    """The cheapest ways through two parts in turn.

    Of two equally cheap edits of the same turns none begins with the other, so the
    first by alphabet stays the first whatever follows.
    """
    out: Paths = {}
    for (entry, middle), (cost, edits) in one.items():
        for after in range(4):
            if (middle, after) in two:
                more, then = two[middle, after]
                found = (cost + more, edits + then)
                if found < out.get((entry, after), (found[0] + 1, "")):
                    out[entry, after] = found
    return out


def parse_block(initials: str, faults: str) -> Paths:
    parts = [parse(initials[k:k + CHUNK], faults[k:k + CHUNK]) for k in range(0, len(initials), CHUNK)]
    while len(parts) > 1:
        parts = [joined(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0]


def _illegal(initials: str) -> int:
    return sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))


def _rows(names: list[str], types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _initials(cells: list[dict]) -> str:
    """One character for each turn; '-' stands for an empty role."""
    return "".join(c["initial"] or "-" for c in cells)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: first, last and number of turn numbers, faults, first and last role, and all cheapest edits."""
    for batch in batches:
        rows = []
        for conv, head, cells in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "cells"))):
            initials, faults = _initials(cells), "".join(c["fault"] for c in cells)
            numbers = sorted({c["turn"] for c in cells} - {None})
            paths = parse_block(initials, faults)
            rows.append((conv, head, [numbers[0], numbers[-1], len(numbers)] if numbers else [],
                         *(faults.count(f) for f in "bdt"), _illegal(initials), initials[0] + initials[-1],
                         " ".join(f"{a}{b}{cost}:{edits}" for (a, b), (cost, edits) in paths.items())))
        yield _rows(["conv_id", "head", "turns", *_FAULTS, "initials", "paths"],
                    [batch.schema.field("conv_id").type, pa.int64(), pa.list_(pa.int64()), *4 * [pa.int64()], pa.string(), pa.string()],
                    rows)


def _read_paths(text: str) -> Paths:
    paths = {}
    for path in text.split(" "):
        cost, edits = path[2:].split(":")
        paths[int(path[0]), int(path[1])] = int(cost), edits
    return paths


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest repair of whole conversations, given their blocks in order."""
    pieces_type = pa.list_(pa.struct([("head", pa.int64()), ("top", pa.int32()), ("edits", pa.string())]))
    for batch in batches:
        rows = []
        for conv, links in zip(batch.column("conv_id").to_pylist(), batch.column("links")):
            links = links.as_py()
            numbers = [x["turns"] for x in links if x["turns"]]
            distinct = sum(n for *_, n in numbers) - sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
            gaps = numbers[-1][1] - numbers[0][0] + 1 - distinct if numbers else 0
            counts = [sum(x[f] for x in links) for f in _FAULTS]
            counts[-1] += sum(_illegal(a["initials"][-1] + b["initials"][0]) for a, b in zip(links, links[1:]))
            cost, pieces = _cheapest([_read_paths(x["paths"]) for x in links])
            rows.append((conv, gaps, *counts, cost, "".join(edits for _, edits in pieces),
                         [{"head": x["head"], "top": top, "edits": edits} for x, (top, edits) in zip(links, pieces)]))
        yield _rows(["conv_id", "gaps", *_FAULTS, "cost", "audit", "pieces"],
                    [batch.schema.field("conv_id").type, *6 * [pa.int64()], pa.string(), pieces_type], rows)


def _cheapest(blocks: list[Paths]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair, and for each block its entry and edits.

    The ways that lead from each top to the end are found from the last block to
    the first, so no text longer than a block's edits is built.
    """
    last = _inserted(blocks[-1])
    blocks = [*blocks[:-1], last]
    ends = {top: (0, None) for top in ACCEPTED}
    chosen = []
    for block in reversed(blocks):
        ways: dict[int, tuple] = {}
        for (entry, after), (cost, edits) in block.items():
            if after in ends:
                # equally cheap edits of a block differ unless they end in different tops
                found = (cost + ends[after][0], edits, after)
                if entry not in ways or _before(found, ways[entry], ends):
                    ways[entry] = found
        chosen.append(ways)
        ends = {entry: (cost, (edits, after, ends)) for entry, (cost, edits, after) in ways.items()}
    top, pieces = EMPTY, []
    for ways in reversed(chosen):
        _, edits, after = ways[top]
        pieces.append((top, edits))
        top = after
    return chosen[-1][EMPTY][0], pieces


def _before(one: tuple, two: tuple, ends: dict) -> bool:
    """Whether one way to the end is cheaper than another, or its edits come first by alphabet."""
    if one[0] != two[0]:
        return one[0] < two[0]
    return _less(_edits_from(one, ends), _edits_from(two, ends))


def _edits_from(way: tuple, ends: dict) -> Iterator[str]:
    """The edits on a way to the end, one by one."""
    _, edits, after = way
    while True:
        yield from edits
        rest = ends[after][1]
        if rest is None:
            return
        edits, after, ends = rest


def _less(one: Iterator[str], two: Iterator[str]) -> bool:
    while True:
        a, b = next(one, ""), next(two, "")
        if a != b or not a:
            return a < b


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a repair keeps or inserts: their order, new role if any, and place of their text."""
    for batch in batches:
        rows = []
        for conv, head, top, edits, cells in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "head", "top", "edits", "cells"))):
            cells = iter(cells)
            for n, edit in enumerate(edits):
                cell = None if edit == "I" else next(cells)
                if edit == "D":
                    continue
                role = cell["initial"] if edit == "K" else next(r for r in ROLES if (top, r) in SHIFT)
                top = SHIFT[top, role]
                rows.append((conv, head, n, edit, None if edit == "K" else ROLES[role], cell and cell["place"]))
        yield _rows(["conv_id", "part", "n", "edit", "new_role", "place"],
                    [batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], rows)
