"""Mixing sources to target weights.

Every document gets a hash-random key and its source is read in the order of the
keys.  A source's share is cut exactly where its running word count reaches the
budget; a source smaller than its budget is read again from the start.

Running counts need no global sort: keys are uniform, so equal key ranges hold
equal parts of a source.  Each range is ordered on its own, after the totals of
the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.storage import saved

#: Documents in one key range, about.
RANGE_ROWS = 2_000
SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], percent: int, most_epochs: int) -> DataFrame:
    """Share ``percent`` in 100 of all words among the sources of ``sizes`` (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn.  No
    source gets more than ``most_epochs`` times its size; what it leaves is shared
    again by weight among the others.
    """
    # one row per source, and a source is a named collection: the ranking below holds names, not documents
    order = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*map(F.lit, weights))
    sizes = saved(sizes.withColumn("weight", F.element_at(shares, ((F.row_number().over(order) - 1) % len(weights)) + 1)))
    limit = F.col("source_size") * F.lit(float(most_epochs))
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    # the common price per weight rises until no further source is filled by it
    price, before = 0.0, None
    while price != before:
        before = price
        full = F.lit(price) * F.col("weight") >= limit
        taken, open_weight = sizes.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        price = max(before, (total - (taken or 0.0)) / open_weight) if open_weight else before
    return sizes.withColumn("target", F.least(limit, F.lit(price) * F.col("weight"))).drop("weight")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most_epochs: int = 2,
                seed: int = 17, carried: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document of ``docs`` (doc_id, text, source) the mix takes.

    Returns a row per document: doc_id, source, size (words), source_size, target
    (of its source, in words) and taken.  ``taken`` counts repeats: a document that
    is read twice counts twice, and the one at the cut counts in part, so a
    source's sum is its target rounded down.  Columns of ``docs`` named in ``carried``
    come along, for callers that need to know each row.

    The order depends on doc_id, size and seed only, so reruns agree.  A null source
    is a source of its own; null and wordless texts have size 0 and are not taken;
    rows that repeat a doc_id are documents of their own.
    """
    sized = saved(docs.select(
        *carried, F.col("doc_id"), F.col("source"), word_count(F.col("text").cast("string")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("key")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes, weights, percent, most_epochs)

    ranges = F.ceil(F.col("rows") / RANGE_ROWS)
    spread = F.broadcast if targets.count() <= 10_000 else (lambda table: table)
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    ranged = sized.alias("s").join(spread(targets).alias("t"), same).select(
        "s.*", "t.source_size", "t.target",
        F.floor((F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))) * ranges).alias("range"))
    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    same = F.col("r.source").eqNullSafe(F.col("o.source")) & (F.col("r.range") == F.col("o.range"))
    within = Window.partitionBy("r.source", "r.range").orderBy("key", "r.doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before")
    return ranged.alias("r").join(offsets.alias("o"), same).select("r.*", before.alias("before")).select(
        *carried, "doc_id", "source", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, with its own white space."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.rtrim(F.array_join(F.slice(pieces, 1, (n + lead).cast("int")), ""), F.lit(SPACE))
