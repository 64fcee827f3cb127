"""A training corpus from raw documents, stage by stage.

``run`` applies the stages in order.  Each takes the documents that the stage before
it kept and the folder of tables, and its result is written before the next one
reads it, so a failed run costs one stage.

Every stage decides about rows, not ids: doc_id may repeat or be null, and further
columns of any name come through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import contamination, jobs, mixing, neardup, tokens, toxicity
from linewise.llm.storage import saved


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, and the other columns as one, so that no operator's own columns can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None)).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The documents again, with ``text`` in place of their own if given."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if text is not None:
        own |= {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[own.get(c, F.col("others").getField(c)).alias(c) for c in columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """Packed documents with a number of their own; written, so that it stays the same."""
    return saved(_packed(docs).withColumn("row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    labels = jobs.without_fold(jobs.table(spark, tables_dir, "labels"), 5, 0)
    return _unpacked(toxicity.score_toxicity(_packed(docs), labels).filter("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles: the one with the least doc_id."""
    rows = _numbered(docs)
    groups = neardup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    dropped = groups.select("row").join(first, "row", "left_anti")
    return _unpacked(rows.join(dropped, "row", "left_anti"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the test items."""
    found = contamination.find_items(_packed(docs), jobs.table(spark, tables_dir, "benchmark"))
    return _unpacked(found.filter(~contamination.is_contaminated()), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix reads it; the one at a source's cut keeps its first words."""
    rows = _numbered(docs)
    sources = rows.select("row", "doc_id", "text", F.col("others").getField("source").alias("source"))
    taken = mixing.mix_sources(sources, carried=("row",)).filter("taken > 0").select("row", "size", "taken")
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    words = F.explode(F.concat(F.array_repeat(F.col("size").cast("int"), whole),
                               F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>"))))
    copies = rows.join(taken.select("row", "size", words.alias("words")), "row")
    text = F.when(F.col("words") < F.col("size"), mixing.first_words(F.col("text"), F.col("words"))).otherwise(F.col("text"))
    return _unpacked(copies, docs.columns, text)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as compressed token files, with the place of each document in them."""
    return tokens.encoded_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns doc_id, start, n_tokens and ids_crc32 of the encoded mix."""
    docs = jobs.table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
