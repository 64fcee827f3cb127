"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet`` whole
and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import (contamination, langid, mixing, neardup, pages, quality, repeats, secrets, sites, tokens,
                          toxicity)

#: Parts of sites that are known to be good or bad.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
              "net/fr/": "block"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def without_fold(rows: DataFrame, folds: int, fold: int) -> DataFrame:
    """The rows to learn from: all whose doc_id does not hash to the held-out fold."""
    return rows.filter(_fold(folds) != fold)


def _fold(folds: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"), (5, 2, 1), percent=150, most_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as compressed token ids, described as read back from the files."""
    return tokens.encoded_corpus(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 4-word shingles."""
    return neardup.near_duplicates(table(spark, tables_dir, "documents"), width=4, percent=80)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in 13-word passages of test items, and which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, table(spark, tables_dir, "benchmark"), window=13)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels outside a fifth of the ids that is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, without_fold(table(spark, tables_dir, "labels"), 5, 0))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones."""
    kept = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from those outside a quarter of the ids that is held out."""
    docs = table(spark, tables_dir, "documents")
    found = langid.identify_languages(docs.select("doc_id", "text"), without_fold(docs, 4, 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict on the quality of each document."""
    return quality.judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts of the three basic kinds, their digest and all places found."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.as_text(basic), 256).alias("base_sha256"),
                        secrets.as_text(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    found = pages.main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by its URL or else by the links of its host."""
    return sites.judge_pages(table(spark, tables_dir, "pages"), SITE_RULES)
