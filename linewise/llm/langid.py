"""Language of texts by the nearest of several centroids per language.

A text is a vector of its letter trigrams, hashed to a fixed number of dimensions,
weighted by log frequency and inverse document frequency, and normalised.  Each
language has several centroids, found by clustering its texts, since one language
can hold several kinds of text.  The centroid with the greatest cosine decides; a
text that is farther from it than nearly all texts it was made from is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.buffers import LOWER, row_slices, text_buffer
from linewise.llm.storage import saved

DIMENSIONS = 4096
CENTROIDS = 4
#: Texts per language, at most, that the centroids are made from; document frequencies cover all texts to learn from.
TEXTS_PER_LANGUAGE = 400
#: Share of a language's own texts that are farther from its centroids than it accepts.
REJECTED = 0.005

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed trigrams, one row per text; everything but letters is a space."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, DIMENSIONS), dtype=np.float32)
    x = _LETTERS[data].astype(np.uint32)
    code = ((x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(rows), np.diff(offsets))[:-2]
    inside = np.ones(len(code), dtype=bool)
    for back in (1, 2):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    blank = (x[:-2] == 32) & (x[1:-1] == 32)
    key = (row * DIMENSIONS + code)[inside & ~blank]
    return np.bincount(key, minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS).astype(np.float32)


def vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(trigram_counts(data, offsets)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def clustered(points: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from points far from each other."""
    centres = points[:1]
    for _ in range(1, min(clusters, len(points))):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(15):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.vstack([points[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                          for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres.astype(np.float32)


def identify_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Add lang_pred, score (cosine, 0 to 1) and accepted to ``docs`` (text, ...), learning from ``known`` (text, lang).

    lang_pred is ``und`` with score 0 if a text is null or has no letter, or if
    nothing is known.  accepted is false for these and for texts unlike any known
    text of their language.  Rows of ``known`` with a null text or lang are left out;
    columns of ``docs`` with the names of the new ones are replaced.
    """
    known = known.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    frequencies = known.select("text").mapInArrow(_document_frequencies, "dimension int, texts long").groupBy(
        "dimension").agg(F.sum("texts").alias("texts")).toPandas()  # DIMENSIONS rows and one for all texts
    texts = np.zeros(DIMENSIONS + 1)
    texts[frequencies["dimension"]] = frequencies["texts"]
    idf = np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + np.float32(0.1)

    hashed = known.withColumn("order", F.xxhash64("text"))
    first = _first_by(hashed.select("lang", "order").distinct(), "lang", "order", TEXTS_PER_LANGUAGE)  # copies count once
    chosen = saved(hashed.join(first, ["lang", "order"]).dropDuplicates(["lang", "order"]).select("lang", "text"))
    fitted = chosen.groupBy("lang").applyInPandas(
        lambda rows: _fitted(rows, idf), "lang string, least double, centroid binary").toPandas()

    own = docs.drop("lang_pred", "score", "accepted")
    langs = fitted["lang"].tolist()
    centres = np.vstack([np.frombuffer(c, np.float32) for c in fitted["centroid"]]) if langs else None
    least = fitted["least"].to_numpy(dtype=float)
    columns = own.columns
    schema = own.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    out = own.mapInArrow(lambda b: _nearest(b, columns, idf, centres, langs, least), schema)
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    return out.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
                            "score": F.when(letters, F.col("score")).otherwise(0.0),
                            "accepted": letters & F.col("accepted")})


def _first_by(rows: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows of each group; each task keeps its own first ``n`` before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(DIMENSIONS + 1, dtype=np.int64)
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slices(offsets):
            counts = trigram_counts(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            total[:-1] += (counts > 0).sum(axis=0)
            total[-1] += high - low
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1, dtype=np.int32)), pa.array(total)],
                                     names=["dimension", "texts"])


def _fitted(rows: pd.DataFrame, idf: np.ndarray) -> pd.DataFrame:
    data, offsets = text_buffer(pa.array(rows["text"], pa.string()))
    points = np.vstack([vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], idf)
                        for a, b in row_slices(offsets)])
    centres = clustered(points, CENTROIDS)
    least = float(np.quantile((points @ centres.T).max(axis=1), REJECTED))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "least": least, "centroid": [c.tobytes() for c in centres]})


def _nearest(batches: Iterator[pa.RecordBatch], columns: list[str], idf: np.ndarray, centres: np.ndarray | None,
             langs: list[str], least: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for low, high in row_slices(offsets):
            if centres is None:
                best, score = np.zeros(high - low, dtype=int), np.zeros(high - low)
            else:
                cosine = vectors(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], idf) @ centres.T
                best, score = cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(low, high - low) for c in columns),
                 pa.array([langs[k] for k in best] if langs else [""] * len(best), pa.string()), pa.array(score),
                 pa.array(score >= least[best] if langs else np.zeros(len(best), bool))],
                names=[*columns, "lang_pred", "score", "accepted"])
