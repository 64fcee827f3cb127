"""Toxic texts by class-conditional Kneser-Ney language models.

Both models spell words from stem to whole word: the next bytes given all bytes of
the word so far.  Each class discounts its own counts and gives the rest to backoff
counts that both classes share, taken from all texts.  So a rare form of a known
expression is judged by the stem that it shares with others.  A spelling that
neither class has more often than the discount follows from its stem alone, so the
models are complete without storing it.

Words are also modelled given the word before them, so that a fixed phrase of ordinary words
can be toxic.  Pairs of words back off to the words that all texts have.

A text is scored by the log-likelihood ratios of all its words, normalised by their
number.  A few toxic words in a long text must not drown among ordinary ones, so the
ratios are combined by a power mean, which weighs strong evidence more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.buffers import LOWER, SpanHashes, distinct, mix, row_slices, text_buffer, word_spans
from linewise.llm.storage import saved

#: Bytes of the stems of a word that are modelled, before the whole word.
STEMS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32)
DISCOUNT = 2.5
#: Taken from the texts that have a pair of words; chance meetings of frequent words are common.
PAIR_DISCOUNT = 8
#: Exponent of the mean that combines the ratios of a text's words.
POWER = 4
#: Labelled texts, about, on which the scale of the score is fitted; the models learn from all.
CALIBRATION_ROWS = 10_000

IS_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_END = np.uint64(0x5DEECE66D)
#: Stand in place of a spelling's parent in counts of pairs, and of the pairs that begin and end with a word.
PAIR, BEGINS, ENDS = -1, -2, -3


class Ratios:
    """Log-likelihood ratio (toxic over ordinary) of words by their longest stored spelling.

    ``keys`` are sorted; ``others`` has the ratio of words that go on from a spelling in a way that is not stored.
    """

    def __init__(self, keys: np.ndarray, ratios: np.ndarray, others: np.ndarray):
        self.keys, self.ratios, self.others = keys, ratios, others

    def of(self, spellings: np.ndarray) -> np.ndarray:
        """``spellings`` has the hashes of each word's prefixes by length; 0 stands for none."""
        out = np.zeros(len(spellings))
        if len(self.keys):
            open_words = np.arange(len(spellings))
            last = np.zeros(len(spellings), dtype=np.int64)
            for k, column in enumerate(spellings.T):  # a spelling is only stored if its prefixes are
                wanted = column[open_words]
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                known = (self.keys[at] == wanted) & (wanted != 0)
                if k:
                    left = open_words[~known & (wanted != 0)]
                    out[left] = self.others[last[left]]
                open_words = open_words[known]
                last[open_words] = at[known]
                out[open_words] = self.ratios[at[known]]
        return out


def spelling_hashes(hashes: SpanHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stems of each word, then of the whole word, then 0; the top byte depends on the first letter only."""
    size = ends - starts
    out = np.zeros((len(starts), len(STEMS) + 1), dtype=np.uint64)
    for k, (shorter, length) in enumerate(zip((0, *STEMS), (*STEMS, np.iinfo(np.int64).max))):
        own = hashes(starts, starts + np.minimum(size, length))
        out[:, k] = np.where(size >= length, own, np.where(size >= shorter, mix(own ^ _END), 0))
    return np.where(out != 0, out[:, :1] >> np.uint64(56) << np.uint64(56) | out >> np.uint64(8), 0)


class Words:
    """The lower-cased words of some texts: hash and text of each, and the spellings of the distinct ones."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = LOWER[data]
        self.starts, self.ends = word_spans(data, IS_GAP, offsets)
        self.spans = SpanHashes(data)
        self.hashes = self.spans(self.starts, self.ends)
        self.row = np.searchsorted(offsets, self.starts, side="right") - 1

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Spellings of the distinct words, and which of them each word is."""
        _, first, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        return spelling_hashes(self.spans, self.starts[first], self.ends[first]), which

    def before(self) -> np.ndarray:
        """Hash of the word before each in its text, or 0."""
        out = np.zeros_like(self.hashes)
        out[1:] = np.where(self.row[1:] == self.row[:-1], self.hashes[:-1], 0)
        return out


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the spellings of the distinct words, and (text, word) for each word that a text has."""
    keys, which = words.spellings()
    row, word = np.divmod(distinct(words.row * len(keys) + which), max(1, len(keys)))
    return keys, row, word


def distinct_pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of neighbouring words that a text has: its key, the first word, the second and the text."""
    before = words.before()
    key = mix(before + mix(words.hashes))
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    row, pair = np.divmod(distinct(words.row * len(first) + which), max(1, len(first)))
    own = first[pair]
    return key[own], before[own], words.hashes[own], row


def evidence(data: np.ndarray, offsets: np.ndarray, ratios: Ratios, pairs: dict[str, np.ndarray]) -> np.ndarray:
    """Power mean of the ratios of all words of each text; those below 0 count as 0, as does a text without words."""
    words = Words(data, offsets)
    keys, which = words.spellings()
    ratio = np.maximum(ratios.of(keys), 0)[which]
    if len(pairs["key"]):
        wanted = mix(words.before() + mix(words.hashes))
        at = np.minimum(np.searchsorted(pairs["key"], wanted), len(pairs["key"]) - 1)
        ratio = np.maximum(ratio, np.where(pairs["key"][at] == wanted, pairs["ratio"][at], 0))
    size = np.bincount(words.row, minlength=len(offsets) - 1)
    return (np.bincount(words.row, ratio ** POWER, len(offsets) - 1) / np.maximum(size, 1)) ** (1 / POWER)


def pair_ratios(pairs: pd.DataFrame, words: pd.DataFrame) -> dict[str, np.ndarray]:
    """Sorted keys and ratios (toxic over ordinary) of the pairs that speak for a toxic text.

    ``pairs`` has key, first, second, toxic and ordinary: the texts with each pair.  ``words`` has, for the hash
    of each word in them, the pairs that begin (toxic, ordinary) and end with it (ends);
    What the discount leaves of a first word's pairs goes to the second words by their share in all texts.
    """
    begins = words.set_index("word")
    total = begins["ends"].sum() if len(begins) else 0
    chance = {}
    back = begins["ends"].reindex(pairs["second"]).to_numpy(dtype=float) / max(total, 1)
    for c in ("toxic", "ordinary"):
        above = np.maximum(begins[c].reindex(pairs["first"]).to_numpy(dtype=float), 1)
        kept = np.maximum(pairs[c].to_numpy(dtype=float) - PAIR_DISCOUNT, 0)
        left = above - pd.Series(kept).groupby(pairs["first"].to_numpy()).transform("sum").to_numpy()
        chance[c] = (kept + np.maximum(left, 0) * back) / above
    ratio = np.log(np.maximum(chance["toxic"], 1e-12) / np.maximum(chance["ordinary"], 1e-12))
    found = pd.DataFrame({"key": pairs["key"].to_numpy().view(np.uint64), "ratio": ratio}).query("ratio > 0").sort_values("key")
    return {c: found[c].to_numpy() for c in found}


def fit_ratios(counts: dict[str, np.ndarray]) -> Ratios:
    """Both models from arrays of equal length: key, parent (the next shorter stem), toxic, ordinary, shared.

    Needed are all first letters, and the spellings that a class has more often than DISCOUNT.  Only toxic words are
    evidence, so of stems without any toxic word the longer spellings are left out again.
    """
    order = np.argsort(counts["key"])
    key, parent = counts["key"][order], counts["parent"][order]
    own = {c: counts[c][order].astype(np.float64) for c in ("toxic", "ordinary", "shared")}
    up = np.searchsorted(key, parent)
    up = np.where((up < len(key)) & (key[np.minimum(up, len(key) - 1)] == parent), up, len(key))  # len(key): the empty one
    root = up == len(key)
    above = {c: np.append(n, max(n[root].sum(), 1.0))[up] for c, n in own.items()}
    shared = own["shared"] / np.maximum(above["shared"], own["shared"])
    log, left = {}, {}
    for c in ("toxic", "ordinary"):
        kept = np.bincount(up, np.maximum(own[c] - DISCOUNT, 0), len(key) + 1)
        left[c] = np.log(np.where(own[c] > 0, np.maximum(1 - kept[:-1] / np.maximum(own[c], 1), 1e-12), 1))
        rest = np.maximum(above[c] - kept[up], 0)
        chance = (np.maximum(own[c] - DISCOUNT, 0) + rest * shared) / np.maximum(above[c], 1)
        log[c] = np.log(np.where(above[c] > 0, np.maximum(chance, 1e-12), shared))
    step = np.append(log["toxic"] - log["ordinary"], 0.0)
    up = np.append(up, len(key))
    total = step.copy()
    for _ in STEMS:
        total = step + total[up]
    others = total[:-1] + left["toxic"] - left["ordinary"]
    needed = np.append((total[:-1] > 0) | (others > 0), True)
    for _ in STEMS:
        needed[up[needed]] = True
    stored = needed[up[:-1]]
    return Ratios(key[stored], total[:-1][stored], others[stored])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from 0.5 on) to ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks the texts to learn from; others only add to the
    shared counts.  Rows with a null doc_id or label teach nothing, and if a
    doc_id repeats in ``labels`` its text counts as toxic if any row says so.  The
    score itself depends on the text alone; empty and null texts have the
    score of a text without toxic expressions.  Without labels of both kinds every
    score is 0.
    """
    labels = saved(labels.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("_toxic")).dropna())
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = texts.join(labels, "doc_id", "left")
    counted = labelled.select("text", F.coalesce("_toxic", F.lit(-1)).alias("toxic"))
    frequent = _frequent_pairs(counted.filter("toxic = 1"))
    pairs, words = np.sort(frequent["key"].to_numpy()), distinct(frequent[["first", "second"]].to_numpy().ravel())
    counts = counted.mapInArrow(lambda b: _counts(b, pairs, words), "key long, parent long, toxic long, ordinary long, shared long").groupBy(
        "key", "parent").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "shared")])
    of_pairs = F.col("parent").isin(PAIR, BEGINS, ENDS)
    counts = saved(counts.filter((F.greatest("toxic", "ordinary") > DISCOUNT) | (F.col("parent") == 0) | of_pairs))
    pairs = _pair_table(frequent, words, counts.filter(of_pairs).toPandas())
    counts = counts.filter(~of_pairs)
    letters = counts.filter("parent = 0").toPandas()  # a row for each byte that a word can begin with
    fitted = counts.groupBy(F.shiftrightunsigned("key", 56)).applyInPandas(
        lambda rows: _fitted(rows, letters), "key long, ratio double, other double").toArrow()
    keys = fitted["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    ratios = Ratios(keys[order], fitted["ratio"].to_numpy()[order], fitted["other"].to_numpy()[order])

    known = labelled.filter("_toxic is not null")
    parts = -(-labels.count() // CALIBRATION_ROWS) or 1
    sample = known.filter(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(parts)) == 0).select("text", "_toxic")
    points = sample.mapInArrow(lambda b: _evidence(b, ratios, pairs, ["_toxic"]), "_toxic int, evidence double").toPandas()
    slope, offset = _logistic(points["evidence"].to_numpy(dtype=float), points["_toxic"].to_numpy(dtype=float))

    own = [f for f in docs.schema if f.name not in ("score", "predicted", "evidence")]
    scored = docs.select(*[f.name for f in own]).mapInArrow(
        lambda b: _evidence(b, ratios, pairs, [f.name for f in own]),
        docs.select(*[f.name for f in own]).withColumn("evidence", F.lit(None).cast("double")).schema)
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(offset))))
    return scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("evidence")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """The words of some texts at a time, and the texts' labels."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        label = batch.column("toxic").to_numpy()
        for low, high in row_slices(offsets):
            yield Words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]), label[low:high]


def _counts(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many texts of each kind have a word with each spelling; a word counts once in a text.

    From the same reading of the texts, how many have each of ``pairs``, and a pair that begins or ends with each of
    ``words``.  These come once for each task, so they are at most as many as the pairs of words in its texts.
    """
    wanted = (pairs, words, words)
    totals = [np.zeros((2, len(w)), dtype=np.int64) for w in wanted]
    for texts, label in _slices(batches):
        keys, row, word = distinct_words(texts)
        own = label[row]
        counts = [np.bincount(chosen, minlength=len(keys)) for chosen in (word[own == 1], word[own == 0], word)]
        parents = np.concatenate([np.zeros((len(keys), 1), np.uint64), keys[:, :-1]], axis=1)
        used = keys != 0
        key, first, back = np.unique(keys[used], return_index=True, return_inverse=True)
        sums = [np.bincount(back, np.repeat(n, used.sum(axis=1))).astype(np.int64) for n in counts]
        yield _count_rows(key.view(np.int64), parents[used][first].view(np.int64), *sums)
        if len(pairs):
            *columns, row = distinct_pairs(texts)
            for total, known, column in zip(totals, wanted, columns):
                column = column.view(np.int64)
                at = np.minimum(np.searchsorted(known, column), len(known) - 1)
                found = known[at] == column
                for kind, n in zip((1, 0), total):
                    n += np.bincount(at[found & (label[row] == kind)], minlength=len(known))
    for kind, known, (toxic, ordinary) in zip((PAIR, BEGINS, ENDS), wanted, totals):
        used = toxic + ordinary > 0
        yield _count_rows(known[used], np.full(used.sum(), kind), toxic[used], ordinary[used], np.zeros(used.sum(), np.int64))


def _count_rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["key", "parent", "toxic", "ordinary", "shared"])


def _frequent_pairs(toxic: DataFrame) -> pd.DataFrame:
    """Pairs of words that more of the ``toxic`` texts have than the discount: key, first, second, toxic."""
    counts = toxic.mapInArrow(_pairs, "key long, first long, second long, toxic long").groupBy("key", "first", "second").agg(
        F.sum("toxic").alias("toxic"))
    return saved(counts.filter(F.col("toxic") > PAIR_DISCOUNT)).toPandas()


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each pair of words."""
    for texts, _ in _slices(batches):
        key, first, second, _ = distinct_pairs(texts)
        _, own, n = np.unique(key, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([*(pa.array(x[own].view(np.int64)) for x in (key, first, second)), pa.array(n)],
                                         names=["key", "first", "second", "toxic"])


def _pair_table(frequent: pd.DataFrame, words: np.ndarray, counts: pd.DataFrame) -> dict[str, np.ndarray]:
    """Ratios of the ``frequent`` pairs from the ``counts`` of them and their ``words`` in all labelled texts."""
    of = {kind: counts[counts["parent"] == kind].set_index("key")[["toxic", "ordinary"]] for kind in (PAIR, BEGINS, ENDS)}
    begins, ends = (of[kind].reindex(words).fillna(0) for kind in (BEGINS, ENDS))
    return pair_ratios(
        frequent.assign(ordinary=of[PAIR]["ordinary"].reindex(frequent["key"]).fillna(0).to_numpy()),
        pd.DataFrame({"word": words, "toxic": begins["toxic"].to_numpy(), "ordinary": begins["ordinary"].to_numpy(),
                      "ends": ends.sum(axis=1).to_numpy()}))


def _fitted(rows: pd.DataFrame, letters: pd.DataFrame) -> pd.DataFrame:
    """The models of the words in ``rows``, whose first letters are weighed against all ``letters``."""
    both = pd.concat([rows[rows["parent"] != 0], letters])
    found = fit_ratios({c: both[c].to_numpy().view(np.uint64) if c in ("key", "parent") else both[c].to_numpy() for c in both})
    own = np.isin(found.keys, rows["key"].to_numpy().view(np.uint64))
    return pd.DataFrame({"key": found.keys[own].view(np.int64), "ratio": found.ratios[own], "other": found.others[own]})


def _evidence(batches: Iterator[pa.RecordBatch], ratios: Ratios, pairs: dict[str, np.ndarray], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        found = [evidence(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], ratios, pairs)
                 for a, b in row_slices(offsets)]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, columns), pa.array(np.concatenate(found) if found else np.zeros(0))],
            names=[*columns, "evidence"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through 0/1 labels (Newton's method with a weak prior)."""
    if len(set(y)) < 2:
        return 0.0, -math.inf
    weights = np.zeros(2)
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - chance) - 1e-3 * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])
