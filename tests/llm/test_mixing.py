"""Shares of sources against a direct calculation, and cuts that hit them exactly."""

import math
import random

from pyspark.sql import functions as F

from linewise.llm import mixing
from linewise.llm.mixing import first_words, mix_sources


def shares(sizes, weights=(5, 2, 1), percent=150, most=2):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, fixed = sum(sizes.values()) * percent / 100, {}
    while True:
        left = [s for s in order if s not in fixed]
        price = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in left))
        over = [s for s in left if price * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: price * weight[s] for s in left}
        fixed |= {s: most * sizes[s] for s in over}


def test_each_source_takes_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    rng = random.Random(1)
    sources = ["b", "B", "é", "zz", "", None] + ["hot"] * 6
    rows = [(k, rng.choice(["", " "]) + "wörd\x0b " * rng.randint(0, 30), rng.choice(sources), 1) for k in range(400)]
    rows += [(900, None, "b", 1), (902, "", "only empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes = {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = shares(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert all(math.isclose(r.target, targets[source], abs_tol=1e-6) for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_first_words_keep_white_space(spark):
    rows = [(" a  b\tc ", 2, " a  b"), ("a b", 1, "a"), ("a b", 5, "a b"), ("\n x y", 1, "\n x"), ("", 1, "")]
    df = spark.createDataFrame(rows, "text string, n int, expected string")
    assert df.filter(~first_words(F.col("text"), F.col("n")).eqNullSafe(F.col("expected"))).count() == 0
