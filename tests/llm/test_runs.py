"""Periodic runs against a search that tries every start and period."""

import random
import re

import pytest

from linewise.llm import runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least):
    """Every maximal stretch with its smallest period, by trying all periods."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period):
                best.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in best.items())


def plain_collapsed(words, found):
    repeated = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_texts():
    """Texts made up for the test: random words over few letters, phrases repeated with and without breaks."""
    rnd = random.Random(5)
    texts = [None, "", "  \n ", "one", "a " * 11, "a " * 12, "x" + " a" * 500, "é ü ß " * 9, "a b\tc\n" * 6 + "a b"]
    for _ in range(150):
        letters = "ab" if rnd.random() < 0.5 else "abcdefgh"
        words = [rnd.choice(letters) for _ in range(rnd.randrange(60))]
        for _ in range(rnd.randrange(3)):
            phrase = [rnd.choice(letters) for _ in range(rnd.randrange(1, 9))]
            at = rnd.randrange(len(words) + 1)
            words[at:at] = (phrase * 8)[:rnd.randrange(60)]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("least", [12, 6])
def test_runs_equal_a_plain_search(spark, least):
    texts = made_up_texts()
    rows = [(i % 140 if i != 3 else None, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.find_runs(docs, least).collect()), key=str)
    want = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        found = plain_runs(words, least)
        want.append((doc_id, found, plain_collapsed(words, found)))
    assert got == sorted(want, key=str)


def test_no_rows(spark):
    assert runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_repetition(spark):
    words = ["w%d" % (i % 7) for i in range(200_000)]
    docs = spark.createDataFrame([(1, "begin " + " ".join(words) + " end")], "doc_id long, text string")
    row = runs.find_runs(docs).first()
    assert [tuple(x) for x in row.runs] == [(1, 200_000, 7)]
    assert row.collapsed == "begin w0 w1 w2 w3 w4 w5 w6 end"
