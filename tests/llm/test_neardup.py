"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from linewise.llm import neardup
from linewise.llm.neardup import near_duplicates
from linewise.llm.sketches import signatures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_force(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return {doc: (len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)}


def corpus(seed):
    """Chains of edited copies, a passage that many texts share, exact copies and odd texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(30, 160))
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    shared = rng.choices(words, k=60)
    texts += [" ".join(shared + rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["One TWO", "one two", "two one", "a", "A", "", None, " \n\t ", "é è", "É è", "x" * 5000, "w1 " * 3000]
    texts += [texts[0]] * 30
    rng.shuffle(texts)
    return [(k * 7 - 50, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("width, percent", [(4, 80), (5, 80), (2, 90)])
def test_groups_equal_brute_force(spark, width, percent):
    rows = corpus(width)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width, percent).collect()}
    assert found == brute_force(rows, width, percent)


def test_groups_are_the_same_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 5)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    text = rng.choices(words, k=100)
    rows = []
    for k in range(80):  # copies whose similarity lies around the limit
        copy = list(text)
        for at in rng.sample(range(100), 2 + k % 3):
            copy[at] = rng.choice(words)
        rows.append((k, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 4, 80)


def test_odd_rows_have_defined_results(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "q r s t"), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 1, None, True),
                          (2, 0, 2, True), (None, 0, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (3, 40, 700):
        shared = rng.integers(0, 2**63, (200, size), dtype=np.uint64)
        own = rng.integers(0, 2**63, (2, 200, size // 3), dtype=np.uint64)
        sets = [np.concatenate([shared, part], axis=1) for part in own]
        at = np.arange(201) * sets[0].shape[1]
        a, b = (signatures(s.ravel(), at, 96) for s in sets)
        expected = size / (size + 2 * (size // 3))
        assert abs((a == b).mean() - expected) < 0.01
        assert (a < np.uint64(96 << 32)).all()


def test_signatures_that_agree_by_chance_too_rarely_are_still_compared():
    ours = np.arange(neardup.SLOTS, dtype=np.uint32)
    theirs = np.where(ours < 60, ours, ours + 1000).astype(np.uint32)  # 62.5%, which sets that share 80% can have
    cell = pa.record_batch({"bucket": [1, 1], "i": [0, 0], "j": [0, 0], "outer": [False, True], "node": [1, 2], "root": [1, 2],
                            "signature": [ours.tobytes(), theirs.tobytes()]})
    assert sum(map(len, neardup._similar([cell], 0.8 - neardup.SLACK))) == 2
