"""Windows of test items in texts against a plain search of word lists."""

import random
import re

from linewise.llm import contamination
from linewise.llm.contamination import find_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(text, items, window):
    own = words(text)
    hit, found = set(), set()
    for item, its_text in items:
        its = words(its_text)
        size = min(window, len(its))
        wanted = {tuple(its[k:k + size]) for k in range(len(its) - size + 1)} if its and item is not None else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in wanted:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_brute_force_in_one_and_several_automata(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = ["a", "b", "É", "é", "Foo", "x1", "the", "42"]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, make(rng.randint(1, 40)) if k % 5 else make(rng.randint(20, 30))) for k in range(12)]
    items += [(3, make(15)), (None, "a b"), (90, None), (91, " ?! "), (92, "unique"), (92, "unique")]
    texts = [make(rng.randint(0, 50)) + rng.choice([" ", "... ", "\n"]) + (rng.choice(items)[1] or "")
             + rng.choice(["", ",", " UNIQUE"]) for _ in range(150)] + [None, "", "--", items[0][1] * 2]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = {k: brute_force(t, items, 13) for k, t in enumerate(texts)}
    for size in (1 << 20, 200):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        rows = find_items(docs, table, 13).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        for r in rows:
            spans = [(r.text or "").encode()[s.start:s.end].decode() for s in r.hits]
            assert sum(len(words(s)) for s in spans) == r.n_hit
    assert find_items(docs, table.limit(0)).filter("n_hit > 0").count() == 0
    assert find_items(docs.limit(0), table).count() == 0
