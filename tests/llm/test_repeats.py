"""Removal of repeated passages against a plain search of all 50-byte strings."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from linewise.llm import anchors, repeats
from linewise.llm.repeats import remove_repeats


def brute_force(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            own = data[k:k + 50]
            first[own] = min(doc, first.get(own, doc))
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < doc:
                gone[k:k + 50] = b"\1" * 50
        spans = bytes(gone).replace(b"\0", b" ").split()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), len(spans), hashlib.sha256(kept).hexdigest())
    return out


def corpus(seed):
    rng = random.Random(seed)
    words = ["ab", "the", "é", "of", "tion", "x", "löw", "\n", "aa"]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passages = [make(rng.randint(12, 40)) for _ in range(8)]
    texts = []
    for _ in range(120):
        text = make(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(passages) + text[at:]
        texts.append(text)
    texts += [None, "", "a" * 49, "a" * 50, "a" * 200, "a" * 51, "ab" * 70, "ba" * 70, texts[0], texts[0], texts[5] * 3]
    rng.shuffle(texts)
    return [(k - 20, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_brute_force(spark, seed):
    rows = corpus(seed)
    got = remove_repeats(spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, version int"))
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in got.collect()}
    assert found == brute_force(rows)


def test_pieces_hold_every_string_once_whatever_the_cut():
    text = random.Random(3).choices(b"abc ", k=3000)
    data, whole = np.array(text, np.uint8), set()
    first, last, *_ = anchors.pieces(data, np.array([0, 1000, 1030, 3000]))
    for a, b in zip(first, last):
        assert not whole & set(range(a, b + 1))
        whole |= set(range(a, b + 1))
    assert whole == set(range(951)) | set(range(1030, 2951))


def test_long_texts_have_the_same_pieces_in_overlapping_parts(monkeypatch):
    data = np.array(random.Random(4).choices(b"abc ", k=5000), np.uint8)
    offsets = np.array([0, 4000, 5000])

    def anchor_of_each_start():
        return {(row + t, a + entry - (at[t] if entry == 0 else 0)): h
                for part, at, row, entry in anchors.parts(data, offsets)
                for first, last, _, h, t in zip(*anchors.pieces(part, at)) for a in range(first, last + 1)}

    whole = anchor_of_each_start()
    monkeypatch.setattr(anchors, "PART", 333)
    assert anchor_of_each_start() == whole and len(whole) == 3951 + 951


def test_odd_rows_have_defined_results(spark):
    text = "a passage that is repeated and rather longer than fifty bytes"
    rows = [(1, text), (1, text), (None, text), (2, text), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 0), (1, 0), (None, 0), (2, len(text)), (None, 0)], key=str)
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_anchors_take_rows_by_bucket_and_then_one_by_text():
    text = "a passage that is repeated and rather longer than fifty bytes, so it has more than one anchor in it " * 3
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": [text] * 499 + ["x" * 60]})
    tasks = [list(repeats._shared([row], 4)) for batch in repeats._marks([docs], 16)
             for row in (batch.slice(k, 1) for k in range(len(batch)))]
    assert sum(len(tables) for tables in tasks) > 1
    assert all(len(table) <= 4 for tables in tasks for table in tables)
    found = pa.Table.from_batches(repeats._by_text(table for tables in tasks for table in tables)).to_pydict()
    assert found["doc_id"] == list(range(499)) and len({tuple(sorted(np.frombuffer(x, np.uint32))) for x in found["anchors"]}) == 1
