"""Token files: exact round trips, and ids equal to the tokenizer's own for whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from linewise.llm import tokens
from linewise.llm.huffman import STRIDE, Code, code_lengths
from linewise.llm.pieces import PieceEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("kind", ["skewed", "even", "one", "steep"])
def test_codes_round_trip(kind):
    rng = np.random.default_rng(1)
    ids = {"skewed": (rng.pareto(0.7, 20_000) * 3).clip(0, 4000), "even": rng.integers(0, 4096, 9000),
           "one": np.full(700, 5), "steep": np.repeat(np.arange(20), 2 ** np.arange(20) // 8 + 1)}[kind].astype(np.int64)
    rng.shuffle(ids)
    lengths = code_lengths(np.bincount(ids), 12)
    assert lengths.max() <= 12 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    at = np.array([0, 0, 1, STRIDE, 3 * STRIDE + 5, len(ids)]) if len(ids) > 3 * STRIDE + 5 else np.array([0, 0, len(ids)])
    code = Code(lengths)
    data, begins, within = code.encode(ids, at)
    for k in range(len(at) - 1):
        count = at[k + 1] - at[k]
        marks = within[at[k]:at[k + 1]:STRIDE]
        sizes = np.full(len(marks), STRIDE)
        sizes[-1:] = count - (len(marks) - 1) * STRIDE
        assert (code.decode(data[begins[k]:begins[k + 1]], marks, sizes) == ids[at[k]:at[k + 1]]).all()


def test_lengths_are_optimal_when_the_limit_allows():
    import heapq
    counts = np.array([50, 1, 1, 2, 3, 5, 8, 0, 13, 21])
    heap, total = sorted(int(c) for c in counts if c), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    assert (code_lengths(counts, 15) * counts).sum() == total


def test_files_hold_the_tokenizers_ids(spark):
    rng = random.Random(3)
    parts = ["the", "don't", "x's", " ", "  ", "\n", "\t", "é", "Ünï", ".", ",!", "12", " ", "　", "…", "<|endoftext|>",
             "漢字", "🙂", "a", "\r\n", "'"]
    texts = ["".join(rng.choices(parts + [" "] * 12, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "word " * 3000]
    ids = list(range(-5, len(texts) - 5))
    rows = list(zip(ids, texts, range(len(texts))))
    rng.shuffle(rows)
    found = tokens.encoded_corpus(spark.createDataFrame(rows, "doc_id long, text string, start int"), FILE).collect()
    tokenizer, start = Tokenizer.from_file(FILE), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found}
    assert len(found) == len(texts)
    for doc, text in zip(ids, texts):
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert found[doc] == (start, len(own), zlib.crc32(own.tobytes())), text
        start += len(own)


def test_odd_rows_have_defined_results(spark):
    rows = [(None, "b"), (1, "a"), (1, "a"), (1, None)]
    found = tokens.encoded_corpus(spark.createDataFrame(rows, "doc_id long, text string"), FILE).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (1, 2, 1), (1, 3, 2), (1, 5, 2)]
    assert tokens.encoded_corpus(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_added_tokens_in_texts_keep_their_ids():
    texts = ["a<|endoftext|>b", "x, y", "<|endoftext|>", "one. two<|endoftext|> three"]  # made up for the test
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, begins = PieceEncoder(FILE).encode(data, np.cumsum([0, *map(len, texts)]))
    tokenizer = Tokenizer.from_file(FILE)
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
