"""Secrets against Python's own matching.  All credentials here are made up for the test."""

import random
import re

import pytest

from linewise.llm.secrets import RULES, find_secrets, trigram_query

PIECES = ["password", "PassWD", "token", "api_key", "APIKEY", "secret", " ", "=", ":", "\"", "'", "abcdef", "abc", "0123456789abcdef" * 2,
          "AKIA", "ABCDEFGH12345678", "é", "🙂", "\n", "ghp_", "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----", "x"]


def test_spans_equal_python_matches(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "token=token : abcdefgh", "ſecret=abcdefgh", "a" * 20_000, "token = abcdef " * 500]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: [(s.start, s["rank"], s.end, s.kind) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        expected = [(m.start(), rank, m.end(), rule.kind) for rank, rule in enumerate(RULES)
                    for m in re.finditer(rule.pattern, text or "", re.A) if len(m[rule.group]) >= rule.least]
        if "ſ" not in (text or ""):
            assert found[k] == sorted(expected), text
    assert found[texts.index("ſecret=abcdefgh")] == []
    rows = [(None, "token=abcdef"), (None, "token=abcdef"), (1, "token=abcdef"), (1, "x")]
    assert find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).filter("size(secrets) = 1").count() == 3
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pattern, expected", [
    ("abcd", [["abc", "bcd"]]), ("(?i:ABC|xyz)[0-9]+", [["abc"], ["xyz"]]), ("[0-9]+", []), ("ab?c", []),
    ("x*hello", [["ell", "hel", "llo"]]), ("ab[cd]", [["abc"], ["abd"]]), ("(abc)?d+", [])])
def test_queries_hold_mandatory_trigrams(pattern, expected):
    assert trigram_query(pattern) == expected
