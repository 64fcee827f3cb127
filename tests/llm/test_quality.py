"""Measures against plain Python, and a verdict that follows from the votes."""

import random
import re
from collections import Counter

from linewise.llm.quality import judge_quality, rule_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_equal_python_and_faulty_texts_go(spark):
    rng = random.Random(5)
    plain = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))
    texts = [plain(rng.randint(60, 200)) for _ in range(300)]
    noisy = [" ".join(w + rng.choice(["###", "$$$"]) for w in plain(120).split()) for _ in range(20)]
    loud = [" ".join(w.upper() + "!!" for w in plain(120).split()) for _ in range(20)]
    short = ["".join(rng.choices(["a ", "b ", "\n", "c\t", "é\x0b"], k=rng.randint(0, 40))) for _ in range(300)]
    every = texts + noisy + loud + short + [None, "", " \n\x0c", "a", "a b", "a b c", "x " * 5000, "y" * 5000, "🙂 a b 🙂 a b"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(every)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for k, text in enumerate(every):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text
    kept = [found[k].kept for k in range(len(every))]
    assert all(kept[:300]) and not any(kept[300:340])
    assert judge_quality(docs.limit(0)).count() == 0


def test_a_rule_weighs_by_its_agreement():
    patterns = [((1, 1, 1), 900), ((-1, -1, 1), 60), ((-1, -1, -1), 30), ((0, 0, 0), 10)]
    prior, weights = rule_weights(patterns)
    assert prior > 0 and weights[0][-1] < 0 and weights[0] == weights[1] and weights[2][1] < weights[0][1]
    assert rule_weights([]) == (0.0, [])


def test_accuracies_are_found_from_votes_alone():
    # votes of seven rules, three of them sharp and four dull, on texts whose quality is known here only
    rng = random.Random(6)
    right = [(0.98, 0.9), (0.97, 0.85), (0.98, 0.8), (0.9, 0.4), (0.9, 0.4), (0.85, 0.3), (0.85, 0.3)]
    texts = []
    for _ in range(5000):
        good = rng.random() < 0.85
        texts.append((tuple(0 if rng.random() < 0.1 else (1 if good else -1) if rng.random() < r[not good] else (-1 if good else 1)
                            for r in right), good))
    prior, weights = rule_weights(sorted(Counter(votes for votes, _ in texts).items()))
    judged = [(prior + sum(w[v] for w, v in zip(weights, votes)) >= 0, good) for votes, good in texts]
    assert sum(a == b for a, b in judged) >= 0.97 * len(texts)
    objected = [(kept, good) for (kept, good), (votes, _) in zip(judged, texts) if good and -1 in votes]
    assert sum(kept for kept, _ in objected) >= 0.95 * len(objected)
    assert min(w[-1] for w in weights[3:]) > max(w[-1] for w in weights[:3])  # dull rules weigh less


def test_other_rules_outvote_one_objection(spark):
    # made-up texts: plain ones, ones with symbols stuck to their words, and good ones with a table drawn by bars
    rng = random.Random(7)
    plain = lambda n: ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n)]
    texts = [(" ".join(plain(150)), True) for _ in range(300)]
    texts += [(" ".join(w + rng.choice(["###", "$$$"]) for w in plain(150)), False) for _ in range(30)]
    texts += [(" ".join(plain(150)) + "\n" + " | ".join(plain(40)), True) for _ in range(10)]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert [found[k].kept for k in range(len(texts))] == [good for _, good in texts]
    assert all(found[k].vote_symbols == -1 for k in range(330, 340))
