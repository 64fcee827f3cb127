"""Language and toxicity on held-out texts.  All words here are made up for the tests."""

import random

from linewise.llm import langid
from linewise.llm.langid import identify_languages
from linewise.llm.toxicity import score_toxicity

SYLLABLES = {"north": ["sk", "jor", "eld", "vin", "øst"], "south": ["la", "mio", "ra", "che", "ù"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng, lang, rng.randint(8, 80)), lang) for k, lang in enumerate(["north", "south"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame([r for r in rows if r[0] % 3] + [(0, None, "north"), (0, "x", None)], docs.schema)
    found = identify_languages(docs, known).filter("doc_id % 3 = 0").collect()
    assert sum(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 !?", "a"), (4, "zzz qqq www " * 9, "a"), (5, "é", "a")],
                                "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(odd, known).collect()}
    assert all((found[k].lang_pred, found[k].score, found[k].accepted) == ("und", 0, False) for k in (1, 2, 3))
    assert found[4].lang_pred in SYLLABLES and not found[4].accepted and found[5].lang_pred in SYLLABLES
    assert {r.lang_pred for r in identify_languages(odd, known.limit(0)).collect()} == {"und"}
    assert identify_languages(odd.limit(0), known).count() == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(900):
        text, toxic = prose(rng, rng.choice(["north", "south"]), rng.randint(5, 300)).split(), rng.random() < 0.2
        for _ in range(rng.randint(2, 5) * toxic):  # one known word, and one stem with endings that need not repeat
            text.insert(rng.randrange(len(text)), rng.choice(["grumblewort", "snarkpod" + "".join(rng.choices("aeioukl", k=4))]))
        rows.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1), (1, None), (5000, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, known).collect()}
    held = [(found[k].predicted, toxic) for k, toxic in labels if k % 4 == 0]
    assert len(found) == 900 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(p for p, t in held if t) >= 0.95 * sum(t for _, t in held)
    assert sum(p for p, t in held if not t) <= 0.02 * len(held)
    odd = docs.limit(3).union(spark.createDataFrame([(1, None), (None, ""), (7, "!")], docs.schema))
    assert all(r.score is not None and r.predicted == 0 for r in score_toxicity(odd, known.limit(0)).collect())
    assert score_toxicity(docs.limit(0), known).count() == 0


def test_a_fixed_phrase_of_ordinary_words_can_be_toxic(spark):
    # made-up texts: all words are common, only their order in the phrase marks the toxic ones
    rng = random.Random(8)
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    rows = []
    for k in range(1500):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(30, 300))], rng.random() < 0.2
        for _ in range(1 + len(text) // 100 if toxic else 0):
            at = rng.randrange(len(text))
            text[at:at] = words[10:14]
        rows.append((k, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = docs.filter("doc_id % 4 != 0").select("doc_id", "toxic")
    found = {r.doc_id: r.predicted for r in score_toxicity(docs.select("doc_id", "text"), known).collect()}
    held = [(found[k], toxic) for k, _, toxic in rows if k % 4 == 0]
    assert sum(p for p, t in held if t) >= 0.9 * sum(t for _, t in held)
    assert sum(p for p, t in held if not t) <= 0.02 * len(held)


def test_a_rare_toxic_word_counts_in_a_large_corpus(spark):
    # made-up words; the toxic one stands in 4 of 1,800 long texts and shares its stem with an ordinary one
    filler = " ".join(f"{a}{b}{c}" for a in "bcdfghjklmnprst" for b in "aeiouy" for c in map("".join, zip("kmnprstvwz" * 4, "aeioukmnprst" * 4)))
    texts = spark.range(1800).selectExpr("id doc_id", f"concat('{filler}', if(id < 4, ' snarkpod', ' snarkle')) text")
    asked = spark.createDataFrame([(5000, "snarkpod"), (5001, "snarkle")], texts.schema)
    labels = spark.range(400).selectExpr("id doc_id", "int(id < 4) toxic")
    found = {r.doc_id: r.score for r in score_toxicity(texts.union(asked), labels).filter("doc_id >= 5000").collect()}
    assert found[5000] > 2 * found[5001]


def test_words_that_differ_late_are_told_apart(spark):
    # made-up words; they share their first 8 bytes, and the last two their first 36
    words = [("снарклед", "снаркопод"), ("ab" * 18 + "x", "ab" * 18 + "y")]
    rows = [(k, words[k % 2][k % 10 < 2], int(k % 10 < 2)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.text: r.score for r in score_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).collect()}
    assert all(found[toxic] > 0.5 > found[ordinary] for ordinary, toxic in words)


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    monkeypatch.setattr(langid, "TEXTS_PER_LANGUAGE", 20)
    rng = random.Random(3)
    texts = [prose(rng, "north", 30) for _ in range(10)] + [prose(rng, "south", 30) for _ in range(10)]
    known = spark.createDataFrame([(text, "both") for text in texts for _ in range(20)], "text string, lang string")
    found = identify_languages(spark.createDataFrame([(text,) for text in texts], "text string"), known).collect()
    assert sum(r.accepted for r in found) >= 19
