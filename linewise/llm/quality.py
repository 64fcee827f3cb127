"""Quality of texts by weak supervision: rules vote, and their accuracies are estimated from how they agree.

No rule decides alone.  Each votes for or against a text or abstains, and
expectation-maximisation over all texts that they judge estimates how often each is right.  The
posterior probability of quality weighs the votes accordingly.  Each kind of fault is
seen by several rules from different sides, so rules can confirm or outvote each
other: a table's bars look like symbol noise to one rule, but not to those that look
for symbols in a row or stuck to words.

Everything runs as DataFrame expressions.  The estimation needs only how many texts
have each combination of votes, of which there are at most 3 ** len(RULES).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved

SPACE = " \t\n\x0b\f\r"
WORDS = r"[\x20\x09-\x0D]+"

#: For each rule the measure, and where a text is judged good and bad by it; between them the rule abstains.
RULES = {
    "symbols": ("n_symbols / n_words", "<= 0.02", ">= 0.1"),
    "symbol_runs": ("n_symbol_runs / n_words", "<= 0.01", ">= 0.05"),
    "stuck_symbols": ("n_stuck_symbols / n_words", "<= 0.01", ">= 0.05"),
    "word_length": ("word_chars / n_words", "between 3.0 and 9.0", "not between 2.5 and 12.0"),
    "repetition": ("n_repeat_words / n_words", "<= 0.1", ">= 0.3"),
    "duplicate_lines": ("n_dup_lines / n_lines", "<= 0.1", ">= 0.3"),
    "capitals": ("n_capitals / greatest(n_letters, 1)", "<= 0.1", ">= 0.4"),
    "shouting": ("n_marks / n_words", "<= 0.05", ">= 0.3"),
    "length": ("n_words", ">= 100", "< 20"),
}


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return {
        "_words": F.when(F.btrim(text, F.lit(SPACE)) == "", F.array().cast("array<string>")).otherwise(
            F.split(F.btrim(text, F.lit(SPACE)), WORDS)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
        "n_symbols": count(r"[#*$%&|<>]"),
        "n_symbol_runs": count(r"[#*$%&|<>]{2,}"),
        "n_stuck_symbols": count(r"(?<=[^\x00-\x40])[#*$%&|<>]"),
        "n_capitals": count("[A-Z]"),
        "n_letters": count("[A-Za-z]"),
        "n_marks": count("[!?]"),
    }


def repeated_words(windows: Column) -> Column:
    """Words inside windows of three that occur at least twice, given the hashes of all windows in order.

    Sorting the hashes puts equal windows side by side; only texts with some repeat are sorted.
    """
    places = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(0), F.size(windows) - 1).alias("k")))
    pairs = F.arrays_zip(F.slice(places, 1, F.size(places) - 1).alias("a"),
                         F.slice(places, 2, F.size(places) - 1).alias("b"))
    repeats = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
    starts = F.flatten(F.transform(repeats, lambda p: F.array(p["a"]["k"], p["b"]["k"])))
    covered = F.array_distinct(F.flatten(F.transform(starts, lambda k: F.array(k, k + 1, k + 2))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.size(covered)).otherwise(0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text of ``docs`` (doc_id, text)."""
    measured = docs.select("doc_id", *[c.alias(n) for n, c in text_measures(F.col("text").cast("string")).items()])
    words = F.col("_words")
    triples = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"),
                           F.slice(words, 3, F.greatest(F.size(words), F.lit(1))).alias("c"))
    windows = F.when(F.size(words) >= 3, F.transform(
        F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda t: F.xxhash64(t["a"], t["b"], t["c"]))).otherwise(F.array().cast("array<bigint>"))
    measured = measured.withColumn("_windows", windows)
    return measured.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_windows") > 1, repeated_words(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"), "n_symbol_runs", "n_stuck_symbols", "n_capitals", "n_letters",
        "n_marks")


def votes() -> dict[str, Column]:
    """1 for, -1 against, 0 abstains; all abstain on a text without words."""
    return {f"vote_{name}": F.expr(
        f"case when n_words = 0 then 0 when {value} {good} then 1 when {value} {bad} then -1 else 0 end").cast("int")
        for name, (value, good, bad) in RULES.items()}


def rule_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good text before any vote, and what each vote of each rule adds.

    ``patterns`` are combinations of votes with their number of texts.  The estimate
    starts from texts that no rule objects to as good and those that several object to
    as bad; a single objection is left open, and how the rule behaves elsewhere decides
    about it.  Votes are taken as independent given the quality.
    """
    rules = len(patterns[0][0]) if patterns else 0
    good = [(0.95, 0.5, 0.05)[min(votes.count(-1), 2)] for votes, _ in patterns]
    prior, added = 0.0, [dict.fromkeys((-1, 0, 1), 0.0) for _ in range(rules)]
    for _ in range(rounds if patterns else 0):
        total = [1.0 + sum(n * g for (_, n), g in zip(patterns, good)),
                 1.0 + sum(n * (1 - g) for (_, n), g in zip(patterns, good))]
        prior = math.log(total[0] / total[1])
        for rule in range(rules):
            for vote in (-1, 1):
                yes = 1.0 + sum(n * g for (v, n), g in zip(patterns, good) if v[rule] == vote)
                no = 1.0 + sum(n * (1 - g) for (v, n), g in zip(patterns, good) if v[rule] == vote)
                added[rule][vote] = math.log(yes / (total[0] + 2)) - math.log(no / (total[1] + 2))
            # a rule may turn out useless, but a vote for a text never counts against it
            added[rule][1], added[rule][-1] = max(0.0, added[rule][1]), min(0.0, added[rule][-1])
        before, good = good, [1 / (1 + math.exp(-max(-30.0, min(30.0, prior + sum(a[v] for a, v in zip(added, votes))))))
                              for votes, _ in patterns]
        if max(abs(a - b) for a, b in zip(before, good)) < 1e-6:
            break
    return prior, added


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes, posterior quality and verdict of each text of ``docs`` (doc_id, text).

    base_failed marks texts of fewer than 50 words or with more than half their
    words in repeated windows of three; they are never kept.  Others are kept if
    their posterior is at least ``least``.  A null text is empty and fails; rows that
    repeat a doc_id are judged one by one; other columns are ignored.
    """
    measured = saved(measure_texts(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = measured.withColumns(votes()).withColumn("base_failed", failed)
    names = [f"vote_{name}" for name in RULES]
    # the votes only decide about the other texts; at most 3 ** len(RULES) rows
    counts = voted.filter("not base_failed").groupBy(*names).count().collect()
    prior, added = rule_weights([(tuple(r[:-1]), r[-1]) for r in sorted(counts)])
    odds = F.lit(prior)
    for name, weight in zip(names, added):
        odds += F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(weight[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))
