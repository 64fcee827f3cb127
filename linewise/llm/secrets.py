"""Secrets in texts: a trigram index narrows down where each pattern can match.

From each rule's pattern follow sets of trigrams of which one must be whole in any
text that matches.  An inverted index holds those trigrams' postings; their
intersection gives the rule's candidates, and only these are searched with the
pattern.  A rule without mandatory trigrams searches every text.

Index, query and search are DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every leftmost match of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Strings that one part of a pattern may stand for before it counts as open.
SPELLINGS = 64


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-case trigrams, one of which is whole in every match; empty if there are none."""
    best: list[str] = []
    run = [""]
    for part in [*_parser.parse(pattern), None]:
        spelled = _spellings([part]) if part else None
        if spelled and len(run) * len(spelled) <= SPELLINGS:
            run = [a + b for a, b in product(run, spelled)]
            continue
        if min(map(len, run)) >= max(3, min(map(len, best), default=0)):
            best = run
        run = spelled or [""]
    sets = {frozenset(s.lower()[k:k + 3] for k in range(len(s) - 2)) for s in best}
    return sorted(sorted(s) for s in sets if not any(other < s for other in sets))


def _spellings(parts) -> list[str] | None:
    """All strings that ``parts`` of a parsed pattern match, or None if they are many."""
    out = [""]
    for kind, value in parts:
        if kind is sre.LITERAL:
            spelled = [chr(value)]
        elif kind is sre.SUBPATTERN:
            spelled = _spellings(value[-1])
        elif kind is sre.BRANCH:
            branches = [_spellings(branch) for branch in value[1]]
            spelled = None if None in branches else [s for branch in branches for s in branch]
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            spelled = [chr(c) for _, c in value]
        elif kind is sre.MAX_REPEAT and value[:2] == (0, 1):
            spelled = _spellings(value[2])
            spelled = spelled and ["", *spelled]
        else:
            spelled = None
        if spelled is None or len(out) * len(spelled) > SPELLINGS:
            return None
        out = [a + b for a, b in product(out, spelled)]
    return out


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``trigrams`` over ``texts`` (key, text): a row per trigram and text that has it."""
    lower = F.lower("text")
    present = F.array_compact(F.array(*[F.when(F.contains(F.col("_lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return texts.withColumn("_lower", lower).select("key", F.explode(present).alias("trigram"))


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches of a rule as structs of start and end in characters.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))
    span = "struct<start:int,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done, match):
        begin = done["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        new = F.when(match["value"] >= rule.least, F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(
            F.array().cast(f"array<{span}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], new).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step)["spans"]).otherwise(
        F.array().cast(f"array<{span}>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and secrets of each text of ``docs`` (doc_id, text).

    secrets is an array of (start, rank, end, kind) in the order of start, then of the
    rules; places are in characters, ends exclusive.  Matches of one rule do not
    overlap, those of different rules may.  A null text has none; rows that repeat
    a doc_id are searched one by one; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for one in query for t in one})
    if trigrams:
        postings = saved(trigram_postings(texts, trigrams))
        lists = postings.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))  # len(trigrams) at most
        texts = texts.join(lists.filter(_any_of(
            [_matches(query) for query in queries.values() if query])), "key", "left")
    found = []
    for rank, rule in enumerate(rules):
        candidate = F.coalesce(_matches(queries[rule.kind]), F.lit(False)) if queries[rule.kind] else F.lit(True)
        own = F.when(candidate, spans(F.col("text"), rule)).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        found.append(F.transform(own, _named(rank, rule.kind)))
    return texts.select("doc_id", F.sort_array(F.concat(*found)).alias("secrets"))


def _named(rank: int, kind: str):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                              F.lit(kind).alias("kind"))


def _matches(query: list[list[str]]) -> Column:
    """True where the postings of all trigrams of some set meet."""
    return _any_of([F.size(F.array_intersect("trigrams", F.array(*map(F.lit, one)))) == len(one) for one in query])


def _any_of(conditions: list[Column]) -> Column:
    out = conditions[0]
    for one in conditions[1:]:
        out |= one
    return out


def as_text(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
