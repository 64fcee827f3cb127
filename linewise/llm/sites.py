"""Filtering of web pages by rules on their URLs, and by the company their hosts keep.

Rules decide about the URLs that they fit.  For all other pages the host's place in the
link graph decides.  Trust starts at the hosts of allowed pages and follows links, since
a good site links to good ones.  Distrust starts at the hosts of blocked pages and goes
against the links, since a site that links to bad ones is no better.  Both are personalised
PageRanks over the edges between hosts, computed as joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host of a link to another site: what follows // in the value of href.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: Share of a host's rank that it passes on, and how often. After that, less than 2% is still on its way.
DAMPING, STEPS = 0.7, 12


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block each page of ``pages`` (page_id, url, html).

    ``rules`` maps a host and the beginning of a path, such as ``example.com/shop/``, to
    ``allow`` or ``block``.  A rule fits its host and all subdomains; the longest that fits
    decides.  The list becomes one expression, so it suits some hundred rules.

    One row per input row: page_id, host, path, rule (null if none fits), trust and distrust
    of the host (its share of all trust and distrust in the graph) and verdict.  Pages without a rule are
    blocked if their host has a greater share of the distrust than of the trust.  So a host
    that no seed reaches is allowed, and so are pages without a host.  A null html has no links.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    links = F.array_distinct(F.regexp_extract_all(F.coalesce(F.col("html").cast("string"), F.lit("")), F.lit(LINK), F.lit(1)))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), links.alias("links"))
    rule = longest_rule(F.col("host"), F.col("path"), list(rules))
    judged = judged.withColumn("rule", rule)
    verdict = F.lit(None).cast("string")
    for text, decision in rules.items():
        verdict = F.when(F.col("rule") == text, decision).otherwise(verdict)
    judged = saved(judged.withColumn("ruled", verdict))

    ranks = host_ranks(host_edges(judged), judged.filter("ruled is not null").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad")))
    share = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    judged = judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", "ruled", share("trust"), share("distrust"))
    decided = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("ruled", decided)).drop("ruled")


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null; of equally long ones the first by alphabet."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        site, _, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{site}")) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges between hosts (source, target, weight), from ``pages`` (host, links).

    The weight of a link is the number of pages that have it.  A host and the domain above it
    belong together and count as linked once each way, up to names of two parts.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode("links").alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target"))
    parts = F.split("host", r"\.")
    above = F.filter(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.slice(parts, k, F.size(parts))),
                     lambda name: F.size(name) >= 2)
    names = F.transform(above, lambda name: F.array_join(name, "."))
    hosts = pages.select("host").union(linked.select("target")).filter("host != ''").distinct()
    kin = hosts.select(F.explode(F.arrays_zip(
        F.slice(names, F.lit(1), F.greatest(F.size(names) - 1, F.lit(0))).alias("below"),
        F.slice(names, F.lit(2), F.size(names)).alias("above"))).alias("kin")).select("kin.*").distinct()
    both = kin.select(F.explode(F.array(F.struct(F.col("below").alias("source"), F.col("above").alias("target")),
                                        F.struct(F.col("above").alias("source"), F.col("below").alias("target")))).alias("e"))
    return linked.union(both.select("e.*")).filter("source != target and source != ''").groupBy("source", "target").agg(
        F.count("*").alias("weight"))


def host_ranks(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Trust and distrust of each host that any reaches, from ``seeds`` (host, good, bad).

    Each step passes a share of a host's trust along its edges by weight, and of its
    distrust against them, and the seeds get their own share anew.  Each of the two sums
    to at most 1.
    """
    edges = saved(edges)
    total = lambda by: edges.groupBy(by).agg(F.sum("weight").alias("total"))
    along = edges.join(total("source"), "source").select(
        "source", "target", (F.col("weight") / F.col("total")).alias("trust_share"), F.lit(0.0).alias("distrust_share"))
    against = edges.join(total("target"), "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"), F.lit(0.0), F.col("weight") / F.col("total"))
    flows = saved(along.union(against).groupBy("source", "target").agg(
        F.sum("trust_share").alias("trust_share"), F.sum("distrust_share").alias("distrust_share")))

    all_seeds = seeds.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    part = lambda c, all_c: F.coalesce(F.try_divide(F.col(c), F.col(all_c)), F.lit(0.0))
    start = saved(seeds.crossJoin(F.broadcast(all_seeds)).select(  # one row
        "host", part("good", "all_good").alias("trust"), part("bad", "all_bad").alias("distrust")))
    ranks = start
    for step in range(steps):
        passed = flows.join(ranks.withColumnRenamed("host", "source"), "source").select(
            F.col("target").alias("host"), (damping * F.col("trust") * F.col("trust_share")).alias("trust"),
            (damping * F.col("distrust") * F.col("distrust_share")).alias("distrust"))
        kept = start.select("host", ((1 - damping) * F.col("trust")).alias("trust"),
                            ((1 - damping) * F.col("distrust")).alias("distrust"))
        ranks = passed.union(kept).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % 4 == 3:  # a lost executor costs a few steps at most
            ranks = saved(ranks)
    return ranks
