"""URL rules and host ranks against plain Python, on made-up pages."""

import random

import pytest

from linewise.llm import sites

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://www.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/"),
    ("https://m.example.com/en/a/", "m.example.com", "/en/a/", "example.com/en/"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/"),
    ("ftp://example.com", "example.com", "", None),
    ("x://net/es/?q=http://a.com/", "net", "/es/", "net/es/"),
    ("//example.com/en/", "", "", None),
    ("a\nb://É.net/es/#", "É.net", "/es/", "net/es/"),
    ("http://host?x=://b.com/", "host", "", None),
    ("", "", "", None),
    (None, "", "", None),
])
def test_rules(spark, url, host, path, rule):
    rows = spark.createDataFrame([(url,)], "url string")
    got_host, got_path = sites.host_and_path(rows.url)
    row = rows.select(got_host.alias("host"), got_path.alias("path")).withColumn(
        "rule", sites.longest_rule(sites.F.col("host"), sites.F.col("path"), list(RULES))).first()
    assert tuple(row) == (host, path, rule)


def plain_ranks(edges, seeds, damping, steps):
    weight = {}
    for a, b in edges:
        weight[a, b] = weight.get((a, b), 0) + 1
    out = {}
    for kind, flows in enumerate([weight, {(b, a): w for (a, b), w in weight.items()}]):
        total = sum(s[kind] for s in seeds.values())
        start = {h: s[kind] / total for h, s in seeds.items()}
        ranks = start
        for _ in range(steps):
            new = {h: (1 - damping) * x for h, x in start.items()}
            for (a, b), w in flows.items():
                new[b] = new.get(b, 0) + damping * ranks.get(a, 0) * w / sum(v for (x, _), v in flows.items() if x == a)
            ranks = new
        for h, x in ranks.items():
            out.setdefault(h, [0, 0])[kind] = x
    return out


def test_ranks_equal_a_plain_computation(spark):
    rnd = random.Random(1)
    hosts = [f"h{k}" for k in range(12)]
    pairs = [(rnd.choice(hosts), rnd.choice(hosts)) for _ in range(60)]
    pairs = [(a, b) for a, b in pairs if a != b]
    seeds = {"h0": (3, 0), "h1": (1, 2), "h2": (0, 5)}
    edges = spark.createDataFrame(pairs, "source string, target string").groupBy("source", "target").agg(
        sites.F.count("*").alias("weight"))
    table = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, good long, bad long")
    got = {r.host: (r.trust, r.distrust) for r in sites.host_ranks(edges, table, steps=5).collect()}
    want = plain_ranks(pairs, seeds, sites.DAMPING, 5)
    assert {h for h, x in got.items() if sum(x)} == {h for h, x in want.items() if sum(x)}
    for host, ranks in got.items():
        assert ranks == pytest.approx(want.get(host, (0, 0)), abs=1e-12)


def test_links_decide_where_no_rule_does(spark):
    link = '<a class=x HREF = "{}">there</a>'
    pages = [
        (1, "http://good.com/a", link.format("https://friend.org/x"), 0.5),
        (2, "http://friend.org/", "<a href='/local'>", 0.5),
        (3, "http://bad.net/es/1", None, 0.5),
        (4, "http://farm.org/1", link.format("//bad.net/es/1") * 3, 0.5),
        (4, "http://farm.org/2", link.format("//bad.net/es/1") + link.format("http://good.com"), None),
        (5, "http://unknown.org/", "", 0.5),
        (6, "http://shop.farm.org/", "", 0.5),
        (None, None, None, None),
    ]
    found = sites.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string, trust double"), RULES)
    verdicts = sorted((r.page_id or 0, r.verdict, r.rule) for r in found.collect())
    assert verdicts == [(0, "allow", None), (1, "allow", "com/"), (2, "allow", None), (3, "block", "net/es/"),
                        (4, "block", None), (4, "block", None), (5, "allow", None), (6, "block", None)]


def test_kin_hosts_are_linked(spark):
    pages = spark.createDataFrame([("a.b.c.d", []), ("c.d", ["A.b.c.d"]), ("", ["x.y"]), ("d", [])], "host string, links array<string>")
    got = sorted(tuple(r) for r in sites.host_edges(pages).collect())
    assert got == [("a.b.c.d", "b.c.d", 1), ("b.c.d", "a.b.c.d", 1), ("b.c.d", "c.d", 1), ("c.d", "a.b.c.d", 1), ("c.d", "b.c.d", 1)]


def test_no_rows(spark):
    assert sites.judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).collect() == []
