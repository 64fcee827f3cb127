"""Graph jobs on the given tables against a brute-force computation in plain Python."""

import math
import os
from collections import deque

import pyarrow.parquet as pq
import pytest

from linewise.plans import structure


def _load(folder):
    assets = pq.read_table(os.path.join(folder, "assets.parquet")).to_pylist()
    links = pq.read_table(os.path.join(folder, "asset_links.parquet")).to_pylist()
    line = {a["component_id"]: a["line_id"] for a in assets}
    pos = {a["component_id"]: a["position_in_chain"] for a in assets}
    edges = {(l["src"], l["dst"]) for l in links
             if l["src"] != l["dst"] and l["src"] in line and l["dst"] in line and line[l["src"]] == line[l["dst"]]}
    return line, pos, edges


def _bfs(nodes, adj):
    dist, sigma = {}, {}
    for s in nodes:
        d, sg, q = {s: 0}, {s: 1}, deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in d:
                    d[v], sg[v] = d[u] + 1, 0
                    q.append(v)
                if d[v] == d[u] + 1:
                    sg[v] += sg[u]
        for t in d:
            if t != s:
                dist[(s, t)], sigma[(s, t)] = d[t], sg[t]
    return dist, sigma


def _longest_simple(nodes, adj):
    best = 0
    def walk(u, seen, length):
        nonlocal best
        best = max(best, length)
        for v in adj.get(u, ()):
            if v not in seen:
                walk(v, seen | {v}, length + 1)
    for n in nodes:
        walk(n, {n}, 0)
    return best


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_graph_jobs_match_brute_force(spark, data_root, which):
    folder = os.path.join(data_root, which)
    line, pos, edges = _load(folder)
    adj = {}
    for s, t in sorted(edges):
        adj.setdefault(s, []).append(t)
    dist, sigma = _bfs(list(line), adj)
    size = {}
    for a, l in line.items():
        size[l] = size.get(l, 0) + 1

    between = {r.component_id: r.betweenness for r in structure.betweenness(spark, folder).collect()}
    reach = {r.component_id: r for r in structure.reachability(spark, folder).collect()}
    for v, l in line.items():
        n = size[l]
        total = sum(sigma[(s, v)] * sigma[(v, t)] / sigma[(s, t)] for (s, t), d in dist.items()
                    if v not in (s, t) and (s, v) in dist and (v, t) in dist and dist[(s, v)] + dist[(v, t)] == d)
        assert math.isclose(between[v], 0.0 if n < 3 else total / ((n - 1) * (n - 2)), abs_tol=1e-12)
        down = sorted((t for (s, t) in dist if s == v), key=lambda x: (pos[x], x))
        up = sorted((s for (s, t) in dist if t == v), key=lambda x: (pos[x], x))
        assert reach[v].descendants == down and reach[v].ancestors == up

    on_cycle = {v for v in line if any((v, u) in dist and (u, v) in edges for u in line)}
    level = {v: 0 for v in line if v not in on_cycle}
    for _ in range(len(line)):
        for s, t in edges:
            if s in level and t in level:
                level[t] = max(level[t], level[s] + 1)
    order = {r.component_id: r for r in structure.topology_order(spark, folder).collect()}
    for v in line:
        assert order[v].level == level.get(v)

    summary = {r.line_id: r for r in structure.graph_summary(spark, folder).collect()}
    for l in size:
        members = [v for v in line if line[v] == l]
        sub = {v: [t for t in adj.get(v, ()) if line[t] == l] for v in members}
        assert summary[l].longest_path == _longest_simple(members, sub)
        assert summary[l].acyclic == (not any(v in on_cycle for v in members))
        assert summary[l].links == sum(1 for s, t in edges if line[s] == l)

    risk = {r.component_id: r.score for r in structure.structural_risk(spark, folder).collect()}
    mb = max(between.values())
    mr = max(r.reach for r in reach.values())
    me = max(r.exposure for r in reach.values())
    for v in line:
        want = (0.5 * (between[v] / mb if mb else 0) + 0.3 * (reach[v].reach / mr if mr else 0)
                + 0.2 * (reach[v].exposure / me if me else 0))
        assert math.isclose(risk[v], want, abs_tol=1e-12)


def test_criticality_composes_its_checked_inputs(spark, sf001):
    from linewise.plans import jobs, monitoring
    structural = {r.component_id: r.score for r in structure.structural_risk(spark, sf001).collect()}
    unrel = {r.component_id: r.unreliability for r in jobs.reliability_snapshot(spark, sf001).collect()}
    breach = {r.component_id: r.breach_rate for r in monitoring.breach_rate(spark, sf001).collect()}
    crit = {r.component_id: r for r in structure.criticality_ranking(spark, sf001).collect()}
    ids = sorted(crit)
    s = {i: structural.get(i, 0.0) for i in ids}
    u = {i: unrel.get(i) or 0.0 for i in ids}
    b = {i: breach.get(i, 0.0) for i in ids}
    ms, mu, mb = max(s.values()), max(u.values()), max(b.values())
    index = {}
    for i in ids:
        want = (0.40 * (s[i] / ms if ms else 0), 0.35 * (u[i] / mu if mu else 0), 0.25 * (b[i] / mb if mb else 0))
        got = crit[i]
        assert math.isclose(got.structural, want[0], abs_tol=1e-12)
        assert math.isclose(got.unreliability, want[1], abs_tol=1e-12)
        assert math.isclose(got.breach, want[2], abs_tol=1e-12)
        index[i] = sum(want)
        tier = "Critical" if index[i] >= 0.75 else "High" if index[i] >= 0.5 else "Moderate" if index[i] >= 0.25 else "Low"
        assert got.tier == tier
    ranked = sorted(ids, key=lambda i: (-index[i], i))
    assert [crit[i].crit_rank for i in ranked] == list(range(1, len(ids) + 1))

    health = {r.component_id: r.mean_health for r in monitoring.component_summary(spark, sf001).collect()}
    at_risk = sum(1 for i in ids if index[i] >= 0.5 and health.get(i) is not None and health[i] < 75)
    assert monitoring.at_risk_components(spark, sf001).collect()[0].at_risk == at_risk
    profile = monitoring.risk_profile(spark, sf001).collect()
    assert len(profile) == 4 * len(ids)
    for r in profile:
        if r.score == "index":
            assert math.isclose(r.value, index[r.component_id], abs_tol=1e-12)
            h = health.get(r.component_id)
            want = None if h is None else index[r.component_id] * (100 - h) / 100
            assert (r.health_criticality is None and want is None) or math.isclose(r.health_criticality, want,
                                                                                  abs_tol=1e-12)
