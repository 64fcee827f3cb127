"""Dependency graphs of production lines: reachability, order, centrality, risk.

A line's links form a small directed graph (a chain with skip links, now and
then a cycle).  Everything is derived from one path table
``(line_id, s, t, d, sigma)``: the shortest distance from s to t and the number
of shortest paths, built breadth-first one hop per iteration with joins on
(line_id, node).  Each iteration is checkpointed to cut lineage and the loop
ends when no new pair appears, after at most the largest line's size steps.
The table grows with the square of a line's size, which suits many small
lines; all work stays partitioned by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import ratio
from linewise.functions.ordering import in_order, over_maximum

# Composite criticality weights: structural risk, Weibull unreliability, alarm breaches.
CRITICALITY_WEIGHTS = {"structural": 0.40, "unreliability": 0.35, "breach": 0.25}
# Structural risk weights: betweenness, reach, exposure.
STRUCTURAL_WEIGHTS = {"betweenness": 0.5, "reach": 0.3, "exposure": 0.2}


def distinct_edges(links: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """One row per (line_id, src, dst), self-links dropped; r is the mean correlation of repeats.

    With ``assets``, a link's line is the line both its ends belong to in the
    register, so a link repeated under another line id counts once and a
    link between lines or to an unknown asset is left out.
    """
    l = links.filter(F.col("src") != F.col("dst"))
    if assets is not None:
        a = assets.select("component_id", "line_id")
        l = (l.drop("line_id")
             .join(a.select(F.col("component_id").alias("src"), "line_id"), "src")
             .join(a.select(F.col("component_id").alias("dst"), F.col("line_id").alias("_dst_line")), "dst")
             .filter(F.col("line_id") == F.col("_dst_line")))
    return l.groupBy("line_id", "src", "dst").agg(F.avg("correlation_r").alias("r"))


def _line_sizes(assets: DataFrame) -> DataFrame:
    return assets.groupBy("line_id").agg(F.count("*").alias("n_nodes"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Breadth-first path table: (line_id, s, t, d, sigma) for every t reachable from s != t."""
    e = edges.select("line_id", F.col("src").alias("_u"), F.col("dst").alias("t"))
    known = edges.select("line_id", F.col("src").alias("s"), F.col("dst").alias("t"),
                         F.lit(1).alias("d"), F.lit(1).cast("bigint").alias("sigma")).checkpoint()
    frontier = known
    step = 1
    while True:
        ext = frontier.select("line_id", "s", F.col("t").alias("_u"), "sigma").join(e, ["line_id", "_u"])
        ext = ext.filter(F.col("s") != F.col("t")).groupBy("line_id", "s", "t").agg(
            F.sum("sigma").alias("sigma"))
        new = ext.join(known.select("line_id", "s", "t"), ["line_id", "s", "t"], "left_anti").select(
            "line_id", "s", "t", F.lit(step + 1).alias("d"), "sigma").checkpoint()
        if new.isEmpty():
            return known
        known = known.unionByName(new).checkpoint()
        frontier = new
        step += 1


def cycle_nodes(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes that lie on a directed cycle: some t reachable from v links back to v."""
    back = paths.select("line_id", F.col("s").alias("node"), F.col("t").alias("src")).join(
        edges.select("line_id", "src", F.col("dst").alias("node")), ["line_id", "src", "node"], "left_semi")
    return back.select("line_id", "node").distinct()


def _sorted_by_position(df: DataFrame, key: str, member: str, assets: DataFrame, out: str) -> DataFrame:
    pos = assets.select(F.col("component_id").alias(member), F.col("position_in_chain").alias("_pos"))
    j = df.join(pos, member, "left")
    return j.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_pos", member))).alias("_l")).select(
        key, F.transform("_l", lambda x: x[member]).alias(out))


def reachability(assets: DataFrame, paths: DataFrame) -> DataFrame:
    """Descendants and ancestors of each asset (by chain position, then id), reach, exposure, centrality."""
    a = assets.select("component_id", "line_id")
    down = _sorted_by_position(paths.select(F.col("s").alias("component_id"), F.col("t").alias("_m")),
                               "component_id", "_m", assets, "descendants")
    up = _sorted_by_position(paths.select(F.col("t").alias("component_id"), F.col("s").alias("_m")),
                             "component_id", "_m", assets, "ancestors")
    empty = F.array().cast("array<bigint>")
    j = a.join(down, "component_id", "left").join(up, "component_id", "left").join(_line_sizes(assets), "line_id")
    j = j.withColumns({"descendants": F.coalesce("descendants", empty), "ancestors": F.coalesce("ancestors", empty)})
    reach, exposure = F.size("descendants"), F.size("ancestors")
    return j.select("component_id", "line_id", "descendants", "ancestors", reach.alias("reach"),
                    exposure.alias("exposure"),
                    F.when(F.col("n_nodes") > 1, (reach + exposure) / (F.col("n_nodes") - 1)).alias("centrality"))


def _without_closing_links(assets: DataFrame, edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Links but for those that close a cycle: they lead back up the chain, to an asset from which they can be reached."""
    place = F.struct("position_in_chain", "component_id")
    ends = (edges.join(assets.select(F.col("component_id").alias("src"), place.alias("_from")), "src")
            .join(assets.select(F.col("component_id").alias("dst"), place.alias("_to")), "dst"))
    closing = ends.filter(F.col("_to") <= F.col("_from")).join(
        paths.select("line_id", F.col("s").alias("dst"), F.col("t").alias("src")), ["line_id", "src", "dst"], "left_semi")
    return edges.join(closing.select("line_id", "src", "dst"), ["line_id", "src", "dst"], "left_anti")


def longest_levels(assets: DataFrame, edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Longest number of links from any source to each asset, ignoring links that close a cycle.

    Iterative relaxation: level(v) = max(level(u) + 1) over links u -> v, at
    most one step per node of the longest line.
    """
    nodes = assets.select("component_id", "line_id")
    e = _without_closing_links(assets, edges, paths).select(
        "line_id", F.col("src").alias("component_id"), F.col("dst").alias("_v"))
    e = e.join(nodes.select("line_id", F.col("component_id").alias("_v")), ["line_id", "_v"], "left_semi").checkpoint()
    levels = nodes.withColumn("level", F.lit(0)).checkpoint()
    while True:
        cand = levels.join(e, ["line_id", "component_id"]).select(
            "line_id", F.col("_v").alias("component_id"), (F.col("level") + 1).alias("level"))
        nxt = levels.unionByName(cand).groupBy("line_id", "component_id").agg(F.max("level").alias("level"))
        nxt = nxt.checkpoint()
        changed = nxt.join(levels.withColumnRenamed("level", "_old"), ["line_id", "component_id"]).filter(
            F.col("level") > F.col("_old"))
        if changed.isEmpty():
            return levels
        levels = nxt


def topology_order(assets: DataFrame, edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Assets in dependency order per line, with sorted direct upstream and downstream neighbours.

    An asset on a cycle has no level; one behind a cycle counts the links through it.
    """
    on_cycle = cycle_nodes(edges, paths).withColumnRenamed("node", "component_id")
    levels = longest_levels(assets, edges, paths).join(on_cycle, ["line_id", "component_id"], "left_anti")
    a = assets.select("component_id", "line_id", "position_in_chain").join(
        levels.select("component_id", "level"), "component_id", "left")
    order = Window.partitionBy("line_id").orderBy(F.col("level").asc_nulls_last(), "position_in_chain",
                                                  "component_id")
    downstream = edges.groupBy(F.col("src").alias("component_id")).agg(
        F.sort_array(F.collect_set("dst")).alias("downstream"))
    upstream = edges.groupBy(F.col("dst").alias("component_id")).agg(
        F.sort_array(F.collect_set("src")).alias("upstream"))
    empty = F.array().cast("array<bigint>")
    j = a.join(upstream, "component_id", "left").join(downstream, "component_id", "left")
    return j.select("component_id", "line_id", F.col("level").cast("int"),
                    F.rank().over(order).cast("int").alias("order_in_line"),
                    F.coalesce("upstream", empty).alias("upstream"), F.coalesce("downstream", empty).alias("downstream"))


def degree_centrality(assets: DataFrame, edges: DataFrame) -> DataFrame:
    """In and out degree per asset, normalised by N - 1, and mean correlation of adjacent links."""
    ends = edges.select(F.col("dst").alias("component_id"), F.lit(1).alias("_in"), F.lit(0).alias("_out"), "r") \
        .unionByName(edges.select(F.col("src").alias("component_id"), F.lit(0).alias("_in"), F.lit(1).alias("_out"),
                                  "r"))
    g = ends.groupBy("component_id").agg(F.sum("_in").alias("in_degree"), F.sum("_out").alias("out_degree"),
                                         F.avg("r").alias("mean_weight"))
    j = assets.select("component_id", "line_id").join(_line_sizes(assets), "line_id").join(g, "component_id", "left")
    n1 = F.col("n_nodes") - 1
    ind, outd = F.coalesce("in_degree", F.lit(0)).cast("int"), F.coalesce("out_degree", F.lit(0)).cast("int")
    return j.select("component_id", ind.alias("in_degree"), outd.alias("out_degree"),
                    F.when(n1 > 0, ind / n1).alias("in_centrality"), F.when(n1 > 0, outd / n1).alias("out_centrality"),
                    F.coalesce("mean_weight", F.lit(0.0)).alias("mean_weight"))


def betweenness(assets: DataFrame, paths: DataFrame) -> DataFrame:
    """Directed betweenness: sum of sigma(s,v) sigma(v,t) / sigma(s,t) over pairs whose shortest path runs through v."""
    p1 = paths.select("line_id", "s", F.col("t").alias("v"), F.col("d").alias("d1"), F.col("sigma").alias("g1"))
    p2 = paths.select("line_id", F.col("s").alias("v"), "t", F.col("d").alias("d2"), F.col("sigma").alias("g2"))
    st = paths.select("line_id", "s", "t", F.col("d").alias("d"), F.col("sigma").alias("g"))
    via = p1.join(p2, ["line_id", "v"]).filter(F.col("s") != F.col("t")).join(st, ["line_id", "s", "t"]).filter(
        F.col("d1") + F.col("d2") == F.col("d"))
    b = via.groupBy(F.col("v").alias("component_id")).agg(F.sum(F.col("g1") * F.col("g2") / F.col("g")).alias("_b"))
    j = assets.select("component_id", "line_id").join(_line_sizes(assets), "line_id").join(b, "component_id", "left")
    n = F.col("n_nodes")
    return j.select("component_id", F.when(n < 3, 0.0).otherwise(
        F.coalesce("_b", F.lit(0.0)) / ((n - 1) * (n - 2))).alias("betweenness"))


def structural_risk(between: DataFrame, reach: DataFrame, assets: DataFrame, scope=()) -> DataFrame:
    """0.5 betweenness + 0.3 reach + 0.2 exposure, each over its maximum in the scope; ranked."""
    j = between.join(reach.select("component_id", "reach", "exposure"), "component_id")
    if scope:
        j = j.join(assets.select("component_id", *scope), "component_id")
    j = over_maximum(j, {f"_{name}": name for name in STRUCTURAL_WEIGHTS}, scope)
    score = sum(weight * F.col(f"_{name}") for name, weight in STRUCTURAL_WEIGHTS.items())
    j = in_order(j.withColumn("score", score), -F.col("score"), scope, ties=["component_id"])
    return j.select("component_id", "betweenness", "reach", "exposure", "score", F.col("_row").cast("int").alias("risk_rank"))


def simple_path_lengths(edges: DataFrame, lines: DataFrame) -> DataFrame:
    """Most links on a simple path per line, by extending simple paths one link at a time.

    Only the given ``lines`` (those with a cycle) are walked; on an acyclic
    line the longest path is the largest level.  Paths carry their visited
    nodes, so the walk ends after at most the line's size steps.
    """
    e = edges.join(lines, "line_id", "left_semi").select("line_id", F.col("src").alias("_end"),
                                                           F.col("dst").alias("_next"))
    paths = e.select("line_id", F.col("_next").alias("_end"), F.array("_end", "_next").alias("_seen"),
                     F.lit(1).alias("_len")).checkpoint()
    best = paths.groupBy("line_id").agg(F.max("_len").alias("longest"))
    while True:
        ext = paths.join(e, ["line_id", "_end"]).filter(~F.array_contains("_seen", F.col("_next"))).select(
            "line_id", F.col("_next").alias("_end"), F.concat("_seen", F.array("_next")).alias("_seen"),
            (F.col("_len") + 1).alias("_len")).checkpoint()
        if ext.isEmpty():
            return best
        best = best.unionByName(ext.groupBy("line_id").agg(F.max("_len").alias("longest"))).groupBy(
            "line_id").agg(F.max("longest").alias("longest"))
        paths = ext


def graph_summary(assets: DataFrame, edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Per line: size, links, acyclicity, density, longest simple path and link tiers."""
    cyc = cycle_nodes(edges, paths)
    cyclic_lines = cyc.select("line_id").distinct()
    levels = longest_levels(assets, edges, paths)
    acyclic_longest = levels.groupBy("line_id").agg(F.max("level").alias("_lvl"))
    cyclic_longest = simple_path_lengths(edges, cyclic_lines)
    links = edges.groupBy("line_id").agg(
        F.count("*").alias("links"), F.count_if(F.col("r") >= 0.99).alias("critical_links"),
        F.count_if((F.col("r") >= 0.95) & (F.col("r") < 0.99)).alias("high_links"))
    j = (_line_sizes(assets).join(links, "line_id", "left")
         .join(cyclic_lines.withColumn("_cyclic", F.lit(True)), "line_id", "left")
         .join(acyclic_longest, "line_id", "left").join(cyclic_longest, "line_id", "left"))
    n = F.col("n_nodes")
    nlinks = F.coalesce("links", F.lit(0)).cast("bigint")
    return j.select("line_id", n.cast("bigint").alias("nodes"), nlinks.alias("links"),
                    F.col("_cyclic").isNull().alias("acyclic"),
                    F.when(n > 1, nlinks / (n * (n - 1))).alias("density"),
                    F.coalesce(F.when(F.col("_cyclic"), F.col("longest")), F.col("_lvl"), F.lit(0)).cast("int")
                    .alias("longest_path"),
                    F.coalesce("critical_links", F.lit(0)).cast("bigint").alias("critical_links"),
                    F.coalesce("high_links", F.lit(0)).cast("bigint").alias("high_links"))


def criticality_index(structural: DataFrame, snapshot: DataFrame, breach: DataFrame, assets: DataFrame,
                      weights: dict | None = None) -> DataFrame:
    """Weighted structural risk, unreliability and breach rate, each over its fleet maximum; tiered and ranked.

    ``weights`` maps structural, unreliability and breach to weights summing to 1.
    """
    w = dict(CRITICALITY_WEIGHTS if weights is None else weights)
    if set(w) != set(CRITICALITY_WEIGHTS):
        raise ValueError(f"criticality weights must name {sorted(CRITICALITY_WEIGHTS)}")
    if abs(sum(w.values()) - 1.0) > 1e-9:
        raise ValueError(f"criticality weights must sum to 1, got {sum(w.values())}")
    j = (assets.select("component_id")
         .join(structural.select("component_id", F.col("score").alias("_s")), "component_id", "left")
         .join(snapshot.select("component_id", F.col("unreliability").alias("_u")), "component_id", "left")
         .join(breach.select("component_id", F.col("breach_rate").alias("_b")), "component_id", "left")
         .fillna(0.0, subset=["_s", "_u", "_b"]))
    parts = {"structural": "_s", "unreliability": "_u", "breach": "_b"}
    j = over_maximum(j, parts).withColumns({name: w[name] * F.col(name) for name in parts})
    j = j.withColumn("index", F.col("structural") + F.col("unreliability") + F.col("breach"))
    tier = (F.when(F.col("index") >= 0.75, "Critical").when(F.col("index") >= 0.50, "High")
            .when(F.col("index") >= 0.25, "Moderate").otherwise("Low"))
    j = in_order(j, -F.col("index"), ties=["component_id"])
    return j.select("component_id", "structural", "unreliability", "breach", "index", F.col("_row").cast("int").alias("crit_rank"),
                    tier.alias("tier"))


def risk_profile(criticality: DataFrame, mean_health: DataFrame) -> DataFrame:
    """Each asset's four criticality scores beside fleet means, dense rank, tier and health-weighted index."""
    c = criticality.join(mean_health, "component_id", "left")
    c = c.withColumn("health_criticality", F.col("index") * (100 - F.col("mean_health")) / 100)
    long = c.unpivot(["component_id", "tier", "health_criticality"],
                     ["structural", "unreliability", "breach", "index"], "score", "value")
    means = long.groupBy("score").agg(F.avg("value").alias("fleet_mean"))
    long = in_order(long, -F.col("value"), ["score"]).join(means, "score")
    return long.select("component_id", "score", "value", "fleet_mean", F.col("_dense").cast("int").alias("dense_rank"),
                       F.col("tier").alias("worst_tier"), "health_criticality")


def at_risk_components(criticality: DataFrame, mean_health: DataFrame) -> DataFrame:
    """Number of assets with criticality index at least 0.50 and mean health below 75."""
    j = criticality.join(mean_health, "component_id")
    return j.agg(F.count_if((F.col("index") >= 0.50) & (F.col("mean_health") < 75)).cast("bigint").alias("at_risk"))
