"""Operators on small inputs built here, checked against brute force or closed forms."""

import datetime as dt
import math
import random
from collections import deque

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linewise.functions.columns import gamma_fn
from linewise.operators import anomaly as an
from linewise.operators import correlation as co
from linewise.operators import graph as gr
from linewise.operators import quality as qa
from linewise.operators import reliability as rel
from linewise.operators import stats as st
from linewise.plans import statistics
from linewise.sources.tables import Plant


def test_gamma_matches_math(spark):
    xs = [1.05, 1.2, 1.5, 2.0, 2.5, 3.3, 6.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(gamma_fn(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert math.isclose(g, math.gamma(x), rel_tol=1e-12)


def test_telemetry_rules_first_broken_rule(spark):
    # made-up raw rows, each breaking one rule (or none)
    rows = [
        (1, "vibration", "2025-11-01 06:00:00", 1.0, 0, 0, 1, None, None, "ok"),
        (1, " vibration ", "2025-11-01 06:00:01", 1.0, 0, 0, 1, None, None, "sensor_type"),
        (1, "Vibration", "2025-11-01 06:00:02", 1.0, 0, 0, 1, None, None, "sensor_type"),
        (1, "vibration", "2025-11-01 06:00:03", float("nan"), 0, 0, 1, None, None, "missing_value"),
        (1, "vibration", "2025-11-01 06:00:04", -0.5, 0, 0, 1, None, None, "negative_value"),
        (1, "vibration", "2025-11-01 06:00:05", 1.0, 2, 0, 1, None, None, "failure_flag"),
        (1, "vibration", "2025-11-01 06:00:06", 1.0, 0, 0, 1, 1.2, None, "r_derated"),
        (1, "vibration", "2025-11-01 06:00:07", 1.0, 0, 0, 1, None, 101.0, "health_score"),
        (1, "vibration", "31/12/2025 08:00", 1.0, 0, 0, 1, None, None, "timestamp"),
        (1, "vibration", "", 1.0, 0, 0, 1, None, None, "timestamp"),
        (1, "vibration", "2025-11-01T06:00:08+02:00", 1.0, 0, 0, 1, None, None, "ok"),
        (1, "pressure", "2025-11-01 06:00:09", 1.0, 0, 0, 1, None, None, "sensor_type"),
        (2, "vibration", "2025-11-01 06:00:10", 1.0, 0, 0, 1, None, None, "channel"),
    ]
    schema = ("component_id bigint, sensor_type string, ts string, value double, is_failure_event int, "
              "cascade_flag int, cycle_number bigint, r_derated double, health_score double, expect string")
    t = spark.createDataFrame(rows, schema).withColumns({
        "failure_mode": F.lit(""), "af": F.lit(1.0), "rpm_rated": F.lit(None).cast("double"),
        "received_ts": F.lit("2025-11-02 00:00:00").cast("timestamp")})
    ch = spark.createDataFrame([(10, 1, "vibration", 4.5, 7.1)],
                               "sensor_id bigint, component_id bigint, sensor_type string, "
                               "iso_alarm_threshold double, iso_danger_threshold double")
    tagged = qa.tag_telemetry(t, ch).select("ts", "expect", "reject_reason", "ts_utc").collect()
    for r in tagged:
        assert (r["reject_reason"] or "ok") == r["expect"], r
    offset = [r for r in tagged if r["ts"].endswith("+02:00")][0]
    assert offset["ts_utc"] == dt.datetime(2025, 11, 1, 4, 0, 8)


def test_first_arrival_wins_then_smaller_value(spark):
    rows = [(10, "2025-11-01 00:00:00", 5.0, "2025-11-03 00:00:00"),
            (10, "2025-11-01 00:00:00", 3.0, "2025-11-02 00:00:00"),
            (10, "2025-11-01 00:00:00", 2.0, "2025-11-02 00:00:00")]
    df = spark.createDataFrame(rows, "sensor_id bigint, ts string, value double, received_ts string").select(
        "sensor_id", F.col("ts").cast("timestamp"), "value", F.col("received_ts").cast("timestamp"),
        F.lit(0).alias("is_failure_event"), F.lit(0).alias("cascade_flag"), F.lit(1).cast("bigint").alias("cycle_number"),
        F.lit(None).cast("double").alias("health_score"), F.lit(None).cast("double").alias("r_derated"))
    out = qa.first_arrival(df).collect()
    assert len(out) == 1 and out[0]["value"] == 2.0


def _brute_paths(edges):
    nodes = {n for e in edges for n in e}
    adj = {n: sorted({d for s, d in edges if s == n and d != n}) for n in nodes}
    dist, sigma = {}, {}
    for s in nodes:
        d, sg = {s: 0}, {s: 1}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in d:
                    d[v] = d[u] + 1
                    sg[v] = 0
                    q.append(v)
                if d[v] == d[u] + 1:
                    sg[v] += sg[u]
        for t in d:
            if t != s:
                dist[(s, t)], sigma[(s, t)] = d[t], sg[t]
    return dist, sigma


def test_graph_against_brute_force(spark):
    # a chain with a skip link, a repeated link, a self-link and a closed cycle on line 2
    links = [(1, 1, 2), (1, 2, 3), (1, 3, 4), (1, 1, 3), (1, 1, 3), (1, 4, 4), (1, 2, 4),
             (2, 10, 11), (2, 11, 12), (2, 12, 10), (2, 12, 13)]
    assets = [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4), (5, 1, 5),
              (10, 2, 1), (11, 2, 2), (12, 2, 3), (13, 2, 4)]
    ldf = spark.createDataFrame([(l, s, d, 0.9) for l, s, d in links],
                                "line_id bigint, src bigint, dst bigint, correlation_r double")
    adf = spark.createDataFrame(assets, "component_id bigint, line_id bigint, position_in_chain bigint")
    edges = gr.distinct_edges(ldf)
    paths = gr.shortest_paths(edges)
    got = {(r.s, r.t): (r.d, r.sigma) for r in paths.collect()}
    dist, sigma = _brute_paths([(s, d) for _, s, d in links])
    assert got == {k: (dist[k], sigma[k]) for k in dist}

    b = {r.component_id: r.betweenness for r in gr.betweenness(adf, paths).collect()}
    size = {1: 5, 2: 4}
    line = {a: l for a, l, _ in assets}
    for v in line:
        n = size[line[v]]
        total = 0.0
        for (s, t), d in dist.items():
            if v in (s, t):
                continue
            if (s, v) in dist and (v, t) in dist and dist[(s, v)] + dist[(v, t)] == d:
                total += sigma[(s, v)] * sigma[(v, t)] / sigma[(s, t)]
        assert math.isclose(b[v], total / ((n - 1) * (n - 2)), abs_tol=1e-12)

    reach = {r.component_id: r for r in gr.reachability(adf, paths).collect()}
    assert reach[1].descendants == [2, 3, 4] and reach[1].reach == 3
    assert reach[5].reach == 0 and reach[5].exposure == 0
    assert reach[10].descendants == [11, 12, 13] and reach[10].ancestors == [11, 12]
    summary = {r.line_id: r for r in gr.graph_summary(adf, edges, paths).collect()}
    assert summary[1].acyclic and summary[1].longest_path == 3 and summary[1].links == 5
    assert not summary[2].acyclic and summary[2].longest_path == 3
    order = {r.component_id: r for r in gr.topology_order(adf, edges, paths).collect()}
    assert order[4].level == 3 and order[1].level == 0 and order[10].level is None
    assert order[13].level == 3   # 10 -> 11 -> 12 -> 13; the link from 12 back to 10 closes the cycle


def test_describe_matches_pandas(spark):
    rng = random.Random(3)
    rows = [("v", "all", None, rng.gauss(0, 1) ** 2) for _ in range(50)] + [("v", "all", None, None)]
    rows += [("c", "all", None, 2.0) for _ in range(6)]
    long = spark.createDataFrame(rows, "variable string, stratum string, group_value string, x double")
    got = {r.variable: r for r in st.describe(long).collect()}
    s = pd.Series([r[3] for r in rows if r[0] == "v" and r[3] is not None])
    v = got["v"]
    assert v.n == 50 and v.missing == 1
    assert math.isclose(v.skewness, s.skew(), rel_tol=1e-9)
    assert math.isclose(v.kurtosis, s.kurt(), rel_tol=1e-9)
    assert math.isclose(v.median, s.median(), rel_tol=1e-12)
    assert got["c"].skewness == 0.0 and got["c"].kurtosis == 0.0


def test_correlation_matches_pandas(spark):
    rng = random.Random(11)
    data = [(g, float(rng.randint(0, 5)), None if i == 3 else float(rng.randint(0, 9)), rng.random())
            for g in (1, 2) for i in range(40)]
    data += [(3, 1.0, 2.0, 0.5)] * 4     # too few rows
    df = spark.createDataFrame(data, "g bigint, a double, b double, c double")
    got = {(r.g, r.var_a, r.var_b): r for r in co.correlate(co.fixed_pairs(df, ["g"], ["a", "b", "c"]), ["g"]).collect()}
    pdf = pd.DataFrame(data, columns=["g", "a", "b", "c"])
    for g in (1, 2):
        sub = pdf[pdf.g == g]
        for a, b in [("a", "b"), ("a", "c"), ("b", "c")]:
            r = got[(g, a, b)]
            assert math.isclose(r.pearson, sub[a].corr(sub[b]), rel_tol=1e-9)
            both = sub[[a, b]].dropna()
            ranks = both.rank(method="average")
            assert math.isclose(r.spearman, ranks[a].corr(ranks[b]), rel_tol=1e-9)
    assert got[(3, "a", "b")].pearson is None


def test_t_test_p_values_closed_forms():
    for t in (0.3, 1.0, 2.5, 7.0):
        assert math.isclose(co.t_two_sided_p(t, 1.0), 1 - 2 / math.pi * math.atan(t), rel_tol=1e-10)
        assert math.isclose(co.t_two_sided_p(t, 2.0), 1 - t / math.sqrt(2 + t * t), rel_tol=1e-10)


def test_shapiro_wilk_behaviour():
    rng = np.random.default_rng(5)
    w_norm, p_norm = st.shapiro_wilk(rng.normal(size=400))
    w_exp, p_exp = st.shapiro_wilk(rng.exponential(size=400))
    assert 0.98 < w_norm <= 1.0 and p_norm > 0.01
    assert w_exp < 0.95 and p_exp < 1e-6
    w3, p3 = st.shapiro_wilk(np.array([1.0, 2.0, 3.0]))
    assert math.isclose(w3, 1.0) and math.isclose(p3, 1.0)
    w, p = st.shapiro_wilk(np.array([1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]))
    assert 0 < w < 1 and 0 <= p <= 1


def test_criticality_weights_must_sum_to_one(spark):
    a = spark.createDataFrame([(1,)], "component_id bigint")
    with pytest.raises(ValueError):
        gr.criticality_index(a, a, a, a, {"structural": 0.5, "unreliability": 0.35, "breach": 0.25})


def test_week_of_year_with_first_january_in_week_one(spark):
    from linewise.operators.enrich import week_of_year_monday
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_of_year_monday(F.col("d"))).collect()]
    for d, w in zip(days, got):
        jan1 = dt.date(d.year, 1, 1)
        first_monday_week_start = jan1 - dt.timedelta(days=jan1.weekday())
        assert w == (d - first_monday_week_start).days // 7 + 1


@pytest.mark.parametrize("ranges", [64, 2])
def test_places_and_sums_equal_whole_windows(spark, ranges):
    from pyspark.sql import Window
    from linewise.functions.ordering import in_order
    rng = np.random.default_rng(23)
    rows = [("a", float(v)) for v in np.round(rng.normal(size=2000), 2)] + [(None, float(v % 7)) for v in range(50)]
    rows += [("a", None), (None, None), (None, None), ("one", 4.0)]
    df = spark.createDataFrame([(k, g, v, k % 5) for k, (g, v) in enumerate(rows)], "k long, g string, v double, n long")
    for keys in (["g"], []):
        by = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_last())
        full = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_last(), "k")
        want = df.select("k", F.rank().over(by), F.dense_rank().over(by), F.row_number().over(full),
                         F.sum("n").over(full.rowsBetween(Window.unboundedPreceding, 0)))
        got = in_order(df, F.col("v"), keys, ties=["k"], sums=["n"], ranges=ranges)
        assert sorted(map(tuple, got.select("k", "_rank", "_dense", "_row", "_upto_n").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("n", [8, 30, 200])
def test_shapiro_wilk_p_values_are_calibrated(n):
    rng = np.random.default_rng(n)
    ps = np.array([st.shapiro_wilk(rng.normal(size=n))[1] for _ in range(1500)])
    assert 0.03 < np.mean(ps < 0.05) < 0.07
    assert 0.07 < np.mean(ps < 0.10) < 0.13


def test_normality_tests_agree_between_runs_and_with_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("normal", None, None, float(x)) for x in rng.normal(size=7000)]
    rows += [("skewed", None, None, float(x)) for x in np.round(rng.exponential(size=3000), 2)]
    rows += [("short", None, None, 1.0), ("short", None, None, None), ("short", None, None, float("nan"))]
    long = spark.createDataFrame(rows, "variable string, stratum string, group_value string, x double")
    one, two = ({r.variable: r for r in st.normality_test(long.repartition(n)).collect()} for n in (2, 7))
    assert one.keys() == two.keys() == {"normal", "skewed", "short"}
    for name, r in one.items():
        assert (r.n, r.w, r.verdict) == (two[name].n, two[name].w, two[name].verdict)
    assert one["normal"].n == 5000 and one["normal"].verdict != "non-normal" and one["skewed"].verdict == "non-normal"
    x = np.array([r[3] for r in rows if r[0] == "skewed"])
    z = (x - x.mean()) / x.std()
    assert math.isclose(one["skewed"].jarque_bera, len(x) / 6 * (np.mean(z ** 3) ** 2 + (np.mean(z ** 4) - 3) ** 2 / 4), rel_tol=1e-9)
    assert one["normal"].all_n == 7000 and one["normal"].jb_p_value > 0.01 and one["short"].jarque_bera is None


def test_assets_are_correlated_where_their_rows_lie(spark):
    rnd = random.Random(5)
    rows = [(k % 3, float(rnd.randrange(6)), float(rnd.randrange(40)), rnd.random(), 7.0) for k in range(200)]
    df = spark.createDataFrame(rows, "component_id long, a double, b double, c double, d double").repartition(5)
    result = co.correlate_assets(df, ["a", "b", "c", "d"])
    plan = result._jdf.queryExecution().executedPlan().toString()
    want = co.correlate(co.fixed_pairs(df, ["component_id"], ["a", "b", "c", "d"]), ["component_id"])
    as_rows = lambda m: {tuple(r)[:4]: tuple(r)[4:] for r in m.collect()}
    got, want = as_rows(result), as_rows(want)
    assert got.keys() == want.keys() and len(got) == 18
    for key, r in got.items():
        assert all(x is y or math.isclose(x, y, abs_tol=1e-12) for x, y in zip(r, want[key]))
    assert plan.count("Exchange hashpartitioning(component_id") == 1 and "Join" not in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_samples_are_thinned_before_values_are_sent_to_their_group(spark):
    rows = [("a", None, None, float(k % 900)) for k in range(9000)] + [("b", "s", "t", float(k)) for k in range(40)]
    sample = st.capped_sample(spark.createDataFrame(rows, "variable string, stratum string, group_value string, x double"), cap=500)
    assert dict(sample.groupBy("variable").count().collect()) == {"a": 500, "b": 40}
    plan = _plan(sample)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def plan_without_size_limit(df, spark):
    """The physical plan when no table is small enough for Spark to send it to every task by itself."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_readings_stay_in_place_for_their_alarm_limits(spark):
    readings = spark.range(3).selectExpr("id sensor_id", "id component_id", "1.0D value")
    channels = spark.range(3).selectExpr("id sensor_id", "id component_id", "0.5D iso_alarm_threshold")
    plan = plan_without_size_limit(lambda: an.breach_rate(readings, channels), spark)
    assert "hashpartitioning(sensor_id" not in plan and "BroadcastHashJoin [sensor_id" in plan


def lives_and_readings(spark):
    at = "timestamp'2025-11-02 00:00:00'"
    lives = spark.range(3).selectExpr("id component_id", "id + 1 cycle_number", "100.0D ttf_hours", f"{at} restored_ts")
    return lives, spark.range(3).selectExpr("id sensor_id", f"{at} ts", "id component_id", "id + 1 cycle_number")


def test_readings_stay_in_place_for_their_wear(spark):
    lives, readings = lives_and_readings(spark)
    plan = plan_without_size_limit(lambda: rel.wear_phase(readings, lives, lives), spark)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_readings_stay_in_place_for_their_health(spark):
    lives, readings = lives_and_readings(spark)
    assets = spark.range(3).selectExpr("id component_id", "2.0D weibull_beta_mid", "900.0D weibull_eta_hours",
                                       "0.6D activation_energy_ev", "70.0D rated_temp_c", "80.0D operating_temp_c")
    plan = plan_without_size_limit(lambda: rel.health_scoring(readings, lives, assets), spark)
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_counts_are_unfolded_in_as_many_tasks_as_shuffles_have(spark, scratch_dir):
    spark.range(50).selectExpr("id shift_id", "id count_id", "1L component_id", "9L total_units", "9L good_units", "0L defective_units",
                               "0L rework_units", "1.0D ideal_cycle_time_min").write.parquet(f"{scratch_dir}/unit_counts.parquet")
    spark.range(50).selectExpr("id shift_id", "'DAY' shift_label").write.parquet(f"{scratch_dir}/prod_shifts.parquet")
    long = statistics._counts_long(Plant(spark, scratch_dir))
    assert long.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert long.count() == 50 * 6 * 3


def test_equal_values_have_no_spread_however_they_are_dealt_out(spark):
    long = spark.range(324).repartition(7).selectExpr("'v' variable", "'all' stratum", "cast(null as string) group_value", "0.7317D x")
    r = st.describe(long).collect()[0]
    assert (r.n, r.sd, r.variance, r.skewness) == (324, 0.0, 0.0, 0.0)
