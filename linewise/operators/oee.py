"""Overall equipment effectiveness per shift, per line and at any grain.

One shift-factors DataFrame (downtime by cause aggregated per shift, the
shift's chosen count row) feeds every OEE definition, so each fact is
aggregated to the shift before it is joined and no fact multiplies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import (cap1, clamp01, first_by_order, null_safe_product, oee_tier,
                                        ratio, round_half_away, shift_columns, year_month)
from linewise.functions.quantiles import exact_percentiles
from linewise.operators.quality import latest_count_per_shift

SHIFT_ORDER = ["shift_date", "shift_label"]   # label order puts NIGHT before SWING

_CATEGORY_COLUMNS = {
    "failure_min": "unplanned_failure",
    "cascade_min": "cascade_upstream",
    "planned_min": "planned_maintenance",
    "changeover_min": "changeover",
    "idle_min": "idle",
}


def downtime_by_shift(stoppages: DataFrame) -> DataFrame:
    """Minutes and events per shift_id, split by category, in one aggregate."""
    cat = F.col("downtime_category")
    d = F.col("duration_min")
    aggs = [F.sum(F.when(cat == c, d).otherwise(0.0)).alias(name) for name, c in _CATEGORY_COLUMNS.items()]
    aggs += [F.sum(d).alias("all_min"), F.count("*").alias("events")]
    return stoppages.groupBy("shift_id").agg(*aggs)


def shift_factors(shifts: DataFrame, stoppages: DataFrame, counts: DataFrame) -> DataFrame:
    """Shifts with downtime by cause, run time and the chosen count row.

    ``stoppages`` and ``counts`` are taken as given: pass validated ones for the
    standard definitions.  ``downtime_min`` leaves out planned maintenance.
    """
    down = downtime_by_shift(stoppages)
    chosen = latest_count_per_shift(counts).select(
        "shift_id", "count_id", "total_units", "good_units", "defective_units", "rework_units",
        F.col("ideal_cycle_time_min").alias("ict"), "defect_source_component_id")
    base = shifts.join(down, "shift_id", "left")
    fill = {c: 0.0 for c in list(_CATEGORY_COLUMNS) + ["all_min"]}
    base = base.fillna(fill).fillna({"events": 0})
    base = base.withColumn("downtime_min", F.col("all_min") - F.col("planned_min"))
    base = base.withColumn("run_min", F.col("planned_duration_min") - F.col("downtime_min"))
    return base.join(chosen, "shift_id", "left").withColumn("has_count", F.col("count_id").isNotNull())


def shift_availability(factors: DataFrame) -> DataFrame:
    a = ratio("run_min", "planned_duration_min")
    return factors.select("shift_id", "component_id", "shift_date", "shift_label", "planned_duration_min",
                          "downtime_min", "run_min", a.alias("availability"),
                          oee_tier(a).alias("tier"))


def unit_count_performance(factors: DataFrame):
    return F.when((F.col("run_min") > 0) & F.col("has_count"),
                  cap1(F.col("ict") * F.col("total_units") / F.col("run_min")))


def rpm_performance(factors: DataFrame, readings: DataFrame) -> DataFrame:
    """Mean rpm over mean rated rpm of readings inside each shift (ends included).

    Only shifts that cannot use unit counts are looked up.  Shifts are spread
    over the days they touch and joined to readings on (asset, day), a bounded
    equi-join instead of a range join.
    """
    need = factors.filter(~((F.col("run_min") > 0) & F.col("has_count"))).select(
        "shift_id", "component_id", "planned_start_ts", "planned_end_ts")
    need = need.withColumn("_day", F.explode(F.sequence(F.to_date("planned_start_ts"),
                                                        F.to_date("planned_end_ts"))))
    rpm = readings.filter(F.col("sensor_type") == "rpm").select(
        "component_id", "ts", "value", "rpm_rated", F.to_date("ts").alias("_day"))
    j = need.join(rpm, ["component_id", "_day"]).filter(
        (F.col("ts") >= F.col("planned_start_ts")) & (F.col("ts") <= F.col("planned_end_ts")))
    return j.groupBy("shift_id").agg(
        cap1(ratio(F.avg("value"), F.avg("rpm_rated"))).alias("rpm_perf"),
        F.count("*").alias("rpm_readings"))


def shift_performance(factors: DataFrame, readings: DataFrame) -> DataFrame:
    rpm = rpm_performance(factors, readings)
    j = factors.join(rpm, "shift_id", "left")
    unit = unit_count_performance(j)
    use_units = (F.col("run_min") > 0) & F.col("has_count")
    has_rpm = F.coalesce(F.col("rpm_readings"), F.lit(0)) > 0
    perf = F.when(use_units, unit).when(has_rpm, F.col("rpm_perf"))
    method = F.when(use_units, "unit_count").when(has_rpm, "rpm_proxy").otherwise("unavailable")
    return j.select("shift_id", "component_id", "run_min", perf.alias("performance"), method.alias("method"),
                    *[c for c in factors.columns if c not in ("shift_id", "component_id", "run_min")])


def shift_quality(factors: DataFrame, assets: DataFrame) -> DataFrame:
    q = ratio("good_units", "total_units")
    src = assets.select(F.col("component_id").alias("defect_source_component_id"),
                        F.col("component_name").alias("defect_source_name"))
    f = factors.filter("has_count").join(src, "defect_source_component_id", "left")
    origin = F.when(F.col("defect_source_component_id").isNotNull()
                    & (F.col("defect_source_component_id") != F.col("component_id")),
                    "cascade_from_upstream").otherwise("self_caused")
    return f.select("shift_id", "component_id", "total_units", "good_units", q.alias("quality"),
                    ratio(F.col("defective_units") + F.col("rework_units"), "total_units").alias("loss_share"),
                    oee_tier(q).alias("tier"), origin.alias("defect_origin"), "defect_source_name")


def _oee_columns(a, p, q):
    oee = a * p * q   # NULL when any factor is NULL
    return {
        "oee": oee,
        "tier": oee_tier(oee, "NO_DATA"),
        "availability_loss": F.lit(100.0) * (1 - a),
        "performance_loss": F.lit(100.0) * a * (1 - p),
        "quality_loss": F.lit(100.0) * a * p * (1 - q),
    }


def shift_oee(factors: DataFrame, readings: DataFrame) -> DataFrame:
    perf = shift_performance(factors, readings)
    a = ratio("run_min", "planned_duration_min")
    p = F.col("performance")
    q = F.when(F.col("has_count"), ratio("good_units", "total_units"))
    cols = _oee_columns(F.col("availability"), p, F.col("quality"))
    return perf.withColumns({"availability": a, "quality": q}).select(
        "shift_id", "component_id", "shift_date", "shift_label", "availability", "performance", "quality",
        cols["oee"].alias("oee"), cols["tier"].alias("tier"), cols["availability_loss"].alias("availability_loss"),
        cols["performance_loss"].alias("performance_loss"), cols["quality_loss"].alias("quality_loss"))


def system_oee_daily(oee: DataFrame, assets: DataFrame, grain=("shift_date",)) -> DataFrame:
    """Series-system OEE per line and date: min A, min P, product of Q, with bottlenecks."""
    a = assets.select("component_id", "line_id", "position_in_chain")
    j = oee.join(a, "component_id")
    contributing = (F.col("availability").isNotNull() | F.col("performance").isNotNull()
                    | F.col("quality").isNotNull())
    g = j.groupBy("line_id", *grain).agg(
        F.min("availability").alias("system_a"), F.min("performance").alias("system_p"),
        null_safe_product("quality").alias("system_q"),
        F.countDistinct(F.when(contributing, F.col("component_id"))).alias("components"),
        first_by_order("component_id", "availability", "position_in_chain", "component_id").alias("a_bottleneck"),
        first_by_order("component_id", "performance", "position_in_chain", "component_id").alias("p_bottleneck"))
    sys_oee = F.col("system_a") * F.col("system_p") * F.col("system_q")
    return g.select("line_id", *grain, "system_a", "system_p", "system_q", sys_oee.alias("system_oee"),
                    "components", oee_tier(sys_oee, "NO_DATA").alias("tier"), "a_bottleneck", "p_bottleneck")


def six_big_losses(factors: DataFrame) -> DataFrame:
    units = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    ict = F.coalesce(F.col("ict"), F.lit(0.0))
    speed = F.when(F.col("has_count"),
                   F.greatest(F.lit(0.0), F.col("run_min") - F.col("ict") * F.col("total_units"))).otherwise(0.0)
    f = factors.select(
        "shift_id", "component_id", "planned_duration_min",
        F.col("failure_min").alias("breakdown_min"), F.col("changeover_min").alias("setup_min"),
        (F.col("idle_min") + F.col("cascade_min")).alias("minor_stop_min"), speed.alias("speed_min"),
        (units("defective_units") * ict).alias("defect_min"), (units("rework_units") * ict).alias("rework_min"),
        (units("good_units") * ict).alias("valuable_min"))
    five = ["breakdown_min", "setup_min", "minor_stop_min", "defect_min", "rework_min"]
    largest = F.greatest(*[F.col(c) for c in five])
    dominant = F.when(F.lit(False), F.lit(None).cast("string"))
    for c in five:
        dominant = dominant.when((F.col(c) > 0) & (F.col(c) == largest), c[:-4])
    dominant = dominant.when(F.col("speed_min") > 0, "speed").otherwise("none")
    total = sum((F.col(c) for c in five + ["speed_min"]), F.lit(0.0))
    return f.select("shift_id", "component_id", "breakdown_min", "setup_min", "minor_stop_min", "speed_min",
                    "defect_min", "rework_min", total.alias("total_loss_min"), "valuable_min",
                    ratio("valuable_min", "planned_duration_min").alias("waterfall_oee"),
                    dominant.alias("dominant_loss"))


def clamped_oee(raw_factors: DataFrame) -> DataFrame:
    """Clamped factors where every stoppage row counts and zero denominators give 0.

    ``raw_factors`` is ``shift_factors`` over unvalidated stoppages and counts.
    """
    run = F.col("planned_duration_min") - F.col("all_min")
    a = F.when(F.col("planned_duration_min") == 0, 0.0).otherwise(clamp01(run / F.col("planned_duration_min")))
    p = F.when(~F.col("has_count"), F.lit(None).cast("double")).when(run <= 0, 0.0).otherwise(
        clamp01(F.col("ict") * F.col("total_units") / run))
    q = F.when(~F.col("has_count"), F.lit(None).cast("double")).when(F.col("total_units") == 0, 0.0).otherwise(
        clamp01(F.col("good_units") / F.col("total_units")))
    f = raw_factors.select("shift_id", "component_id", "shift_date", "shift_label", "planned_start_ts",
                           a.alias("a"), p.alias("p"), q.alias("q"))
    oee = F.col("a") * F.col("p") * F.col("q")
    return f.select("shift_id", "component_id", "shift_date", "shift_label", "planned_start_ts",
                    round_half_away("a", 4).alias("availability"), round_half_away("p", 4).alias("performance"),
                    round_half_away("q", 4).alias("quality"), round_half_away(oee, 4).alias("oee"),
                    round_half_away(F.greatest(F.lit(0.0), F.lit(0.85) - oee), 4).alias("gap_to_world_class"))


def series_oee_rollup(clamped: DataFrame, assets: DataFrame, by=("line_id", "shift_date")) -> DataFrame:
    a = assets.select("component_id", "line_id", "position_in_chain")
    j = clamped.join(a, "component_id")
    g = j.groupBy(*by).agg(
        F.min("availability").alias("a"), F.min("performance").alias("p"), null_safe_product("quality").alias("q"),
        first_by_order("component_id", "availability", "position_in_chain", "component_id").alias("a_bottleneck"),
        first_by_order("component_id", "performance", "position_in_chain", "component_id").alias("p_bottleneck"))
    return g.select(*by, "a", "p", "q", (F.col("a") * F.col("p") * F.col("q")).alias("oee"),
                    "a_bottleneck", "p_bottleneck")


def oee_net_of_maintenance(factors: DataFrame) -> DataFrame:
    available = F.col("planned_duration_min") - F.col("planned_min")
    run = available - F.col("downtime_min")
    a = F.when(available > 0, clamp01(run / available))
    p = F.when(F.col("has_count") & (run > 0), clamp01(F.col("ict") * F.col("total_units") / run))
    q = F.when(F.col("has_count") & (F.col("total_units") > 0), clamp01(F.col("good_units") / F.col("total_units")))
    f = factors.select("shift_id", "component_id", "shift_label", a.alias("availability"),
                       p.alias("performance"), q.alias("quality"))
    return f.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


def oee_summary(factors: DataFrame, by=()) -> DataFrame:
    total = F.coalesce(F.col("total_units"), F.lit(0))
    good = F.coalesce(F.col("good_units"), F.lit(0))
    ict = F.coalesce(F.col("ict"), F.lit(0.0))
    a = ratio("run_min", "planned_duration_min")
    p = ict * total / F.greatest(F.col("run_min"), F.lit(1.0))
    q = good / F.greatest(total, F.lit(1)).cast("double")
    f = factors.select(*by, a.alias("a"), p.alias("p"), q.alias("q"), total.alias("t"), good.alias("g"),
                       "planned_duration_min", (ict * total).alias("ideal"))
    f = f.withColumn("o", F.col("a") * F.col("p") * F.col("q"))
    g = f.groupBy(*by) if by else f.groupBy()
    return g.agg(F.avg("a").alias("mean_availability"), F.avg("p").alias("mean_performance"),
                 F.avg("q").alias("mean_quality"), F.avg("o").alias("mean_oee"),
                 F.sum("t").cast("bigint").alias("total_units"), F.sum("g").cast("bigint").alias("good_units"),
                 F.avg("planned_duration_min").alias("mean_planned_min"), F.avg("ideal").alias("mean_ideal_min"),
                 F.avg(F.when(F.col("t") > 0, F.col("q"))).alias("mean_quality_producing"))


def unit_only_oee(factors: DataFrame) -> DataFrame:
    """Shift OEE with performance from unit counts only (no rpm fallback)."""
    a = ratio("run_min", "planned_duration_min")
    p = unit_count_performance(factors)
    q = F.when(F.col("has_count"), ratio("good_units", "total_units"))
    return factors.select("shift_id", "component_id", "shift_date", "shift_label", "has_count",
                          (a * p * q).alias("oee"))


def oee_trend(factors: DataFrame) -> DataFrame:
    f = unit_only_oee(factors)
    w = Window.partitionBy("component_id").orderBy(*SHIFT_ORDER, "shift_id")
    peer = Window.partitionBy(*SHIFT_ORDER).orderBy(F.col("oee").desc_nulls_last())
    return f.select(
        "shift_id", "component_id", "oee",
        F.avg("oee").over(w.rowsBetween(-6, 0)).alias("mean_7"),
        F.avg("oee").over(w.rowsBetween(-29, 0)).alias("mean_30"),
        (F.col("oee") - F.lag("oee", 7).over(w)).alias("trend_7"),
        F.rank().over(peer).alias("shift_rank"),
        oee_tier("oee", "NO_DATA").alias("tier"))


def oee_quartiles(factors: DataFrame) -> DataFrame:
    f = unit_only_oee(factors).filter("has_count")
    by_asset = Window.partitionBy("component_id")
    best = by_asset.orderBy(F.col("oee").desc_nulls_last(), "shift_id")
    asc = by_asset.orderBy(F.col("oee").asc_nulls_first(), "shift_id")
    seq = by_asset.orderBy(*SHIFT_ORDER, "shift_id")
    return f.select(
        "shift_id", "component_id", "oee", F.ntile(4).over(best).alias("quartile"),
        (F.row_number().over(asc) / F.count("*").over(by_asset)).alias("percentile"),
        F.row_number().over(seq).alias("shift_seq"),
        F.coalesce(oee_tier("oee"), F.lit("CRITICAL")).alias("tier"))


def rolling_oee(clamped: DataFrame, window: int = 7) -> DataFrame:
    w = Window.partitionBy("component_id").orderBy("planned_start_ts", "shift_id").rowsBetween(1 - window, 0)
    return clamped.select("shift_id", "component_id", "oee", F.avg("oee").over(w).alias("rolling_oee"))


def pooled_oee(shifts: DataFrame, stoppages: DataFrame, counts: DataFrame, by=None) -> DataFrame:
    """OEE as ratios of sums at a grain; each fact is summed to the grain on its own.

    ``by`` is a list of (name, column expression over a shift) pairs; the
    default is (component_id, month of shift_date).
    """
    if by is None:
        by = [("component_id", F.col("component_id")), ("month", year_month("shift_date"))]
    keys = [name for name, _ in by]
    s = shift_columns(shifts, *[expr.alias(name) for name, expr in by], "planned_duration_min")
    planned = s.groupBy(*keys).agg(F.sum("planned_duration_min").alias("planned"))
    down = stoppages.filter(F.col("downtime_category") != "planned_maintenance").groupBy("shift_id").agg(
        F.sum("duration_min").alias("down"))
    down = s.select("shift_id", *keys).join(down, "shift_id").groupBy(*keys).agg(F.sum("down").alias("down"))
    cnt = latest_count_per_shift(counts).select(
        "shift_id", (F.col("ideal_cycle_time_min") * F.col("total_units")).alias("ideal"),
        "good_units", "total_units")
    cnt = s.select("shift_id", *keys).join(cnt, "shift_id").groupBy(*keys).agg(
        F.sum("ideal").alias("ideal"), F.sum("good_units").alias("good"), F.sum("total_units").alias("total"))
    j = planned.join(down, keys, "left").join(cnt, keys, "left")
    run = F.greatest(F.lit(0.0), F.col("planned") - F.coalesce(F.col("down"), F.lit(0.0)))
    j = j.withColumn("_run", run)
    a = ratio("_run", "planned")
    p = cap1(ratio("ideal", "_run"))
    q = ratio("good", "total")
    j = j.select(*keys, a.alias("availability"), p.alias("performance"), q.alias("quality"))
    oee = F.col("availability") * F.col("performance") * F.col("quality")
    return j.select(*keys, "availability", "performance", "quality", oee.alias("oee"),
                    oee_tier(oee, "NO_DATA").alias("tier"),
                    (100.0 * (1 - F.col("availability"))).alias("availability_loss"),
                    (100.0 * (1 - F.col("performance"))).alias("performance_loss"),
                    (100.0 * (1 - F.col("quality"))).alias("quality_loss"))


def pooled_system_oee(pooled: DataFrame, assets: DataFrame, period: str = "month") -> DataFrame:
    j = pooled.join(assets.select("component_id", "line_id"), "component_id")
    g = j.groupBy("line_id", period).agg(
        F.min("availability").alias("system_a"), F.min("performance").alias("system_p"),
        F.when(F.bool_or(F.col("quality").isNull()), F.lit(None).cast("double"))
        .otherwise(F.product("quality")).alias("system_q"))
    return g.withColumn("system_oee", F.col("system_a") * F.col("system_p") * F.col("system_q"))


def box_plot(values: DataFrame, keys, value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per group.

    Quartiles are exact (histogram-based, see ``exact_percentiles``);
    whiskers and outliers come from a join back to those figures and a
    second aggregate.
    """
    v = values.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    q = exact_percentiles(v, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = v.join(q.select(*keys, lo.alias("_lo"), hi.alias("_hi")), list(keys))
    x = F.col(value)
    w = j.groupBy(*keys).agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return q.join(w, list(keys))


def shift_seasonality(net: DataFrame) -> DataFrame:
    long = net.unpivot(["shift_id", "shift_label"], ["availability", "performance", "quality", "oee"],
                       "metric", "value")
    out = box_plot(long, ["shift_label", "metric"])
    return out.select("shift_label", "metric", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint"))
