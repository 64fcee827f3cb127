"""Reliability: failure history, Weibull life figures, Arrhenius derating, MTBF and MTTR.

Scalar reliability formulas are written as column expressions, so they run
over every asset, age or reading in one pass.  Per-asset sequences use
windows partitioned by asset; only per-asset aggregates are ranked fleet-wide.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import first_by_order, gamma_fn, null_safe_product, ratio, round_half_away, year_month
from linewise.functions.ordering import in_order

# Boltzmann constant in eV/K and the offset from Celsius to kelvin.
BOLTZMANN_EV = 8.617e-5
KELVIN = 273.15
# Hours assumed for a missing repair, by maintenance strategy.
DEFAULT_REPAIR_HOURS = {"PM": 8.0, "CBM": 12.0, "PM_CBM": 10.0}
DEFAULT_EPOCH = _dt.datetime(2025, 11, 1, tzinfo=_dt.timezone.utc)
DEFAULT_AGE_H = 2920.0


def epoch_micros(epoch: _dt.datetime | None = None) -> int:
    e = epoch or DEFAULT_EPOCH
    if e.tzinfo is None:
        e = e.replace(tzinfo=_dt.timezone.utc)
    return int(e.timestamp() * 1_000_000)


def hours_after(epoch: _dt.datetime | None, hours: Column) -> Column:
    return F.timestamp_micros((F.lit(epoch_micros(epoch)) + F.round(hours * 3.6e9)).cast("bigint"))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def _file_order(df: DataFrame) -> Column:
    """Sorts rows by the file that they were read from and their place in it."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        df.select(place)
    except AnalysisException:
        return F.struct(F.monotonically_increasing_id())
    return place


def failure_history(ttf: DataFrame) -> DataFrame:
    """One row per (component_id, cycle_number); the first row in file order wins.

    Files follow each other by path, whatever their sizes.  Rows that come from no file
    are taken in the order of their partitions.  Adds gamma_factor = Γ(1 + 1/β), eta_effective_h, and t_failure_abs: hours
    from the epoch to the failure with missing repairs counted as 0.
    """
    ordered = ttf.select("*", _file_order(ttf).alias("_order"))
    first = Window.partitionBy("component_id", "cycle_number").orderBy("_order")
    f = ordered.withColumn("_rn", F.row_number().over(first)).filter("_rn = 1")
    life = Window.partitionBy("component_id").orderBy("cycle_number").rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("t_failure_abs", F.coalesce(
        F.sum(F.col("ttf_hours") + F.coalesce(F.col("repair_hours"), F.lit(0.0))).over(life), F.lit(0.0))
        + F.col("ttf_hours"))
    return f.select("component_id", "cycle_number", "ttf_hours", "repair_hours", "beta_mid", "eta_nominal_h",
                    F.col("eta_eff").alias("eta_effective_h"), "ea_ev",
                    gamma_fn(1 + 1 / F.col("beta_mid")).alias("gamma_factor"), "strategy", "t_failure_abs",
                    "component_name")


FAILURE_COLUMNS = ["component_id", "cycle_number", "ttf_hours", "repair_hours", "beta_mid", "eta_nominal_h",
                   "eta_effective_h", "ea_ev", "gamma_factor", "strategy", "t_failure_abs"]


def failure_timeline(failures: DataFrame, assets: DataFrame, epoch: _dt.datetime | None = None) -> DataFrame:
    """Absolute start and end of each failure outage; missing repairs take the strategy default."""
    default = F.when(F.col("strategy") == "PM", DEFAULT_REPAIR_HOURS["PM"]) \
        .when(F.col("strategy") == "CBM", DEFAULT_REPAIR_HOURS["CBM"]) \
        .when(F.col("strategy") == "PM_CBM", DEFAULT_REPAIR_HOURS["PM_CBM"])
    f = failures.withColumn("repair_hours", F.coalesce(F.col("repair_hours"), default))
    before = Window.partitionBy("component_id").orderBy("cycle_number").rowsBetween(Window.unboundedPreceding, -1)
    f = f.withColumn("_start_h", F.coalesce(F.sum(F.col("ttf_hours") + F.col("repair_hours")).over(before),
                                            F.lit(0.0)) + F.col("ttf_hours"))
    modes = assets.select("component_id", "failure_mode")
    f = f.join(modes, "component_id", "left")
    return f.select("component_id", "cycle_number", hours_after(epoch, F.col("_start_h")).alias("failure_ts"),
                    hours_after(epoch, F.col("_start_h") + F.col("repair_hours")).alias("restored_ts"),
                    "repair_hours", "failure_mode")


def derate_life(assets: DataFrame) -> DataFrame:
    """Arrhenius acceleration factor and derated characteristic life per asset."""
    ea, rated, op = F.col("activation_energy_ev"), F.col("rated_temp_c"), F.col("operating_temp_c")
    af = F.exp((ea / BOLTZMANN_EV) * (1 / (rated + KELVIN) - 1 / (op + KELVIN)))
    have = ea.isNotNull() & rated.isNotNull() & op.isNotNull()
    af = F.when(have, af).otherwise(1.0)
    return assets.select("component_id", af.alias("af"), (F.col("weibull_eta_hours") / af).alias("eta_effective_h"))


def reliability_at(age: Column, beta: Column, eta: Column) -> Column:
    return F.exp(-F.pow(age / eta, beta))


def reliability_snapshot(assets: DataFrame, ages=(DEFAULT_AGE_H,)) -> DataFrame:
    """Weibull reliability, unreliability, hazard and mean life per asset and age."""
    b, e = F.col("weibull_beta_mid"), F.col("weibull_eta_hours")
    a = assets.filter(b.isNotNull() & e.isNotNull() & (b > 0) & (e > 0))
    a = a.withColumn("age_h", F.explode(F.array(*[F.lit(float(x)) for x in ages])))
    t = F.col("age_h")
    ok = t >= 0
    r = F.when(ok, reliability_at(t, b, e))
    hazard = F.when(ok, (b / e) * F.pow(t / e, b - 1))
    return a.select("component_id", "age_h", r.alias("reliability"), (1 - r).alias("unreliability"),
                    hazard.alias("hazard"), (e * gamma_fn(1 + 1 / b)).alias("mtbf"), "line_id", "position_in_chain")


def series_reliability(snapshot: DataFrame) -> DataFrame:
    """Product of reliability over each line and its weakest asset, for each age of the snapshot."""
    g = snapshot.groupBy("line_id", "age_h").agg(
        null_safe_product("reliability").alias("system_reliability"),
        first_by_order("component_id", "reliability", "position_in_chain", "component_id").alias("weakest"),
        F.count("*").alias("components"))
    return g.drop("age_h")


def failure_rate(readings: DataFrame, failures: DataFrame, assets: DataFrame) -> DataFrame:
    span = readings.groupBy("component_id").agg(
        hours_between(F.min("ts"), F.max("ts")).alias("observed_h"))
    f = failures.groupBy("component_id").agg(
        F.count("*").alias("failures"), F.avg("ttf_hours").alias("mean_ttf"), F.min("ttf_hours").alias("min_ttf"),
        F.max("ttf_hours").alias("max_ttf"), F.avg("eta_effective_h").alias("_eta_eff"))
    j = assets.select("component_id", "weibull_eta_hours").join(span, "component_id", "left") \
        .join(f, "component_id", "left").withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)))
    per_h = ratio("failures", "observed_h")
    j = j.withColumns({"failures_per_h": per_h, "per_1000h": 1000 * per_h,
                       "hours_per_failure": ratio("observed_h", "failures"),
                       "af": ratio("weibull_eta_hours", "_eta_eff")})
    risk = (F.when(F.col("failures") == 0, "NO_FAILURES").when(F.col("per_1000h") >= 1, "HIGH_RISK")
            .when(F.col("per_1000h") >= 0.5, "ELEVATED").when(F.col("per_1000h") >= 0.2, "MODERATE")
            .otherwise("LOW"))
    return j.select("component_id", "observed_h", F.col("failures").cast("bigint"), "failures_per_h", "per_1000h",
                    "hours_per_failure", "mean_ttf", "min_ttf", "max_ttf", "af", risk.alias("risk"))


def mtbf_summary(failures: DataFrame) -> DataFrame:
    keys = ["component_id", "beta_mid", "eta_nominal_h", "eta_effective_h"]
    g = failures.groupBy(*keys).agg(F.count("*").alias("failures"), F.avg("ttf_hours").alias("mean_ttf"),
                                    F.stddev_pop("ttf_hours").alias("sd_ttf"))
    gam = gamma_fn(1 + 1 / F.col("beta_mid"))
    g = g.withColumns({"cov": ratio("sd_ttf", "mean_ttf"), "af": ratio("eta_nominal_h", "eta_effective_h"),
                       "nominal_mtbf": F.col("eta_nominal_h") * gam, "derated_mtbf": F.col("eta_effective_h") * gam})
    return g.withColumn("observed_ratio", ratio("mean_ttf", "derated_mtbf"))


def mtbf_from_history(failures: DataFrame) -> DataFrame:
    g = failures.groupBy("component_id").agg(F.count("*").alias("failures"),
                                             F.min("t_failure_abs").alias("_lo"), F.max("t_failure_abs").alias("_hi"))
    return g.filter("failures >= 2").select("component_id", "failures",
                                            ((F.col("_hi") - F.col("_lo")) / (F.col("failures") - 1)).alias("mtbf_h"))


def repair_summary(failures: DataFrame) -> DataFrame:
    g = failures.groupBy("component_id").agg(
        F.count("repair_hours").alias("repairs"), F.sum("repair_hours").alias("total_repair_h"),
        F.avg("repair_hours").alias("mttr_h"), F.avg("ttf_hours").alias("mtbf_h"))
    g = g.filter("repairs > 0")
    return g.withColumn("availability", ratio("mtbf_h", F.col("mtbf_h") + F.col("mttr_h")))


def mtbf_model_gap(failures: DataFrame, assets: DataFrame) -> DataFrame:
    obs = failures.groupBy("component_id").agg(F.avg("ttf_hours").alias("observed"))
    a = assets.select("component_id", (F.col("weibull_eta_hours") * gamma_fn(1 + 1 / F.col("weibull_beta_mid")))
                      .alias("modelled"))
    j = a.join(obs, "component_id", "left")
    gap = F.col("observed") - F.col("modelled")
    return j.select("component_id", "observed", "modelled", gap.alias("gap"), F.abs(gap).alias("abs_gap"))


def mtbf_sequence(failures: DataFrame, assets: DataFrame) -> DataFrame:
    asset = Window.partitionBy("component_id").orderBy("cycle_number")
    a = assets.select("component_id", (F.col("weibull_eta_hours") * gamma_fn(1 + 1 / F.col("weibull_beta_mid")))
                      .alias("weibull_mtbf"))
    f = failures.join(a, "component_id", "left")
    f = f.withColumns({"prev_ttf": F.lag("ttf_hours").over(asset),
                       "running_mtbf": F.avg("ttf_hours").over(asset.rowsBetween(Window.unboundedPreceding, 0))})
    f = in_order(f, F.col("ttf_hours"), ["cycle_number"])
    return f.select("component_id", "cycle_number", "ttf_hours", "prev_ttf",
                    (F.col("ttf_hours") - F.col("prev_ttf")).alias("ttf_change"), "running_mtbf", "weibull_mtbf",
                    ratio("running_mtbf", "weibull_mtbf").alias("ratio"),
                    F.col("_rank").cast("int").alias("cycle_rank"))


def mttr_sequence(failures: DataFrame) -> DataFrame:
    f = failures.filter(F.col("repair_hours").isNotNull())
    asset = Window.partitionBy("component_id").orderBy("cycle_number")
    upto = asset.rowsBetween(Window.unboundedPreceding, 0)
    f = f.withColumns({"prev_repair": F.lag("repair_hours").over(asset),
                       "running_mttr": F.avg("repair_hours").over(upto),
                       "_mtbf": F.avg("ttf_hours").over(upto)})
    f = in_order(f, -F.col("repair_hours"), ["cycle_number"])
    return f.select("component_id", "cycle_number", "repair_hours", "prev_repair",
                    (F.col("repair_hours") - F.col("prev_repair")).alias("repair_change"), "running_mttr",
                    ratio("_mtbf", F.col("_mtbf") + F.col("running_mttr")).alias("running_availability"),
                    F.col("_rank").cast("int").alias("cycle_rank"))


def mtbf_ranking(failures: DataFrame) -> DataFrame:
    g = failures.groupBy("component_id").agg(
        F.count("*").alias("failures"), F.avg("ttf_hours").alias("mean_ttf"), F.min("ttf_hours").alias("min_ttf"),
        F.max("ttf_hours").alias("max_ttf"), F.stddev_pop("ttf_hours").alias("_sd"))
    g = g.withColumns({"cov": ratio("_sd", "mean_ttf"), "failures_per_1000h": ratio(F.lit(1000.0), "mean_ttf")})
    m, r, c = round_half_away("mean_ttf", 2), round_half_away("failures_per_1000h", 2), round_half_away("cov", 2)
    first = lambda x: F.coalesce(x, F.lit(float("-inf")))  # ascending ranks begin with unknown values
    orders = {"reliability_rank": -m, "risk_rank": -r, "predictability_rank": first(c), "by_life": first(m), "by_spread": -c}
    ranks = g.select("component_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("order"), x.alias("x")) for name, x in orders.items()])).alias("o")).select("component_id", "o.*")
    ranks = in_order(ranks, F.col("x"), ["order"]).groupBy("component_id").pivot("order", list(orders)).agg(
        F.first("_rank").cast("int"))
    return g.join(ranks, "component_id").select(
        "component_id", "failures", "mean_ttf", "min_ttf", "max_ttf", "cov", "failures_per_1000h", "reliability_rank",
        "risk_rank", "predictability_rank", (F.col("by_life") + F.col("by_spread")).alias("priority"))


def weibull_points(failures: DataFrame, assets: DataFrame, by: str = "component_name") -> DataFrame:
    """Median-rank probability plot points per group (groups of at least 2 failures)."""
    names = assets.select("component_id", F.col(by).alias("_group"))
    f = failures.drop(*[c for c in ("component_name",) if by == "component_name"]).join(names, "component_id")
    sizes = f.groupBy("_group").agg(F.count("*").alias("n")).filter("n >= 2")
    f = in_order(f.join(sizes, "_group"), F.col("ttf_hours"), ["_group"], ties=["component_id", "cycle_number"])
    f = f.withColumn("i", F.col("_row").cast("int"))
    fr = (F.col("i") - 0.3) / (F.col("n") + 0.4)
    return f.select(F.col("_group").alias(by), "component_id", "cycle_number", "i", "n", fr.alias("f"),
                    F.log("ttf_hours").alias("x"), F.log(-F.log(1 - fr)).alias("y"))


def weibull_fit(points: DataFrame, by: str = "component_name") -> DataFrame:
    g = points.groupBy(by).agg(F.count("*").alias("n"), F.regr_slope("y", "x").alias("_b"),
                               F.regr_intercept("y", "x").alias("_a"), F.regr_r2("y", "x").alias("_r2"))
    enough = F.col("n") >= 3
    beta = F.when(enough, F.col("_b"))
    eta = F.when(enough, F.exp(-F.col("_a") / F.col("_b")))
    r2 = F.when(enough, F.col("_r2"))
    grade = (F.when(~enough, "INSUFFICIENT_DATA").when(r2 >= 0.95, "PASS").when(r2 >= 0.90, "WARN")
             .otherwise("FAIL"))
    return g.select(by, "n", beta.alias("beta"), eta.alias("eta"), r2.alias("r2"), grade.alias("grade"))


def cycle_starts(timeline: DataFrame, epoch: _dt.datetime | None = None) -> DataFrame:
    """Start of each life cycle: the epoch for cycle 1, else the previous repair's end."""
    return timeline.select("component_id", (F.col("cycle_number") + 1).alias("cycle_number"),
                           F.col("restored_ts").alias("cycle_start"))


def reading_age(readings: DataFrame, timeline: DataFrame, epoch: _dt.datetime | None = None) -> DataFrame:
    """Readings with age_h: hours since the start of their cycle, at least 0; null if that start is unknown."""
    # a life has thousands of readings, so its start goes to them and they stay where they are read
    starts = cycle_starts(timeline, epoch)
    j = readings.join(F.broadcast(starts), ["component_id", "cycle_number"], "left")
    start = F.when(F.col("cycle_number") == 1, F.timestamp_micros(F.lit(epoch_micros(epoch)))).otherwise(
        F.col("cycle_start"))
    return j.withColumn("age_h", F.when(start.isNotNull(), F.greatest(F.lit(0.0), hours_between(start, F.col("ts")))))


def health_scoring(readings: DataFrame, timeline: DataFrame, assets: DataFrame,
                   epoch: _dt.datetime | None = None) -> DataFrame:
    """Nominal and temperature-derated reliability and health of each reading."""
    ea, rated, op = F.col("activation_energy_ev"), F.col("rated_temp_c"), F.col("operating_temp_c")
    af = F.when(ea.isNull() | rated.isNull() | op.isNull() | (op <= rated), 1.0).otherwise(
        F.exp((ea / BOLTZMANN_EV) * (1 / (rated + KELVIN) - 1 / (op + KELVIN))))
    a = assets.select("component_id", F.col("weibull_beta_mid").alias("_b"),
                      F.col("weibull_eta_hours").alias("_e"), af.alias("af"))
    r = reading_age(readings.select("sensor_id", "ts", "component_id", "cycle_number"), timeline, epoch)
    j = r.join(F.broadcast(a), "component_id", "left")
    r_nom = reliability_at(F.col("age_h"), F.col("_b"), F.col("_e"))
    r_der = reliability_at(F.col("age_h"), F.col("_b"), F.col("_e") / F.col("af"))
    return j.select("sensor_id", "ts", "age_h", "af", r_nom.alias("r_nominal"), r_der.alias("r_derated"),
                    (100 * r_der).alias("health"))


def wear_phase(readings: DataFrame, failures: DataFrame, timeline: DataFrame, fraction: float = 0.3,
               epoch: _dt.datetime | None = None) -> DataFrame:
    life = failures.select("component_id", "cycle_number", F.col("ttf_hours").alias("_L"))
    r = readings.select("sensor_id", "ts", "component_id", "cycle_number").join(
        F.broadcast(life), ["component_id", "cycle_number"])
    r = reading_age(r, timeline, epoch)
    knee = (1 - fraction) * F.col("_L")
    wear = F.when(F.col("age_h") <= knee, 0.0).otherwise(
        F.least(F.lit(1.0), (F.col("age_h") - knee) / (fraction * F.col("_L"))))
    return r.select("sensor_id", "ts", wear.alias("wear"))


def maintenance_measures(failures: DataFrame, timeline: DataFrame, by=None) -> DataFrame:
    """Failures, operating and repair hours, MTBF, MTTR and availability at a grain.

    ``by`` is a list of (name, column) pairs over failure rows joined to their
    timeline; the default is (component_id, month of failure_ts).
    """
    if by is None:
        by = [("component_id", F.col("component_id")), ("month", year_month("failure_ts"))]
    t = timeline.select("component_id", "cycle_number", "failure_ts", "restored_ts")
    j = failures.join(t, ["component_id", "cycle_number"], "left")
    keys = [n for n, _ in by]
    g = j.groupBy(*[e.alias(n) for n, e in by]).agg(
        F.count("*").alias("failures"), F.sum("ttf_hours").alias("operating_h"),
        F.coalesce(F.sum("repair_hours"), F.lit(0.0)).alias("repair_h"), F.avg("repair_hours").alias("mttr"))
    g = g.withColumn("mtbf", ratio("operating_h", "failures"))
    return g.select(*keys, "failures", "operating_h", "repair_h", "mtbf", "mttr",
                    ratio("mtbf", F.col("mtbf") + F.col("mttr")).alias("availability"),
                    ratio("mttr", "mtbf").alias("mttr_ratio"))
