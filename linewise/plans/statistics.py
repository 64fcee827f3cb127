"""Statistical profile and correlation jobs over readings, production and stoppages.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.columns import shift_code, shift_columns
from linewise.operators import correlation as co
from linewise.operators import stats as st
from linewise.sources.tables import Plant

READING_VARIABLES = ["value", "r_derated", "arrhenius_factor", "health_score"]
COUNT_VARIABLES = ["total_units", "good_units", "defective_units", "rework_units", "ideal_cycle_time_min", "yield"]
# Stoppage category codes used as a numeric variable.
CATEGORY_CODES = {"idle": 0, "planned_maintenance": 1, "cascade_upstream": 2, "unplanned_failure": 3,
                  "changeover": 4}


def _readings_long(p: Plant) -> DataFrame:
    return st.to_long(p.readings, READING_VARIABLES,
                      {"all": None, "sensor_type": F.col("sensor_type"), "component": F.col("component_id")})


def _counts_long(p: Plant) -> DataFrame:
    # each row becomes a value per variable and stratum, so tasks get few rows: Spark would join small partitions into large ones
    parts = int(p.spark.conf.get("spark.sql.shuffle.partitions"))
    c = p.valid_counts.repartition(parts, "shift_id").join(shift_columns(p.shifts, "shift_label"), "shift_id", "left")
    return st.to_long(c, COUNT_VARIABLES,
                      {"all": None, "component": F.col("component_id"), "shift_label": F.col("shift_label")})


def _downtime_long(p: Plant) -> DataFrame:
    s = p.valid_stoppages
    both = F.concat_ws("|", F.col("downtime_category"), F.col("component_id").cast("string"))
    return st.to_long(s, ["duration_min"], {"all": None, "category": F.col("downtime_category"),
                                            "component": F.col("component_id"), "category_component": both})


def describe_readings(spark, tables_dir) -> DataFrame:
    """Descriptive statistics of reading variables overall, by sensor type and by asset."""
    return st.describe(_readings_long(Plant(spark, tables_dir)))


def describe_production(spark, tables_dir) -> DataFrame:
    """Descriptive statistics of unit counts, cycle time and yield overall, by asset and by shift label."""
    d = st.describe(_counts_long(Plant(spark, tables_dir)))
    return d.select("variable", "stratum", "group_value", "n", "mean", "median", "sd", "skewness", "kurtosis",
                    "p25", "p75")


def describe_downtime(spark, tables_dir) -> DataFrame:
    """Descriptive statistics of stoppage duration overall, by category, by asset and by both."""
    d = st.describe(_downtime_long(Plant(spark, tables_dir)))
    return d.select("stratum", "group_value", "n", "mean", "median", "sd", "skewness", "kurtosis", "p25", "p75",
                    "p95")


def approx_duration_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate median, 75th and 95th percentile of stoppage duration per category."""
    return st.approx_quantiles(Plant(spark, tables_dir).valid_stoppages, "downtime_category", "duration_min")


def normality_test(spark, tables_dir) -> DataFrame:
    """Shapiro-Wilk test per variable and stratum of readings, production and stoppages."""
    p = Plant(spark, tables_dir)
    parts = [(name, long) for name, long in
             [("readings", _readings_long(p)), ("production", _counts_long(p)), ("downtime", _downtime_long(p))]]
    out = None
    for name, long in parts:
        t = st.normality_test(long).select(F.lit(name).alias("source"), "*")
        out = t if out is None else out.unionByName(t)
    return out


def cross_sensor_correlation(spark, tables_dir) -> DataFrame:
    """Correlation between channel types of a line on their means per cycle number."""
    p = Plant(spark, tables_dir)
    a = p.assets.select("component_id", "line_id", "position_in_chain")
    r = p.readings.join(a, "component_id")
    var = F.concat(F.col("position_in_chain").cast("string"), F.lit(":"), F.col("sensor_type"))
    long = r.groupBy("line_id", "cycle_number", var.alias("variable")).agg(F.avg("value").alias("x"))
    return co.correlate(co.long_pairs(long, ["line_id"], ["cycle_number"]), ["line_id"])


def within_component_correlation(spark, tables_dir) -> DataFrame:
    """Per asset correlation between channel means, reliability, health and anomaly rate over cycles."""
    p = Plant(spark, tables_dir)
    r = p.readings
    by_type = r.groupBy("component_id", "cycle_number", F.col("sensor_type").alias("variable")).agg(
        F.avg("value").alias("x"))
    extra = r.groupBy("component_id", "cycle_number").agg(
        F.avg("r_derated").alias("r_derated"), F.avg("health_score").alias("health_score"),
        F.avg("is_anomaly").alias("anomaly_rate"))
    extra = extra.unpivot(["component_id", "cycle_number"], ["r_derated", "health_score", "anomaly_rate"],
                          "variable", "x")
    long = by_type.unionByName(extra)
    return co.correlate(co.long_pairs(long, ["component_id"], ["cycle_number"]), ["component_id"])


def production_correlation(spark, tables_dir) -> DataFrame:
    """Correlation among unit counts, cycle time, yield and shift code per asset, with yield's best partner."""
    p = Plant(spark, tables_dir)
    c = p.valid_counts.join(shift_columns(p.shifts, "shift_label"), "shift_id", "left").select(
        "component_id", F.col("total_units").alias("total"), F.col("good_units").alias("good"),
        F.col("defective_units").alias("defective"), F.col("rework_units").alias("rework"),
        F.col("ideal_cycle_time_min").alias("ict"), "yield", shift_code(F.col("shift_label")).alias("shift_code"))
    c = c.dropna()
    variables = ["total", "good", "defective", "rework", "ict", "yield", "shift_code"]
    m = co.correlate_assets(c, variables)
    return co.best_partner(m, ["component_id"], "yield")


def sensor_production_correlation(spark, tables_dir) -> DataFrame:
    """Daily vibration, temperature, health and anomaly rate against daily output and yield per asset."""
    p = Plant(spark, tables_dir)
    r = p.readings.withColumn("date", F.to_date("ts"))
    daily = r.groupBy("component_id", "date").agg(
        F.avg(F.when(F.col("sensor_type") == "vibration", F.col("value"))).alias("vibration"),
        F.avg(F.when(F.col("sensor_type") == "temperature", F.col("value"))).alias("temperature"),
        F.avg("health_score").alias("health"), F.avg("is_anomaly").alias("anomaly_rate"))
    c = p.valid_counts.join(shift_columns(p.shifts, F.col("shift_date").alias("date")), "shift_id")
    out = c.groupBy("component_id", "date").agg(F.sum("total_units").alias("total_units"),
                                                F.avg("yield").alias("yield"))
    variables = ["vibration", "temperature", "health", "anomaly_rate", "total_units", "yield"]
    j = daily.join(out, ["component_id", "date"]).dropna(subset=variables)
    return co.correlate_assets(j, variables)


def _downtime_variables(p: Plant) -> DataFrame:
    s = p.valid_stoppages.join(p.assets.select("component_id", "position_in_chain"), "component_id", "left") \
        .join(shift_columns(p.shifts, "shift_label"), "shift_id", "left")
    cat = F.col("downtime_category")
    code = None
    for name, value in CATEGORY_CODES.items():
        code = F.when(cat == name, value) if code is None else code.when(cat == name, value)
    flag = lambda c: F.when(cat == c, 1).otherwise(0)
    return s.select(F.col("duration_min").alias("duration"), "position_in_chain",
                    flag("unplanned_failure").alias("is_failure"), flag("cascade_upstream").alias("is_cascade"),
                    flag("planned_maintenance").alias("is_planned"), shift_code(F.col("shift_label")).alias("shift_code"),
                    code.alias("category_code"))


DOWNTIME_VARIABLES = ["duration", "position_in_chain", "is_failure", "is_cascade", "is_planned", "shift_code",
                      "category_code"]


def downtime_correlation(spark, tables_dir) -> DataFrame:
    """Correlation of stoppage duration with position, cause flags, shift and category codes."""
    v = _downtime_variables(Plant(spark, tables_dir))
    return co.correlate(co.fixed_pairs(v, [], DOWNTIME_VARIABLES), [])


def top_correlations(spark, tables_dir) -> DataFrame:
    """The five strongest stoppage variable pairs by absolute Pearson r."""
    return co.top_correlations(downtime_correlation(spark, tables_dir))


def rank_correlation_test(spark, tables_dir) -> DataFrame:
    """Spearman correlation of asset position with stoppage duration and its two-sided p-value."""
    v = _downtime_variables(Plant(spark, tables_dir)).select(
        F.lit("position_in_chain").alias("var_a"), F.lit("duration").alias("var_b"),
        F.col("position_in_chain").cast("double").alias("x"), F.col("duration").cast("double").alias("y"))
    v = v.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return co.rank_correlation_test(v)
