"""Sensor trends and alert rules: sustained and rising limits, soft control limits, paired channels.

Daily means are computed once per (channel, date); every rule then works on
that daily table, whose size is channels × days, not readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.quantiles import exact_percentiles

# Default paired-channel rules: a breach on the first type raises the second type on the same line and day.
DEFAULT_CO_ALERT_RULES = [("temperature", "vibration"), ("oil_debris", "vibration")]


def daily_means(readings: DataFrame, sensor_ids=None) -> DataFrame:
    r = readings if sensor_ids is None else readings.filter(F.col("sensor_id").isin(list(sensor_ids)))
    return r.groupBy("sensor_id", F.to_date("ts").alias("date")).agg(F.avg("value").alias("daily_mean"))


def sensor_daily_trend(readings: DataFrame, sensor_ids=None, windows=(7, 14)) -> DataFrame:
    """Daily mean per channel on the grid of reporting dates, with trailing means.

    The grid is every chosen channel on every date on which any of them
    reported; a channel's missing day has a NULL mean and is skipped by the
    trailing averages, which count grid rows (partial windows allowed).
    """
    daily = daily_means(readings, sensor_ids)
    dates = daily.select("date").distinct()
    sensors = daily.select("sensor_id").distinct()
    overall = dates.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    # each channel spans the whole reporting period (one-row bounds); the join keeps reporting dates only
    grid = sensors.crossJoin(F.broadcast(overall)).select(
        "sensor_id", F.explode(F.sequence("_first", "_last")).alias("date")).join(dates, "date")
    g = grid.join(daily, ["sensor_id", "date"], "left")
    w = Window.partitionBy("sensor_id").orderBy("date")
    cols = {f"mean_{n}": F.avg("daily_mean").over(w.rowsBetween(1 - n, 0)) for n in windows}
    return g.select("sensor_id", "date", "daily_mean", *[c.alias(n) for n, c in cols.items()])


def sustained_alerts(trend: DataFrame, channels: DataFrame, days: int = 3, column: str = "mean_7") -> DataFrame:
    """Runs of consecutive calendar dates where a channel's trailing mean exceeds its alarm.

    Gaps and islands: within a channel, date minus the row number of the
    above-limit dates is constant along a run of consecutive dates.
    """
    alarm = channels.filter(F.col("iso_alarm_threshold").isNotNull()).select(
        "sensor_id", F.col("iso_alarm_threshold").alias("alarm"))
    above = trend.join(alarm, "sensor_id").filter(F.col(column) > F.col("alarm"))
    w = Window.partitionBy("sensor_id").orderBy("date")
    above = above.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    runs = above.groupBy("sensor_id", "_island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.max(column).alias("peak"))
    return runs.filter(F.col("days") >= days).select("sensor_id", "start_date", "end_date", "days", "peak")


def rising_alerts(daily: DataFrame, channels: DataFrame, span_days: int = 7) -> DataFrame:
    """Channel days above the alarm whose least-squares slope over the last week is positive."""
    alarm = channels.filter(F.col("iso_alarm_threshold").isNotNull()).select(
        "sensor_id", F.col("iso_alarm_threshold").alias("alarm"))
    d = daily.filter(F.col("daily_mean").isNotNull()).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("sensor_id").orderBy("_day").rangeBetween(1 - span_days, 0)
    d = d.withColumns({"slope": F.regr_slope("daily_mean", "_day").over(w),
                       "_pts": F.count("daily_mean").over(w)})
    d = d.withColumn("slope", F.when(F.col("_pts") >= 2, F.col("slope")))
    j = d.join(alarm, "sensor_id")
    return j.filter((F.col("daily_mean") > F.col("alarm")) & (F.col("slope") > 0)).select(
        "sensor_id", "date", "daily_mean", "slope")


def percentile_limits(stoppages: DataFrame) -> DataFrame:
    """Quartile-style soft limits of duration per category, and each stoppage's cost class."""
    lim = exact_percentiles(stoppages, ["downtime_category"], "duration_min", [0.25, 0.50, 0.75, 0.95]).drop("n")
    j = stoppages.select("downtime_id", "downtime_category", "duration_min").join(lim, "downtime_category")
    cls = (F.when(F.col("duration_min") > F.col("p95"), "FULL_SHIFT_LOSS")
           .when(F.col("duration_min") > F.col("p75"), "HIGH_COST").otherwise("NORMAL"))
    return j.select("downtime_id", "downtime_category", "duration_min", "p25", "p50", "p75", "p95",
                    cls.alias("cost_class"))


def co_alerts(readings: DataFrame, channels: DataFrame, assets: DataFrame, rules=None) -> DataFrame:
    """Paired channels raised on a line and day where a trigger-type channel breached.

    Trigger breaches are counted per (line, day, paired type) first; paired
    channels of the line are then joined on (line, type), and their own
    anomalies that day are reported as tagged cascade readings.
    """
    rules = rules or DEFAULT_CO_ALERT_RULES
    rule_df = readings.sparkSession.createDataFrame(rules, "trigger_type string, paired_type string")
    line = assets.select("component_id", "line_id")
    r = readings.select("sensor_id", "component_id", "sensor_type", "is_anomaly",
                        F.to_date("ts").alias("date")).join(line, "component_id")
    # the rule list is a handful of rows given by the caller
    triggers = r.filter(F.col("is_anomaly") == 1).join(
        F.broadcast(rule_df), F.col("sensor_type") == F.col("trigger_type")).groupBy(
        "line_id", "date", "paired_type").agg(F.count("*").alias("triggers"))
    paired = channels.select("sensor_id", "component_id", F.col("sensor_type").alias("paired_type")).join(
        line, "component_id")
    j = triggers.join(paired, ["line_id", "paired_type"])
    tagged = r.filter(F.col("is_anomaly") == 1).groupBy("sensor_id", "date").agg(F.count("*").alias("tagged"))
    out = j.join(tagged, ["sensor_id", "date"], "left")
    return out.select("line_id", "date", "sensor_id", F.col("triggers").cast("bigint"),
                      F.coalesce(F.col("tagged"), F.lit(0)).cast("bigint").alias("tagged"))
