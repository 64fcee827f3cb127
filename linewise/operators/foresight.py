"""Early signs of failures: how long before one the alarms began, and where a trend will end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import ratio
from linewise.functions.quantiles import exact_percentiles
from linewise.operators.reliability import epoch_micros, hours_between


def lives(timeline: DataFrame, epoch: dt.datetime | None = None) -> DataFrame:
    """Each completed life: component_id, cycle_number, begin_ts (the end of the repair before it) and failure_ts."""
    before = F.lag("restored_ts").over(Window.partitionBy("component_id").orderBy("cycle_number"))
    return timeline.select("component_id", "cycle_number", "failure_ts", F.coalesce(
        before, F.timestamp_micros(F.lit(epoch_micros(epoch)))).alias("begin_ts"))


def failure_warnings(readings: DataFrame, channels: DataFrame, timeline: DataFrame,
                     epoch: dt.datetime | None = None) -> DataFrame:
    """One row for each failure and channel of the asset with an alarm threshold and a reading in that life.

    warning_ts is the first reading from which on all up to the failure are in alarm, or null.
    Readings meet lives by asset and day, so a long history costs a reading nothing.
    """
    days = F.sequence(F.to_date("begin_ts"), F.to_date("failure_ts"))
    spans = lives(timeline, epoch).filter("begin_ts <= failure_ts").withColumn("day", F.explode(days))
    with_limit = channels.filter("iso_alarm_threshold is not null").select("sensor_id")
    case = ["component_id", "cycle_number", "sensor_id"]
    found = readings.select("component_id", "sensor_id", "ts", "is_anomaly", F.to_date("ts").alias("day")).join(
        with_limit, "sensor_id", "left_semi").join(spans, ["component_id", "day"]).filter(
        F.col("ts").between(F.col("begin_ts"), F.col("failure_ts")))
    # the last quiet reading of each case, and the first alarm after it
    quiet = F.when(F.col("is_anomaly") == 0, F.col("ts"))
    cases = found.groupBy(*case).agg(F.max(quiet).alias("quiet_ts"), F.first("failure_ts").alias("failure_ts"))
    later = found.select(*case, "ts").join(cases.select(*case, "quiet_ts"), case).filter(
        F.col("quiet_ts").isNull() | (F.col("ts") > F.col("quiet_ts"))).groupBy(*case).agg(F.min("ts").alias("warning_ts"))
    return cases.drop("quiet_ts").join(later, case, "left")


def warning_lead_time(warnings: DataFrame, assets: DataFrame, channels: DataFrame) -> DataFrame:
    """Per asset type and sensor type, how often and how long before a failure the alarms began for good.

    ``first_warnings`` counts the failures of which no other channel warned earlier.
    """
    earliest = warnings.groupBy("component_id", "cycle_number").agg(F.min("warning_ts").alias("earliest_ts"))
    rows = warnings.join(earliest, ["component_id", "cycle_number"]).join(
        assets.select("component_id", "component_name"), "component_id").join(
        channels.select("sensor_id", "sensor_type"), "sensor_id").select(
        "component_name", "sensor_type", hours_between(F.col("warning_ts"), F.col("failure_ts")).alias("lead_h"),
        (F.col("warning_ts") == F.col("earliest_ts")).alias("first"))
    by = ["component_name", "sensor_type"]
    counts = rows.groupBy(*by).agg(F.count("*").alias("cases"), F.count("lead_h").alias("warned"),
                                   F.count_if("first").alias("first_warnings"))
    median = exact_percentiles(rows, by, "lead_h", [0.5], ["median_lead_h"]).drop("n")
    return counts.join(median, by, "left").select(
        *by, "cases", "warned", ratio("warned", "cases").alias("warned_share"), "median_lead_h", "first_warnings")


def degradation_forecast(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Days until the trend of each channel in its current life cycle reaches the alarm and danger limits.

    The trend is a least-squares line through the readings of the highest cycle number.  Its sums
    are taken around the means, so readings with a large offset lose no precision.
    """
    limits = channels.filter("iso_alarm_threshold is not null").select(
        "sensor_id", F.col("iso_alarm_threshold").alias("alarm"), F.col("iso_danger_threshold").alias("danger"))
    day = F.lit(8.64e10)
    x = (F.unix_micros("ts") - epoch_micros()) / day
    # one row per channel and cycle, of which the latest stays
    cycles = readings.groupBy("sensor_id", "cycle_number").agg(
        F.count("*").alias("n"), F.max("ts").alias("last_ts"), F.regr_slope("value", x).alias("slope"),
        F.avg(x).alias("mean_x"), F.avg("value").alias("mean_y"), F.min("value").alias("low"), F.max("value").alias("high"))
    latest = cycles.groupBy("sensor_id").agg(F.max_by(F.struct("n", "last_ts", "slope", "mean_x", "mean_y", "low", "high"),
                                                      "cycle_number").alias("c")).select("sensor_id", "c.*")
    slope = F.when(F.col("n") > 1, F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.col("slope")))
    last_x = (F.unix_micros("last_ts") - epoch_micros()) / day
    rows = latest.join(limits, "sensor_id").withColumn("slope_per_day", slope).withColumn(
        "level", F.col("mean_y") + F.col("slope_per_day") * (last_x - F.col("mean_x")))
    return rows.select("sensor_id", "n", "last_ts", "slope_per_day", "level",
                       _days_until(F.col("alarm")).alias("days_to_alarm"), _days_until(F.col("danger")).alias("days_to_danger"))


def _days_until(limit: Column) -> Column:
    level, slope = F.col("level"), F.col("slope_per_day")
    return F.when(level >= limit, 0.0).when((level < limit) & (slope > 0), (limit - level) / slope)
