"""Outages as they really happened, from stoppages that overlap or go on in the next shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import round_half_away


def _numbered(intervals: DataFrame, *keys: str) -> DataFrame:
    """Add ``run``: the number of the stretch of touching intervals that each belongs to, within ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start_ts") <= reached, 0).otherwise(1)
    return intervals.withColumn("new", new).withColumn(
        "run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("new")


def continuous_outages(stoppages: DataFrame) -> DataFrame:
    """Join the valid ``stoppages`` of each asset that overlap or touch, directly or through others.

    Stoppages are joined within the day they start on first, and then the few stretches of
    each day, so an asset with very many stoppages is not put in order by one task.
    """
    rows = stoppages.filter("start_ts < end_ts").select(
        "component_id", "shift_id", "downtime_category", "start_ts", "end_ts", F.to_date("start_ts").alias("day"))
    rows = _numbered(rows, "component_id", "day")
    micros = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    parts = rows.groupBy("component_id", "day", "run", "downtime_category", "shift_id").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum(micros).alias("summed"),
        F.count("*").alias("stoppages")).withColumnRenamed("run", "stretch")
    stretches = parts.groupBy("component_id", "day", "stretch").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    outages = _numbered(stretches, "component_id").select("component_id", "day", "stretch", "run")
    parts = parts.join(outages, ["component_id", "day", "stretch"])

    by_category = parts.groupBy("component_id", "run", "downtime_category").agg(F.sum("summed").alias("summed"))
    main = by_category.groupBy("component_id", "run").agg(
        F.min(F.struct(-F.col("summed"), "downtime_category"))["downtime_category"].alias("main_category"))
    found = parts.groupBy("component_id", "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("summed").alias("summed"),
        F.sum("stoppages").alias("stoppages"), F.countDistinct("shift_id").alias("shifts")).join(main, ["component_id", "run"])
    minutes = lambda x, name: round_half_away(x / 6e7, 2).alias(name)
    return found.select(
        "component_id", "start_ts", "end_ts", minutes(micros, "outage_min"), "stoppages", "shifts",
        minutes(F.col("summed"), "summed_min"), minutes(F.col("summed") - micros, "double_min"), "main_category")
