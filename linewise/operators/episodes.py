"""Alarm episodes: longest series of a channel's readings that are all in alarm.

Series are found day by day first.  Those that reach midnight may go on, so a day also
says whether its first and last reading are in alarm.  Joining the days then looks at a few
rows per channel and day, not at readings, and a late reading changes one day only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A series of alarms within a day, or one row with ``readings`` 0 for a day without any.
DAY_SERIES = ("date date, sensor_id bigint, start_ts timestamp, end_ts timestamp, readings bigint, peak double, "
              "from_start boolean, to_end boolean")


def day_series(readings: DataFrame) -> DataFrame:
    """The series of alarms of each channel and day of ``readings`` (sensor_id, ts, value, is_anomaly, date)."""
    day = Window.partitionBy("sensor_id", "date")
    in_order = day.orderBy("ts")
    rows = readings.select("sensor_id", "date", "ts", "value", "is_anomaly").withColumns({
        "n": F.row_number().over(in_order), "quiet": F.sum(1 - F.col("is_anomaly")).over(in_order)})
    # all alarms between two quiet readings have seen the same number of quiet ones
    series = rows.groupBy("sensor_id", "date", "quiet").agg(
        *_joined("is_anomaly = 1", F.col("ts"), F.col("ts"), F.lit(1), F.col("value")),
        F.min("n").alias("first"), F.max("n").alias("last"))
    series = series.withColumns({"rows": F.max("last").over(day), "all": F.sum("readings").over(day)})
    # a quiet reading comes first in its group, so a series from the day's first reading on has quiet = 0
    return series.filter((F.col("readings") > 0) | ((F.col("all") == 0) & (F.col("first") == 1))).select(
        "date", "sensor_id", "start_ts", "end_ts", "readings", "peak",
        ((F.col("readings") > 0) & (F.col("quiet") == 0)).alias("from_start"),
        ((F.col("readings") > 0) & (F.col("last") == F.col("rows"))).alias("to_end"))


def _joined(condition: str, start, end, count, peak) -> list:
    """Aggregates of a series over the rows that fulfil ``condition``."""
    own = lambda c: F.when(F.expr(condition), c)
    return [F.min(own(start)).alias("start_ts"), F.max(own(end)).alias("end_ts"),
            F.coalesce(F.sum(own(count)), F.lit(0)).cast("bigint").alias("readings"), F.max(own(peak)).alias("peak")]


def alarm_episodes(series: DataFrame, channels: DataFrame) -> DataFrame:
    """Episodes of each channel from its series of all days: first and last time, readings, peak and danger.

    ``danger`` is 1 if a value reaches the channel's danger threshold.
    """
    in_order = Window.partitionBy("sensor_id").orderBy("date", F.col("start_ts").asc_nulls_first())
    goes_on = F.coalesce(F.lag("to_end").over(in_order) & F.col("from_start"), F.lit(False))
    episodes = series.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "episode", F.sum("new").over(in_order)).filter("readings > 0").groupBy("sensor_id", "episode").agg(
        *_joined("true", F.col("start_ts"), F.col("end_ts"), F.col("readings"), F.col("peak")))
    danger = channels.select("sensor_id", "iso_danger_threshold")
    return episodes.join(danger, "sensor_id", "left").select(
        "sensor_id", "start_ts", "end_ts", "readings", "peak",
        F.when(F.col("peak") >= F.col("iso_danger_threshold"), 1).otherwise(0).alias("danger"))
