"""Columns that reports slice by, derived row by row from readings, shifts, stoppages, failures and assets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.intervals import derive_duration
from linewise.operators.reliability import hours_after


def week_of_year_monday(d: Column) -> Column:
    """Week number where weeks start on Monday and the week holding 1 January is week 1."""
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    jan1_index = (F.dayofweek(jan1) + 5) % 7          # 0 = Monday
    return (F.floor((F.dayofyear(d) - 1 + jan1_index) / 7) + 1).cast("int")


def enrich_readings(readings: DataFrame) -> DataFrame:
    """Add health in percent, date, hour and period: Night before 8, Day before 16, then Evening."""
    hour = F.hour("ts")
    return readings.withColumns({
        "health_percent": F.col("r_derated") * 100,
        "date": F.to_date("ts"),
        "hour": hour,
        "period": F.when(hour < 8, "Night").when(hour < 16, "Day").when(hour < 24, "Evening"),
    })


def enrich_shifts(shifts: DataFrame) -> DataFrame:
    """Add month, Monday week (1 January in week 1), quarter and the number of the shift in its day."""
    h = F.hour("planned_start_ts")
    return shifts.withColumns({
        "month": F.month("shift_date"),
        "week": week_of_year_monday(F.col("shift_date")),
        "quarter": F.quarter("shift_date"),
        "shift_number": F.when(h < 8, 1).when(h < 16, 2).otherwise(3),
    })


def enrich_downtime(stoppages: DataFrame) -> DataFrame:
    """Add the minutes from start to end, the recorded duration in hours, and cascade and unplanned flags.

    Recorded durations can differ from the times, so both are given.
    """
    category = F.col("downtime_category")
    return derive_duration(stoppages, "start_ts", "end_ts", "elapsed_min").withColumns({
        "duration_h": F.col("duration_min") / 60.0,
        "is_cascade": F.when(category == "cascade_upstream", 1).otherwise(0),
        "is_unplanned": F.when(category == "unplanned_failure", 1).otherwise(0),
    })


def enrich_failures(failures: DataFrame, epoch: _dt.datetime | None = None) -> DataFrame:
    """Failure timestamp, date and month from hours after the epoch (t_failure_abs)."""
    ts = hours_after(epoch, F.col("t_failure_abs"))
    return failures.withColumns({"failure_ts": ts, "failure_date": F.to_date(ts),
                                 "failure_month": F.date_format(ts, "yyyy-MM")})


def label_assets(assets: DataFrame, channels: DataFrame) -> DataFrame:
    """Each asset's place in its line, strategy, whether it has a thermal model, and its sensor types."""
    sensors = channels.groupBy("component_id").agg(
        F.count("*").alias("channels"), F.sort_array(F.collect_set("sensor_type")).alias("sensor_types"))
    return assets.join(sensors, "component_id", "left").select(
        "component_id", "component_name", "line_id", "position_in_chain", "maintenance_strategy",
        F.col("activation_energy_ev").isNotNull().alias("has_thermal_model"),
        F.coalesce("channels", F.lit(0)).cast("bigint").alias("channels"),
        F.coalesce("sensor_types", F.array().cast("array<string>")).alias("sensor_types"))
