"""Anomaly, breach and health summaries over loaded readings.

All of these are single aggregations over the readings fact (partial
aggregation on the map side, so a chatty asset only adds map-side work), with
small dimension tables joined after the fact has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import ratio, year_month


def _limits(channels: DataFrame) -> DataFrame:
    return channels.select("sensor_id", F.col("iso_alarm_threshold").alias("alarm"),
                           F.col("iso_danger_threshold").alias("danger"))


def anomaly_rate_by_sensor(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel: anomaly and danger rates, value range, zone shares, cascade split and risk."""
    r = readings.join(_limits(channels), "sensor_id", "left")
    anomaly = F.col("is_anomaly") == 1
    g = r.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.count_if(anomaly).alias("anomalies"),
        F.count_if(F.col("danger").isNotNull() & (F.col("value") >= F.col("danger"))).alias("dangers"),
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count("iso_zone").alias("_zoned"),
        F.count_if(F.col("iso_zone") == "C").alias("_zone_c"),
        F.count_if(F.col("iso_zone") == "D").alias("_zone_d"),
        F.count_if(anomaly & (F.col("cascade_flag") == 1)).alias("cascade_anomalies"),
        F.count_if(anomaly & (F.col("cascade_flag") == 0)).alias("intrinsic_anomalies"),
        F.max(F.col("alarm").isNotNull()).alias("_has_alarm"))
    rate = ratio("anomalies", "readings")
    risk = (F.when(~F.col("_has_alarm"), "NO_THRESHOLD").when(rate >= 0.20, "HIGH_RISK")
            .when(rate >= 0.10, "ELEVATED").when(rate >= 0.05, "MODERATE").when(rate > 0, "LOW")
            .otherwise("NOMINAL"))
    return g.select("sensor_id", "readings", "anomalies", rate.alias("anomaly_rate"), "dangers",
                    ratio("dangers", "readings").alias("danger_rate"), "mean_value", "min_value", "max_value",
                    ratio("_zone_c", "_zoned").alias("zone_c_share"), ratio("_zone_d", "_zoned").alias("zone_d_share"),
                    "cascade_anomalies", "intrinsic_anomalies", risk.alias("risk"))


def component_summary(readings: DataFrame) -> DataFrame:
    """Per asset: readings, anomalies, anomaly rate, failure events and mean health."""
    g = readings.groupBy("component_id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
        F.count_if(F.col("is_failure_event") == 1).alias("failure_events"),
        F.avg("health_score").alias("mean_health"))
    return g.select("component_id", "readings", "anomalies", ratio("anomalies", "readings").alias("anomaly_rate"),
                    "failure_events", "mean_health")


def sensor_type_summary(readings: DataFrame) -> DataFrame:
    """Count, mean, min and max of reading values per sensor type."""
    return readings.groupBy("sensor_type").agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def zone_distribution(readings: DataFrame) -> DataFrame:
    """Count and share of zoned (vibration) readings per severity zone."""
    g = readings.filter(F.col("iso_zone").isNotNull()).groupBy("iso_zone").agg(F.count("*").alias("readings"))
    return g.select("iso_zone", "readings",
                    ratio("readings", F.sum("readings").over(Window.partitionBy())).alias("share"))


def anomaly_breakdown(readings: DataFrame) -> DataFrame:
    """Anomalies overall, per asset and per sensor type, from one grouping-sets aggregate."""
    a = readings.filter(F.col("is_anomaly") == 1).select(
        F.col("component_id").cast("string").alias("component"), "sensor_type", "sensor_id", "ts")
    g = a.groupingSets([[], ["component"], ["sensor_type"]], "component", "sensor_type").agg(
        F.grouping_id().alias("_gid"), F.count("*").alias("anomalies"),
        F.countDistinct("sensor_id").alias("sensors"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # grouping_id bits: component is the high bit, sensor_type the low bit (1 = aggregated away)
    level = F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "component").otherwise("sensor_type")
    value = F.when(F.col("_gid") == 1, F.col("component")).when(F.col("_gid") == 2, F.col("sensor_type"))
    total = F.sum(F.when(F.col("_gid") == 3, F.col("anomalies"))).over(Window.partitionBy())
    return g.select(level.alias("level"), value.alias("group_value"), "anomalies", "sensors",
                    ratio("anomalies", total).alias("share"), "first_ts", "last_ts")


def latest_readings(readings: DataFrame, channels: DataFrame, assets: DataFrame, k: int = 5) -> DataFrame:
    """The newest k readings (ts descending, then sensor_id), with asset and channel names.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so no full sort of the fact happens.
    """
    top = readings.select("sensor_id", "ts", "component_id", "value").orderBy(
        F.col("ts").desc(), F.col("sensor_id").asc()).limit(k)
    names = assets.select("component_id", "component_name")
    types = channels.select("sensor_id", "sensor_type")
    out = top.join(names, "component_id", "left").join(types, "sensor_id", "left")
    return out.select("sensor_id", "ts", "component_name", "sensor_type", "value").orderBy(
        F.col("ts").desc(), F.col("sensor_id").asc())


def breach_rate(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Share of each asset's readings strictly above the alarm, over channels that have one.

    The limits, at most one per sensor, go to the readings, which stay where they are read.
    """
    alarm = channels.filter(F.col("iso_alarm_threshold").isNotNull()).select(
        "sensor_id", F.col("iso_alarm_threshold").alias("alarm"))
    g = readings.join(F.broadcast(alarm), "sensor_id").groupBy("component_id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("value") > F.col("alarm")).alias("breaches"))
    assets = channels.select("component_id").distinct()
    j = assets.join(g, "component_id", "left").fillna(0, subset=["readings", "breaches"])
    return j.select("component_id", F.col("readings").cast("bigint"), F.col("breaches").cast("bigint"),
                    F.coalesce(ratio("breaches", "readings"), F.lit(0.0)).alias("breach_rate"))


def breach_measures(readings: DataFrame, channels: DataFrame, by=("component_id",)) -> DataFrame:
    """Readings strictly above alarm and danger limits at a grain, with a status label."""
    r = readings.join(_limits(channels), "sensor_id", "left")
    g = r.groupBy(*by).agg(F.count_if(F.col("value") > F.col("alarm")).alias("alarm_breaches"),
                           F.count_if(F.col("value") > F.col("danger")).alias("danger_breaches"))
    status = (F.when(F.col("danger_breaches") > 0, "Critical").when(F.col("alarm_breaches") > 5, "Warning")
              .when(F.col("alarm_breaches") > 0, "Caution").otherwise("Normal"))
    return g.withColumn("status", status)


def alert_measures(readings: DataFrame, assets: DataFrame, by=("line_id",)) -> DataFrame:
    """Anomaly and zone C/D counts at a grain, and the asset with the most anomalies.

    Readings are first reduced to one row per (grain, asset), so the choice of
    the top asset is a max over a small table.
    """
    a = assets.select("component_id", "line_id", "component_name")
    per_asset = readings.groupBy("component_id").agg(
        F.count_if(F.col("is_anomaly") == 1).alias("anomalies"), F.count_if(F.col("iso_zone") == "C").alias("zone_c"),
        F.count_if(F.col("iso_zone") == "D").alias("zone_d"))
    j = per_asset.join(a, "component_id", "left")
    top = F.max(F.when(F.col("anomalies") > 0,
                       F.struct("anomalies", "component_name", "component_id")))["component_id"]
    return j.groupBy(*by).agg(F.sum("anomalies").cast("bigint").alias("anomalies"),
                              F.sum("zone_c").cast("bigint").alias("zone_c"),
                              F.sum("zone_d").cast("bigint").alias("zone_d"), top.alias("top_component"))


def violation_rate(readings: DataFrame, by=("component_id",)) -> DataFrame:
    """Share of reporting days with an anomaly, banded none/low/medium/high/severe."""
    days = readings.groupBy(*by, F.to_date("ts").alias("_d")).agg(F.max("is_anomaly").alias("_any"))
    g = days.groupBy(*by).agg(F.count("*").alias("days"), F.count_if(F.col("_any") == 1).alias("anomaly_days"))
    rate = ratio("anomaly_days", "days")
    band = (F.when(rate == 0, "none").when(rate <= 0.10, "low").when(rate <= 0.30, "medium")
            .when(rate <= 0.60, "high").otherwise("severe"))
    return g.select(*by, "days", "anomaly_days", rate.alias("rate"), band.alias("band"))


def health_measures(readings: DataFrame, by=None) -> DataFrame:
    """Health, reliability and event measures at a grain (default asset and month of ts)."""
    if by is None:
        by = [("component_id", F.col("component_id")), ("month", year_month("ts"))]
    keys = [n for n, _ in by]
    g = readings.groupBy(*[e.alias(n) for n, e in by]).agg(
        F.avg("health_score").alias("mean_health"), F.min("health_score").alias("min_health"),
        F.stddev_pop("health_score").alias("sd_health"), F.avg("r_derated").alias("mean_r"),
        F.avg("arrhenius_factor").alias("mean_af"),
        F.count_if(F.col("is_failure_event") == 1).alias("failure_events"),
        F.avg("cascade_flag").alias("cascade_rate"),
        F.max(F.when(F.col("is_failure_event") == 1, 1).otherwise(0)).alias("has_failure"),
        F.max(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).alias("has_anomaly"))
    return g.select(*keys, "mean_health", "min_health", "sd_health", "mean_r", "mean_af", "failure_events",
                    "cascade_rate", "has_failure", "has_anomaly")


def health_month_delta(measures: DataFrame) -> DataFrame:
    """Mean health less that of the previous calendar month (a gap month gives NULL).

    A self-join on the month before, not a lag: a lag would reach back across
    a month without readings.
    """
    m = measures.select("component_id", "month", "mean_health")
    prev = m.select("component_id", F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1),
                                                  "yyyy-MM").alias("month"), F.col("mean_health").alias("_prev"))
    j = m.join(prev, ["component_id", "month"], "left")
    return j.select("component_id", "month", "mean_health", (F.col("mean_health") - F.col("_prev")).alias("delta"))


def health_zones(measures: DataFrame) -> DataFrame:
    """Green from mean health 90, amber from 75, else red; NULL without health."""
    h = F.col("mean_health")
    zone = F.when(h >= 90, "green").when(h >= 75, "amber").when(h.isNotNull(), "red")
    return measures.select("component_id", "month", "mean_health", zone.alias("zone"))
