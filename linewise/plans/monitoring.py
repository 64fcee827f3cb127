"""Jobs over loaded readings: anomaly summaries, breach and health measures, alert rules.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators import alerts as al
from linewise.operators import anomaly as an
from linewise.operators import graph as gr
from linewise.operators import oee as oee_ops
from linewise.plans.structure import criticality_table, mean_health
from linewise.sources.tables import Plant


def anomaly_rate_by_sensor(spark, tables_dir) -> DataFrame:
    """Per channel anomaly and danger rates, value range, zone shares, cascade split and risk class."""
    p = Plant(spark, tables_dir)
    return an.anomaly_rate_by_sensor(p.readings, p.channels)


def component_summary(spark, tables_dir) -> DataFrame:
    """Per asset readings, anomalies, failure events and mean health."""
    return an.component_summary(Plant(spark, tables_dir).readings)


def sensor_type_summary(spark, tables_dir) -> DataFrame:
    """Count, mean, min and max of reading values per sensor type."""
    return an.sensor_type_summary(Plant(spark, tables_dir).readings)


def zone_distribution(spark, tables_dir) -> DataFrame:
    """Count and share of vibration readings per severity zone."""
    return an.zone_distribution(Plant(spark, tables_dir).readings)


def anomaly_breakdown(spark, tables_dir) -> DataFrame:
    """Anomalies overall, per asset and per sensor type."""
    return an.anomaly_breakdown(Plant(spark, tables_dir).readings)


def latest_readings(spark, tables_dir) -> DataFrame:
    """The five newest readings with asset and channel names."""
    p = Plant(spark, tables_dir)
    return an.latest_readings(p.readings, p.channels, p.assets)


def breach_rate(spark, tables_dir) -> DataFrame:
    """Share of each asset's readings strictly above the alarm threshold."""
    p = Plant(spark, tables_dir)
    return an.breach_rate(p.readings, p.channels)


def breach_measures(spark, tables_dir) -> DataFrame:
    """Alarm and danger breaches per asset with a status label."""
    p = Plant(spark, tables_dir)
    return an.breach_measures(p.readings, p.channels)


def alert_measures(spark, tables_dir) -> DataFrame:
    """Anomaly and severe-zone counts per line and its most alerting asset."""
    p = Plant(spark, tables_dir)
    return an.alert_measures(p.readings, p.assets)


def violation_rate(spark, tables_dir) -> DataFrame:
    """Share of reporting days with an anomaly per asset, banded."""
    return an.violation_rate(Plant(spark, tables_dir).readings)


def health_measures(spark, tables_dir) -> DataFrame:
    """Health, reliability and event measures per asset and month."""
    return an.health_measures(Plant(spark, tables_dir).readings)


def health_month_delta(spark, tables_dir) -> DataFrame:
    """Mean health per asset and month less the previous calendar month."""
    return an.health_month_delta(an.health_measures(Plant(spark, tables_dir).readings))


def health_zones(spark, tables_dir) -> DataFrame:
    """Green, amber or red zone of mean health per asset and month."""
    return an.health_zones(an.health_measures(Plant(spark, tables_dir).readings))


def sensor_daily_trend(spark, tables_dir) -> DataFrame:
    """Daily mean per channel with 7- and 14-day trailing means."""
    return al.sensor_daily_trend(Plant(spark, tables_dir).readings)


def sustained_alerts(spark, tables_dir) -> DataFrame:
    """Runs of three or more days with the 7-day mean above the alarm."""
    p = Plant(spark, tables_dir)
    return al.sustained_alerts(al.sensor_daily_trend(p.readings, windows=(7,)), p.channels)


def rising_alerts(spark, tables_dir) -> DataFrame:
    """Channel days above the alarm with a rising 7-day slope."""
    p = Plant(spark, tables_dir)
    return al.rising_alerts(al.daily_means(p.readings), p.channels)


def percentile_limits(spark, tables_dir) -> DataFrame:
    """Soft control limits of stoppage duration per category and each stoppage's cost class."""
    return al.percentile_limits(Plant(spark, tables_dir).valid_stoppages)


def co_alerts(spark, tables_dir) -> DataFrame:
    """Paired channels raised on a line and day when a trigger channel breaches."""
    p = Plant(spark, tables_dir)
    return al.co_alerts(p.readings, p.channels, p.assets)


def bottleneck_waterfall(spark, tables_dir) -> DataFrame:
    """Per line, the asset with the lowest mean health and its pooled OEE waterfall."""
    p = Plant(spark, tables_dir)
    health = mean_health(p).join(p.assets.select("component_id", "line_id"), "component_id")
    w = Window.partitionBy("line_id").orderBy(F.col("mean_health").asc(), F.col("component_id").desc())
    worst = health.filter(F.col("mean_health").isNotNull()).withColumn("_rn", F.row_number().over(w)).filter(
        "_rn = 1").select("line_id", F.col("component_id").alias("bottleneck"), "mean_health")
    pooled = oee_ops.pooled_oee(p.shifts, p.valid_stoppages, p.valid_counts,
                                by=[("component_id", F.col("component_id"))])
    j = worst.join(pooled.withColumnRenamed("component_id", "bottleneck"), "bottleneck", "left")
    a, pf, q = F.col("availability"), F.col("performance"), F.col("quality")
    oee = F.when(a == 0, 0.0).otherwise(a * pf * q)
    return j.select("line_id", "bottleneck", "mean_health", "availability", "performance", "quality",
                    oee.alias("oee"), (100 * (1 - a)).alias("availability_loss"),
                    (100 * a * (1 - pf)).alias("performance_loss"), (100 * a * pf * (1 - q)).alias("quality_loss"))


def risk_profile(spark, tables_dir) -> DataFrame:
    """Each asset's criticality scores beside fleet means, with rank, tier and health weighting."""
    p = Plant(spark, tables_dir)
    return gr.risk_profile(criticality_table(p), mean_health(p))


def at_risk_components(spark, tables_dir) -> DataFrame:
    """Number of assets with high criticality and poor mean health."""
    p = Plant(spark, tables_dir)
    return gr.at_risk_components(criticality_table(p), mean_health(p))
