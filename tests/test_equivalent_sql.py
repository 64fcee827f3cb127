"""Jobs against equivalent SQL statements of the same result, run by DuckDB on the same tables."""

import pytest
from pyspark.sql import functions as F

import sqlcompare
from linewise.operators.quality import validate_stoppages
from linewise.plans import enrichment, jobs, loading, monitoring, statistics, structure
from linewise.plans import equivalent_sql as R
from linewise.sources.tables import Plant


def _readings(spark, d):
    return Plant(spark, d).readings.drop("sensor_type")


def _verdict(spark, d):
    return validate_stoppages(Plant(spark, d).stoppages).select(
        "downtime_id", F.col("valid").cast("int"), "reason", "overlaps")


CASES = {
    "clean_readings": (_readings, R.CLEAN_READINGS_SQL, ["sensor_id", "ts"]),
    "shift_availability": (jobs.shift_availability, R.SHIFT_AVAILABILITY_SQL, ["shift_id"]),
    "pareto_by_cause": (jobs.pareto_by_cause, R.PARETO_BY_CAUSE_SQL, ["downtime_category"]),
    "component_summary": (monitoring.component_summary, R.COMPONENT_SUMMARY_SQL, ["component_id"]),
    "preflight_profile": (loading.preflight_profile, R.PREFLIGHT_PROFILE_SQL, ["telemetry_rows"]),
    "telemetry_file_audit": (loading.telemetry_file_audit, R.TELEMETRY_FILE_AUDIT_SQL, ["file_name"]),
    "weekly_downtime_rate": (jobs.weekly_downtime_rate, R.WEEKLY_DOWNTIME_RATE_SQL, ["year", "week"]),
    "mtbf_summary": (jobs.mtbf_summary, R.MTBF_SUMMARY_SQL,
                     ["component_id", "beta_mid", "eta_nominal_h", "eta_effective_h"]),
    "downtime_verdict": (_verdict, R.DOWNTIME_VERDICT_SQL, ["downtime_id"]),
    "shift_quality": (jobs.shift_quality, R.SHIFT_QUALITY_SQL, ["shift_id"]),
    "six_big_losses": (jobs.six_big_losses, R.SIX_BIG_LOSSES_SQL, ["shift_id"]),
    "clamped_oee": (jobs.clamped_oee, R.CLAMPED_OEE_SQL, ["shift_id"]),
    "pareto_by_component": (jobs.pareto_by_component, R.PARETO_BY_COMPONENT_SQL, ["component_id"]),
    "cascade_attribution": (jobs.cascade_attribution, R.CASCADE_ATTRIBUTION_SQL, ["root_cause_component_id"]),
    "monthly_downtime": (jobs.monthly_downtime, R.MONTHLY_DOWNTIME_SQL, ["month", "component_id"]),
    "weekly_downtime": (jobs.weekly_downtime, R.WEEKLY_DOWNTIME_SQL, ["year", "week"]),
    "failure_history_load": (loading.failure_history_load, R.FAILURE_HISTORY_SQL, ["component_id", "cycle_number"]),
    "anomaly_rate_by_sensor": (monitoring.anomaly_rate_by_sensor, R.ANOMALY_RATE_BY_SENSOR_SQL, ["sensor_id"]),
    "describe_downtime": (statistics.describe_downtime, R.DESCRIBE_DOWNTIME_SQL, ["stratum", "group_value"]),
    "oee_trend": (jobs.oee_trend, R.OEE_TREND_SQL, ["shift_id"]),
    "oee_quartiles": (jobs.oee_quartiles, R.OEE_QUARTILES_SQL, ["shift_id"]),
    "downtime_rolling": (jobs.downtime_rolling, R.DOWNTIME_ROLLING_SQL, ["shift_id"]),
    "downtime_cumulative": (jobs.downtime_cumulative, R.DOWNTIME_CUMULATIVE_SQL, ["shift_id"]),
    "daily_downtime": (jobs.daily_downtime, R.DAILY_DOWNTIME_SQL, ["shift_date"]),
    "pareto_by_shift": (jobs.pareto_by_shift, R.PARETO_BY_SHIFT_SQL, ["shift_label"]),
    "cause_matrix": (jobs.cause_matrix, R.CAUSE_MATRIX_SQL, ["component_id"]),
    "planned_vs_unplanned": (jobs.planned_vs_unplanned, R.PLANNED_VS_UNPLANNED_SQL, ["component_id"]),
    "pareto_by_failure_mode": (jobs.pareto_by_failure_mode, R.PARETO_BY_FAILURE_MODE_SQL, ["failure_mode"]),
    "root_cause_downtime": (jobs.root_cause_downtime, R.ROOT_CAUSE_DOWNTIME_SQL, ["root_cause_component_id"]),
    "upstream_defects": (jobs.upstream_defects, R.UPSTREAM_DEFECTS_SQL, ["defect_source_component_id"]),
    "loss_measures": (jobs.loss_measures, R.LOSS_MEASURES_SQL, ["component_id"]),
    "failure_intensity": (jobs.failure_intensity, R.FAILURE_INTENSITY_SQL, ["year", "week"]),
    "weekly_by_component": (jobs.weekly_by_component, R.WEEKLY_BY_COMPONENT_SQL, ["year", "week", "component_id"]),
    "calendar_days": (jobs.calendar_days, R.CALENDAR_DAYS_SQL, ["date"]),
    "mtbf_sequence": (jobs.mtbf_sequence, R.MTBF_SEQUENCE_SQL, ["component_id", "cycle_number"]),
    "mttr_sequence": (jobs.mttr_sequence, R.MTTR_SEQUENCE_SQL, ["component_id", "cycle_number"]),
    "repair_summary": (jobs.repair_summary, R.REPAIR_SUMMARY_SQL, ["component_id"]),
    "mtbf_from_history": (jobs.mtbf_from_history, R.MTBF_FROM_HISTORY_SQL, ["component_id"]),
    "mtbf_model_gap": (jobs.mtbf_model_gap, R.MTBF_MODEL_GAP_SQL, ["component_id"]),
    "derate_life": (jobs.derate_life, R.DERATE_LIFE_SQL, ["component_id"]),
    "sensor_type_summary": (monitoring.sensor_type_summary, R.SENSOR_TYPE_SUMMARY_SQL, ["sensor_type"]),
    "breach_rate": (monitoring.breach_rate, R.BREACH_RATE_SQL, ["component_id"]),
    "violation_rate": (monitoring.violation_rate, R.VIOLATION_RATE_SQL, ["component_id"]),
    "health_measures": (monitoring.health_measures, R.HEALTH_MEASURES_SQL, ["component_id", "month"]),
    "breach_measures": (monitoring.breach_measures, R.BREACH_MEASURES_SQL, ["component_id"]),
    "affected_shifts": (structure.affected_shifts, R.AFFECTED_SHIFTS_SQL, ["shift_id"]),
    "maintenance_windows": (structure.maintenance_windows, R.MAINTENANCE_WINDOWS_SQL, ["shift_id"]),
    "shift_performance": (jobs.shift_performance, R.SHIFT_PERFORMANCE_SQL, ["shift_id"]),
    "shift_oee": (jobs.shift_oee, R.SHIFT_OEE_SQL, ["shift_id"]),
    "system_oee_daily": (jobs.system_oee_daily, R.SYSTEM_OEE_DAILY_SQL, ["line_id", "shift_date"]),
    "oee_net_of_maintenance": (jobs.oee_net_of_maintenance, R.OEE_NET_OF_MAINTENANCE_SQL, ["shift_id"]),
    "oee_summary": (jobs.oee_summary, R.OEE_SUMMARY_SQL, ["total_units"]),
    "rolling_oee": (jobs.rolling_oee, R.ROLLING_OEE_SQL, ["shift_id"]),
    "series_oee_rollup": (jobs.series_oee_rollup, R.SERIES_OEE_ROLLUP_SQL, ["line_id", "shift_date"]),
    "pooled_oee": (jobs.pooled_oee, R.POOLED_OEE_SQL, ["component_id", "month"]),
    "pooled_system_oee": (jobs.pooled_system_oee, R.POOLED_SYSTEM_OEE_SQL, ["line_id", "month"]),
    "shift_seasonality": (jobs.shift_seasonality, R.SHIFT_SEASONALITY_SQL, ["shift_label", "metric"]),
    "weekly_by_category": (jobs.weekly_by_category, R.WEEKLY_BY_CATEGORY_SQL, ["year", "week", "downtime_category"]),
    "month_over_month": (jobs.month_over_month, R.MONTH_OVER_MONTH_SQL, ["month", "component_id"]),
    "failure_rate": (jobs.failure_rate, R.FAILURE_RATE_SQL, ["component_id"]),
    "mtbf_ranking": (jobs.mtbf_ranking, R.MTBF_RANKING_SQL, ["component_id"]),
    "reliability_snapshot": (jobs.reliability_snapshot, R.RELIABILITY_SNAPSHOT_SQL, ["component_id"]),
    "series_reliability": (jobs.series_reliability, R.SERIES_RELIABILITY_SQL, ["line_id"]),
    "failure_timeline": (jobs.failure_timeline, R.FAILURE_TIMELINE_SQL, ["component_id", "cycle_number"]),
    "split_by_shift": (structure.split_by_shift, R.SPLIT_BY_SHIFT_SQL, ["component_id", "cycle_number", "shift_id"]),
    "weibull_points": (jobs.weibull_points, R.WEIBULL_POINTS_SQL, ["component_id", "cycle_number"]),
    "weibull_fit": (jobs.weibull_fit, R.WEIBULL_FIT_SQL, ["component_name"]),
    "health_month_delta": (monitoring.health_month_delta, R.HEALTH_MONTH_DELTA_SQL, ["component_id", "month"]),
    "health_zones": (monitoring.health_zones, R.HEALTH_ZONES_SQL, ["component_id", "month"]),
    "zone_distribution": (monitoring.zone_distribution, R.ZONE_DISTRIBUTION_SQL, ["iso_zone"]),
    "anomaly_breakdown": (monitoring.anomaly_breakdown, R.ANOMALY_BREAKDOWN_SQL, ["level", "group_value"]),
    "latest_readings": (monitoring.latest_readings, R.LATEST_READINGS_SQL, ["sensor_id", "ts"]),
    "percentile_limits": (monitoring.percentile_limits, R.PERCENTILE_LIMITS_SQL, ["downtime_id"]),
    "parameter_drift": (loading.parameter_drift, R.PARAMETER_DRIFT_SQL, ["component_id", "cycle_number"]),
    "volume_gate": (loading.volume_gate, R.VOLUME_GATE_SQL, ["table_name"]),
    "describe_production": (statistics.describe_production, R.DESCRIBE_PRODUCTION_SQL, ["variable", "stratum", "group_value"]),
    "describe_readings": (statistics.describe_readings, R.DESCRIBE_READINGS_SQL, ["variable", "stratum", "group_value"]),
    "degree_centrality": (structure.degree_centrality, R.DEGREE_CENTRALITY_SQL, ["component_id"]),
    "reachability": (structure.reachability, R.REACHABILITY_SQL, ["component_id"]),
    "shift_calendar": (structure.shift_calendar, R.SHIFT_CALENDAR_SQL, ["component_id", "shift_date", "shift_label"]),
    "production_count_load": (loading.production_count_load, R.COUNT_VERDICT_SQL, ["count_id"]),
    "telemetry_stream_ingest": (loading.telemetry_stream_ingest, R.STREAM_READINGS_SQL, ["sensor_id", "ts"]),
    "bottleneck_waterfall": (monitoring.bottleneck_waterfall, R.BOTTLENECK_WATERFALL_SQL, ["line_id"]),
    "alert_measures": (monitoring.alert_measures, R.ALERT_MEASURES_SQL, ["line_id"]),
    "sensor_daily_trend": (monitoring.sensor_daily_trend, R.SENSOR_DAILY_TREND_SQL, ["sensor_id", "date"]),
    "sustained_alerts": (monitoring.sustained_alerts, R.SUSTAINED_ALERTS_SQL, ["sensor_id", "start_date"]),
    "rising_alerts": (monitoring.rising_alerts, R.RISING_ALERTS_SQL, ["sensor_id", "date"]),
    "health_scoring": (jobs.health_scoring, R.HEALTH_SCORING_SQL, ["sensor_id", "ts"]),
    "wear_phase": (jobs.wear_phase, R.WEAR_PHASE_SQL, ["sensor_id", "ts"]),
    "maintenance_measures": (jobs.maintenance_measures, R.MAINTENANCE_MEASURES_SQL, ["component_id", "month"]),
    "downtime_correlation": (statistics.downtime_correlation, R.DOWNTIME_CORRELATION_SQL, ["var_a", "var_b"]),
    "top_correlations": (statistics.top_correlations, R.TOP_CORRELATIONS_SQL, ["rank"]),
    "cross_sensor_correlation": (statistics.cross_sensor_correlation, R.CROSS_SENSOR_CORRELATION_SQL,
                                 ["line_id", "var_a", "var_b"]),
    "within_component_correlation": (statistics.within_component_correlation, R.WITHIN_COMPONENT_CORRELATION_SQL,
                                     ["component_id", "var_a", "var_b"]),
    "production_correlation": (statistics.production_correlation, R.PRODUCTION_CORRELATION_SQL,
                               ["component_id", "var_a", "var_b"]),
    "sensor_production_correlation": (statistics.sensor_production_correlation, R.SENSOR_PRODUCTION_CORRELATION_SQL,
                                      ["component_id", "var_a", "var_b"]),
    "co_alerts": (monitoring.co_alerts, R.CO_ALERTS_SQL, ["line_id", "date", "sensor_id"]),
    "failure_downtime_derivation": (structure.failure_downtime_derivation, R.FAILURE_DOWNTIME_DERIVATION_SQL,
                                    ["component_id", "shift_id", "start_ts", "downtime_category", "root_cause_component_id"]),
    "cascade_propagation": (structure.cascade_propagation, R.CASCADE_PROPAGATION_SQL,
                            ["root_cause_component_id", "cycle_number", "component_id", "shift_id"]),
    "cascade_reading_flags": (structure.cascade_reading_flags, R.CASCADE_READING_FLAGS_SQL, ["sensor_id", "ts"]),
    "enrich_downtime": (enrichment.enrich_downtime, R.ENRICH_DOWNTIME_SQL, ["downtime_id"]),
    "enrich_shifts": (enrichment.enrich_shifts, R.ENRICH_SHIFTS_SQL, ["shift_id"]),
    "label_assets": (enrichment.label_assets, R.LABEL_ASSETS_SQL, ["component_id"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql, key = CASES[name]
    got = job(spark, sf001).toPandas()
    want = sqlcompare.duckdb_frame(sf001, sql)
    assert sqlcompare.mismatches(got, want, key) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(odd, "stoppages.parquet")):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    job, sql, key = CASES[name]
    got = job(spark, odd).toPandas()
    want = sqlcompare.duckdb_frame(odd, sql)
    assert sqlcompare.mismatches(got, want, key) == []
