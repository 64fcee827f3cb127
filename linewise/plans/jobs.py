"""Jobs over a folder of plant tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
caller decides whether to collect, write or cache it.  Jobs that load tables
write under the session's checkpoint folder (see ``linewise.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import downtime as dt_ops
from linewise.operators import oee as oee_ops
from linewise.operators import reliability as rel_ops
from linewise.operators import trends as tr_ops
from linewise.sources.store import write_run_table
from linewise.sources.tables import Plant


def _plant(spark: SparkSession, tables_dir: str) -> Plant:
    return Plant(spark, tables_dir)


def _factors(p: Plant) -> DataFrame:
    return oee_ops.shift_factors(p.shifts, p.valid_stoppages, p.valid_counts)


# ----------------------------------------------------------------------------- OEE

def shift_availability(spark, tables_dir) -> DataFrame:
    """Availability of each asset in each planned shift."""
    return oee_ops.shift_availability(_factors(_plant(spark, tables_dir)))


def shift_performance(spark, tables_dir) -> DataFrame:
    """Performance per shift from unit counts, else the rpm ratio, else unavailable."""
    p = _plant(spark, tables_dir)
    return oee_ops.shift_performance(_factors(p), p.readings).select(
        "shift_id", "component_id", "run_min", "performance", "method")


def shift_quality(spark, tables_dir) -> DataFrame:
    """Quality per shift with loss share and defect origin."""
    p = _plant(spark, tables_dir)
    return oee_ops.shift_quality(_factors(p), p.assets)


def shift_oee(spark, tables_dir) -> DataFrame:
    """OEE of each asset in each shift with its three loss shares and tier, written as a table and read back."""
    p = _plant(spark, tables_dir)
    return write_run_table(oee_ops.shift_oee(_factors(p), p.readings), p.store("shift_oee"))


def system_oee_daily(spark, tables_dir) -> DataFrame:
    """Daily series-system OEE of each line with bottleneck assets."""
    p = _plant(spark, tables_dir)
    return oee_ops.system_oee_daily(oee_ops.shift_oee(_factors(p), p.readings), p.assets)


def six_big_losses(spark, tables_dir) -> DataFrame:
    """Minutes of the six big losses per shift, waterfall OEE and dominant loss."""
    return oee_ops.six_big_losses(_factors(_plant(spark, tables_dir)))


def _clamped(p: Plant) -> DataFrame:
    return oee_ops.clamped_oee(oee_ops.shift_factors(p.shifts, p.stoppages, p.counts))


def clamped_oee(spark, tables_dir) -> DataFrame:
    """Shift OEE with factors clamped to [0, 1], every stoppage row counted."""
    return _clamped(_plant(spark, tables_dir)).select(
        "shift_id", "availability", "performance", "quality", "oee", "gap_to_world_class")


def series_oee_rollup(spark, tables_dir) -> DataFrame:
    """Clamped shift OEE rolled up to line and date as a series system."""
    p = _plant(spark, tables_dir)
    return oee_ops.series_oee_rollup(_clamped(p), p.assets)


def oee_net_of_maintenance(spark, tables_dir) -> DataFrame:
    """Shift OEE with planned maintenance taken out of planned time."""
    return oee_ops.oee_net_of_maintenance(_factors(_plant(spark, tables_dir))).select(
        "shift_id", "shift_label", "availability", "performance", "quality", "oee")


def oee_summary(spark, tables_dir) -> DataFrame:
    """Unweighted fleet means of shift OEE factors with unit totals."""
    return oee_ops.oee_summary(_factors(_plant(spark, tables_dir)))


def oee_trend(spark, tables_dir) -> DataFrame:
    """Per asset shift OEE (unit counts only) with rolling means, trend and peer rank."""
    return oee_ops.oee_trend(_factors(_plant(spark, tables_dir)))


def oee_quartiles(spark, tables_dir) -> DataFrame:
    """Quartile and percentile of each producing shift's OEE within its asset."""
    return oee_ops.oee_quartiles(_factors(_plant(spark, tables_dir)))


def rolling_oee(spark, tables_dir) -> DataFrame:
    """Seven-shift trailing mean of clamped OEE per asset."""
    return oee_ops.rolling_oee(_clamped(_plant(spark, tables_dir)))


def pooled_oee(spark, tables_dir) -> DataFrame:
    """OEE as ratios of sums per asset and month."""
    p = _plant(spark, tables_dir)
    return oee_ops.pooled_oee(p.shifts, p.valid_stoppages, p.valid_counts)


def pooled_system_oee(spark, tables_dir) -> DataFrame:
    """Line OEE per month from pooled asset factors."""
    p = _plant(spark, tables_dir)
    return oee_ops.pooled_system_oee(oee_ops.pooled_oee(p.shifts, p.valid_stoppages, p.valid_counts), p.assets)


def shift_seasonality(spark, tables_dir) -> DataFrame:
    """Box-plot figures of shift OEE factors per shift label."""
    return oee_ops.shift_seasonality(oee_ops.oee_net_of_maintenance(_factors(_plant(spark, tables_dir))))


# ----------------------------------------------------------------------------- downtime


def pareto_by_component(spark, tables_dir) -> DataFrame:
    """Downtime Pareto of assets with vital-few class."""
    return dt_ops.pareto_by_component(_plant(spark, tables_dir).valid_stoppages)


def pareto_by_cause(spark, tables_dir) -> DataFrame:
    """Downtime Pareto of the stoppage categories."""
    return dt_ops.pareto_by_cause(_plant(spark, tables_dir).valid_stoppages)


def pareto_by_failure_mode(spark, tables_dir) -> DataFrame:
    """Downtime Pareto of recorded failure modes."""
    return dt_ops.pareto_by_failure_mode(_plant(spark, tables_dir).valid_stoppages)


def pareto_by_shift(spark, tables_dir) -> DataFrame:
    """Downtime per shift label with availability and running share."""
    return dt_ops.pareto_by_shift(_factors(_plant(spark, tables_dir)))


def cause_matrix(spark, tables_dir) -> DataFrame:
    """Asset by category minutes with share of all unplanned minutes."""
    return dt_ops.cause_matrix(_plant(spark, tables_dir).valid_stoppages)


def planned_vs_unplanned(spark, tables_dir) -> DataFrame:
    """Planned and unplanned shares of each asset's downtime."""
    return dt_ops.planned_vs_unplanned(_plant(spark, tables_dir).valid_stoppages)


def cascade_attribution(spark, tables_dir) -> DataFrame:
    """Cascade stoppages each root-cause asset caused, and its multiplier."""
    return dt_ops.cascade_attribution(_plant(spark, tables_dir).valid_stoppages)


def root_cause_downtime(spark, tables_dir) -> DataFrame:
    """Minutes each asset caused as root cause with running share."""
    p = _plant(spark, tables_dir)
    return dt_ops.root_cause_downtime(p.valid_stoppages, p.assets)


def upstream_defects(spark, tables_dir) -> DataFrame:
    """Defective units by the asset blamed for them, with running share."""
    p = _plant(spark, tables_dir)
    return dt_ops.upstream_defects(p.valid_counts, p.assets)


def loss_measures(spark, tables_dir) -> DataFrame:
    """Breakdown, setup and minor-stop minutes per asset and the largest."""
    return dt_ops.loss_measures(_plant(spark, tables_dir).valid_stoppages)


def weekly_downtime(spark, tables_dir) -> DataFrame:
    """Weekly downtime by cause with rolling means and trend label."""
    return tr_ops.weekly_downtime(_factors(_plant(spark, tables_dir)))


def weekly_downtime_rate(spark, tables_dir) -> DataFrame:
    """Weekly share of planned time lost to downtime."""
    return tr_ops.weekly_downtime_rate(_factors(_plant(spark, tables_dir)))


def failure_intensity(spark, tables_dir) -> DataFrame:
    """Weekly count and severity of unplanned failure stops with a control band."""
    p = _plant(spark, tables_dir)
    return tr_ops.failure_intensity(p.valid_stoppages, p.shifts)


def monthly_downtime(spark, tables_dir) -> DataFrame:
    """Monthly downtime per asset with share, change and rank."""
    p = _plant(spark, tables_dir)
    return tr_ops.monthly_downtime(p.valid_stoppages, p.shifts)


def month_over_month(spark, tables_dir) -> DataFrame:
    """Monthly downtime change per asset with trend label."""
    p = _plant(spark, tables_dir)
    return tr_ops.month_over_month(tr_ops.monthly_downtime(p.valid_stoppages, p.shifts))


def weekly_by_category(spark, tables_dir) -> DataFrame:
    """Week by category grid of downtime, zero-filled."""
    p = _plant(spark, tables_dir)
    return tr_ops.weekly_by_category(p.valid_stoppages, p.shifts)


def weekly_by_component(spark, tables_dir) -> DataFrame:
    """Weekly downtime per asset with rolling mean, change and rank."""
    p = _plant(spark, tables_dir)
    return tr_ops.weekly_by_component(p.valid_stoppages, p.shifts)


def daily_downtime(spark, tables_dir) -> DataFrame:
    """Minutes per date and category with a failure marker."""
    return tr_ops.daily_downtime(_factors(_plant(spark, tables_dir)))


def downtime_rolling(spark, tables_dir) -> DataFrame:
    """Per asset and shift downtime with 7- and 30-shift rolling means."""
    return tr_ops.downtime_rolling(_factors(_plant(spark, tables_dir)))


def downtime_cumulative(spark, tables_dir) -> DataFrame:
    """Per asset running totals of failure, cascade and idle minutes."""
    return tr_ops.downtime_cumulative(_factors(_plant(spark, tables_dir)))


def calendar_days(spark, tables_dir) -> DataFrame:
    """Calendar dimension over the span of planned shifts."""
    return tr_ops.calendar_days(_plant(spark, tables_dir).shifts)


# ----------------------------------------------------------------------------- reliability


def _timeline(p: Plant) -> DataFrame:
    return rel_ops.failure_timeline(p.failures, p.assets)


def failure_rate(spark, tables_dir) -> DataFrame:
    """Per asset observed hours, failure rate and risk class."""
    p = _plant(spark, tables_dir)
    return rel_ops.failure_rate(p.readings, p.failures, p.assets)


def mtbf_summary(spark, tables_dir) -> DataFrame:
    """Observed against nominal and derated Weibull mean life per parameter set."""
    return rel_ops.mtbf_summary(_plant(spark, tables_dir).failures).select(
        "component_id", "beta_mid", "eta_nominal_h", "eta_effective_h", "failures", "mean_ttf", "sd_ttf", "cov",
        "af", "nominal_mtbf", "derated_mtbf", "observed_ratio")


def reliability_snapshot(spark, tables_dir) -> DataFrame:
    """Weibull reliability, hazard and mean life of each asset at 2,920 hours."""
    return rel_ops.reliability_snapshot(_plant(spark, tables_dir).assets).select(
        "component_id", "age_h", "reliability", "unreliability", "hazard", "mtbf")


def series_reliability(spark, tables_dir) -> DataFrame:
    """Series-system reliability of each line at 2,920 hours and its weakest asset."""
    return rel_ops.series_reliability(rel_ops.reliability_snapshot(_plant(spark, tables_dir).assets))


def mtbf_from_history(spark, tables_dir) -> DataFrame:
    """Mean time between failures from failure timestamps."""
    return rel_ops.mtbf_from_history(_plant(spark, tables_dir).failures)


def repair_summary(spark, tables_dir) -> DataFrame:
    """MTTR, repair totals and inherent availability per asset."""
    return rel_ops.repair_summary(_plant(spark, tables_dir).failures)


def derate_life(spark, tables_dir) -> DataFrame:
    """Arrhenius acceleration factor and derated life per asset."""
    return rel_ops.derate_life(_plant(spark, tables_dir).assets)


def health_scoring(spark, tables_dir) -> DataFrame:
    """Nominal and derated reliability and health of each reading at its cycle age."""
    p = _plant(spark, tables_dir)
    return rel_ops.health_scoring(p.readings, _timeline(p), p.assets)


def weibull_points(spark, tables_dir) -> DataFrame:
    """Median-rank probability plot points per asset type."""
    p = _plant(spark, tables_dir)
    return rel_ops.weibull_points(p.failures, p.assets)


def weibull_fit(spark, tables_dir) -> DataFrame:
    """Least-squares Weibull shape and scale per asset type with fit grade."""
    p = _plant(spark, tables_dir)
    return rel_ops.weibull_fit(rel_ops.weibull_points(p.failures, p.assets))


def wear_phase(spark, tables_dir) -> DataFrame:
    """Wear progress of each reading within its life cycle."""
    p = _plant(spark, tables_dir)
    return rel_ops.wear_phase(p.readings, p.failures, _timeline(p))


def mtbf_model_gap(spark, tables_dir) -> DataFrame:
    """Observed mean life less the modelled Weibull mean life per asset."""
    p = _plant(spark, tables_dir)
    return rel_ops.mtbf_model_gap(p.failures, p.assets)


def mtbf_sequence(spark, tables_dir) -> DataFrame:
    """Time to failure by cycle with running mean and ratio to Weibull mean life."""
    p = _plant(spark, tables_dir)
    return rel_ops.mtbf_sequence(p.failures, p.assets)


def mttr_sequence(spark, tables_dir) -> DataFrame:
    """Repair time by cycle with running MTTR and availability."""
    return rel_ops.mttr_sequence(_plant(spark, tables_dir).failures)


def mtbf_ranking(spark, tables_dir) -> DataFrame:
    """Assets ranked by mean life and spread into a maintenance priority."""
    return rel_ops.mtbf_ranking(_plant(spark, tables_dir).failures)


def failure_timeline(spark, tables_dir) -> DataFrame:
    """Absolute start and end of each failure outage."""
    return _timeline(_plant(spark, tables_dir))


def maintenance_measures(spark, tables_dir) -> DataFrame:
    """Failures, MTBF, MTTR and availability per asset and month of failure."""
    p = _plant(spark, tables_dir)
    return rel_ops.maintenance_measures(p.failures, _timeline(p))
