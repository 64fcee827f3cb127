"""Results worked out by hand for cases that the given tables hold rarely or not at all."""

import datetime as dt
import glob
import math
import os

from linewise.operators.enrich import enrich_failures, enrich_readings
from linewise.operators.reliability import health_scoring, series_reliability
from linewise.plans import jobs
from linewise.sources.tables import Plant

START = dt.datetime(2025, 11, 1)


def test_health_is_unknown_without_a_cycle_start(spark):
    readings = spark.createDataFrame([(1, START + dt.timedelta(hours=100), 7, c) for c in (0, 1, 2, 3)],
                                     "sensor_id long, ts timestamp, component_id long, cycle_number long")
    timeline = spark.createDataFrame([(7, 1, START + dt.timedelta(hours=60))],
                                     "component_id long, cycle_number long, restored_ts timestamp")
    assets = spark.createDataFrame([(7, 2.0, 200.0, None, None, None)], "component_id long, weibull_beta_mid double, "
                                   "weibull_eta_hours double, activation_energy_ev double, rated_temp_c double, operating_temp_c double")
    found = sorted((r.age_h is None, r.age_h, r.health) for r in health_scoring(readings, timeline, assets, START).collect()
                   if r.age_h is not None)
    assert [x[1] for x in found] == [40.0, 100.0]
    assert math.isclose(found[0][2], 100 * math.exp(-0.04)) and math.isclose(found[1][2], 100 * math.exp(-0.25))
    assert health_scoring(readings, timeline, assets, START).filter("age_h is null and health is null").count() == 2


def test_series_reliability_keeps_ages_apart(spark):
    snapshot = spark.createDataFrame([(k, age, r, 1, k) for age, r in ((10.0, 0.9), (20.0, 0.5)) for k in (1, 2)],
                                     "component_id long, age_h double, reliability double, line_id long, position_in_chain long")
    assert sorted(round(r.system_reliability, 9) for r in series_reliability(snapshot).collect()) == [0.25, 0.81]


def test_shift_oee_is_written(spark, sf001):
    rows = jobs.shift_oee(spark, sf001)
    folder = Plant(spark, sf001).store("shift_oee").removeprefix("file:")
    assert glob.glob(os.path.join(folder, "run-*", "*.parquet"))
    assert any(spark.read.parquet(run).count() == rows.count() for run in glob.glob(os.path.join(folder, "run-*")))


def test_enriched_readings_and_failures(spark):
    reading = spark.createDataFrame([(dt.datetime(2025, 11, 3, 16), 0.5, "C")], "ts timestamp, r_derated double, iso_zone string")
    r = enrich_readings(reading).first()
    assert (r.health_percent, r.date, r.hour, r.period) == (50.0, dt.date(2025, 11, 3), 16, "Evening")
    r = enrich_failures(spark.createDataFrame([(25.5,)], "t_failure_abs double"), START).first()
    assert (r.failure_ts, r.failure_date, r.failure_month) == (dt.datetime(2025, 11, 2, 1, 30), dt.date(2025, 11, 2), "2025-11")
