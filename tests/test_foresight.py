"""Fitted lives, outlooks, outages, warnings and trends against plain Python, odd rows included."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.operators import foresight as fs
from linewise.operators.outages import continuous_outages
from linewise.operators.reliability import failure_history, failure_timeline
from linewise.sources.tables import Plant


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def plant(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    if not os.path.exists(folder):
        pytest.skip("no table copy with odd rows")
    return Plant(spark, folder)


def log_likelihood(beta, eta, failed, running):
    z = lambda t: (t / eta) ** beta
    return sum(math.log(beta / eta) + (beta - 1) * math.log(t / eta) - z(t) for t in failed) - sum(map(z, running))


def made_up_lives(scale=1.0):
    rnd = np.random.default_rng(4)
    rows = [("worn", t, 1) for t in 900 * rnd.weibull(3.0, 40)] + [("worn", t, 0) for t in (5.0, 700.0, 1500.0)]
    rows += [("early", t, 1) for t in 50 * rnd.weibull(0.6, 25)]
    rows += [("few", 10.0, 1), ("few", 20.0, 1), ("few", 30.0, 0), ("equal", 7.0, 1), ("equal", 7.0, 1), ("equal", 7.0, 1),
             ("equal but one runs on", 7.0, 1), ("equal but one runs on", 7.0, 1), ("equal but one runs on", 7.0, 1),
             ("equal but one runs on", 9.0, 0), (None, 3.0, 1), (None, 4.0, 1), (None, 9.0, 1), ("running", 5.0, 0)]
    return [(g, float(t) * scale, f) for g, t, f in rows]


def plain_outages(stoppages):
    by_asset = defaultdict(list)
    for s in stoppages:
        if s.start_ts < s.end_ts:
            by_asset[s.component_id].append(s)
    out = []
    for component, rows in by_asset.items():
        groups, reached = [], None
        for s in sorted(rows, key=lambda s: s.start_ts):
            if reached is None or s.start_ts > reached:
                groups.append([])
                reached = s.end_ts
            groups[-1].append(s)
            reached = max(reached, s.end_ts)
        for g in groups:
            minutes = defaultdict(float)
            for s in g:
                minutes[s.downtime_category] += (s.end_ts - s.start_ts).total_seconds() / 60
            start, end = min(s.start_ts for s in g), max(s.end_ts for s in g)
            length, total = (end - start).total_seconds() / 60, sum(minutes.values())
            out.append((component, start, end, length, len(g), len({s.shift_id for s in g} - {None}), total, total - length,
                        min(minutes, key=lambda c: (-round(minutes[c], 6), c))))
    return sorted(out, key=lambda r: r[:2])


def test_outages_over_several_days(spark):
    at = lambda d, h: dt.datetime(2025, 11, d, h)
    rows = [(1, 1, "idle", at(1, 0), at(4, 0)), (1, 2, "idle", at(2, 5), at(2, 6)), (1, 3, "idle", at(2, 7), at(2, 8)),
            (1, 3, "changeover", at(4, 0), at(4, 1)), (1, 4, "idle", at(4, 2), at(4, 3)), (2, 5, "idle", at(1, 0), at(1, 0))]
    table = spark.createDataFrame(rows, "component_id long, shift_id long, downtime_category string, start_ts timestamp, end_ts timestamp")
    got = sorted((r.start_ts, r.end_ts, r.stoppages, r.shifts, r.double_min) for r in continuous_outages(table).collect())
    assert got == [(at(1, 0), at(4, 1), 4, 3, 120.0), (at(4, 2), at(4, 3), 1, 1, 0.0)]


def test_forecasts_do_not_depend_on_an_offset(spark, plant):
    channels = plant.channels
    up = lambda df, *names: df.withColumns({n: F.col(n) + 4096.0 for n in names})
    one = {r.sensor_id: r for r in fs.degradation_forecast(plant.readings, channels).collect()}
    two = fs.degradation_forecast(up(plant.readings, "value"), up(channels, "iso_alarm_threshold", "iso_danger_threshold"))
    for r in two.collect():
        for a, b in ((r.days_to_alarm, one[r.sensor_id].days_to_alarm), (r.days_to_danger, one[r.sensor_id].days_to_danger)):
            assert a == (None if b is None else pytest.approx(b, rel=1e-6, abs=1e-6))


def test_the_first_file_wins_whatever_its_size(spark, scratch_dir):
    row = lambda hours: (1, 1, "Motor", hours, 2.0, 1.5, 900.0, 900.0, 0.5, "PM")
    schema = ("component_id long, cycle_number long, component_name string, ttf_hours double, repair_hours double, beta_mid double, "
              "eta_nominal_h double, eta_eff double, ea_ev double, strategy string")
    for name, rows in (("a", [row(10.0)]), ("b", [row(20.0)] + [(k, *row(float(k))[1:]) for k in range(2, 20_000)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch_dir, f"part={name}"))
    table = spark.read.parquet(scratch_dir)
    assert failure_history(table).filter("component_id = 1").first().ttf_hours == 10.0
    assert failure_history(spark.createDataFrame([row(10.0), row(20.0)], schema).coalesce(1)).first().ttf_hours == 10.0
