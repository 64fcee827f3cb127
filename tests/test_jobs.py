"""Jobs over the given tables: laws the results must obey, idempotent loads and the stream ingest."""

import math
import os

import numpy as np

from pyspark.sql import functions as F

from linewise.operators import quality as qa
from linewise.operators import reliability as rel
from linewise.plans import jobs, structure
from linewise.sources import loads
from linewise.sources.tables import Plant


def test_oee_and_losses_add_to_100(spark, sf001):
    rows = jobs.shift_oee(spark, sf001).filter(
        F.col("oee").isNotNull() & F.col("quality_loss").isNotNull()).collect()
    assert rows
    for r in rows:
        assert math.isclose(100 * r.oee + r.availability_loss + r.performance_loss + r.quality_loss, 100.0,
                            abs_tol=1e-9)


def test_series_reliability_at_most_each_asset(spark, sf001):
    snap = rel.reliability_snapshot(Plant(spark, sf001).assets)
    system = {r.line_id: r.system_reliability for r in rel.series_reliability(snap).collect()}
    for r in snap.collect():
        assert system[r.line_id] <= r.reliability + 1e-15


def test_loads_are_idempotent(spark, sf001, scratch_dir):
    p = Plant(spark, sf001)
    target = os.path.join(scratch_dir, "failures")
    first = loads.load_failures(p.ttf, target).rows_added
    second = loads.load_failures(p.ttf, target).rows_added
    distinct = p.ttf.select("component_id", "cycle_number").distinct().count()
    assert first == distinct and second == 0
    assert spark.read.parquet(target).count() == distinct

    reg = os.path.join(scratch_dir, "assets")
    assert loads.load_register(p.assets, "component_id", reg).rows_added == p.assets.count()
    assert loads.load_register(p.assets, "component_id", reg).rows_added == 0


def test_readings_load_twice_adds_nothing(spark, data_root, scratch_dir):
    p = Plant(spark, os.path.join(data_root, "sf0.001"))
    target = os.path.join(scratch_dir, "readings")
    first = loads.load_readings(p.telemetry, p.channels, target, batch="b1").rows_added
    again = loads.load_readings(p.telemetry, p.channels, target, batch="b1").rows_added
    assert first == qa.clean_readings(p.telemetry, p.channels).count() and again == 0
    rejects = spark.read.parquet(target + "_rejects")
    assert rejects.filter(F.col("reject_reason").isNull()).count() == 0


def test_export_round_trip(spark, sf001, scratch_dir):
    p = Plant(spark, sf001)
    out = loads.export_tables({"stoppages": p.stoppages, "assets": p.assets}, scratch_dir).collect()
    for r in out:
        assert r.rows_written == r.rows_read == p.table(r.table_name).count()


def test_derived_downtime_keys_unique_and_cascades_have_roots(spark, sf001):
    d = structure.failure_downtime_derivation(spark, sf001)
    key = ["component_id", "shift_id", "start_ts", "downtime_category", "root_cause_component_id"]
    assert d.count() == d.dropDuplicates(key).count()
    cas = d.filter(F.col("downtime_category") == "cascade_upstream")
    assert cas.filter(F.col("root_cause_component_id").isNull()).count() == 0
    assert d.filter(F.col("duration_min") < 1).count() == 0


def test_run_etl_second_run_adds_nothing(spark, data_root):
    from linewise.plans import loading
    folder = os.path.join(data_root, "sf0.001")
    loading.run_etl(spark, folder).collect()
    again = {r.table_name: r.rows_added for r in loading.run_etl(spark, folder).collect()}
    assert set(again) == {"assets", "channels", "readings", "failures", "downtime", "counts"}
    assert all(v == 0 for v in again.values())


def test_telemetry_csv_round_trip(spark, data_root, scratch_dir):
    from linewise.sources.csv import read_telemetry_csv
    folder = os.path.join(data_root, "sf0.001")
    t = Plant(spark, folder).telemetry
    per_asset = os.path.join(scratch_dir, "per_asset")
    (t.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("component_id").csv(per_asset))
    paths = [os.path.join(per_asset, f) for f in sorted(os.listdir(per_asset)) if f.startswith("component_id=")]
    got = read_telemetry_csv(spark, paths + [os.path.join(scratch_dir, "missing_asset")])
    assert got.count() == t.count()
    assert got.filter(F.col("file_name").isNull() | (F.col("file_name") == "")).count() == 0
    # the folder name carries component_id, so only the other fields are compared here
    cols = ["sensor_type", "value", "is_failure_event", "cycle_number"]
    assert got.select(*cols).exceptAll(t.select(*cols)).count() == 0
    import pytest
    with pytest.raises(FileNotFoundError):
        read_telemetry_csv(spark, [], os.path.join(scratch_dir, "no_such_file.csv"))


def test_approximate_quantiles_within_one_percent_of_rank(spark, sf001):
    from linewise.plans import statistics
    valid = qa.valid_stoppages(Plant(spark, sf001).stoppages).select("downtime_category", "duration_min").toPandas()
    for r in statistics.approx_duration_quantiles(spark, sf001).collect():
        xs = np.sort(valid[valid.downtime_category == r.downtime_category].duration_min.to_numpy())
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo, hi = np.searchsorted(xs, v, "left"), np.searchsorted(xs, v, "right") - 1
            target = p * (n - 1)
            assert v in set(xs) and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_jobs_use_utc_whatever_the_session_zone(spark, sf001):
    from linewise.plans import monitoring
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = {r.month for r in monitoring.health_measures(spark, sf001).collect()}
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert months == {"2025-11", "2025-12", "2026-01", "2026-02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
