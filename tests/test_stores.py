"""Readings kept across streams, deliveries and CSV files, against plain Python and the batch result."""

import csv
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from linewise.operators.episodes import alarm_episodes
from linewise.operators.quality import clean_readings, load_preview, tag_telemetry
from linewise.plans import loading
from linewise.sources import loads
from linewise.sources.csv import CSV_REQUIRED, csv_fields
from linewise.sources.dated import DatedTable
from linewise.sources.tables import Plant
from linewise.streaming.readings import (episodes_writer, readings_writer, series_table, start_telemetry_stream,
                                         stored_readings)


@pytest.fixture(scope="module")
def plant(spark, data_root):
    return Plant(spark, os.path.join(data_root, "sf0.001"))


def in_files(telemetry, folder, files, key):
    """``telemetry`` as ``files`` Parquet files in ``folder``, dealt out by ``key``."""
    for k in range(files):
        telemetry.filter(F.pmod(key, F.lit(files)) == k).coalesce(1).write.mode("append").parquet(folder)
    return folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def plain_episodes(readings, danger):
    """Episodes by one pass over each channel's readings in order."""
    out, open_ = [], None
    for r in sorted(readings, key=lambda r: (r.sensor_id, r.ts)):
        if open_ and (open_[0] != r.sensor_id or not r.is_anomaly):
            out.append(tuple(open_))
            open_ = None
        if r.is_anomaly:
            open_ = open_ or [r.sensor_id, r.ts, r.ts, 0, r.value]
            open_[2:] = [r.ts, open_[3] + 1, max(open_[4], r.value)]
    out += [tuple(open_)] if open_ else []
    return sorted((*e, int(danger.get(e[0]) is not None and e[4] >= danger[e[0]])) for e in out)


@pytest.mark.parametrize("files", [1, 5])
def test_streams_give_the_batch_result_however_they_are_cut(spark, plant, scratch_dir, files):
    # files hold rows of all times, so later ones bring late readings and copies that beat stored ones
    source = in_files(plant.telemetry, os.path.join(scratch_dir, "in"), files, F.xxhash64("received_ts", "value"))
    target, series, state = (os.path.join(scratch_dir, n) for n in ("readings", "series", "state"))
    for _ in range(2):  # the second run finds nothing new
        start_telemetry_stream(spark, source, episodes_writer(plant.channels, target, series), state).awaitTermination()
    want = clean_readings(plant.telemetry, plant.channels)
    assert same_rows(stored_readings(spark, target).select(want.columns), want)
    danger = {r.sensor_id: r.iso_danger_threshold for r in plant.channels.collect()}
    got = alarm_episodes(series_table(spark, series).read(), plant.channels).collect()
    assert sorted(map(tuple, got)) == plain_episodes(want.collect(), danger)


def test_a_batch_that_is_repeated_or_half_done_changes_nothing(spark, plant, scratch_dir):
    target, series = os.path.join(scratch_dir, "readings"), os.path.join(scratch_dir, "series")
    rows = plant.telemetry.limit(400).persist()
    readings_writer(plant.channels, target)(rows, 0)  # stopped before the series were written
    write = episodes_writer(plant.channels, target, series)
    write(rows, 0)
    table = stored_readings(spark, target).persist()
    write(rows, 0)
    assert same_rows(stored_readings(spark, target), table)
    want = plain_episodes(table.collect(), {})
    got = alarm_episodes(series_table(spark, series).read(), plant.channels).drop("danger").collect()
    assert sorted(map(tuple, got)) == [e[:-1] for e in want]


def test_a_version_that_was_not_committed_does_not_count(spark, scratch_dir):
    day = dt.date(2025, 11, 1)
    table = DatedTable(spark, os.path.join(scratch_dir, "t"), "k bigint, v bigint, date date")
    rows = lambda *pairs: spark.createDataFrame([(k, v, day) for k, v in pairs], "k long, v long, date date")
    assert table.read().count() == 0 and table.merge(rows(), ["k"], [F.col("v")]) == set()
    table.merge(rows((1, 5), (2, 5)), ["k"], [F.col("v")])
    os.makedirs(os.path.join(table.path, "_versions", "00000002"))  # as a stopped writer leaves it
    table.merge(rows((1, 3), (2, 9), (3, 1)), ["k"], [F.col("v")])
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, 3), (2, 5), (3, 1)]


def test_deliveries_one_by_one_equal_all_at_once(spark, plant, scratch_dir):
    days = plant.telemetry.filter("received_ts < '2025-11-05'").persist()
    one, all_ = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "all")
    for day in range(1, 5):
        loads.load_deliveries(days.filter(F.to_date("received_ts") <= F.lit(f"2025-11-{day:02d}")), plant.channels, one)
        seen = clean_readings(days.filter(F.to_date("received_ts") <= F.lit(f"2025-11-{day:02d}")), plant.channels)
        assert same_rows(stored_readings(spark, one).select(seen.columns), seen)
    report = loads.load_deliveries(days, plant.channels, all_)
    rows = sorted(map(tuple, report.collect()))
    assert len(rows) == 4 and rows[-1][-1] == stored_readings(spark, all_).count()
    assert all(n == rejected + added + repeated for _, n, rejected, added, repeated, _ in rows)
    assert sorted(map(tuple, loads.load_deliveries(days, plant.channels, one).collect())) == rows


def plain_csv_readings(lines, channels):
    """The line that wins for each reading, read with Python's csv module."""
    headers, winners = {}, {}
    known = {(c.component_id, c.sensor_type): c.sensor_id for c in channels}
    for r in sorted(lines, key=lambda r: r.line_id):
        fields = next(csv.reader([r.line or ""]), [])
        if r.file_name not in headers:
            headers[r.file_name] = (r.line.lower(), [f.strip().lower() for f in fields])
            continue
        text, names = headers[r.file_name]
        if set(CSV_REQUIRED) - set(names) or not (r.line or "").strip() or r.line.lower() == text or len(fields) != len(names):
            continue
        row = {n: f or None for n, f in zip(names, fields)}
        try:
            numbers = {n: float(row[n]) if row[n] else None for n in
                       ("component_id", "value", "is_failure_event", "cascade_flag", "cycle_number", "r_derated", "health_score")}
            ts = dt.datetime.fromisoformat(row["ts"] or "")
        except ValueError:
            continue
        if any(numbers[n] is None for n in ("component_id", "value", "is_failure_event", "cascade_flag", "cycle_number")):
            continue
        if numbers["value"] < 0 or not {numbers["is_failure_event"], numbers["cascade_flag"]} <= {0, 1} \
                or not 0 <= (numbers["r_derated"] or 0) <= 1 or not 0 <= (numbers["health_score"] or 0) <= 100:
            continue
        sensor = known.get((int(numbers["component_id"]), row["sensor_type"]))
        if sensor and row["sensor_type"] != "pressure":
            ts = ts.replace(microsecond=0, tzinfo=None) if ts.tzinfo is None else \
                ts.astimezone(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
            winners.setdefault((sensor, ts), (r.line_id, numbers["value"]))
    return winners


def test_csv_lines_equal_the_csv_module(spark, sf001, scratch_dir):
    p = Plant(spark, sf001)
    lines, target = p.table("telemetry_lines"), os.path.join(scratch_dir, "csv")
    for _ in range(2):  # a second run adds no row
        got = {(r.sensor_id, r.ts.replace(tzinfo=None)): (r.line_id, r.value) for r in
               loads.load_csv_lines(lines, p.channels, target, "all").select(
                   "sensor_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "line_id", "value").collect()}
        assert got == plain_csv_readings(lines.collect(), p.channels.collect())
    reasons = {r.reject_reason for r in spark.read.parquet(target + "_rejects").collect()}
    assert {"header", "fields", "number", "sensor_type"} <= reasons


def test_csv_fields(spark):
    rnd = random.Random(2)
    made_up = ['', ',', 'a', ',a,', '"a,b",c', '"say ""hi""",', '"",x', 'a"b,c'] + [
        ",".join(rnd.choice(["", "1", '"x, y"', '"""q"""', "ä b"]) for _ in range(rnd.randrange(1, 6))) for _ in range(40)]
    rows = spark.createDataFrame([(x,) for x in made_up], "line string")
    for r in rows.select("line", F.size(csv_fields(F.col("line"))).alias("n")).collect():
        assert r.n == max(1, len(next(csv.reader([r.line]), [""]))), r.line


def test_dry_run_reports_the_load_and_writes_nothing(spark, plant, data_root):
    got = {r.source: r for r in loading.load_dry_run(spark, plant.folder).collect()}
    assert got["telemetry"].would_add == clean_readings(plant.telemetry, plant.channels).count()
    assert got["ttf_records"].would_add == plant.failures.count()
    assert got["stoppages"].would_add == plant.valid_stoppages.count()
    assert all(r.received == r.rejected + r.would_add + r.repeated for r in got.values())
    empty = {n: plant.table(n).limit(0) for n in ("assets", "channels", "telemetry", "ttf_records", "stoppages", "unit_counts")}
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in load_preview(empty).collect())


def test_readings_are_dealt_out_once(spark, plant):
    plan = loads.readings_table(plant.telemetry, plant.channels)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(date") == 1 and "hashpartitioning" not in plan and "REBALANCE" not in plan


def test_telemetry_is_not_moved_to_find_its_channels(spark, plant):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a register too large for this limit
    try:
        tagged = tag_telemetry(plant.telemetry, plant.channels)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in tagged and "hashpartitioning" not in tagged


def test_a_first_merge_reads_its_rows_only_to_deal_them_out(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def day(k):
        seen.add(1)
        return dt.date(2025, 11, k)
    rows = spark.createDataFrame([(k, k) for k in (1, 2, 3)], "k long, v long").withColumn("date", day("k"))
    table = DatedTable(spark, os.path.join(scratch_dir, "t"), "k bigint, v bigint, date date")
    assert table.merge(rows, ["k"], [F.col("v")]) == {dt.date(2025, 11, k) for k in (1, 2, 3)}
    assert seen.value == 2 * 3  # for the bounds of the ranges and for the rows themselves
    assert [tuple(r)[:2] for r in table.read().orderBy("k").collect()] == [(1, 1), (2, 2), (3, 3)]


def test_merging_keeps_no_copy_of_the_rows_and_no_needless_files(spark, scratch_dir, monkeypatch):
    table = DatedTable(spark, os.path.join(scratch_dir, "t"), "k bigint, v bigint, date date")
    rows = spark.createDataFrame([(1, 5, dt.date(2025, 11, 1)), (1, 4, dt.date(2025, 11, 1))], "k long, v long, date date")

    def persist(*_):
        raise AssertionError("rows of a delivery must not be kept whole")
    monkeypatch.setattr(type(rows), "persist", persist)
    for _ in range(2):
        assert table.merge(rows, ["k"], [F.col("v")]) == {dt.date(2025, 11, 1)}
    assert [(r.k, r.v) for r in table.read().collect()] == [(1, 4)]
    assert len([n for n in os.listdir(os.path.join(table.path, "date=2025-11-01")) if n.startswith("part=")]) == 1


@pytest.mark.parametrize("job", ["telemetry_stream_ingest", "alarm_episodes_stream"])
def test_a_backlog_of_files_is_merged_in_one_batch(spark, plant, scratch_dir, monkeypatch, job):
    few = plant.telemetry.filter("received_ts < '2025-11-03'")
    in_files(few, os.path.join(scratch_dir, "telemetry.parquet"), 3, F.xxhash64("received_ts"))
    plant.channels.write.parquet(os.path.join(scratch_dir, "channels.parquet"))
    batches, merge = [], DatedTable.merge
    monkeypatch.setattr(DatedTable, "merge", lambda *a, **k: batches.append(1) or merge(*a, **k))
    getattr(loading, job)(spark, scratch_dir)
    assert len(batches) == 1
