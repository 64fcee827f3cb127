"""Load and data-quality jobs: ingest telemetry (batch or stream), load failure
history, registers, stoppages and counts, audit files, check constraints and export.

Targets live under the session's checkpoint folder, in a store named after
the source folder, so loading the same source twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import quality as qa
from linewise.operators.episodes import alarm_episodes
from linewise.operators.reliability import FAILURE_COLUMNS
from linewise.session import ensure_checkpoint_dir, source_tag, state_root
from linewise.sources import loads
from linewise.sources.tables import PLANT_TABLES, Plant, table_path
from linewise.streaming.readings import (episodes_writer, read_readings, readings_writer, series_table,
                                         start_telemetry_stream, stored_readings)


def _store(spark: SparkSession, tables_dir: str, name: str) -> str:
    ensure_checkpoint_dir(spark)
    return state_root(spark, "store", source_tag(tables_dir, spark), name)


def telemetry_ingest(spark, tables_dir) -> DataFrame:
    """Validate, classify and load telemetry once per (sensor_id, ts) into a date-partitioned table."""
    p = Plant(spark, tables_dir)
    target = p.store("readings")
    loads.load_readings(p.telemetry, p.channels, target, batch="batch")
    return read_readings(spark, target)


def _stream_telemetry(spark, tables_dir, writer, checkpoint: str) -> None:
    # a batch writes the dates that it touches anew, so a backlog cut into small batches would write each date many times
    start_telemetry_stream(spark, table_path(tables_dir, "telemetry"), writer, _store(spark, tables_dir, checkpoint),
                           files_per_batch=None).awaitTermination()


def telemetry_stream_ingest(spark, tables_dir) -> DataFrame:
    """The telemetry ingest maintained by a restartable stream over the telemetry files."""
    channels, target = Plant(spark, tables_dir).channels, _store(spark, tables_dir, "stream_readings")
    _stream_telemetry(spark, tables_dir, readings_writer(channels, target), "stream_readings_checkpoint")
    return stored_readings(spark, target).select("sensor_id", "ts", "component_id", "value", "is_anomaly", "iso_zone",
                                                 "cycle_number", "health_score")


def alarm_episodes_stream(spark, tables_dir) -> DataFrame:
    """Alarm episodes of every channel, kept up to date by a restartable stream over the telemetry files."""
    channels = Plant(spark, tables_dir).channels
    target, series = (_store(spark, tables_dir, name) for name in ("episode_readings", "alarm_series"))
    _stream_telemetry(spark, tables_dir, episodes_writer(channels, target, series), "alarm_series_checkpoint")
    return alarm_episodes(series_table(spark, series).read(), channels)


def telemetry_csv_load(spark, tables_dir) -> DataFrame:
    """Load telemetry delivered as lines of CSV files; one row per reading with the line it came from."""
    p = Plant(spark, tables_dir)
    loaded = loads.load_csv_lines(p.table("telemetry_lines"), p.channels, _store(spark, tables_dir, "csv_readings"), "all")
    return loaded.select("sensor_id", "ts", "line_id", "component_id", "value", "is_anomaly", "iso_zone", "is_failure_event",
                         "failure_mode", "r_derated", "arrhenius_factor", "cascade_flag", "cycle_number", "health_score")


def delivery_load(spark, tables_dir) -> DataFrame:
    """Load each day's telemetry delivery into one readings table and report what it brought."""
    p = Plant(spark, tables_dir)
    return loads.load_deliveries(p.telemetry, p.channels, _store(spark, tables_dir, "delivered_readings"))


def load_dry_run(spark, tables_dir) -> DataFrame:
    """Rows of each source that a load into an empty store would add, reject or find repeated; writes nothing."""
    p = Plant(spark, tables_dir)
    return qa.load_preview({name: p.table(name) for name in PLANT_TABLES})


def failure_history_load(spark, tables_dir) -> DataFrame:
    """Load completed life cycles once per component and cycle with the Weibull gamma factor."""
    target = _store(spark, tables_dir, "failures")
    loads.load_failures(Plant(spark, tables_dir).ttf, target)
    return spark.read.parquet(target).select(*FAILURE_COLUMNS)


def register_load(spark, tables_dir) -> DataFrame:
    """Load the asset and channel registers, skipping keys already stored; rows added per register."""
    p = Plant(spark, tables_dir)
    a = loads.load_register(p.assets, "component_id", _store(spark, tables_dir, "assets"))
    c = loads.load_register(p.channels, "sensor_id", _store(spark, tables_dir, "channels"))
    return spark.createDataFrame([("assets", a.rows_added), ("channels", c.rows_added)],
                                 "register string, rows_added bigint")


def downtime_load(spark, tables_dir) -> DataFrame:
    """Validate stoppages, load the valid ones and quarantine the rest with a reason."""
    p = Plant(spark, tables_dir)
    return loads.load_downtime(p.stoppages, _store(spark, tables_dir, "downtime"), batch="batch")


def production_count_load(spark, tables_dir) -> DataFrame:
    """Validate unit counts and load the valid rows."""
    p = Plant(spark, tables_dir)
    return loads.load_counts(p.counts, _store(spark, tables_dir, "counts"), batch="batch")


def telemetry_file_audit(spark, tables_dir) -> DataFrame:
    """Per telemetry source file, rule violations and a PASS, WARN or FAIL grade."""
    return qa.file_audit(Plant(spark, tables_dir).telemetry).select(
        "file_name", "rows", "violations", "null_health", "status")


def constraint_check(spark, tables_dir) -> DataFrame:
    """Key, reference, not-null and value-list violations over the plant tables."""
    p = Plant(spark, tables_dir)
    return qa.constraint_check({name: p.table(name) for name in PLANT_TABLES})


def preflight_profile(spark, tables_dir) -> DataFrame:
    """Counts over raw telemetry and failure history before a load."""
    p = Plant(spark, tables_dir)
    return qa.preflight_profile(p.telemetry, p.ttf)


def volume_gate(spark, tables_dir) -> DataFrame:
    """Row count of each table against a minimum of one row."""
    p = Plant(spark, tables_dir)
    names = ["assets", "channels", "telemetry", "ttf_records", "prod_shifts", "stoppages", "unit_counts"]
    return qa.volume_gate({n: p.table(n) for n in names})


def parameter_drift(spark, tables_dir) -> DataFrame:
    """Failure records whose copied life parameters differ from the register or lack an effective life."""
    p = Plant(spark, tables_dir)
    return qa.parameter_drift(p.ttf, p.assets)


def table_export(spark, tables_dir) -> DataFrame:
    """Write registers, stoppages, counts and shifts as headed CSV and read them back."""
    p = Plant(spark, tables_dir)
    names = ["assets", "channels", "stoppages", "unit_counts", "prod_shifts"]
    folder = _store(spark, tables_dir, "export")
    return loads.export_tables({n: p.table(n) for n in names}, folder)


def run_etl(spark, tables_dir) -> DataFrame:
    """Validate, normalise, classify and load every plant table; rows added per table.

    Runs the registers, readings, failure history, stoppage and count loads in
    turn against this source's store; a second run adds nothing.
    """
    p = Plant(spark, tables_dir)
    added = [
        ("assets", loads.load_register(p.assets, "component_id", _store(spark, tables_dir, "assets")).rows_added),
        ("channels", loads.load_register(p.channels, "sensor_id", _store(spark, tables_dir, "channels")).rows_added),
        ("readings", loads.load_readings(p.telemetry, p.channels, p.store("readings"), batch="batch").rows_added),
        ("failures", loads.load_failures(p.ttf, _store(spark, tables_dir, "failures")).rows_added),
    ]
    for name, load, frame in [("downtime", loads.load_downtime, p.stoppages), ("counts", loads.load_counts, p.counts)]:
        target = _store(spark, tables_dir, name)
        before = spark.read.parquet(target).count() if loads.table_exists(spark, target) else 0
        load(frame, target, batch="batch")
        added.append((name, spark.read.parquet(target).count() - before))
    return spark.createDataFrame(added, "table_name string, rows_added bigint")
