"""Loading plant tables: validate, normalise, quarantine, append once, export.

Each loader takes input DataFrames and a target folder, appends only new
keys (see ``linewise.sources.store``) and returns what it added.  Rejected
rows go to a quarantine folder beside the target with the first rule they
broke.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linewise.operators.quality import (READING_COLUMNS, arrival_order, clean_readings, first_arrival, only_rejects,
                                        shape_readings, tag_telemetry, telemetry_rejects, validate_counts, validate_stoppages)
from linewise.operators.reliability import FAILURE_COLUMNS, failure_history
from linewise.sources.csv import tag_csv_lines
from linewise.sources.dated import DatedTable
from linewise.sources.store import append_new, table_exists, write_quarantine


log = logging.getLogger("linewise.loads")

# Stored layout of the readings table (partitioned by ``date``, the UTC date of ts).
READINGS_TABLE_COLUMNS = READING_COLUMNS + ["sensor_type"]


@dataclass
class LoadReport:
    rows_added: int
    quarantined: bool = False


def readings_table(telemetry: DataFrame, channels: DataFrame) -> DataFrame:
    """Clean readings in the stored layout, in ranges of dates for a date-partitioned write.

    All copies of a reading lie in one range, so rows are dealt out and put in order only
    once, for choosing among copies and for writing.  A large day is split over several
    ranges (and files) and small days share one, so the file count follows the data volume.
    """
    valid = shape_readings(tag_telemetry(telemetry, channels).filter("reject_reason is null")).withColumn("date", F.to_date("ts"))
    key = ["date", "sensor_id", "ts"]
    return first_arrival(valid.repartitionByRange(*key), key).select(*READINGS_TABLE_COLUMNS, "date")


def load_readings(telemetry: DataFrame, channels: DataFrame, target: str, batch: str) -> LoadReport:
    """Validate and classify raw telemetry and append new (sensor_id, ts) readings.

    The readings table is partitioned by UTC date.  Rejected raw rows go to
    ``<target>_rejects`` under ``batch``.  Raises ValueError when a required
    column is missing.
    """
    readings = clean_readings(telemetry, channels, keep_type=True).select(
        *READINGS_TABLE_COLUMNS, F.to_date("ts").alias("date"))
    added = append_new(readings, target, ["date", "sensor_id", "ts"], partition_by="date")
    q = write_quarantine(telemetry_rejects(telemetry, channels), target.rstrip("/") + "_rejects", batch)
    log.info("readings load into %s: %d rows added, rejects %s", target, added,
             "quarantined" if q else "already quarantined")
    return LoadReport(added, q)


# Readings that later copies can replace, and readings that keep the CSV line they came from.
MERGED_READINGS = (
    "sensor_id bigint, ts timestamp, component_id bigint, value double, is_anomaly int, iso_zone string, "
    "is_failure_event int, failure_mode string, r_derated double, arrhenius_factor double, cascade_flag int, "
    "cycle_number bigint, health_score double, rpm_rated double, sensor_type string, received_ts timestamp, date date")
CSV_READINGS = MERGED_READINGS.replace("received_ts timestamp", "line_id bigint")


def merge_telemetry(telemetry: DataFrame, channels: DataFrame, target: str, batch: str,
                    notes=None) -> tuple[DatedTable, set]:
    """Merge raw telemetry into the readings table at ``target``; returns it and the dates of the valid rows.

    Of several copies of a reading the first in arrival order stays, and replaces a stored
    one.  Rejected rows go to ``<target>_rejects`` under ``batch``.  For ``notes`` see ``DatedTable.merge``.
    """
    tagged = tag_telemetry(telemetry, channels)
    write_quarantine(only_rejects(tagged), target.rstrip("/") + "_rejects", batch)
    readings = shape_readings(tagged.filter("reject_reason is null")).withColumn("date", F.to_date("ts"))
    table = DatedTable(telemetry.sparkSession, target, MERGED_READINGS)
    dates = table.merge(readings, ["sensor_id", "ts"], arrival_order(readings.columns), notes)
    return table, dates


DELIVERY = "delivery_date date, received bigint, rejected bigint, added bigint, repeated bigint, table_rows bigint"


def load_deliveries(telemetry: DataFrame, channels: DataFrame, target: str) -> DataFrame:
    """Load all deliveries in ``telemetry`` that the readings table at ``target`` has not seen yet.

    A delivery is all telemetry received on one UTC date.  Each brings one row of the
    report: its rows, those rejected, readings added, copies of readings, and readings in the
    table afterwards.  The report is stored with the table's version, so a load that fails
    leaves neither.  Several new deliveries are loaded together, with the same result as one
    by one.  Returns the report on all deliveries loaded so far.
    """
    spark = telemetry.sparkSession
    report = lambda: DatedTable(spark, target, MERGED_READINGS).notes().select(F.from_json("note", DELIVERY).alias("d")).select("d.*")
    loaded = {r.delivery_date: r.table_rows for r in report().collect()}  # a row per day
    received = F.to_date("received_ts")
    new = telemetry.filter(received.isNotNull() & ~received.isin(set(loaded)) if loaded else received.isNotNull())
    tagged = tag_telemetry(new, channels)
    counts = {r.day: r for r in tagged.groupBy(received.alias("day")).agg(
        F.count("*").alias("received"), F.count("reject_reason").alias("rejected")).collect()}
    if not counts:
        return report()

    def lines(winners: DataFrame) -> list[str]:
        added = dict(winners.filter("not replaces").groupBy(received).count().collect())
        total, out = max(loaded.values(), default=0), []
        for day, n in sorted(counts.items()):
            new_rows = added.get(day, 0)
            total += new_rows
            out.append(json.dumps({"delivery_date": str(day), "received": n.received, "rejected": n.rejected, "added": new_rows,
                                   "repeated": n.received - n.rejected - new_rows, "table_rows": total}))
        return out

    merge_telemetry(new, channels, target, f"{min(counts)}-{max(counts)}", lines)
    log.info("%d deliveries loaded into %s", len(counts), target)
    return report()


def load_csv_lines(lines: DataFrame, channels: DataFrame, target: str, batch: str) -> DataFrame:
    """Load telemetry delivered as lines of CSV files into the table at ``target`` and return the table.

    See ``linewise.sources.csv.tag_csv_lines`` for the lines accepted.  Of several lines
    for one reading that with the least line_id stays.  Rejected lines go to ``<target>_rejects`` with a reason.
    """
    parsed = tag_csv_lines(lines).persist()
    # rows that cannot be read need no check of their values
    tagged = tag_telemetry(parsed.filter("line_reason is null"), channels).persist()
    raw = ["line_id", "file_name", "line"]
    rejects = parsed.filter("line_reason is not null").select(*raw, F.col("line_reason").alias("reject_reason")).union(
        tagged.filter("reject_reason is not null").select(*raw, "reject_reason"))
    write_quarantine(rejects, target.rstrip("/") + "_rejects", batch)
    readings = shape_readings(tagged.filter("reject_reason is null"), "line_id").withColumn("date", F.to_date("ts"))
    table = DatedTable(lines.sparkSession, target, CSV_READINGS)
    table.merge(readings, ["sensor_id", "ts"], [F.col("line_id")])
    tagged.unpersist()
    parsed.unpersist()
    return table.read()


def load_failures(ttf: DataFrame, target: str) -> LoadReport:
    """Append completed life cycles once per (component_id, cycle_number), with the gamma factor."""
    f = failure_history(ttf).select(*FAILURE_COLUMNS)
    added = append_new(f, target, ["component_id", "cycle_number"])
    log.info("failure history load into %s: %d rows added", target, added)
    return LoadReport(added)


def load_register(df: DataFrame, key: str, target: str) -> LoadReport:
    """Append register rows whose key is not stored yet (stored rows are kept as they are)."""
    one_per_key = df.dropDuplicates([key])
    added = append_new(one_per_key, target, [key])
    log.info("register load into %s: %d rows added", target, added)
    return LoadReport(added)


def load_downtime(stoppages: DataFrame, target: str, batch: str) -> DataFrame:
    """Validate stoppages, append the valid ones, quarantine the rest; return the verdict per row."""
    tagged = validate_stoppages(stoppages)
    valid = tagged.filter("valid = 1").select(*stoppages.columns)
    log.info("downtime load into %s: %d rows added", target, append_new(valid, target, ["downtime_id"]))
    write_quarantine(tagged.filter("valid = 0").select(*stoppages.columns, "reason"),
                     target.rstrip("/") + "_rejects", batch)
    return tagged.select("downtime_id", F.col("valid").cast("int"), "reason", "overlaps")


def load_counts(counts: DataFrame, target: str, batch: str) -> DataFrame:
    """Validate unit counts, append the valid rows, quarantine the rest; return the verdict per row."""
    tagged = validate_counts(counts)
    log.info("count load into %s: %d rows added", target,
             append_new(tagged.filter("valid = 1").select(*counts.columns), target, ["count_id"]))
    write_quarantine(tagged.filter("valid = 0").select(*counts.columns, "reason"),
                     target.rstrip("/") + "_rejects", batch)
    return tagged.select("count_id", F.col("valid").cast("int"), "reason", "yield")


def export_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as headed CSV into a new run folder under ``folder`` and read it back.

    Timestamps are written as ISO-8601 UTC text and nulls as empty fields.
    Returns one row per table with the rows written and the rows read back.
    """
    run = os.path.join(folder, f"export-{uuid.uuid4().hex[:12]}")
    results = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        path = os.path.join(run, name)
        obs = Observation(f"export_{name}_{uuid.uuid4().hex[:6]}")
        # text is written as it is: the writer would otherwise trim leading and trailing spaces
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
         .option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
        written = int(obs.get.get("rows", 0) or 0)
        # free-text fields may hold line breaks, which the writer quotes
        read = spark.read.option("header", True).option("multiLine", True).csv(path).count()
        results.append((name, written, read))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_read bigint")
