"""Typed access to the plant tables.

Tables are Parquet, one folder or file per table.  Timestamps written without
a zone are read as UTC instants, and every job gets the same column types
whatever the writer used.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLANT_TABLES = ("assets", "asset_links", "channels", "telemetry", "ttf_records",
                "prod_shifts", "stoppages", "unit_counts")


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to UTC instants (session zone is UTC)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in folder else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one plant table from ``folder`` with normalised timestamp types."""
    return as_utc_timestamps(spark.read.parquet(table_path(folder, name)))


class Plant:
    """The plant tables of one folder, read lazily.

    Derived inputs that many analyses share (clean readings, valid stoppages,
    chosen count rows) are built once per instance as lazy DataFrames, so a
    job that combines several analyses shares one plan for each.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # plant times are UTC instants; dates, months and parsed zone-less text follow the session zone
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def assets(self) -> DataFrame:
        return self.table("assets")

    @cached_property
    def links(self) -> DataFrame:
        return self.table("asset_links")

    @cached_property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @cached_property
    def telemetry(self) -> DataFrame:
        return self.table("telemetry")

    @cached_property
    def ttf(self) -> DataFrame:
        return self.table("ttf_records")

    @cached_property
    def shifts(self) -> DataFrame:
        return self.table("prod_shifts")

    @cached_property
    def stoppages(self) -> DataFrame:
        return self.table("stoppages")

    @cached_property
    def counts(self) -> DataFrame:
        return self.table("unit_counts")

    # Shared derived inputs -------------------------------------------------

    def store(self, name: str) -> str:
        """Folder of a table derived from this folder's telemetry and registers."""
        from linewise.session import ensure_checkpoint_dir, source_tag, state_root
        ensure_checkpoint_dir(self.spark)
        tag = source_tag(table_path(self.folder, "telemetry"), self.spark) + source_tag(
            table_path(self.folder, "channels"), self.spark)
        return state_root(self.spark, "store", tag, name)

    @cached_property
    def readings(self) -> DataFrame:
        """Validated, classified readings, one per (sensor_id, ts), with the channel's sensor_type.

        This is the ingested readings table: loaded once per input (see
        ``linewise.sources.loads.load_readings``) and read back, so every
        analysis of readings scans the date-partitioned table instead of
        re-validating raw telemetry.
        """
        from linewise.sources.loads import READINGS_TABLE_COLUMNS, readings_table
        from linewise.sources.store import materialize_once
        target = self.store("readings")
        return materialize_once(lambda: readings_table(self.telemetry, self.channels), target, self.spark,
                                partition_by="date").select(*READINGS_TABLE_COLUMNS)

    @cached_property
    def valid_stoppages(self) -> DataFrame:
        from linewise.operators.quality import valid_stoppages
        return valid_stoppages(self.stoppages)

    @cached_property
    def valid_counts(self) -> DataFrame:
        from linewise.operators.quality import valid_counts
        return valid_counts(self.counts)

    @cached_property
    def failures(self) -> DataFrame:
        """Completed life cycles, one per (component_id, cycle_number)."""
        from linewise.operators.reliability import failure_history
        return failure_history(self.ttf)

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct links within a line (by the asset register) without self-links, with mean correlation ``r``."""
        from linewise.operators.graph import distinct_edges
        return distinct_edges(self.links, self.assets)

    @cached_property
    def paths(self) -> DataFrame:
        """Shortest-path table (line_id, s, t, d, sigma) of the dependency graphs.

        Built once per links table (an iterative job) and stored; later
        analyses read the stored table.
        """
        from linewise.operators.graph import shortest_paths
        from linewise.session import ensure_checkpoint_dir, source_tag, state_root
        from linewise.sources.store import materialize_once
        ensure_checkpoint_dir(self.spark)
        tag = source_tag(table_path(self.folder, "asset_links"), self.spark) + source_tag(
            table_path(self.folder, "assets"), self.spark)
        target = state_root(self.spark, "store", tag, "paths")
        return materialize_once(lambda: shortest_paths(self.edges), target, self.spark)
