"""Jobs adding the columns that reports slice by to readings, shifts, stoppages, failures and assets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linewise.operators import enrich
from linewise.sources.tables import Plant


def enrich_readings(spark, tables_dir) -> DataFrame:
    """Readings with health from reliability, date, hour and time-of-day period."""
    return enrich.enrich_readings(Plant(spark, tables_dir).readings)


def enrich_shifts(spark, tables_dir) -> DataFrame:
    """Shifts with month, week, quarter and shift number in the day."""
    return enrich.enrich_shifts(Plant(spark, tables_dir).shifts)


def enrich_downtime(spark, tables_dir) -> DataFrame:
    """Valid stoppages with elapsed minutes, hours, and cascade and unplanned flags."""
    return enrich.enrich_downtime(Plant(spark, tables_dir).valid_stoppages)


def enrich_failures(spark, tables_dir) -> DataFrame:
    """Failure history with failure timestamp, date and month."""
    return enrich.enrich_failures(Plant(spark, tables_dir).failures)


def label_assets(spark, tables_dir) -> DataFrame:
    """Place, strategy, thermal model and sensor types of each asset."""
    p = Plant(spark, tables_dir)
    return enrich.label_assets(p.assets, p.channels)
