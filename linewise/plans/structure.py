"""Jobs over the dependency graph and derived intervals: reachability, centrality,
criticality, shift calendars, outage clipping and cascade derivation.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs whose
result is a table other jobs build on (criticality, derived downtime) write it
under the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import anomaly as an
from linewise.operators import graph as gr
from linewise.operators import intervals as iv
from linewise.operators import oee as oee_ops
from linewise.operators import reliability as rel
from linewise.session import ensure_checkpoint_dir, source_tag, state_root
from linewise.sources.store import write_run_table
from linewise.sources.tables import Plant


def _plant(spark: SparkSession, tables_dir: str) -> Plant:
    ensure_checkpoint_dir(spark)
    return Plant(spark, tables_dir)


def mean_health(p: Plant) -> DataFrame:
    return p.readings.groupBy("component_id").agg(F.avg("health_score").alias("mean_health"))


def criticality_table(p: Plant, weights: dict | None = None) -> DataFrame:
    """Composite criticality per asset, written once per call and read back."""
    reach = gr.reachability(p.assets, p.paths)
    structural = gr.structural_risk(gr.betweenness(p.assets, p.paths), reach, p.assets)
    snapshot = rel.reliability_snapshot(p.assets)
    breach = an.breach_rate(p.readings, p.channels)
    crit = gr.criticality_index(structural, snapshot, breach, p.assets, weights)
    return write_run_table(crit, state_root(p.spark, "criticality", source_tag(p.folder)))


def reachability(spark, tables_dir) -> DataFrame:
    """Descendants and ancestors of each asset with reach, exposure and centrality."""
    p = _plant(spark, tables_dir)
    return gr.reachability(p.assets, p.paths)


def topology_order(spark, tables_dir) -> DataFrame:
    """Assets of each line in dependency order with neighbour lists."""
    p = _plant(spark, tables_dir)
    return gr.topology_order(p.assets, p.edges, p.paths)


def degree_centrality(spark, tables_dir) -> DataFrame:
    """In and out degree of each asset, normalised, with mean link weight."""
    p = _plant(spark, tables_dir)
    return gr.degree_centrality(p.assets, p.edges)


def betweenness(spark, tables_dir) -> DataFrame:
    """Directed unweighted betweenness centrality within each line."""
    p = _plant(spark, tables_dir)
    return gr.betweenness(p.assets, p.paths)


def structural_risk(spark, tables_dir) -> DataFrame:
    """Structural risk score from betweenness, reach and exposure, ranked over the fleet."""
    p = _plant(spark, tables_dir)
    return gr.structural_risk(gr.betweenness(p.assets, p.paths), gr.reachability(p.assets, p.paths), p.assets)


def graph_summary(spark, tables_dir) -> DataFrame:
    """Per line size, acyclicity, density, longest path and link tiers."""
    p = _plant(spark, tables_dir)
    return gr.graph_summary(p.assets, p.edges, p.paths)


def criticality_ranking(spark, tables_dir) -> DataFrame:
    """Composite criticality from structure, unreliability and alarm breaches, tiered and ranked."""
    return criticality_table(_plant(spark, tables_dir))


def shift_calendar(spark, tables_dir) -> DataFrame:
    """Planned shifts for every asset over 120 days from 2025-11-01."""
    return iv.shift_calendar(_plant(spark, tables_dir).assets)


def maintenance_windows(spark, tables_dir) -> DataFrame:
    """Planned maintenance every 30 days at the start of the day shift."""
    return iv.maintenance_windows(_plant(spark, tables_dir).shifts)


def _timeline(p: Plant) -> DataFrame:
    return rel.failure_timeline(p.failures, p.assets)


def split_by_shift(spark, tables_dir) -> DataFrame:
    """Failure outages clipped to the planned shifts they overlap."""
    p = _plant(spark, tables_dir)
    return iv.split_by_shift(_timeline(p), p.shifts, ["cycle_number"], "failure_ts", "restored_ts").select(
        "component_id", "cycle_number", "shift_id", "start_ts", "end_ts", "minutes")


def derived_downtime(p: Plant) -> DataFrame:
    """Stoppages derived from failure history, graph and maintenance; written and read back."""
    d = iv.derive_downtime(_timeline(p), p.paths, p.shifts)
    return write_run_table(d, state_root(p.spark, "derived_downtime", source_tag(p.folder)))


def failure_downtime_derivation(spark, tables_dir) -> DataFrame:
    """Per-shift stoppages derived from failures, cascades and planned maintenance."""
    d = derived_downtime(_plant(spark, tables_dir))
    return d.select("component_id", "shift_id", "root_cause_component_id", "start_ts", "end_ts", "duration_min",
                    "downtime_category", "failure_mode")


def cascade_propagation(spark, tables_dir) -> DataFrame:
    """For each failure, the downstream assets it stops and the minutes lost per shift."""
    p = _plant(spark, tables_dir)
    d = iv.derive_downtime(_timeline(p), p.paths, p.shifts)
    return d.filter(F.col("downtime_category") == "cascade_upstream").select(
        "root_cause_component_id", "cycle_number", "component_id", "shift_id", "hops", "duration_min")


def cascade_reading_flags(spark, tables_dir) -> DataFrame:
    """Upstream failures at or before each reading and the vibration cascade flag."""
    p = _plant(spark, tables_dir)
    return iv.cascade_reading_flags(p.readings, _timeline(p), p.paths)


def affected_shifts(spark, tables_dir) -> DataFrame:
    """Shifts hit by a failure or, failing that, a cascade."""
    p = _plant(spark, tables_dir)
    return iv.affected_shifts(oee_ops.shift_factors(p.shifts, p.valid_stoppages, p.valid_counts))
