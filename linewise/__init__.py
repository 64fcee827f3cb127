"""linewise: equipment effectiveness and reliability analytics on Apache Spark.

Every analysis is a function from DataFrames to a DataFrame, so Spark plans and
runs the whole job; nothing is pulled to the driver.  Ready-made jobs that read
a folder of plant tables live in ``linewise.plans``: ``jobs`` (OEE, downtime,
trends, reliability), ``loading`` (loads, audits, export, streaming ingest),
``monitoring`` (readings, health and alerts), ``structure`` (graph, criticality,
intervals), ``statistics`` (profiles, correlation) and ``enrichment`` (labels).
"""

__version__ = "0.1.0"
