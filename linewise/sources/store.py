"""Idempotent appends to Parquet tables.

A load appends only rows whose key is not yet in the target, so running it
twice adds nothing.  For tables partitioned by date, only the partitions the
incoming rows touch are read for the key check.  Safe for one writer at a
time; Spark's output committer keeps a failed job from leaving partial files.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(hpath) and len([s for s in fs.listStatus(hpath)
                                  if not s.getPath().getName().startswith(("_", "."))]) > 0)


def is_file(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile()


def append_new(df: DataFrame, target: str, keys, partition_by: str | None = None) -> int:
    """Append the rows of ``df`` whose ``keys`` are not in ``target``; return how many were added.

    ``df`` must already hold one row per key.  With ``partition_by`` the
    target is partitioned by that column and only the touched partitions are
    scanned for existing keys.  New rows are rebalanced by partition value
    before writing, so adaptive execution sizes the tasks (and files) of
    each partition to the data instead of writing one file per task and
    partition.
    """
    spark = df.sparkSession
    keys = list(keys)
    cached = partition_by is not None and table_exists(spark, target)
    if cached:
        # the batch is read twice (touched partitions, then the write): keep it rather than recompute it
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    new = df
    if table_exists(spark, target):
        existing = spark.read.parquet(target)
        if partition_by:
            # the set of touched partitions (e.g. dates) is small and bounded by the calendar
            touched = [r[0] for r in df.select(partition_by).distinct().collect()]
            existing = existing.filter(F.col(partition_by).isin(touched))
        new = df.join(existing.select(*keys), keys, "left_anti")
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    if partition_by:
        new = new.hint("rebalance", partition_by)
    writer = new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    if cached:
        df.unpersist()
    return int(obs.get.get("rows", 0) or 0)


def write_quarantine(rejects: DataFrame, target: str, batch: str) -> bool:
    """Write rejected rows (with their reason) to ``target/batch=<batch>`` once.

    A batch already written is left as it is, so a rerun of the same input
    does not repeat its rejects.  Returns True when the batch was written now.
    """
    path = os.path.join(target, f"batch={batch}")
    if table_exists(rejects.sparkSession, path):
        return False
    rejects.write.mode("errorifexists").parquet(path)
    return True


def write_run_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` to a new run folder under ``root`` and return the table read back.

    Reading the written table back cuts the lineage, so a lost executor
    recomputes from the files rather than the whole plan.
    """
    path = os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_once(build, target: str, spark: SparkSession, partition_by: str | None = None) -> DataFrame:
    """Read the table at ``target``, writing it from ``build()`` first if it does not exist.

    ``build`` is only called when the table is missing.  The table is written
    to a private sibling folder and renamed into place, so concurrent callers
    never see a half-written table and never append to each other's output; a
    caller that loses the race removes its own copy.
    """
    if not table_exists(spark, target):
        staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(staging)
        jvm = spark.sparkContext._jvm
        src, dst = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(target)
        fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            fs.delete(src, True)
    return spark.read.parquet(target)
