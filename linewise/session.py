"""Spark session settings the library relies on.

All timestamps are handled as UTC instants, so the session time zone must be
UTC.  Lineage cuts and loaded tables live under ``spark.checkpoint.dir``, the
shared folder a cluster names for that purpose; only when it is unset (local
runs and tests) is a folder chosen here.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Layout version of the derived tables this library writes; bumped when a stored layout changes.
STORE_LAYOUT = "v2"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "linewise", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="linewise-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def state_root(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this library writes, under the checkpoint folder.

    ``parts`` name the store; a hashed source path keeps stores of different
    inputs apart.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "linewise", STORE_LAYOUT, *parts)


def source_tag(path: str, spark: SparkSession | None = None) -> str:
    """Short stable tag of an input, for naming derived stores.

    With a session the tag also covers the input's content: a file's size and
    modification time, or for a folder its total size, file and folder
    counts and modification time (one summary call, not a listing), so a
    changed input gets a new store.
    """
    digest = hashlib.sha1(os.path.abspath(path).encode() if "://" not in path else path.encode())
    if spark is not None:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            status = fs.getFileStatus(hpath)
            parts = [status.getLen(), status.getModificationTime()]
            if status.isDirectory():
                summary = fs.getContentSummary(hpath)
                parts += [summary.getLength(), summary.getFileCount(), summary.getDirectoryCount()]
            digest.update("|".join(str(x) for x in parts).encode())
    return digest.hexdigest()[:12]
