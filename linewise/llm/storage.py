"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame

from linewise.session import state_root


#: Bytes of rows that Spark hands to Python at once, about.
BATCH_BYTES = 4 << 20


def saved(df: DataFrame, *partitioned_by: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the table read back.

    Later steps depend on the files only, so a lost executor costs no more than
    its running tasks, and a table that is used twice is computed once.  Shuffle
    files of earlier steps are no longer needed then; Spark deletes them once the
    driver has collected its garbage, which is done here rather than left to chance.
    """
    spark, schema = df.sparkSession, df.schema
    # texts can be long, so batches for Python are bounded by their size rather than their rows
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    path = f"{state_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(*partitioned_by) if partitioned_by else writer).parquet(path)
    return spark.read.schema(schema).parquet(path)
