"""Tables partitioned by date whose partitions can be replaced.

Spark's own overwrite deletes a partition before its new files are in place, and a
failure in between loses rows.  Here new files are written beside the old ones, and a
small table of versions names the files that count for each date.  A version counts
once Spark has committed it, so all partitions change together or not at all.  Files of
old versions stay until an operator of the store removes them.

One writer at a time may change a table; readers are never disturbed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_SCHEMA = "date date, part string, note string"


class DatedTable:
    """The table at ``path`` with the columns of ``schema`` (DDL text); ``date`` is among them and partitions it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), T.StructType.fromDDL(schema)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def _committed(self) -> tuple[int, list[str]]:
        """The last version number taken, and the paths of all committed versions in order."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
        done = [f"{self.path}/_versions/{n}" for n in names
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/_versions/{n}/_SUCCESS"))]
        return int(names[-1]) if names else 0, done

    def parts(self) -> dict[dt.date, str]:
        """The files that count, by date; there are as many as the table has days."""
        _, versions = self._committed()
        if not versions:
            return {}
        rows = self.spark.read.schema(VERSION_SCHEMA).parquet(versions[-1]).filter("date is not null").collect()
        return {r.date: r.part for r in rows}

    def notes(self) -> DataFrame:
        """The notes of all versions, one row each (note)."""
        _, versions = self._committed()
        if not versions:
            return self.spark.createDataFrame([], "note string")
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*versions).filter("date is null").select("note")

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The rows of the current version, of the given dates or all."""
        parts = self.parts()
        wanted = parts if dates is None else [d for d in dates if d in parts]
        paths = [f"{self.path}/date={d}/part={parts[d]}" for d in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, dates: Iterable[dt.date], notes: Iterable[str] = ()) -> None:
        """Let ``rows`` be all that the table holds for ``dates``, and keep the rest.

        ``notes`` are kept with the version.  A large date is written by several tasks and
        small ones share a task, so file sizes follow the data.
        """
        dates, part = set(dates), uuid.uuid4().hex
        if dates:
            self._write(self._typed(rows).hint("rebalance", "date"), part)
        self._commit(dates, part, notes)

    def _write(self, rows: DataFrame, part: str) -> None:
        rows.withColumn("part", F.lit(part)).write.mode("append").partitionBy("date", "part").parquet(self.path)

    def _commit(self, dates: set[dt.date], part: str, notes: Iterable[str] = ()) -> None:
        """Take a new version in which the files of ``part`` count for ``dates``."""
        parts = self.parts() | dict.fromkeys(dates, part)
        version = [(d, p, None) for d, p in sorted(parts.items())] + [(None, None, n) for n in notes]
        taken, _ = self._committed()
        (self.spark.createDataFrame(version, VERSION_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.path}/_versions/{taken + 1:08d}"))

    def merge(self, rows: DataFrame, keys: list[str], order: list[Column], notes=None) -> set[dt.date]:
        """Add ``rows``, keeping for each key the first copy in ``order``, whether stored or new.

        All copies of a key have the same date.  Rows are dealt out once, in ranges of dates and
        keys, and written as they are ordered; ``rows`` is read several times instead of being
        kept.  Only dates for which a new copy wins get new files.  ``notes`` is called with the
        winning new rows, which have ``replaces`` set if their key was stored, and returns
        notes for the new version.  Returns all dates that occur in ``rows``.  Merging the
        same rows again changes nothing.
        """
        rows = self._typed(rows)
        first_load = not self.parts()  # there are no stored copies to read, so the dates need not be known beforehand
        touched = set() if first_load else {r.date for r in rows.select("date").distinct().collect()}
        part, changed = uuid.uuid4().hex, set()
        new = self.spark.createDataFrame([], self.schema).withColumn("replaces", F.lit(False))
        if touched or first_load:
            both = rows.withColumn("stored", F.lit(False))
            if touched:
                both = both.unionByName(self.read(touched).withColumn("stored", F.lit(True)))
            copies = Window.partitionBy("date", *keys)
            first = F.row_number().over(copies.orderBy(*order, F.col("stored").desc()))
            best = both.repartitionByRange("date", *keys).withColumns({
                "nth": first, "replaces": F.max("stored").over(copies) if touched else F.lit(False)}).filter("nth = 1").drop("nth")
            self._write(best, part)
        if first_load:
            touched = self._written(part)
        if touched:
            # the two marks stay in the files, where readers of the table do not look for them
            marked = T.StructType([*self.schema, T.StructField("stored", T.BooleanType()), T.StructField("replaces", T.BooleanType())])
            new = self.spark.read.schema(marked).option("basePath", self.path).parquet(
                *[f"{self.path}/date={d}/part={part}" for d in touched]).filter("not stored").drop("stored", "part")
            changed = {r.date for r in new.select("date").distinct().collect()}
        texts = notes(new) if notes else []
        if changed or texts:
            self._commit(changed, part, texts)
        for d in touched - changed:
            self._remove(d, part)
        return touched

    def _written(self, part: str) -> set[dt.date]:
        """The dates for which there are files of ``part``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [s.getPath().getName() for s in fs.listStatus(path(self.path))]
        return {dt.date.fromisoformat(n.removeprefix("date=")) for n in folders
                if n.startswith("date=") and fs.exists(path(f"{self.path}/{n}/part={part}"))}

    def _remove(self, date: dt.date, part: str) -> None:
        """Remove files that this run wrote and that no version names."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/date={date}/part={part}")
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
