"""Ranks and running sums over groups of any size.

A window puts each group in order in one task, which a fleet-wide rank makes the whole
fleet.  Here Spark deals all rows into ranges by group and value, so a large group lies in
several ranges.  Each is put in order on its own, after the totals of the ranges before
it.  The result is exact, as equal values always fall into one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import join_null_safe
from linewise.session import ensure_checkpoint_dir


def in_order(df: DataFrame, value: Column, keys=(), ties=(), sums=(), ranges: int | None = None) -> DataFrame:
    """Add the place of each row within its group when ordered by ``value`` (numeric, nulls last) and then ``ties``.

    Adds _rank and _dense (equal for equal values), _row (different for all rows) and, for
    each column in ``sums``, _upto_<column>: its sum up to and including the row, and
    _total_<column>: its sum over the group.  Groups are given by ``keys``, whose values may be null; without keys all rows are one group.  Spark chooses the
    number of ranges by the size of the data unless ``ranges`` does.

    ``df`` is checkpointed, so it is computed once and every step sees the same values.
    """
    keys, sums = list(keys), list(sums)
    ensure_checkpoint_dir(df.sparkSession)
    by = [*keys, F.col("_value").asc_nulls_last()]
    rows = df.withColumn("_value", value.cast("double"))
    rows = rows.repartitionByRange(ranges, *by) if ranges else rows.repartitionByRange(*by)
    rows = rows.withColumn("_range", F.spark_partition_id()).checkpoint()

    zero = lambda c: F.coalesce(c, F.lit(0))
    totals = rows.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.countDistinct("_value").alias("_values"), *[F.sum(c).alias(f"_all_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    earlier = totals.select(*keys, "_range", *[zero(F.sum(c).over(before)).alias(c) for c in
                                               ("_rows", "_values", *[f"_all_{c}" for c in sums])],
                            *[F.sum(f"_all_{c}").over(Window.partitionBy(*keys)).alias(f"_total_{c}") for c in sums])
    rows = join_null_safe(rows, earlier, [*keys, "_range"])
    by_value = Window.partitionBy(*keys, "_range").orderBy(F.col("_value").asc_nulls_last())
    in_range = Window.partitionBy(*keys, "_range").orderBy(F.col("_value").asc_nulls_last(), *ties)
    upto = in_range.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({
        "_rank": F.col("_rows") + F.rank().over(by_value), "_dense": F.col("_values") + F.dense_rank().over(by_value),
        "_row": F.col("_rows") + F.row_number().over(in_range),
        **{f"_upto_{c}": F.col(f"_all_{c}") + zero(F.sum(c).over(upto)) for c in sums},
    }).drop("_value", "_range", "_rows", "_values", *[f"_all_{c}" for c in sums])


def over_maximum(df: DataFrame, columns: dict[str, str], keys=()) -> DataFrame:
    """Add each of ``columns`` (new name to column) divided by its maximum in the group; 0 where that is not positive."""
    keys = list(keys)
    most = df.groupBy(*keys).agg(*[F.max(c).alias(f"_max_{name}") for name, c in columns.items()])
    df = join_null_safe(df, most, keys) if keys else df.crossJoin(F.broadcast(most))  # one row
    return df.withColumns({name: F.when(F.col(f"_max_{name}") > 0, F.col(c) / F.col(f"_max_{name}")).otherwise(0.0)
                           for name, c in columns.items()}).drop(*[f"_max_{name}" for name in columns])
