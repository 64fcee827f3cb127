"""Descriptive statistics, quantiles and normality tests over long-format variables.

Inputs are long tables ``(variable, stratum, group_value, x)``: every value
appears once per stratum it belongs to ('all', by type, by asset, ...), so
one aggregate computes every group's moments and one histogram pass its
exact percentiles.  Skewness and kurtosis are the bias-corrected sample
estimators used by pandas, derived from Spark's population moments.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.columns import join_null_safe, ratio
from linewise.functions.quantiles import exact_percentiles

# Python workers get this module's functions with the task, so they need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = ["variable", "stratum", "group_value"]
SAMPLE_CAP = 5000


def to_long(df: DataFrame, variables, strata: dict[str, Column | None]) -> DataFrame:
    """Unpivot ``variables`` and repeat each value once per stratum.

    ``strata`` maps a stratum name to the column giving its group value as
    text (None for the single group of the whole input).
    """
    entries = [F.struct(F.lit(name).alias("stratum"),
                        (col.cast("string") if col is not None else F.lit(None).cast("string")).alias("group_value"))
               for name, col in strata.items()]
    vals = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables])
    return df.select(F.explode(vals).alias("_v"), F.array(*entries).alias("_s")).select(
        "_v.variable", "_v.x", F.explode("_s").alias("_s")).select("variable", "_s.stratum", "_s.group_value", "x")


def describe(long: DataFrame, group=GROUP) -> DataFrame:
    """n, missing, mean, median, variance, sd, skewness, kurtosis, min, max, percentiles, iqr, cv and shape."""
    group = list(group)
    x = F.when(~F.isnan("x"), F.col("x"))
    m = long.select(*group, x.alias("x")).groupBy(*group).agg(
        F.count("x").alias("n"), (F.count("*") - F.count("x")).alias("missing"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"), F.stddev_samp("x").alias("sd"), F.var_pop("x").alias("_vp"),
        F.skewness("x").alias("_g1"), F.kurtosis("x").alias("_g2"), F.min("x").alias("min"), F.max("x").alias("max"))
    n = F.col("n").cast("double")
    # a sum of squared deviations below 1e-14 is floating noise around a constant column
    constant = F.col("_vp") * n < 1e-14
    skew = (F.when(n < 3, F.lit(None).cast("double")).when(constant, 0.0)
            .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None).cast("double")).when(constant, 0.0)
            .otherwise(((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    # partial results that are put together leave such noise even when all values are equal
    equal = (n > 1) & (F.col("max") - F.col("min") == 0)
    m = m.withColumns({"skewness": skew, "kurtosis": kurt, **{c: F.when(equal, 0.0).otherwise(F.col(c)) for c in ("variance", "sd")}})
    p = exact_percentiles(long, group, "x", [0.05, 0.25, 0.5, 0.75, 0.95],
                          ["p05", "p25", "median", "p75", "p95"]).drop("n")
    j = join_null_safe(m, p, group, "left")
    shape = (F.when(F.abs("skewness") < 0.5, "symmetric").when(F.abs("skewness") < 1, "moderate")
             .when(F.col("skewness").isNotNull(), "skewed"))
    return j.select(*group, "n", "missing", "mean", "median", "variance", "sd", "skewness", "kurtosis", "min",
                    "max", "p05", "p25", "p75", "p95", (F.col("p75") - F.col("p25")).alias("iqr"),
                    (100 * ratio("sd", "mean")).alias("cv_pct"), shape.alias("shape"))


def approx_quantiles(df: DataFrame, key: str, value: str, probs=(0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate percentiles (rank error about n / accuracy) per group.

    Uses mergeable quantile sketches, so memory per group is bounded however
    large the group grows.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    g = df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.count("*").alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return g.select(key, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


# ----------------------------------------------------------------------------- Shapiro-Wilk

def _poly(coefs, x):
    return sum(c * x ** i for i, c in enumerate(coefs))


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p-value by Royston's (1995) approximation, for 3 <= n <= 5000."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3:
        return float("nan"), float("nan")
    rng = x[-1] - x[0]
    if rng <= 0:
        return 1.0, 1.0
    nd = NormalDist()
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([nd.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        mm = float(np.sum(m ** 2))
        u = 1.0 / math.sqrt(n)
        a = m / math.sqrt(mm)
        an = a[-1] + _poly([0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056], u)
        if n > 5:
            an1 = a[-2] + _poly([0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633], u)
            phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
        else:
            phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    xc = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(xc, xc))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(0.0, min(1.0, p))
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = _poly([0.5440, -0.39978, 0.025054, -0.0006714], n)
        sigma = math.exp(_poly([1.3822, -0.77857, 0.062767, -0.0020322], n))
        y = math.log(1 - w) if w < 1 else -math.inf
        if gamma - y <= 0:
            return w, 0.0
        z = (-math.log(gamma - y) - mu) / sigma
    else:
        ln = math.log(n)
        mu = _poly([-1.5861, -0.31082, -0.083751, 0.0038915], ln)
        sigma = math.exp(_poly([-0.4803, -0.082676, 0.0030302], ln))
        if w >= 1:
            return w, 1.0
        z = (math.log(1 - w) - mu) / sigma
    return w, 1.0 - nd.cdf(z)


def capped_sample(long: DataFrame, group=GROUP, cap: int = SAMPLE_CAP, seed: int = 42) -> DataFrame:
    """At most ``cap`` non-null values per group, chosen by a seeded hash of value and copy, so reruns agree.

    Groups larger than the cap are first thinned with a hash threshold to
    about 1.2 × cap rows, so the final ordering only ever sees a bounded
    number of rows per group.  This happens where the values are counted, before
    copies are sent anywhere: only the sizes of these large groups go to every task,
    at most one for each 1.2 × cap rows.
    """
    group = list(group)
    v = long.filter(F.col("x").isNotNull() & ~F.isnan("x")).groupBy(*group, "x").agg(F.count("*").alias("_c"))
    large = v.groupBy(*group).agg(F.sum("_c").alias("_n")).filter(F.col("_n") > 1.2 * cap)
    v = join_null_safe(v, F.broadcast(large), group, "left")
    copies = v.select(*group, "x", "_n", F.explode(F.sequence(F.lit(1), F.col("_c").cast("int"))).alias("_copy"))
    copies = copies.withColumn("_u", F.pmod(F.xxhash64(*group, "x", "_copy", F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007.0)
    thinned = copies.filter(F.col("_n").isNull() | (F.col("_u") < F.lit(1.2 * cap) / F.col("_n")))
    w = Window.partitionBy(*group).orderBy("_u", "x", "_copy")
    return thinned.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap).select(*group, "x")


def moment_test(long: DataFrame, group=GROUP) -> DataFrame:
    """Jarque-Bera test of all values per group: all_n, jarque_bera and jb_p_value.

    The statistic compares skewness and kurtosis with those of a normal distribution and
    comes from one aggregate, whatever the size.  It is null for fewer than 3 or equal values.
    """
    x = F.when(~F.isnan("x"), F.col("x"))
    m = long.groupBy(*group).agg(F.count(x).alias("all_n"), F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"),
                                 F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    jb = F.when((F.col("all_n") >= 3) & (F.col("_lo") < F.col("_hi")),
                F.col("all_n") / 6 * (F.col("_g1") * F.col("_g1") + F.col("_g2") * F.col("_g2") / 4))
    return m.withColumn("jarque_bera", jb).select(*group, "all_n", "jarque_bera", F.exp(-F.col("jarque_bera") / 2).alias("jb_p_value"))


def normality_test(long: DataFrame, group=GROUP, cap: int = SAMPLE_CAP) -> DataFrame:
    """Shapiro-Wilk W, p-value and verdict per group on a capped sample, and a test of all values beside it; needs 3 values."""
    group = list(group)
    sample = capped_sample(long, group, cap)
    schema = ", ".join(f"{g} string" for g in group) + ", n bigint, w double, p_value double, verdict string"

    def test(key: tuple[pa.Scalar, ...], values: pa.Table) -> pa.Table:
        n = len(values)
        w, p = shapiro_wilk(values.column("x").to_numpy()) if n >= 3 else (None, None)
        verdict = None if n < 3 else ("normal" if p > 0.05 else "borderline" if p > 0.01 else "non-normal")
        texts = {g: pa.array([k.as_py()], pa.string()) for g, k in zip(group, key)}
        return pa.table(texts | {"n": pa.array([n], pa.int64()), "w": pa.array([w], pa.float64()),
                                 "p_value": pa.array([p], pa.float64()), "verdict": pa.array([verdict], pa.string())})

    return join_null_safe(sample.groupBy(*group).applyInArrow(test, schema), moment_test(long, group), group, "left")
