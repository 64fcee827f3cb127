"""Pearson and Spearman correlation between variables, per group, with pairwise deletion.

Correlations are computed from a long table of pairs
``(group..., var_a, var_b, x, y)`` holding only rows where both values exist.
Pearson r is the guarded ratio covar_samp / (sd_x sd_y); Spearman is Pearson
of average ranks, where ranks come from value histograms (value, count) with
running counts taken per value range, joined back to the rows, so no window
ever sorts a whole group's rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from linewise.functions.quantiles import running_counts
from linewise.session import ensure_checkpoint_dir

# Python workers get this module's functions with the task, so they need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PERIODS = 5
PAIR = ["var_a", "var_b"]


def fixed_pairs(df: DataFrame, group, variables) -> DataFrame:
    """Long pair table for a fixed variable list: every pair var_a < var_b with both values present."""
    names = sorted(variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    arr = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                             F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                    for a, b in pairs])
    out = df.select(*group, F.explode(arr).alias("_p")).select(*group, "_p.var_a", "_p.var_b", "_p.x", "_p.y")
    return out.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))


def long_pairs(long: DataFrame, group, obs) -> DataFrame:
    """Long pair table from ``(group..., obs..., variable, x)`` rows: a self-join on group and observation.

    The number of pairs per observation is bounded by the variables of one
    group (channels of one line), not by the number of rows.
    """
    keys = list(group) + list(obs)
    a = long.select(*keys, F.col("variable").alias("var_a"), F.col("x"))
    b = long.select(*keys, F.col("variable").alias("var_b"), F.col("x").alias("y"))
    j = a.join(b, keys).filter(F.col("var_a") < F.col("var_b"))
    return j.select(*group, "var_a", "var_b", "x", "y").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))


def _pearson_agg(x: str, y: str, prefix: str):
    return [F.count("*").alias("n"), F.covar_samp(x, y).alias(f"{prefix}_cov"),
            F.stddev_samp(x).alias(f"{prefix}_sx"), F.stddev_samp(y).alias(f"{prefix}_sy")]


def _guarded_r(prefix: str, min_periods: int):
    cov, sx, sy = F.col(f"{prefix}_cov"), F.col(f"{prefix}_sx"), F.col(f"{prefix}_sy")
    r = F.try_divide(cov, sx * sy)
    ok = (F.col("n") >= min_periods) & (sx > 0) & (sy > 0)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def average_ranks(values: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Average rank of ``value`` within ``keys``: rows up to and including its ties, less (ties - 1) / 2."""
    h = values.groupBy(*keys, value).agg(F.count("*").alias("_c"))
    h = running_counts(h, keys, value, "_c")
    return h.select(*keys, value, (F.col("_cum") - (F.col("_c") - 1) / 2.0).alias(out))


def _snap(c: str):
    # 12 decimals: equal values computed in different summation orders compare equal
    return F.col(c).cast("decimal(38,12)").cast("double").alias(c)


def correlate(pairs: DataFrame, group, min_periods: int = MIN_PERIODS) -> DataFrame:
    """n, Pearson and Spearman per (group..., var_a, var_b).

    Values are snapped to 12 decimals, so equal values computed in different
    summation orders tie.  Ranks come from one histogram of (pair, side, value)
    and are joined back on the value; the pair table is checkpointed first so
    every read sees the same values.  One aggregate then gives the moments
    of the values and of their ranks.
    """
    keys = list(group) + PAIR
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select(*keys, _snap("x"), _snap("y")).checkpoint()
    sides = pairs.select(*keys, F.explode(F.array(
        F.struct(F.lit("x").alias("_side"), F.col("x").alias("_v")),
        F.struct(F.lit("y").alias("_side"), F.col("y").alias("_v")))).alias("_s")).select(*keys, "_s.*")
    ranks = average_ranks(sides, keys + ["_side"], "_v", "_r")
    rx = ranks.filter(F.col("_side") == "x").select(*keys, F.col("_v").alias("x"), F.col("_r").alias("_rx"))
    ry = ranks.filter(F.col("_side") == "y").select(*keys, F.col("_v").alias("y"), F.col("_r").alias("_ry"))
    return _from_ranked(pairs.join(rx, keys + ["x"]).join(ry, keys + ["y"]), keys, min_periods)


def correlate_assets(rows: DataFrame, variables, asset: str = "component_id", min_periods: int = MIN_PERIODS) -> DataFrame:
    """As ``correlate`` over ``fixed_pairs`` of each asset, for shift or daily rows in which no variable is missing.

    A variable then has the same ranks in all its pairs, and an asset has a few rows a day.  So rows
    are dealt out by asset once, ranked there, and turned into pairs where they lie.
    """
    names = sorted(variables)
    rows = rows.filter(F.col(asset).isNotNull()).select(asset, *[_snap(v) for v in names]).repartition(asset)
    for v in names:
        upto = Window.partitionBy(asset).orderBy(v)  # equal values count as one place
        rows = rows.withColumn(f"_r_{v}", (F.rank().over(upto) + F.count("*").over(upto)) / 2)
    pairs = F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(a).alias("x"), F.col(b).alias("y"),
                               F.col(f"_r_{a}").alias("_rx"), F.col(f"_r_{b}").alias("_ry"))
                      for i, a in enumerate(names) for b in names[i + 1:]])
    return _from_ranked(rows.select(asset, F.inline(pairs)), [asset, *PAIR], min_periods)


def _from_ranked(ranked: DataFrame, keys, min_periods: int) -> DataFrame:
    """Both correlations of each pair from its values (x, y) and their ranks (_rx, _ry)."""
    j = ranked.groupBy(*keys).agg(*_pearson_agg("x", "y", "p"), F.covar_samp("_rx", "_ry").alias("s_cov"),
                                  F.stddev_samp("_rx").alias("s_sx"), F.stddev_samp("_ry").alias("s_sy"))
    return j.select(*keys, F.col("n").cast("bigint"), _guarded_r("p", min_periods).alias("pearson"),
                    _guarded_r("s", min_periods).alias("spearman"))


def top_correlations(matrix: DataFrame, k: int = 5) -> DataFrame:
    """The k pairs with the largest |pearson| (ties by names), ranked from 1."""
    m = matrix.filter(F.col("pearson").isNotNull() & (F.col("var_a") < F.col("var_b")))
    top = m.orderBy(F.abs("pearson").desc(), "var_a", "var_b").limit(k)
    w = Window.orderBy(F.abs("pearson").desc(), "var_a", "var_b")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "var_a", "var_b", "pearson")


def best_partner(matrix: DataFrame, group, target: str) -> DataFrame:
    """Flag the row of each group with the largest non-null |pearson| involving ``target``."""
    involves = (F.col("var_a") == target) | (F.col("var_b") == target)
    cand = F.when(involves & F.col("pearson").isNotNull(), F.abs("pearson"))
    w = Window.partitionBy(*group).orderBy(cand.desc_nulls_last(), "var_a", "var_b")
    flag = F.when(cand.isNotNull() & (F.row_number().over(w) == 1), 1).otherwise(0)
    return matrix.withColumn("best_for_" + target, flag)


# ----------------------------------------------------------------------------- p-values

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log(1 - x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    return betainc(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def _spearman_p(rho: pd.Series, n: pd.Series) -> pd.Series:
    out = []
    for r, k in zip(rho, n):
        if r is None or (isinstance(r, float) and np.isnan(r)) or k < 3:
            out.append(None)
        elif abs(r) >= 1.0:
            out.append(0.0)
        else:
            t = r * math.sqrt((k - 2) / (1 - r * r))
            out.append(t_two_sided_p(t, k - 2.0))
    return pd.Series(out, dtype="float64")


def rank_correlation_test(pairs: DataFrame, group=()) -> DataFrame:
    """Spearman rho with average ranks and its two-sided p-value from the t approximation."""
    c = correlate(pairs, group, min_periods=3)
    return c.select(*group, "n", F.col("spearman").alias("rho"),
                    F.when(F.col("spearman").isNotNull(), _spearman_p(F.col("spearman"), F.col("n")))
                    .alias("p_value"))
