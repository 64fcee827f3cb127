"""Reusable column expressions: tiers, guarded ratios, gamma, weeks, shares.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "col_or_lit", "ratio", "cap1", "clamp01", "oee_tier", "gamma_fn", "monday_week",
    "year_month", "share_pct", "pareto_class", "null_safe_product",
    "first_by_order", "shift_code", "shift_columns", "join_null_safe", "round_half_away",
]

# OEE tier thresholds: world class, acceptable, alert (fractions of 1).
OEE_WORLD_CLASS = 0.85
OEE_ACCEPTABLE = 0.75
OEE_ALERT = 0.65

# Lanczos approximation of the gamma function, g = 7, nine coefficients
# (the widely published set used by many numeric libraries).
_LANCZOS_G = 7.0
_LANCZOS_COEF = [
    0.99999999999980993, 676.5203681218851, -1259.1392167224028,
    771.32342877765313, -176.61502916214059, 12.507343278686905,
    -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7,
]


def col_or_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def ratio(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or NULL (never raises)."""
    return F.try_divide(col_or_lit(num).cast("double"), col_or_lit(den).cast("double"))


def cap1(x) -> Column:
    """min(1, x) that stays NULL for NULL input (``least`` would skip it)."""
    x = col_or_lit(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.lit(1.0), x))


def clamp01(x) -> Column:
    x = col_or_lit(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), x)))


def oee_tier(x, none_label: str | None = None) -> Column:
    """WORLD_CLASS >= 0.85, ACCEPTABLE >= 0.75, ALERT >= 0.65, else CRITICAL."""
    x = col_or_lit(x)
    tier = (F.when(x >= OEE_WORLD_CLASS, "WORLD_CLASS").when(x >= OEE_ACCEPTABLE, "ACCEPTABLE")
            .when(x >= OEE_ALERT, "ALERT"))
    if none_label is None:
        return tier.when(x.isNotNull(), "CRITICAL")
    return tier.when(x.isNull(), none_label).otherwise("CRITICAL")


def gamma_fn(x) -> Column:
    """Gamma function for x >= 0.5 (Lanczos); NULL outside that range."""
    x = col_or_lit(x).cast("double")
    z = x - 1.0
    acc = F.lit(_LANCZOS_COEF[0])
    for i, c in enumerate(_LANCZOS_COEF[1:], start=1):
        acc = acc + F.lit(c) / (z + float(i))
    t = z + _LANCZOS_G + 0.5
    value = F.lit(math.sqrt(2.0 * math.pi)) * F.pow(t, z + 0.5) * F.exp(-t) * acc
    return F.when(x >= 0.5, value)


def monday_week(d) -> Column:
    """Week number with weeks starting Monday; days before the first Monday are week 0."""
    d = col_or_lit(d)
    monday_index = (F.dayofweek(d) + 5) % 7
    return F.floor((F.dayofyear(d) + 6 - monday_index) / 7).cast("int")


def year_month(d) -> Column:
    return F.date_format(col_or_lit(d), "yyyy-MM")


def round_half_away(x, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, as decimal arithmetic would.

    The value is first snapped to 12 decimals, which absorbs the last-bit noise
    of floating sums and ratios (0.96424999999999994 becomes 0.96425), then
    rounded; the result is a double.
    """
    return F.round(col_or_lit(x).cast("decimal(38,12)"), places).cast("double")


def share_pct(part, total) -> Column:
    return round_half_away(F.lit(100.0) * ratio(part, total), 2)


def pareto_class(cum_share) -> Column:
    return F.when(col_or_lit(cum_share) <= 80, "VITAL_FEW").otherwise("USEFUL_MANY")


def null_safe_product(x) -> Column:
    """Product of the non-null values of a group; NULL when there are none."""
    x = col_or_lit(x)
    return F.when(F.count(x) > 0, F.product(F.coalesce(x, F.lit(1.0))))


def first_by_order(value, *order) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` tuple, rows whose
    first order field is NULL ignored."""
    key = F.struct(*[col_or_lit(o) for o in order], col_or_lit(value).alias("__v"))
    return F.min(F.when(col_or_lit(order[0]).isNotNull(), key))["__v"]


def shift_code(label) -> Column:
    """DAY 0, SWING 1, NIGHT 2."""
    label = col_or_lit(label)
    return F.when(label == "DAY", 0).when(label == "SWING", 1).when(label == "NIGHT", 2)


def shift_columns(shifts: DataFrame, *columns) -> DataFrame:
    """shift_id and ``columns`` of the shifts, to be joined by shift_id.

    Each asset has three shifts a day, but their files compress so well that Spark takes them
    for small and would send them all through the driver; so they are joined by a sorted merge.
    """
    return shifts.select("shift_id", *columns).hint("merge")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a group key may be NULL, such as an overall row)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


