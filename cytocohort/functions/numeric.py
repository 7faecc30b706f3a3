"""Numeric column expressions: shares, rounding and the normal tail.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of_total(count: Column | str, total: Column | str) -> Column:
    """count × 100 / total in double, multiplied first; NULL for a zero total."""
    numerator = _col(count).cast("double") * F.lit(100.0)
    return F.try_divide(numerator, _col(total).cast("double"))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Decimal rounding with halves away from zero, as SQL ROUND does."""
    return F.round(_col(c), digits)


# Number of terms of the power series and of the continued fraction used by
# erfc; with these the relative error stays below about 1e-13 on [0, 27].
_SERIES_TERMS = 60
_FRACTION_TERMS = 120
_SERIES_LIMIT = 1.5


def erfc(x: Column | str) -> Column:
    """Complementary error function of a non-negative double.

    Below 1.5 it sums the Maclaurin series of erf; above, it evaluates the
    Laplace continued fraction from the tail.  Both are `aggregate` lambdas,
    so the whole function is one JVM expression.  Negative inputs are clamped
    to 0, which is where the callers need it.
    """
    x = F.greatest(_col(x).cast("double"), F.lit(0.0))
    x2 = x * x
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * -x2 / n).alias("term"),
            (acc["total"] + acc["term"] * -x2 / n / (n * 2 + 1)).alias("total"),
        ),
        lambda acc: F.lit(1.0) - acc["total"] * F.lit(2.0 / math.sqrt(math.pi)),
    )
    fraction = F.aggregate(
        F.sequence(F.lit(_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        x,
        lambda acc, k: x + (k / F.lit(2.0)) / acc,
        lambda acc: F.exp(-x2) / (acc * F.lit(math.sqrt(math.pi))),
    )
    return F.when(x < _SERIES_LIMIT, series).otherwise(fraction)


def two_sided_normal_p(z: Column | str) -> Column:
    """Two-sided p-value of a standard normal statistic, min(1, erfc(z/√2))."""
    return F.least(F.lit(1.0), erfc(_col(z) / F.lit(math.sqrt(2.0))))


def chi_square_tail(x: Column | str, df: Column) -> Column:
    """P(X > x) of a chi-square variable with a whole number of degrees of freedom, at least 1.

    With h = x/2 it is a finite sum of terms e^-h h^a / Γ(a + 1), for odd df with erfc(√h) added.  Each term follows from
    the last one by its logarithm, so none overflows.
    """
    h = F.greatest(_col(x).cast("double") / 2, F.lit(1e-300))
    odd = df % 2
    first = -h + odd * (F.log(h) / 2 - F.lit(math.log(math.sqrt(math.pi) / 2)))
    total = F.aggregate(
        F.slice(F.sequence(F.lit(0).cast("long"), F.floor(df / 2)), F.lit(1), F.floor(df / 2).cast("int")),
        F.struct(first.alias("term"), F.lit(0.0).alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] + F.log(h) - F.log(k + 1 + odd / 2)).alias("term"),
            (acc["total"] + F.exp(acc["term"])).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    return F.when(_col(x).isNotNull() & (df > 0), F.least(F.lit(1.0), total + F.when(odd == 1, erfc(F.sqrt(h))).otherwise(0.0)))
