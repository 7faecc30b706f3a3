"""Kruskal-Wallis tests, chi-square tails, exact rank sums and logistic fits against hand-computed values."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.functions import chi_square_tail
from cytocohort.operators.logistic import logistic_fits
from cytocohort.plans import stats


def test_chi_square_tail(spark):
    """Upper 5% points of printed tables, and exp(-x/2) for two degrees of freedom."""
    points = [(3.841458821, 1), (5.991464547, 2), (7.814727903, 3), (18.30703805, 10), (55.75847928, 40 - 1 + 1), (124.3421134, 100)]
    rows = spark.createDataFrame([*points, (0.0, 3), (2000.0, 2000), (1400.0, 2), (None, 2)], "x double, df long").select(chi_square_tail("x", F.col("df"))).collect()
    assert [r[0] for r in rows[:6]] == pytest.approx([0.05] * 6, rel=1e-6)
    assert rows[6][0] == pytest.approx(1) and 0.48 < rows[7][0] < 0.51 and rows[8][0] == pytest.approx(math.exp(-700), rel=1e-9) and rows[9][0] is None


def test_logistic_fits(spark):
    """One yes/no feature has a closed form: the log of the odds ratio ad/bc with variance 1/a + 1/b + 1/c + 1/d."""
    cells = {(1, 1): 30, (1, 0): 10, (0, 1): 15, (0, 0): 25}
    rows = [("table", float(y), float(x)) for (x, y), n in cells.items() for _ in range(n)]
    rows += [("separated", float(i > 4), float(i)) for i in range(10)] + [("nearly", float(i > 4), float(max(i, 4))) for i in range(10)]
    rows += [("constant", float(i % 2), 3.0) for i in range(10)] + [("one label", 1.0, float(i)) for i in range(10)]
    fits = logistic_fits(spark.createDataFrame(rows, "k string, y double, x double"), "k", "y", ["x"])
    b, se = fits.pop("table")
    assert b[0] == pytest.approx(math.log(30 * 25 / (10 * 15)), rel=1e-8) and se[0] == pytest.approx(math.sqrt(1 / 30 + 1 / 10 + 1 / 15 + 1 / 25), rel=1e-6)
    assert fits == dict.fromkeys(["separated", "nearly", "constant", "one label"])


def test_odds_ratios_swap(spark, sf001):
    rows = {r["population"]: r for r in stats.response_odds_ratios(spark, sf001).collect()}
    assert len(rows) == 5 and all(r["ci_low"] < r["odds_ratio"] < r["ci_high"] and 0 <= r["p_value"] <= 1 for r in rows.values())
    rng = random.Random(2)
    data = [("k", float(rng.random() < 1 / (1 + math.exp(1 - x))), x, float(rng.random() < 0.5)) for x in np.linspace(-3, 3, 200).tolist()]
    df = spark.createDataFrame(data, "k string, y double, x double, z double")
    one, other = (logistic_fits(d, "k", "y", ["x", "z"])["k"] for d in (df, df.withColumn("y", 1 - F.col("y"))))
    assert one[0] == pytest.approx(-other[0]) and one[1] == pytest.approx(other[1])
