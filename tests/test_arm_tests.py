"""Comparisons of two arms against rank sums and corrections computed in Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cytocohort.plans import cohort, stats
from tests.conftest import duck


def at_most(m, k, u):
    """Chance that U is at most u for m values against k, by counting all ways to pick m of the m + k ranks."""
    ways = np.zeros((m + 1, m * k + 1))
    ways[0, 0] = 1
    for rank in range(m + k):
        for picked in range(min(m, rank + 1), 0, -1):
            # The picked-th smallest of the m has rank - picked + 1 values of the other arm below it.
            below = rank - picked + 1
            if below <= k:
                ways[picked, below:] += ways[picked - 1, : m * k + 1 - below]
    return ways[m, : u + 1].sum() / math.comb(m + k, m)


def expected(values):
    """For each group, from its values of arms x and y: rows per arm, U, p and the p adjusted over all groups (ties by group)."""
    out = {}
    for group, (x, y) in values.items():
        u = p = None
        if x and y and None not in x + y:
            n1, n2, pooled = len(x), len(y), sorted(x + y)
            place = defaultdict(list)
            for i, v in enumerate(pooled, 1):
                place[v].append(i)
            u = sum(sum(place[v]) / len(place[v]) for v in x) - n1 * (n1 + 1) / 2
            ties = sum(len(t) ** 3 - len(t) for t in place.values())
            sigma = math.sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1))))
            p = min(1.0, math.erfc((abs(u - n1 * n2 / 2) - 0.5) / sigma / math.sqrt(2))) if sigma else 1.0
            if min(n1, n2) <= 8 and not ties:
                p = min(1.0, 2 * at_most(min(n1, n2), max(n1, n2), int(min(u, n1 * n2 - u))))
        out[group] = [len(x), len(y), u, p, None]
    q = 1.0
    ordered = sorted((g for g in out if out[g][3] is not None), key=lambda g: (out[g][3], g))
    for i in range(len(ordered), 0, -1):
        q = out[ordered[i - 1]][4] = min(q, out[ordered[i - 1]][3] * len(ordered) / i)
    return out


def check(rows, want):
    got = {tuple(r)[:2]: r for r in rows}
    assert sorted(got) == sorted(want) and want
    for group, r in got.items():
        assert [v is None for v in r[2:7]] == [v is None for v in want[group]], (r, want[group])
        assert [v for v in r[2:7] if v is not None] == pytest.approx([v for v in want[group] if v is not None], rel=1e-9)


def test_treatment_arms(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT time_from_treatment_start, population, treatment = 'placebo', 100.0 * count / NULLIF(SUM(count) OVER (PARTITION BY sample_id), 0) FROM cell_count "
        "JOIN study_sample USING (sample_id) JOIN study_subject USING (subject_id) WHERE condition = 'melanoma' AND sample_type = 'PBMC' AND treatment IN ('zelvatinib', 'placebo')"
    ).fetchall()
    values = defaultdict(lambda: ([], []))
    for time, population, control, share in rows:
        values[time, population][control].append(share)
    check(cohort.treatment_arm_comparison(spark, sf001).select("time_from_treatment_start", "population", "n_drug", "n_placebo", "mannwhitney_u", "p_value", "p_value_fdr_bh").collect(), expected(values))


def test_changes_from_baseline(spark, sf001):
    values = defaultdict(lambda: ([], []))
    for r in stats.share_change_from_baseline(spark, sf001).collect():
        if r["response"] in ("yes", "no"):
            values[r["population"], r["time_from_treatment_start"]][r["response"] == "no"].append(r["change"])
    check(stats.change_from_baseline_significance(spark, sf001).collect(), expected(values))
