"""Pooled effects against the formulas written out in Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean, variance

import pytest

from cytocohort.plans import pooled
from tests.conftest import duck

def test_combined_effects(spark):
    """Two projects that disagree (d 0 and 4, v 1): Q = 8, tau2 = (8 - 1) / (2 - 1) = 7, u = 1/8 each, so half = z / sqrt(1/4)."""
    rows = [("p", 0, 10, 0.0, 1.0), ("p", 1, 20, 4.0, 1.0), ("alone", 0, 5, -2.0, 4.0), ("agree", 0, 4, 1.0, 1.0), ("agree", 1, 4, 1.0, 3.0)]
    got = {r[0]: tuple(r)[1:] for r in pooled.combined_effects(spark.createDataFrame(rows, "population string, project int, n long, d double, v double")).collect()}
    z = pooled.NORMAL_95
    assert got["p"] == pytest.approx((2, 30, 2.0, 2 - 2 * z, 2 + 2 * z, 7.0))
    assert got["alone"] == pytest.approx((1, 5, -2.0, -2 - 2 * z, -2 + 2 * z, 0.0))
    assert got["agree"] == pytest.approx((2, 8, 1.0, 1 - z / math.sqrt(4 / 3), 1 + z / math.sqrt(4 / 3), 0.0))


def test_two_studies(spark, sf0001):
    con = duck(sf0001)
    panel = [p for p, in con.execute("SELECT population FROM cell_panel").fetchall()]
    con.execute(f"CREATE VIEW study_export AS FROM '{sf0001}/study_export.parquet'")
    stored = con.execute(
        "SELECT s.project_id, s.subject_id, s.response, m.sample_id, c.population, c.count FROM study_subject s JOIN study_sample m USING (subject_id) "
        "JOIN cell_count c USING (sample_id) WHERE condition = 'melanoma' AND treatment = 'zelvatinib' AND sample_type = 'PBMC' AND response IN ('yes', 'no')"
    ).fetchall()
    # A subject's attributes are those of its first line.
    first = ", ".join(f"arg_min({c}, line_no) AS {c}" for c in ("project", "condition", "treatment", "response"))
    for p in panel:
        stored += con.execute(
            f"SELECT s.project, subject, s.response, e.sample, '{p}', CAST(CAST(e.{p} AS DOUBLE) AS BIGINT) FROM study_export e JOIN (SELECT subject, {first} FROM study_export GROUP BY subject) s "
            "USING (subject) WHERE s.condition = 'melanoma' AND s.treatment = 'zelvatinib' AND e.sample_type = 'PBMC' AND s.response IN ('yes', 'no')"
        ).fetchall()
    totals, values = defaultdict(int), defaultdict(lambda: defaultdict(list))
    for *_, sample, population, n in stored:
        totals[sample] += n
    for project, subject, response, sample, population, n in stored:
        if totals[sample]:
            values[population, project, response][subject].append(100 * n / totals[sample])
    got = {r["population"]: r for r in pooled.pooled_response_effect(spark, sf0001).collect()}
    assert sorted(got) == sorted(panel)
    for population, r in got.items():
        found = []
        for project in {k[1] for k in values if k[0] == population}:
            yes, no = ([mean(v) for v in values[population, project, a].values()] for a in ("yes", "no"))
            if min(len(yes), len(no)) > 1:
                found.append((len(yes) + len(no), mean(yes) - mean(no), variance(yes) / len(yes) + variance(no) / len(no)))
        w = [1 / v for _, _, v in found]
        center = sum(a * d for a, (_, d, _) in zip(w, found)) / sum(w)
        q = sum(a * (d - center) ** 2 for a, (_, d, _) in zip(w, found))
        tau2 = max(0, (q - len(found) + 1) / (sum(w) - sum(a * a for a in w) / sum(w))) if len(found) > 1 else 0
        u = [1 / (v + tau2) for *_, v in found]
        assert (r["n_projects"], r["n_subjects"]) == (len(found), sum(n for n, *_ in found))
        assert (r["effect"], r["tau2"]) == pytest.approx((sum(a * d for a, (_, d, _) in zip(u, found)) / sum(u), tau2))
        assert r["ci_high"] - r["effect"] == pytest.approx(pooled.NORMAL_95 / math.sqrt(sum(u)))
