"""Cohorts: which subjects and samples an analysis keeps.

A cohort is a conjunction of exact, case-sensitive matches on subject and
sample attributes; `None` means "no filter" for that attribute.  Cohort
filters keep or drop whole samples, so they can run before shares are
computed and reach the Parquet scans as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Cohort:
    condition: str | None = "melanoma"
    treatment: str | None = "zelvatinib"
    sample_type: str | None = "PBMC"
    responses: tuple[str, ...] | None = ("yes", "no")
    time: int | None = None
    sex: str | None = None

    def subject_filter(self) -> Column:
        """Predicate over study_subject columns."""
        preds = [F.lit(True)]
        if self.condition is not None:
            preds.append(F.col("condition") == F.lit(self.condition))
        if self.treatment is not None:
            preds.append(F.col("treatment") == F.lit(self.treatment))
        if self.responses is not None:
            preds.append(F.col("response").isin(*self.responses))
        if self.sex is not None:
            preds.append(F.col("sex") == F.lit(self.sex))
        return _all(preds)

    def sample_filter(self) -> Column:
        """Predicate over study_sample columns."""
        preds = [F.lit(True)]
        if self.sample_type is not None:
            preds.append(F.col("sample_type") == F.lit(self.sample_type))
        if self.time is not None:
            preds.append(F.col("time_from_treatment_start") == F.lit(self.time))
        return _all(preds)

    def with_(self, **changes) -> Cohort:
        return replace(self, **changes)


def _all(preds: list[Column]) -> Column:
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


# The study's default cohort: melanoma subjects on the study drug, PBMC
# samples, subjects with a known response, all time points.
DEFAULT_COHORT = Cohort()
# The same cohort at baseline, whatever the response.
BASELINE_COHORT = Cohort(responses=None, time=0)
