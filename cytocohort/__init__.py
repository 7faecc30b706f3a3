"""cytocohort: cohort analysis of per-sample cell counts on Apache Spark.

Wide count sheets are validated and normalized into a study store; queries
compute population shares, select cohorts, compare response groups with
rank-sum tests and false discovery correction, and summarize baselines.
Every query is a lazy Spark DataFrame plan.
"""

from cytocohort.cohort import BASELINE_COHORT, DEFAULT_COHORT, Cohort

# Version of the library; resumable job state is kept per version, so state
# written under other rules is never picked up.
__version__ = "0.1.0"

__all__ = ["BASELINE_COHORT", "DEFAULT_COHORT", "Cohort", "__version__"]
