"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep state (checkpoints, ledgers, staged tables)
write under the folder the cluster names in ``spark.checkpoint.dir``; it must
be shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job of the library expects.  AQE re-plans joins and shuffle
# partition counts from runtime sizes; broadcast joins happen only below the
# (checked) broadcast threshold.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cytocohort", **conf: str) -> SparkSession:
    """Create (or get) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be named by `spark.checkpoint.dir`; without it this
    raises.  A local-mode session (driver and executors on one machine) with
    no folder set gets a fresh temporary one, since there the machine's own
    disk is the shared storage.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and job state"
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for job state and outputs."""
    return "/".join([checkpoint_root(spark), "cytocohort", *parts])
