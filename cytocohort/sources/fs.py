"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any storage Spark can write (local disk, HDFS, object stores),
because they go through the same Hadoop client the executors use.  Nothing
here deletes or overwrites: every folder the library writes is write-once,
and a small marker file records that it is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder; empty when it is absent."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new small text file; fails if it already exists."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


COMMIT_MARKER = "_COMMITTED"


def new_version_name() -> str:
    """A fresh version folder name; names sort in creation order."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """Path of the newest version folder below root that carries a commit marker."""
    for name in reversed(list_names(spark, root)):
        if name.startswith("v") and exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            return f"{root}/{name}"
    return None


def committed(spark: SparkSession, root: str) -> list[str]:
    """Paths of all version folders below root that carry a commit marker, oldest first."""
    return [f"{root}/{name}" for name in list_names(spark, root) if name.startswith("v") and exists(spark, f"{root}/{name}/{COMMIT_MARKER}")]


def commit(spark: SparkSession, version_path: str) -> None:
    """Mark a version folder complete; readers see it only after this."""
    create_text(spark, f"{version_path}/{COMMIT_MARKER}")
