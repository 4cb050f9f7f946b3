"""Versioned outputs that readers see whole or not at all.

A job writes every table of a run under ``<out>/runs/<stamp>-<id>/`` and, last of all, creates
the empty marker ``_PUBLISHED`` in that folder. Readers resolve ``current(out)``: the newest run
that carries the marker. Creating one file is atomic on every Hadoop file system, so a reader
sees the previous run until the new one is complete, and never a mix of the two. Earlier runs
stay in place for readers that already hold them; retiring them is left to the storage policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run(out: str) -> str:
    """Folder for a new run under ``out``; names sort by creation time."""
    return f"{out.rstrip('/')}/runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, run: str) -> None:
    """Make ``run`` the current version (create its marker)."""
    fs, p = _fs(spark, f"{run}/{MARKER}")
    fs.create(p, False).close()


def current(spark: SparkSession, out: str) -> str | None:
    """The newest published run under ``out``, or None."""
    fs, runs = _fs(spark, f"{out.rstrip('/')}/runs")
    if not fs.exists(runs):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(runs) if s.isDirectory()), reverse=True)
    jvm = spark.sparkContext._jvm
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(runs, f"{name}/{MARKER}")):
            return f"{out.rstrip('/')}/runs/{name}"
    return None
