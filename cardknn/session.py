"""Where jobs keep their stored outputs, and session settings they rely on.

Stored outputs (scaled datasets, splits, reports, quarantine tables, stream
checkpoints) go under one shared folder. It is read from the session:

1. ``spark.cardknn.output.dir`` when set, else
2. ``<spark.checkpoint.dir>/cardknn``.

On a cluster ``spark.checkpoint.dir`` must name a shared file system folder
that every executor can reach. Only a ``local[...]`` session without one gets
a private temporary folder, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cardknn.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint
    directory. A local session with neither gets a fresh temporary folder,
    registered as the context's checkpoint directory (so later calls find
    it). A cluster session without one is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    value = _conf(spark, CHECKPOINT_CONF)
    sc = _context(spark)
    if sc is None:
        # A remote (Spark Connect) session: the setting is all there is.
        if value:
            return value.rstrip("/")
        raise RuntimeError(f"set {CHECKPOINT_CONF} (or {OUTPUT_DIR_CONF}) to a shared folder")
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running cardknn jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardknn-"))
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for the stored outputs of cardknn jobs."""
    value = _conf(spark, OUTPUT_DIR_CONF)
    if value:
        return value.rstrip("/")
    return f"{checkpoint_dir(spark)}/cardknn"


def job_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one call of a job.

    Results are read from their folder when they are used, so no call may
    replace what an earlier one stored.
    """
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def parallelism(spark: SparkSession) -> int:
    """Cores the session can use at once (at least 1).

    From the context when there is one, else from
    ``spark.default.parallelism``, else the local core count.
    """
    sc = _context(spark)
    if sc is not None:
        return max(1, int(sc.defaultParallelism))
    value = _conf(spark, "spark.default.parallelism")
    return max(1, int(value)) if value else max(1, os.cpu_count() or 1)


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote one."""
    try:
        return spark.sparkContext
    except Exception:
        return None
